"""Exact arithmetic on monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Return ``amount * part / total`` rounded to the cent, with ties away from zero.

    The result is null if ``total`` is zero or the value overflows ``decimal(10,2)``.
    """
    return F.round(try_divide(amount * part, total.cast("decimal(12,2)")), 2).try_cast(
        "decimal(10,2)"
    )


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding half up to the nearest integer."""
    int_type = "decimal(38,0)"
    return call_function(
        "div", dividend.cast(int_type) * 2 + divisor, divisor.cast(int_type) * 2
    )


def percent(part: Column, total: Column) -> Column:
    """Return the count ``part`` as a percentage of ``total``, rounded half up to two decimals."""
    basis_points = divide_half_up(part.cast("decimal(30,0)") * 10000, total)
    return (basis_points.cast("decimal(7,0)") / 100).cast("decimal(5,2)")


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly. Return null if there are no non-null values."""
    return F.sum(amount).cast("decimal(20,2)")
