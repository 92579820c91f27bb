"""Deduplication by key and top-N selection.

Deduplication uses an aggregate rather than a window. Partial aggregation runs before the shuffle,
so even a skewed key holding a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number

from tallymart.operators.frames import quote_columns


def max_row_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the maximum row for each non-null key, with nulls sorting lowest.

    Rows are compared by the ``order_by`` columns, then by the remaining columns from left to right.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (key, *order_by)),
    ]
    return _select_row_per_key(df, key, f"max(struct({quote_columns(sort_cols)}))")


def first_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null key by ``order_by``, ascending with nulls last."""
    other_cols = [name for name in df.columns if name not in (key, *order_by)]
    sort_exprs = [f"`{name}` IS NULL, `{name}`" for name in order_by] + [
        f"`{name}`" for name in other_cols
    ]
    return _select_row_per_key(df, key, f"min(struct({', '.join(sort_exprs)}))")


def top_n(df: DataFrame, n: int, order_by: Column, ties: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked in a leading ``place`` column.

    Ties are broken by the ``ties`` columns, ascending with nulls last. Each task keeps only its
    local top rows, so the unpartitioned ranking window processes at most ``n`` rows.
    """
    sort_cols = [order_by, *map(asc_nulls_last, ties)]
    rank = row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(n).select(rank.alias("place"), "*")


def _select_row_per_key(df: DataFrame, key: str, agg_expr: str) -> DataFrame:
    deduplicated = (
        df.filter(f"`{key}` IS NOT NULL").groupBy(key).agg(expr(f"{agg_expr} AS _row"))
    )
    columns = [f"`{name}`" if name == key else f"_row.`{name}`" for name in df.columns]
    return deduplicated.selectExpr(*columns)
