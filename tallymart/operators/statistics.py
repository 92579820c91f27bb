"""Exact summary statistics and percentiles for groups of any size.

Spark's exact percentile buffers all of a group's values in one task's memory. This module instead
counts the distinct values and buckets them by range. The bucket totals identify the few buckets
that contain the target ranks, and only those are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, exists, expr, floor, when

from tallymart.operators.joins import null_safe_join

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
MEDIAN = {"median": 0.5}

# Column name -> (per-bucket aggregate, function that combines the buckets of a group).
_SUMMARY_AGGREGATES = {
    "row_count": ("sum(_rows)", F.sum),
    "value_count": ("sum(if(_cents IS NULL, 0, _rows))", F.sum),
    "_min": ("min(_cents)", F.min),
    "_max": ("max(_cents)", F.max),
    "_sum": ("sum(CAST(_cents AS decimal(12,0)) * _rows)", F.sum),
    "_squares": ("sum(CAST(_cents AS decimal(12,0)) * _cents * _rows)", F.sum),
}


def exact_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Summarize ``value_col``, which must fit decimal(12,2), per group, including null groups.

    Returns row_count, value_count, min_value, max_value, total, avg_value, the sample stddev_value
    and one column per continuous percentile. ``weight`` optionally names a frequency weight column.
    """
    cents = expr(f"CAST(CAST(`{value_col}` AS decimal(12,2)) * 100 AS bigint)")
    frequency = F.sum(weight) if weight else count("*")
    # Bucketing by square root bounds both sorts regardless of row count: a group has at most
    # two million buckets, and a bucket at most two million distinct values.
    counts = (
        df.groupBy(*group_cols, cents.alias("_cents"))
        .agg(frequency.alias("_rows"))
        .withColumn("_bucket", expr("CAST(sign(_cents) * sqrt(abs(_cents)) AS int)"))
    )
    positions = {
        name: (col("value_count") - 1) * fraction
        for name, fraction in percentiles.items()
    }
    target_buckets = _find_percentile_buckets(
        counts, group_cols, list(positions.values())
    )

    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy("_cents")
    values = null_safe_join(counts, target_buckets, [*group_cols, "_bucket"], "inner")
    values = values.withColumn(
        "_end", col("_start") + F.sum("_rows").over(bucket_window)
    )
    summary = values.groupBy(*group_cols, *_SUMMARY_AGGREGATES).agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )
    return summary.selectExpr(
        *group_cols,
        "row_count",
        "value_count",
        "CAST(_min * 0.01 AS decimal(12,2)) AS min_value",
        "CAST(_max * 0.01 AS decimal(12,2)) AS max_value",
        "CAST(CAST(_sum AS decimal(24,0)) * 0.01 AS decimal(22,2)) AS total",
        "try_divide(CAST(_sum AS double), value_count * 100) AS avg_value",
        f"sqrt({_sample_variance()}) / 100 AS stddev_value",
        *percentiles,
    )


def _find_percentile_buckets(
    counts: DataFrame, group_cols: Sequence[str], positions: list[Column]
) -> DataFrame:
    """Return the buckets that cover ``positions``, with their start rank and group aggregates."""
    buckets = counts.groupBy(*group_cols, "_bucket").agg(
        *(
            expr(agg_expr).alias(name)
            for name, (agg_expr, _) in _SUMMARY_AGGREGATES.items()
        )
    )
    window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("value_count").over(window.orderBy("_bucket"))
    bucket_ranges = buckets.select(
        *group_cols,
        "_bucket",
        (cumulative_count - col("value_count")).alias("_start"),
        cumulative_count.alias("_stop"),
        *(
            combine(name).over(window).alias(name)
            for name, (_, combine) in _SUMMARY_AGGREGATES.items()
        ),
    )
    start, stop = col("_start"), col("_stop")
    is_target = exists(
        array(*positions), lambda pos: (ceil(pos) >= start) & (pos < stop)
    )
    return bucket_ranges.filter(is_target | (col("value_count") == 0)).drop("_stop")


def _interpolate(position: Column) -> Column:
    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_end") > rank, col("_cents")))

    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return (lower + (upper - lower) * (position - floor(position))) / 100


def _sample_variance() -> str:
    """Build the SQL expression for the sample variance.

    The sum of squares is centered on the integer part of the mean using exact decimals, which
    avoids catastrophic cancellation.
    """
    int_mean = "(_sum div value_count)"
    remainder = "(_sum % value_count)"
    centered_squares = f"CAST(_squares - {int_mean} * (_sum + {remainder}) AS double)"
    squared_deviations = f"({centered_squares} - pow({remainder}, 2) / value_count)"
    return f"if(value_count > 1, {squared_deviations} / (value_count - 1), NULL)"
