"""Key integrity checks and table reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

# Metric name -> (expression to sum, filter condition), evaluated over the per-key counts.
_KEY_METRICS = {
    "row_count": ("holders", "true"),
    "null_keys": ("holders", "key IS NULL"),
    "repeated_keys": ("1", "holders > 1"),
    "unidentified_rows": ("holders", "key IS NULL OR holders > 1"),
    "reference_count": ("referrers", "true"),
    "null_references": ("referrers", "key IS NULL"),
    "dangling_references": ("referrers", "key IS NOT NULL AND holders = 0"),
}


def profile_keys(keys: DataFrame, foreign_keys: DataFrame | None = None) -> DataFrame:
    """Return one row of metrics for a key column and, optionally, a foreign key referencing it.

    The key metrics are row_count, null_keys, repeated_keys (duplicated values, counting null as a
    value) and unidentified_rows (rows with a null or duplicate key). The foreign key metrics are
    reference_count, null_references and dangling_references (non-null with no matching key).
    """
    return _count_per_key(keys, foreign_keys).selectExpr(
        *(
            f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0) AS {name}"
            for name, (value_expr, condition) in _KEY_METRICS.items()
        )
    )


def fingerprints(df: DataFrame, group_by: str) -> DataFrame:
    """Return row_count and an order-independent checksum of the other columns for each group."""
    # xxhash64 skips nulls, so without null flags a value shifted one column would hash the same.
    hash_args = ", ".join(
        f"`{name}`, `{name}` IS NULL" for name in df.columns if name != group_by
    )
    checksum = expr(f"sum(CAST(xxhash64({hash_args}) AS decimal(28,0)))")
    return df.groupBy(group_by).agg(
        count("*").alias("row_count"), checksum.alias("checksum")
    )


def count_differing_rows(left_df: DataFrame, right_df: DataFrame) -> int:
    """Count the rows in the null-safe symmetric difference of two tables, including duplicates."""
    signed_df = left_df.withColumn("_sign", lit(1)).unionByName(
        right_df.withColumn("_sign", lit(-1))
    )
    diff_counts_df = signed_df.groupBy(*left_df.columns).agg(
        F.abs(F.sum("_sign")).alias("_surplus")
    )
    return diff_counts_df.agg(F.sum("_surplus")).first()[0] or 0


def _count_per_key(keys: DataFrame, foreign_keys: DataFrame | None) -> DataFrame:
    """Count each key's rows (holders) and references (referrers) in one skew-safe aggregation."""
    tagged_df = keys.toDF("key").selectExpr("key", "true AS is_holder")
    if foreign_keys is not None:
        tagged_df = tagged_df.union(foreign_keys.selectExpr("*", "false"))
    return tagged_df.groupBy("key").agg(
        expr("count_if(is_holder) AS holders"),
        expr("count_if(NOT is_holder) AS referrers"),
    )
