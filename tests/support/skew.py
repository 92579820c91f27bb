"""Helpers to generate skewed data, run reference joins and measure partition skew."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from tests.support.compare import to_multiset
from tests.support.spark import make_df


def make_skewed_df(spark: SparkSession, value_column: str, seed: int) -> DataFrame:
    """Create a DataFrame with a hot key, null keys and many duplicate rows."""
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [None, None, "", *map(str, range(seed, seed + 30))]
    rows = [(rng.choice(keys), rng.choice([None, *range(6)])) for _ in range(200)]
    return make_df(spark, f"key string, {value_column} int", rows)


def reference_join(
    left: DataFrame, right: DataFrame, condition: str, how: str
) -> DataFrame:
    """Run Spark's built-in join. ``condition`` refers to the right join key as ``other``."""
    return left.join(
        right.withColumnRenamed("key", "other"), expr(condition), how
    ).drop("other")


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = to_multiset(df.withColumn("task", spark_partition_id()), "task")
    return max(partition_counts.values()) / partition_counts.total()
