from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallymart.operators.numbering import KEY_BUCKETS, add_row_numbers, surrogate_key
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.spark import NO_COALESCING, make_df, setting


def test_surrogate_keys_are_unique_and_above_existing_keys_when_buckets_collide(spark):
    row_count = 3 * KEY_BUCKETS
    keyed_df = spark.range(row_count).withColumn("key", surrogate_key("id", after=500))
    distinct_count, min_key = keyed_df.agg(count_distinct("key"), F.min("key")).first()
    assert distinct_count == row_count
    assert min_key > 500


def test_surrogate_keys_are_independent_of_partitioning(spark):
    first_df, second_df = (
        spark.range(2_000).repartition(num_partitions) for num_partitions in (3, 7)
    )
    key = surrogate_key("id")
    assert_same_rows(first_df.withColumn("key", key), second_df.withColumn("key", key))


def test_row_numbers_are_consecutive_across_partitions(spark):
    names = [f"P{i}" for i in range(500)] + ["", "é", "￮", "\U0001f600"]
    df = make_df(spark, "name string", [(name,) for name in names])
    with setting(spark, NO_COALESCING):
        numbered_df, row_count = add_row_numbers(df, "name", "number")
    assert len(numbered_df.inputFiles()) > 1
    assert row_count == len(names)
    assert collect_sorted(numbered_df, "number", "name") == list(
        enumerate(sorted(names))
    )
