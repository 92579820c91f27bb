import pytest
from pyspark.sql.functions import expr

from tallymart.operators.joins import (
    lookup_join,
    filter_by_keys,
    adaptive_lookup_join,
    find_unmatched,
)
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.skew import max_partition_share, reference_join, make_skewed_df
from tests.support.spark import (
    NO_BROADCASTS,
    NO_COALESCING,
    make_df,
    get_physical_plan,
    setting,
)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_reference_join(spark, how):
    df = make_skewed_df(spark, "a", 1)
    lookup_df = make_skewed_df(spark, "b", 9).distinct()
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how),
        reference_join(df, lookup_df, "key = other", how),
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how, where=expr("a < b"), match_nulls=True),
        reference_join(df, lookup_df, "key <=> other AND a < b", how),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(spark, hot_key):
    df = spark.range(12_000, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(12_000).selectExpr("id AS key", "-id AS value")
    with setting(spark, NO_BROADCASTS | NO_COALESCING):
        assert max_partition_share(df.join(lookup_df, "key", "left")) > 0.5
        assert max_partition_share(lookup_join(df, lookup_df, "key")) < 0.25


def test_lookup_join_preserves_partitioning_for_unskewed_keys(spark):
    df = spark.range(12_000).selectExpr("id div 2 AS key")
    with setting(spark, NO_BROADCASTS):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        assert (
            get_physical_plan(joined_df.groupBy("key").max("count")).count(") Exchange")
            == 2
        )


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    df = spark.range(10_000)
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(df, spark.range(10), "id", "left_anti")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(df, spark.range(1_000), "id", "left_anti")
        )


def test_lookup_join_prefilters_large_table_with_broadcast_semi_join(spark):
    df = make_df(spark, "key bigint", [(5,), (5,), (None,), (-1,)])
    lookup_df = spark.range(100_000).selectExpr(
        "nullif(id, 9) AS key", "id * 2 AS value"
    )
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = lookup_join(df, lookup_df, "key", match_nulls=True)
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
        assert collect_sorted(joined_df) == [(None, 18), (-1, None), (5, 10), (5, 10)]


@pytest.mark.usefixtures("either_join")
def test_filter_by_keys_and_find_unmatched_are_complementary(spark):
    left_df = make_skewed_df(spark, "a", 1)
    right_df = make_skewed_df(spark, "b", 20)
    matched_df = filter_by_keys(left_df, right_df.select("key").distinct())
    assert_same_rows(
        matched_df, reference_join(left_df, right_df, "key = other", "left_semi")
    )
    assert_same_rows(
        matched_df.union(find_unmatched(left_df, right_df, "key")), left_df
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_adaptive_lookup_join_matches_reference_join(spark, how):
    df = make_skewed_df(spark, "a", 1)
    lookup_df = make_skewed_df(spark, "b", 9)
    assert_same_rows(
        adaptive_lookup_join(
            df, lookup_df, ["key"], how, where=expr("a < b"), match_nulls=True
        ),
        reference_join(df, lookup_df, "key <=> other AND a < b", how),
    )


def test_aqe_splits_hot_key_in_chained_joins_against_aggregates(spark):
    df = spark.range(120_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "id"
    )
    keys_df = spark.range(120_000).selectExpr("id AS key").distinct()
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with setting(spark, NO_BROADCASTS | NO_COALESCING | low_skew_thresholds):
        filtered_df = find_unmatched(
            filter_by_keys(df, keys_df), keys_df.filter("key < 5"), "key"
        )
        assert max_partition_share(filtered_df) < 0.25
