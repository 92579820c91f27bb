from pyspark.sql.functions import desc, spark_partition_id

from tallymart.operators.frames import sort_with_salt
from tallymart.operators.ranking import first_row_per_key, max_row_per_key, top_n
from tests.support.compare import to_multiset, collect_sorted
from tests.support.spark import NO_COALESCING, make_df, get_physical_plan, setting

SCHEMA = "a int, key string, b string"
ROWS = [
    (1, "x", "z"),
    (2, "x", None),
    (2, "x", "a"),
    (None, "x", "zz"),
    (None, "y", None),
    (9, None, "keyless"),
    (0, "wide", "￮"),
    (0, "wide", "\U0001f600"),
]


def test_max_row_per_key_compares_left_to_right_by_code_point_with_nulls_lowest(spark):
    max_rows_df = max_row_per_key(make_df(spark, SCHEMA, ROWS * 2), "key")
    assert collect_sorted(max_rows_df) == [
        (None, "y", None),
        (0, "wide", "\U0001f600"),
        (2, "x", "a"),
    ]


def test_max_row_per_key_compares_specified_columns_first(spark):
    assert (None, "x", "zz") in to_multiset(
        max_row_per_key(make_df(spark, SCHEMA, ROWS), "key", "b")
    )


def test_first_row_per_key_orders_nulls_last(spark):
    first_rows_df = first_row_per_key(make_df(spark, SCHEMA, ROWS), "key", ["b", "a"])
    assert collect_sorted(first_rows_df) == [
        (None, "y", None),
        (0, "wide", "￮"),
        (2, "x", "a"),
    ]


def test_max_row_per_key_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(max_row_per_key(make_df(spark, SCHEMA, ROWS), "key"))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_top_n_ranks_rows_and_breaks_ties_with_nulls_last(spark):
    ranked_df = top_n(make_df(spark, SCHEMA, ROWS), 3, desc("a"), ties=["b"])
    assert "TakeOrderedAndProject" in get_physical_plan(ranked_df)
    assert collect_sorted(ranked_df, "place", "b") == [
        (1, "keyless"),
        (2, "a"),
        (3, None),
    ]


def test_sort_with_salt_spreads_ties_across_partitions(spark):
    df = spark.range(4_000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, -id, 0) AS stock"
    )
    with setting(spark, NO_COALESCING):
        sorted_table = (
            sort_with_salt(df, "stock")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    stock = sorted_table["stock"].to_pylist()
    assert stock == sorted(stock)
    assert max(to_multiset(sorted_table, "task").values()) < 1_000
