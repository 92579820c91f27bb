import pytest
from pyspark.sql.functions import expr, monotonically_increasing_id

from tallymart.operators import pairs
from tallymart.operators.pairs import join_with_duplicates, join_less_than
from tests.support.compare import assert_same_rows
from tests.support.skew import max_partition_share, reference_join, make_skewed_df


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_duplicates_matches_reference_join(spark, monkeypatch, how):
    monkeypatch.setattr(pairs, "COPIES_PER_CHUNK", 4)
    left_df = make_skewed_df(spark, "a", 1)
    right_df = make_skewed_df(spark, "b", 9)
    values_differ = expr("NOT (a <=> b)")
    assert_same_rows(
        join_with_duplicates(left_df, right_df, "key", how, where=values_differ),
        reference_join(left_df, right_df, "key = other", how).filter(values_differ),
    )


def test_join_with_duplicates_spreads_duplicates_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pairs, "COPIES_PER_CHUNK", 10)
    duplicates_df = spark.range(10_000).selectExpr("id div 10000 AS id")
    uniform_share = 1 / spark.sparkContext.defaultParallelism
    assert (
        max_partition_share(join_with_duplicates(spark.range(1), duplicates_df, "id"))
        < 1.5 * uniform_share
    )


@pytest.mark.usefixtures("either_join")
def test_join_less_than_matches_reference_join(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ROWS_PER_BLOCK", 3)
    left_df = make_skewed_df(spark, "a", 1)
    right_df = make_skewed_df(spark, "b", 9).withColumn(
        "serial", monotonically_increasing_id()
    )
    assert_same_rows(
        join_less_than(left_df, right_df, ["key"], "a", "b"),
        reference_join(left_df, right_df, "key = other AND a < b", "inner"),
    )


@pytest.mark.usefixtures("either_join")
def test_hot_key_on_both_sides_avoids_quadratic_join(spark):
    row_count = 300_000
    left_df = spark.range(row_count).selectExpr(
        "id div 1000000 AS key", "id", "if(id = 0, 1, 5) AS a"
    )
    right_df = left_df.selectExpr("key", "id AS serial", "if(id = 0, 9, 3) AS b")
    less_than_join_df = join_less_than(left_df, right_df, ["key"], "a", "b")
    duplicates_join_df = join_with_duplicates(
        left_df, right_df.drop("serial"), "key", where=expr("a < b")
    )
    assert less_than_join_df.count() == duplicates_join_df.count() == 2 * row_count - 1
