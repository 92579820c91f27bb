import pytest

from tallymart.operators.frames import union_with_label
from tallymart.operators.integrity import (
    count_differing_rows,
    fingerprints,
    profile_keys,
)
from tallymart.operators.joins import find_unmatched
from tests.support.compare import collect_sorted
from tests.support.spark import make_df


def test_profile_keys_counts_null_duplicate_and_dangling_keys(spark):
    keys_df = make_df(spark, "id int", [(1,), (2,), (2,), (2,), (None,), (None,), (4,)])
    references_df = make_df(spark, "parent int", [(1,), (2,), (3,), (3,), (None,)])
    assert profile_keys(keys_df, references_df).first().asDict() == {
        "row_count": 7,
        "null_keys": 2,
        "repeated_keys": 2,
        "unidentified_rows": 5,
        "reference_count": 5,
        "null_references": 1,
        "dangling_references": 2,
    }


@pytest.mark.usefixtures("either_join")
def test_null_key_is_unmatched_even_if_parent_has_null_key(spark):
    parent_df = make_df(spark, "id int", [(1,), (1,), (4,), (None,)])
    unmatched_rows = [(None, "a"), (3, "b"), (3, "b")]
    child_df = make_df(spark, "id int, name string", [(1, "c"), *unmatched_rows])
    assert collect_sorted(find_unmatched(child_df, parent_df, "id")) == unmatched_rows


def test_checksums_ignore_row_order_but_detect_swapped_values_and_changed_duplicates(
    spark,
):
    variants = {
        "original": [("x", None), ("y", "z"), ("y", "z")],
        "reordered": [("y", "z"), ("x", None), ("y", "z")],
        "moved": [(None, "x"), ("y", "z"), ("y", "z")],
        "other pair": [("x", None), ("q", "r"), ("q", "r")],
    }
    tables = {
        name: make_df(spark, "a string, b string", rows)
        for name, rows in variants.items()
    }
    checksums = dict(
        collect_sorted(
            fingerprints(union_with_label("name", tables), "name"), "name", "checksum"
        )
    )
    assert checksums["original"] == checksums["reordered"]
    assert len(set(checksums.values())) == 3


def test_count_differing_rows_compares_both_sides_including_duplicates(spark):
    left_df = make_df(spark, "a int", [(1,), (1,), (1,), (None,), (2,)])
    right_df = make_df(spark, "a int", [(1,), (None,), (3,)])
    assert count_differing_rows(left_df, right_df) == 4
    assert count_differing_rows(left_df, left_df) == 0
