import random

import pytest

from tallymart.operators.changes import (
    apply_changes,
    latest_change_per_key,
    net_changes,
    snapshot_diff,
)
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.spark import make_df

ROW_SCHEMA = "key string, value int"
CHANGE_SCHEMA = f"change_id bigint, change_type string, is_update boolean, {ROW_SCHEMA}"


@pytest.mark.usefixtures("either_join")
def test_applying_latest_change_per_key_matches_sequential_replay(spark):
    rng = random.Random(2)
    keys = [None, *map(str, range(60))]
    rows = [(rng.choice(keys), -1) for _ in range(80)]
    change_log = [
        (
            change_id,
            rng.choice(["INSERT", "DELETE"]),
            rng.random() < 0.4,
            rng.choice(keys),
            change_id,
        )
        for change_id in range(120)
    ]
    expected_rows = rows
    for _, change_type, is_update, key, value in change_log:
        if key is not None and (change_type == "INSERT" or not is_update):
            expected_rows = [row for row in expected_rows if row[0] != key]
            expected_rows += [(key, value)] if change_type == "INSERT" else []

    changes_df = make_df(
        spark, CHANGE_SCHEMA, rng.sample(change_log * 2, len(change_log) * 2)
    )
    merged_df = apply_changes(
        make_df(spark, ROW_SCHEMA, rows),
        latest_change_per_key(changes_df, "key"),
        "key",
    )
    assert_same_rows(merged_df, make_df(spark, ROW_SCHEMA, expected_rows))


def test_net_changes_compacts_change_log(spark):
    change_log = [
        (1, "INSERT", False, "came and went", 1),
        (2, "DELETE", False, "came and went", 1),
        (3, "DELETE", False, "restored", None),
        (4, "INSERT", False, "restored", None),
        (5, "DELETE", False, "replaced", None),
        (6, "INSERT", False, "replaced", 2),
        (7, "INSERT", False, "new", 1),
        (8, "DELETE", True, "new", 1),
        (9, "INSERT", True, "new", 2),
        (10, "DELETE", False, "gone", 1),
        (11, "INSERT", False, None, 1),
    ]
    assert collect_sorted(
        net_changes(
            make_df(spark, CHANGE_SCHEMA, change_log[::-1] + change_log),
            "key",
            ["value"],
        )
    ) == [
        ("gone", "DELETE", False, 1),
        ("new", "INSERT", False, 2),
        ("replaced", "DELETE", True, None),
        ("replaced", "INSERT", True, 2),
    ]


def test_snapshot_diff_detects_inserts_updates_and_deletes(spark):
    old_df = make_df(
        spark,
        ROW_SCHEMA,
        [("same", 1), ("still null", None), ("nulled", 1), ("gone", None)],
    )
    new_df = make_df(
        spark,
        ROW_SCHEMA,
        [("same", 1), ("still null", None), ("nulled", None), ("new", None)],
    )
    assert collect_sorted(snapshot_diff(old_df, new_df, "key")) == [
        ("gone", "DELETE", False, None),
        ("new", "INSERT", False, None),
        ("nulled", "DELETE", True, 1),
        ("nulled", "INSERT", True, None),
    ]
