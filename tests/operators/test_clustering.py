import random

import pytest

from tallymart.operators import clustering
from tallymart.operators.clustering import MAX_RANGES, compute_key_ranges, in_key_ranges
from tests.support.compare import collect_sorted
from tests.support.spark import make_df


def test_small_key_set_yields_one_range_per_key(spark):
    keys_df = make_df(spark, "id string", zip(["O17", None, "", "O1", "O17", "é"]))
    assert compute_key_ranges(keys_df, "id") == [
        (key, key) for key in ("", "O1", "O17", "é")
    ]
    assert compute_key_ranges(keys_df.filter("id IS NULL"), "id") == []


def test_key_ranges_exclude_gaps_between_distant_clusters(spark):
    ids_df = spark.range(1_000_000).selectExpr(
        "format_string('O%09d', id) AS key", "id"
    )
    keys_df = ids_df.filter("id < 3000 OR id = 444444 OR id >= 990000")
    ranges = compute_key_ranges(keys_df, "key")
    assert len(ranges) <= MAX_RANGES
    assert ids_df.filter(in_key_ranges("key", ranges)).count() == keys_df.count()


@pytest.mark.parametrize("prefixes", [20, 2_000])
@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_key_ranges_cover_all_keys(spark, monkeypatch, kind, prefixes):
    monkeypatch.setattr(clustering, "MAX_PREFIXES", prefixes)
    rng = random.Random(1)
    values_by_type = {
        "string": [
            "".join(rng.choices("ab\uffff\U0001f600", k=n % 30)) for n in range(300)
        ],
        "bigint": [rng.randint(-(10 ** (n % 9)), 10 ** (n % 12)) for n in range(300)],
    }
    keys_df = make_df(spark, f"id {kind}", zip(values_by_type[kind]))
    assert collect_sorted(
        keys_df.filter(in_key_ranges("id", compute_key_ranges(keys_df, "id")))
    ) == collect_sorted(keys_df)
