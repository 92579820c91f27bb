import math
from collections import Counter

import pytest

from tallymart.llm.fingerprints import (
    DEFAULT_NUM_SAMPLES,
    add_fingerprints,
    signature_similarity,
    minhash_signature,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    count_value_combinations,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.spark import make_df, get_physical_plan


def generalised_jaccard(first: str, second: str) -> float:
    word_counts = Counter(first.encode().lower().split()), Counter(
        second.encode().lower().split()
    )
    return (word_counts[0] & word_counts[1]).total() / (
        word_counts[0] | word_counts[1]
    ).total()


def test_minhash_collision_rate_approximates_generalised_jaccard(spark):
    num_samples = 8192
    base_text = generate_prose(1, 200)
    pairs = [
        ("x " * 10, "x " * 30),
        ("x " * 1000 + "y", "x " * 900 + "y"),
        ("x x x y", "x y y y"),
        ("x y z", "Z  y\nX"),
        ("x", "y"),
        (base_text, base_text + " " + generate_prose(2, 100)),
        (base_text, base_text + " " + base_text),
    ]
    pairs_df = make_df(spark, "first string, second string", pairs)
    similarity = signature_similarity(
        minhash_signature("first", num_samples),
        minhash_signature("second", num_samples),
    )
    for first, second, estimate in pairs_df.select("*", similarity).collect():
        exact = generalised_jaccard(first, second)
        std_error = math.sqrt(exact * (1 - exact) / num_samples)
        assert estimate == pytest.approx(exact, abs=4 * std_error + 1e-3)


def test_fingerprint_depends_only_on_text_and_seed(spark, odd):
    baseline = count_value_combinations(
        add_fingerprints(odd.coalesce(1)), "text", "fingerprint"
    )
    assert baseline == count_value_combinations(
        add_fingerprints(odd.repartition(7)), "text", "fingerprint"
    )
    assert baseline.total() == len(EDGE_CASE_ROWS)
    assert len(baseline) == len({text for _, text in EDGE_CASE_ROWS})
    reseeded_df = add_fingerprints(make_corpus(spark, EDGE_CASE_ROWS[:1]), seed=1)
    assert (
        not count_value_combinations(reseeded_df, "text", "fingerprint").keys()
        & baseline.keys()
    )


def test_batched_sampling_does_not_change_fingerprints(odd, monkeypatch):
    expected = count_value_combinations(add_fingerprints(odd))
    monkeypatch.setattr("tallymart.llm.fingerprints.MAX_SCORES", 20_000)
    assert count_value_combinations(add_fingerprints(odd)) == expected


def test_null_and_blank_texts_get_zero_fingerprint(spark):
    blank_df = add_fingerprints(make_corpus(spark, [(1, None), (2, ""), (3, " \n")]))
    assert count_value_combinations(blank_df, "fingerprint") == {
        (bytes(2 * DEFAULT_NUM_SAMPLES),): 3
    }


def test_similarity_is_null_when_either_signature_is_null(spark):
    df = make_df(
        spark, "a binary, b binary", [(b"abcd", b"abxy"), (None, b"ab"), (b"ab", None)]
    )
    assert count_value_combinations(df, signature_similarity("a", "b")) == {
        (0.5,): 1,
        (None,): 2,
    }


def test_add_fingerprints_preserves_columns_without_shuffle(odd, nothing):
    result_df = add_fingerprints(with_conflicting_columns(odd, "fingerprint"))
    assert_conflicting_columns_preserved(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert add_fingerprints(nothing).collect() == []
