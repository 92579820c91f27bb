import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallymart.llm.golay import GolayCode
from tallymart.llm.queries import read_table, simhash_groups
from tallymart.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    golay_keys,
    near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    count_value_combinations,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.spark import make_df, get_physical_plan


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance: int = 3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(fingerprints, find_close_pairs(fingerprints))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_each_word_has_one_or_six_nearby_codewords():
    word_indices, codewords = GolayCode().nearby(np.arange(2**11))
    assert Counter(Counter(word_indices.tolist()).values()) == {1: 277, 6: 1771}
    assert codewords.max() < 4096


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_3_share_a_key(seed):
    centre = random.Random(seed).getrandbits(64)
    bit_masks = [1 << bit for bit in range(64)]
    neighbours = [
        centre ^ sum(flipped)
        for count in range(4)
        for flipped in combinations(bit_masks, count)
    ]
    fingerprints = np.array(neighbours, np.uint64).view(np.int64)
    keys = defaultdict(set)
    for batch in golay_keys([pa.record_batch({"fingerprint": fingerprints})]):
        for key, fingerprint in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            keys[fingerprint].add(key)
    assert all(
        keys[fingerprint] & keys[fingerprints[0]] for fingerprint in fingerprints
    )


@pytest.mark.parametrize("distance, max_bucket", [(3, 1024), (3, 40), (1, 40)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [
        fingerprints[0] ^ rng.getrandbits(11) ^ rng.getrandbits(7) << 32
        for _ in range(300)
    ]
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    edges_df = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), distance, max_bucket
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_sample_groups_match_brute_force(spark, sample):
    assert count_value_combinations(simhash_groups(spark, sample)) == Counter(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected_groups(read_sample_rows(sample))
    )


def test_edge_case_groups_match_brute_force(odd, either_join):
    actual = near_duplicate_groups(
        with_conflicting_columns(odd, "fingerprint")
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == Counter(expected_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group(odd, either_join):
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(odd, "identity"))
    ids = sorted(doc_id for (doc_id,) in deduplicated_df.select("doc_id").collect())
    assert ids == [-5, 0, 3, 4, 6, 7, 7, 8, 9, 10, 2**62]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_deduplication_matches_groups_without_shuffling_text(spark, sample):
    deduplicated_df = drop_near_duplicates(read_table(spark, sample, "documents"))
    expected_ids = {
        component for _, _, component in expected_groups(read_sample_rows(sample))
    }
    assert count_value_combinations(deduplicated_df.select("doc_id")) == Counter(
        zip(expected_ids)
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_skewed_duplicates_are_reduced_before_shuffle(spark):
    rows = [(1, "one row many times", f"delivery {i % 3}") for i in range(900)]
    rows += [
        (2, "one row many times", "a later copy"),
        (3, "quite another text", "alone"),
    ]
    documents_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    deduplicated_df = drop_near_duplicates(documents_df.repartition(6))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_handles_empty_input_and_rejects_max_distance_above_3(nothing):
    assert near_duplicate_groups(nothing).collect() == []
    with pytest.raises(ValueError, match="distances"):
        near_duplicate_groups(nothing, max_distance=4)
