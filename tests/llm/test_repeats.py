import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from tallymart.llm.blocks import BLOCK_SCHEMA, ShardPartitioner
from tallymart.llm.queries import repeated_bytes
from tallymart.llm.repeats import SuffixIndex, remove_duplicate_substrings
from tallymart.llm.suffix_arrays import (
    TieredSuffixIndex,
    Suffixes,
    index_batch,
    sample_suffixes,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    count_value_combinations,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_removal_masks(rows, min_bytes: int) -> list[bytearray]:
    """Return a byte mask per row, marking substrings that also occur under a smaller doc_id."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            min_doc_ids.setdefault(text[start : start + min_bytes], doc_id)
    masks = [bytearray(len(text)) for _, text in rows]
    for (doc_id, text), mask in zip(rows, masks):
        for start in range(len(text) - min_bytes + 1 if doc_id is not None else 0):
            if min_doc_ids[text[start : start + min_bytes]] < doc_id:
                mask[start : start + min_bytes] = b"\1" * min_bytes
    return masks


def expected_cuts(rows, min_bytes: int = 50):
    for (doc_id, text), mask in zip(rows, brute_force_removal_masks(rows, min_bytes)):
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), mask)
            if not is_removed
        )
        yield doc_id, kept_bytes, tuple(
            match.span() for match in re.finditer(b"\1+", mask)
        )


def collect_suffixes(rows, min_bytes: int) -> list[Suffixes]:
    ids, texts = zip(*rows)
    batch = {
        "doc_id": ids,
        "variant": [0] * len(ids),
        "text": [text.encode() for text in texts],
    }
    return list(sample_suffixes(pa.record_batch(batch), min_bytes))


def spans_to_masks(rows, spans) -> list[bytearray]:
    masks = {doc_id: bytearray(len(text.encode())) for doc_id, text in rows}
    for span in spans:
        masks[span["doc_id"]][span["start"] : span["end"]] = b"\1" * (
            span["end"] - span["start"]
        )
    return list(masks.values())


@settings(max_examples=150, deadline=None, database=None)
@given(st.randoms(use_true_random=True), st.sampled_from([8, 9, 17, 50, 100]))
def test_tiered_index_finds_all_duplicates_in_any_batch_order(rng, min_bytes):
    fragments = [
        "a",
        "ab",
        "\0",
        "abcé",
        *(generate_prose(seed, 6) for seed in range(3)),
    ]
    segments = [
        fragment * repetitions for fragment in fragments for repetitions in (1, 2, 40)
    ]
    texts = ["".join(rng.choices(segments, k=rng.randrange(6))) for _ in range(12)]
    rows = list(zip(rng.sample(range(12), 12), texts))
    index = TieredSuffixIndex()
    for start in range(0, len(rows), 2):
        for suffixes in collect_suffixes(rows[start : start + 2], min_bytes):
            index.add(index_batch(suffixes).sorted())
    spans = [
        span for level in index.levels for span in level.repeated_spans().to_pylist()
    ]
    assert spans_to_masks(rows, spans) == brute_force_removal_masks(rows, min_bytes)


def test_levels_stay_sorted_and_sizes_decrease_geometrically():
    index = TieredSuffixIndex()
    for doc_id in range(23):
        index.add(
            index_batch(*collect_suffixes([(doc_id, generate_prose(doc_id, 200))], 50))
        )
        magnitudes = [len(level).bit_length() for level in index.levels]
        assert magnitudes == sorted(set(magnitudes), reverse=True)
    assert len(index.levels) > 1
    assert all(
        (level.prefixes()[1:] >= level.prefixes()[:-1]).all() for level in index.levels
    )


def test_common_passages_and_periodic_text_do_not_skew_shards():
    rows = [(doc_id, generate_prose(1, 12)) for doc_id in range(600)] + [
        (600, "ab" * 100_000)
    ]
    batch = index_batch(Suffixes.concat(collect_suffixes(rows, 50)))
    assert max(Counter(batch.route().tolist()).values()) < 20


def test_multi_stage_shuffle_routes_blocks_when_shards_exceed_fan_out(spark):
    suffixes = Suffixes.concat(collect_suffixes([(1, generate_prose(1, 900))], 50))
    partitioner = ShardPartitioner(Suffixes, shards=20, fan_out=3)
    partitioned_batch = partitioner.deal(suffixes)
    assert len(partitioned_batch) == 3
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches([partitioned_batch]), BLOCK_SCHEMA
    )
    shuffled_table = partitioner.settle(blocks_df).toArrow()
    positions = []
    for shard, block in zip(
        shuffled_table["shard"].to_pylist(),
        map(Suffixes.unpack, shuffled_table["block"]),
    ):
        assert set(block.route() % 20) == {shard}
        positions += block.position.tolist()
    assert sorted(positions) == sorted(suffixes.position)


def test_edge_case_deduplication_matches_brute_force(odd, either_join):
    result_df = remove_duplicate_substrings(with_conflicting_columns(odd, "kept"))
    actual = [
        (row.doc_id, row.kept, tuple(map(tuple, row.removed)))
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(expected_cuts(EDGE_CASE_ROWS))
    assert_conflicting_columns_preserved(result_df)


def test_minimum_duplicate_length_is_50_bytes(spark):
    shared = "".join(random.Random(1).choices("abcdefgh", k=50))
    rows = [
        (1, f"<{shared}>"),
        (2, f"[{shared[:49]}]"),
        (3, shared[49:]),
        (4, f"({shared})"),
    ]
    actual = dict(
        remove_duplicate_substrings(make_corpus(spark, rows).coalesce(1))
        .select("doc_id", "kept")
        .collect()
    )
    assert actual == {doc_id: text.encode() for doc_id, text in rows} | {4: b"()"}


def test_persisted_index_supports_incremental_batches(spark, tmp_path):
    rows = [
        (doc_id, generate_prose(doc_id, 40) + generate_prose(doc_id % 7, 30))
        for doc_id in range(10, 40)
    ]
    index = SuffixIndex(shards=3, batch_size=100)
    spans = []
    for batch_id, batch in enumerate([rows[10:20], rows[20:], rows[:10]]):
        spans_df, index = index.add(make_corpus(spark, batch))
        spans += spans_df.collect()
        index.levels.write.parquet(index_path := str(tmp_path / str(batch_id)))
        index = SuffixIndex(
            shards=3, levels=spark.read.parquet(index_path), batch_size=100
        )
    assert spans_to_masks(rows, spans) == brute_force_removal_masks(rows, 50)
    assert index.levels.agg(count_distinct("shard")).first()[0] == 3


def test_sample_report_matches_brute_force(spark, sample):
    rows = read_sample_rows(sample)
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert count_value_combinations(repeated_bytes(spark, sample)) == Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, removed_spans in expected_cuts(rows)
    )


def test_handles_empty_input_and_rejects_min_bytes_below_8(nothing):
    assert remove_duplicate_substrings(nothing).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        remove_duplicate_substrings(nothing, min_bytes=7)
