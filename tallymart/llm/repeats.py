"""Exact substring deduplication across documents, using suffix arrays.

A suffix array is built map-side for each batch of text. The arrays are hash-partitioned by suffix
prefix into shards of bounded size. Each shard maintains a size-tiered index: new arrays are
merge-scanned against the existing levels, and levels of similar size are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, struct

from tallymart.llm.blocks import BLOCK_SCHEMA, ShardPartitioner
from tallymart.llm.corpus import KeyedTexts, compute_group_count, store_step, unwrap_row
from tallymart.llm.spans import remove_spans
from tallymart.llm.suffix_arrays import (
    PROBE_BYTES,
    TieredSuffixIndex,
    Suffixes,
    index_batch,
    sample_suffixes,
)

# The suffixes for this much text use about 50 MB of task memory.
TEXT_BYTES_PER_SHARD = 7 * 2**20
# Each shard coalesces small incoming blocks into batches of this fraction of the full batch size.
SHARD_BATCH_SHARE = 1 / 4

SPAN_SCHEMA = "doc_id bigint, variant bigint, start int, end int"


@dataclass(frozen=True)
class SuffixIndex:
    """An incremental suffix index over a corpus.

    Attributes:
        shards: Number of shards. Allow one per ``TEXT_BYTES_PER_SHARD`` of eventual corpus size.
        min_bytes: Minimum length for a shared substring to count as a duplicate.
        levels: Index state, with one row per shard and level. To resume in another job, write it
            to Parquet and pass it back in with the same ``shards`` and ``min_bytes``.
        batch_size: Number of suffixes sorted at a time. Does not affect the result.
    """

    shards: int
    min_bytes: int = 50
    levels: DataFrame | None = None
    batch_size: int = 400_000

    def __post_init__(self):
        if self.min_bytes < PROBE_BYTES:
            raise ValueError(f"min_bytes must be at least {PROBE_BYTES}")

    def add(self, documents: DataFrame) -> tuple[DataFrame, "SuffixIndex"]:
        """Index ``documents`` and return the newly found duplicate spans and the updated index.

        Spans are byte ranges (``doc_id``, ``start``, exclusive ``end``) and may overlap. A span
        refers to a previously indexed document if that one has the larger ``doc_id``. Previously
        indexed texts are not reread.
        """
        scanned = store_step(self._scan(KeyedTexts(documents), keep_levels=True))
        spans = scanned.filter(col("block").isNull()).select("doc_id", "start", "end")
        levels = scanned.filter(col("block").isNotNull()).select("shard", "block")
        return spans, replace(self, levels=levels)

    def find(self, texts: KeyedTexts) -> DataFrame:
        """Return the same spans as ``add``, by text key, without persisting the new levels."""
        return store_step(
            self._scan(texts, keep_levels=False).select(*texts.KEY, "start", "end")
        )

    def _scan(self, texts: KeyedTexts, keep_levels: bool) -> DataFrame:
        partitioner = ShardPartitioner(Suffixes, self.shards)
        min_bytes = self.min_bytes
        batch_size = self.batch_size

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sampled = (
                chunk
                for batch in batches
                for chunk in sample_suffixes(batch, min_bytes)
            )
            return map(
                partitioner.deal,
                map(index_batch, Suffixes.batched(sampled, batch_size)),
            )

        def scan_shard(blocks: pa.Table) -> pa.Table:
            return _scan_shard(
                blocks, max(1, int(batch_size * SHARD_BATCH_SHARE)), keep_levels
            )

        blocks = partitioner.settle(
            texts.rows.mapInArrow(index_partition, BLOCK_SCHEMA)
        )
        blocks = blocks.withColumn("is_level", lit(False))
        if self.levels is not None:
            blocks = blocks.union(self.levels.select("shard", "block", lit(True)))
        return blocks.groupBy("shard").applyInArrow(
            scan_shard, f"{SPAN_SCHEMA}, {BLOCK_SCHEMA}"
        )


def remove_duplicate_substrings(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Adds ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal removed spans as
    ``start`` and exclusive ``end``. A span boundary may split a multi-byte character. Matches are
    computed on the original input and never cross document boundaries.

    Null, empty and short texts are unchanged, and repetition within a single text is ignored. Rows
    that share a ``doc_id`` are not deduplicated against each other. Rows with a null ``doc_id`` are
    excluded from matching and kept intact. Texts of any length are indexed in bounded memory. Empty
    input gives empty output. Other columns pass through unless they collide with an output column.
    """
    texts = KeyedTexts(documents)
    index = SuffixIndex(
        compute_group_count(documents, texts.size, TEXT_BYTES_PER_SHARD), min_bytes
    )
    spans = index.find(texts).groupBy(*texts.KEY)
    with_spans = texts.attach(
        spans.agg(collect_list(struct("start", "end")).alias("spans"))
    )
    result = remove_spans("row.text", col("spans"))
    return unwrap_row(
        with_spans, {"kept": result["kept"], "removed": result["removed"]}
    )


def _scan_shard(blocks: pa.Table, batch_size: int, keep_levels: bool) -> pa.Table:
    """Return a shard's duplicate spans, followed by its levels if ``keep_levels`` is set."""
    rows = list(zip(blocks["block"], blocks["is_level"].to_pylist()))
    index = TieredSuffixIndex(
        Suffixes.unpack(block) for block, is_level in rows if is_level
    )
    new_suffixes = (Suffixes.unpack(block) for block, is_level in rows if not is_level)
    for batch in Suffixes.batched(new_suffixes, batch_size):
        index.add(batch.sorted())

    spans = [level.repeated_spans() for level in index.levels]
    packed_levels = []
    for level in index.levels:
        if keep_levels and level.windows.any():
            level.repeated[:] = 0
            packed_levels.append(level[level.windows != 0].pack())
    levels = pa.table(
        {
            "shard": pa.repeat(blocks["shard"][0], len(packed_levels)),
            "block": pa.array(packed_levels, pa.list_(pa.binary())),
        }
    )
    return pa.concat_tables([*spans, levels], promote_options="default")
