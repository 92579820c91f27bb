"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

Each sequence has a capacity for tokens, documents and attention cost. Pieces are placed longest
first, each into the open sequence that fits best across all three dimensions (heuristics from
Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tallymart.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    chunk_slices,
    flatten_bytes,
    concat_ranges,
)
from tallymart.llm.corpus import CHUNK_BYTES, text_bytes, unwrap_row, wrap_row
from tallymart.llm.tokens import ID_BYTES, pack_ids, broadcast_encoder
from tallymart.runtime import materialize, get_shuffle_partitions


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacities and the heuristic for choosing among sequences that can fit a piece.

    Attributes:
        attention: the maximum sum of squared piece lengths in a sequence, which is its cost when
            attention stays within documents. Defaults to the cost of one full-length piece.
        weights: the weights of tokens, documents and attention, each normalised by its capacity.
        rule: ``norm`` minimises the weighted norm of the residual capacities after placement;
            ``dot`` minimises the weighted dot product of the piece's demand and the residual
            capacities.
    """

    tokens: int = 4096
    documents: int = 1024
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if self.capacities().min() < 1:
            raise ValueError("every capacity must be at least 1")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")

    def capacities(self) -> np.ndarray:
        """Return the token, document and attention capacities of an empty sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    def longest_piece(self) -> int:
        """Return the maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities()[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces in the given order and return each one's sequence index and offset."""
        capacities = self.capacities().astype(float)
        scale = np.array(self.weights)[:, None] / capacities[:, None] ** 2
        demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])[
            :, :, None
        ]
        residual = np.repeat(capacities[:, None], len(lengths), axis=1)
        sequences = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        num_open = 0
        for piece_idx, demand in enumerate(demands):
            candidates = np.flatnonzero((residual[:, :num_open] >= demand).all(axis=0))
            if len(candidates):
                available = residual.take(candidates, axis=1)
                cost = (
                    (available - demand) ** 2
                    if self.rule == "norm"
                    else available * demand
                )
                best = candidates[(scale * cost).sum(axis=0).argmin()]
            else:
                best, num_open = num_open, num_open + 1
            sequences[piece_idx], offsets[piece_idx] = (
                best,
                self.tokens - residual[0, best],
            )
            residual[:, best] -= demand[:, 0]
        return sequences, offsets


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int = BestFitConfig.tokens,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split only those over ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``, and ``ids``
    as little-endian uint32 values; other columns are dropped. A null or empty text yields only
    ``eos_id``. Rows with a null or duplicate ``doc_id`` are processed like any other. Empty input
    gives empty output.
    """
    encode = broadcast_encoder(documents.sparkSession, tokenizer_file)
    eos_bytes = pack_ids([eos_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(flatten_bytes(batch["text"])[1], CHUNK_BYTES):
                ids = [
                    encode(text) + eos_bytes
                    for text in batch["text"][chunk].to_pylist()
                ]
                yield _build_piece_batch(batch["doc_id"][chunk], ids, max_length)

    texts = documents.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame, config: BestFitConfig = BestFitConfig(), group_size: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Each piece needs a ``length`` that fits in an empty sequence. Pieces are materialized with a
    surrogate key and hash-partitioned on it into groups of about ``group_size``, so their values
    cannot cause skew. Groups are packed independently, at the cost of one partially filled sequence
    each. Pieces of equal length are placed in input order, and duplicate rows are placed
    separately. Other columns pass through unless they share a name with an output column. Empty
    input gives empty output.
    """
    materialized = materialize(
        wrap_row(
            pieces,
            number=monotonically_increasing_id(),
            length=col("length").cast("bigint"),
        )
    )
    num_groups = max(1, math.ceil(materialized.count() / group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("number", "ascending")])
        lengths = group["length"].to_numpy()
        if not ((lengths >= 1) & (lengths <= config.longest_piece())).all():
            raise ValueError(
                f"every piece needs a length from 1 to {config.longest_piece()}"
            )
        sequences, offsets = config.place(lengths)
        sequence_ids = sequences * num_groups + group["group"].to_numpy()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    piece_lengths = materialized.drop("row").withColumn(
        "group", pmod(xxhash64("number"), lit(num_groups))
    )
    # The rows are narrow but slow to pack, so set the partition count to prevent AQE coalescing.
    partitioned = piece_lengths.repartition(
        min(num_groups, get_shuffle_partitions(pieces.sparkSession)), "group"
    )
    assignments = partitioned.groupBy("group").applyInArrow(
        pack_group, "number bigint, sequence_id bigint, offset bigint"
    )
    packed = materialized.join(assignments, "number")
    return unwrap_row(packed, {name: col(name) for name in ("sequence_id", "offset")})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``lengths`` in order."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: list[bytes], max_length: int
) -> pa.RecordBatch:
    token_counts = np.array([len(packed) // ID_BYTES for packed in ids])
    piece_counts = -(-token_counts // max_length)
    doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_length, max_length)
    data = np.frombuffer(b"".join(ids), np.uint8)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": binary_array(data, lengths_to_offsets(lengths) * ID_BYTES),
        }
    )
