"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Skipping some merges gives a different segmentation for each seed, all of which decode to the same
text. The ``sentencepiece`` library is only used to read the vocabulary: its sampling can't be
seeded per row, so a retried task would produce different ids.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tallymart.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    chunk_slices,
    flatten_bytes,
    list_array,
    mix64,
    concat_ranges,
)
from tallymart.llm.corpus import make_text_udf
from tallymart.llm.merges import MERGED_AWAY, MergeQueue, MergeTable

SPACE_MARK = "\u2581"
NO_PIECE = -1
# Small enough for the merge queues to stay in the CPU cache.
CHUNK_BYTES = 2**18
IDS_PER_STEP = 2**20


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback and no normalisation.

    Without dropout the ids match those of ``sentencepiece``, with one exception: a literal U+2581
    is encoded as byte tokens, since it would otherwise decode to a space.
    """

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=model_file)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._prefix = (
            processor.normalize("a").replace(SPACE_MARK, " ").removesuffix("a")
        )
        probe = " A  \ufb01\t "
        if processor.normalize(probe).replace(SPACE_MARK, " ") != self._prefix + probe:
            raise ValueError(
                "a model that normalises text can't decode it without loss"
            )
        if not all(map(processor.is_byte, self._byte_ids.tolist())):
            raise ValueError("a model without byte fallback can't encode every text")

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._merges = _build_merge_table(
            vocab, np.array(processor.get_score(list(range(len(processor)))))
        )
        self._letters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._classes, self._joinable = _build_char_adjacency(vocab, len(processor))

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        # Add one extra entry as a sentinel for out-of-range ids.
        piece_ids = range(len(processor) + 1)
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids]
        )

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.Array:
        """Encode UTF-8 ``texts`` as lists of ids, seeding dropout with their 64-bit ``keys``."""
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        prefixed = [text and self._prefix + text for text in decoded]
        codepoints = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        char_indices, alphabet = pd.factorize(codepoints)
        char_ids = [
            self._letters.get(codepoint, NO_PIECE) for codepoint in alphabet.tolist()
        ]
        symbols = np.array(char_ids, np.int64)[char_indices]

        classes = self._classes[symbols]
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            classes[:-1] * len(self._joinable) + classes[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        symbol_keys = concat_ranges(
            mix64(keys.to_numpy()).view(np.int64), np.diff(offsets)
        ).view(np.uint64)
        MergeQueue(self._merges, symbols, symbol_keys, dropout).merge(
            boundaries[:-1], boundaries[1:]
        )

        remaining = np.flatnonzero(symbols != MERGED_AWAY)
        return self._spell_unknown(
            symbols[remaining],
            codepoints[remaining],
            np.searchsorted(remaining, offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 text, skipping null, special and unknown ids."""
        sentinel_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
        )
        data, piece_offsets = flatten_bytes(piece_bytes)
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = binary_array(data, offsets).to_pylist()
        prefix = self._prefix.encode()
        return pa.array([text.removeprefix(prefix) for text in texts], pa.binary())

    def _spell_unknown(
        self, symbols: np.ndarray, codepoints: np.ndarray, offsets: np.ndarray
    ):
        """Build the id lists, applying byte fallback to out-of-vocabulary characters."""
        unknown = np.flatnonzero(symbols == NO_PIECE)
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[unknown], "right"
        )
        fallback_bytes = codepoints[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols.astype(np.int32), id_counts)
        ids[ids == NO_PIECE] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return list_array(ids, lengths_to_offsets(id_counts)[offsets])


def encode_pieces(
    documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``ids``, the piece ids of the full text, skipping merges with probability ``dropout``.

    The ids depend only on ``seed``, ``doc_id`` and the text; use a different seed for each epoch.
    A null or empty text gives an empty list. Duplicate rows get the same ids, and a null ``doc_id``
    is treated like any other. Invalid UTF-8 is replaced with U+FFFD, and equally ranked merges are
    applied leftmost first. An existing ``ids`` column is replaced and other columns pass through.
    There is no shuffle, and empty input gives empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    encode = make_text_udf(
        partial(model.encode, dropout=dropout), "array<int>", CHUNK_BYTES
    )
    key = xxhash64(lit(seed).cast("bigint"), col("doc_id").cast("bigint"))
    return documents.withColumn("ids", encode("text", key))


def decode_pieces(
    encoded: DataFrame, model: PieceModel, into: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into the column ``into``; null or empty ids give an empty text."""

    # Use an iterator UDF: Spark would fuse a scalar one with a preceding encode and encode twice.
    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            yield from (
                model.decode(id_lists[chunk])
                for chunk in chunk_slices(offsets, IDS_PER_STEP)
            )

    return encoded.withColumn(into, make_valid_utf8(decode("ids").cast("string")))


def _build_merge_table(vocab: dict[str, int], scores: np.ndarray) -> MergeTable:
    """Build a table of all pairs of pieces that form another. Equal scores get equal ranks."""
    merges = {
        vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
        for piece, piece_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    pieces = np.array(list(merges.values()), np.int32)
    ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
    return MergeTable(pd.Index(list(merges)), pieces, ranks[pieces])


def _build_char_adjacency(
    vocab: dict[str, int], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a class for each character id and a matrix of the classes adjacent in some piece.

    Class 0 never merges. It is also the class of ``NO_PIECE``, which indexes the last element.
    """
    bigrams = {
        pair
        for piece in vocab
        for pair in zip(piece, piece[1:])
        if set(pair) <= vocab.keys()
    }
    left, right = (np.array([vocab[char] for char in side]) for side in zip(*bigrams))
    joinable_ids = np.union1d(left, right)
    classes = np.zeros(vocab_size + 1, np.int64)
    classes[joinable_ids] = np.arange(1, len(joinable_ids) + 1)
    joinable = np.zeros((len(joinable_ids) + 1,) * 2, bool)
    joinable[classes[left], classes[right]] = True
    return classes, joinable
