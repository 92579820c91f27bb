"""Sampled suffix arrays and the size-tiered index that stores them within a shard.

A window is a substring of the minimum duplicate length. Each window selects one of the suffixes
that start inside it, based only on its own bytes (mod-minimizer sampling; Groot Koerkamp and
Pibiri, 2024). Identical windows therefore select suffixes with a long common prefix, which are
adjacent in suffix order, so sampling never misses a match. Consecutive windows usually select the
same suffix: with 50-byte windows, about one suffix in fifteen is indexed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallymart.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    flatten_bytes,
    mix64,
    concat_ranges,
    find_runs,
    sliding_argmin,
)
from tallymart.llm.blocks import Records

PROBE_BYTES = 8
MAX_REACH = 32
# Number of windows sampled per chunk, chosen so that the arrays fit in the CPU cache.
WINDOWS_PER_STEP = 2**16


@dataclass
class Suffixes(Records):
    """Sampled suffixes, stored with their surrounding bytes so comparisons need no source text.

    Attributes:
        context: A row of bytes starting at ``position`` in the document, ``lead`` bytes before the
            suffix. Bytes outside the suffix's windows are zeroed.
        extent: Distance to the last recurrence of the same row in a periodic run of text.
        windows: Bitmask in which bit ``i`` represents the window at ``position + i``. The bit stays
            set until the window is found in a document with a smaller ``doc_id``.
        repeated: The corresponding bitmask of windows found under a smaller ``doc_id``.
    """

    TYPES = (
        np.uint8,
        np.uint8,
        np.int64,
        np.int64,
        np.int32,
        np.int32,
        np.uint32,
        np.uint32,
    )

    context: np.ndarray
    lead: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    position: np.ndarray
    extent: np.ndarray
    windows: np.ndarray
    repeated: np.ndarray

    def window_bytes(self) -> int:
        """Return the window length in bytes."""
        return self.context.shape[1] - int(self.lead[0])

    def prefixes(self) -> np.ndarray:
        """Return the prefix of each suffix that is covered by all of its windows."""
        return _as_byte_strings(self.context[:, self.lead[0] : self.window_bytes()])

    def sorted(self) -> "Suffixes":
        """Return the suffix array. The stable sort detects presorted runs and only merges them."""
        return self[
            np.argsort(_as_byte_strings(self.context[:, self.lead[0] :]), kind="stable")
        ]

    def route(self) -> np.ndarray:
        """Return partition hashes that co-locate suffixes with equal prefixes.

        Suffixes with no windows left to match can go to any shard, so their hashes are salted.
        """
        prefix = self.context[:, self.lead[0] : self.window_bytes()]
        hashes = np.where(
            self.windows == 0, mix64(mix64(self.doc_id) + mix64(self.position)), 0
        )
        for word in (
            np.ascontiguousarray(prefix[:, : prefix.shape[1] // 8 * 8]).view("<u8").T
        ):
            hashes = mix64(hashes ^ word)
        return hashes

    def repeated_spans(self) -> pa.Table:
        """Return the byte spans covered by duplicate windows. A suffix's windows always overlap."""
        duplicates = self[self.repeated != 0]
        lowest_bit = np.frexp(duplicates.repeated & -duplicates.repeated)[1] - 1
        highest_bit = np.frexp(duplicates.repeated)[1] - 1
        return pa.table(
            {
                "doc_id": duplicates.doc_id,
                "variant": duplicates.variant,
                "start": duplicates.position + lowest_bit,
                "end": duplicates.position
                + duplicates.extent
                + highest_bit
                + self.window_bytes(),
            }
        )


def sample_suffixes(texts: pa.RecordBatch, window_bytes: int) -> Iterator[Suffixes]:
    """Yield the sampled suffixes of a batch of keyed texts, in text order and in bounded chunks."""
    data, offsets = flatten_bytes(texts["text"])
    doc_ids = texts["doc_id"].to_numpy()
    variants = texts["variant"].to_numpy()
    num_probes = window_bytes - PROBE_BYTES + 1
    modulus = min((num_probes + 1) // 2, MAX_REACH)
    width = window_bytes + modulus - 1
    shifts = np.arange(num_probes) % modulus
    prefix_masks = (np.arange(width) < np.arange(width + 1)[:, None]) * np.uint8(255)
    boundaries = np.sort(np.concatenate([offsets, offsets - window_bytes + 1]))

    for base in range(0, len(data) - window_bytes + 1, WINDOWS_PER_STEP):
        chunk = data[base : base + WINDOWS_PER_STEP + window_bytes - 1]
        minimizers = sliding_argmin(
            sliding_uint64(chunk)[: 1 - PROBE_BYTES] * GOLDEN_RATIO, num_probes
        )
        window_starts = np.arange(len(minimizers))
        suffix_starts = window_starts + shifts[minimizers - window_starts]

        is_run_start = np.diff(suffix_starts, prepend=-1) != 0
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(minimizers))
        text_idx = np.searchsorted(offsets, base + run_starts, "right") - 1
        in_bounds = base + run_starts + window_bytes <= offsets[text_idx + 1]
        if not in_bounds.any():
            continue
        run_starts = run_starts[in_bounds]
        run_lengths = run_lengths[in_bounds]
        text_idx = text_idx[in_bounds]

        context_starts = suffix_starts[run_starts] - (modulus - 1)
        padding = run_starts - context_starts
        context = sliding_window_view(np.pad(chunk, modulus - 1), width)[
            suffix_starts[run_starts]
        ]
        context &= (
            prefix_masks[padding + run_lengths - 1 + window_bytes]
            ^ prefix_masks[padding]
        )
        zeros = np.zeros(len(run_starts))
        yield Suffixes(
            context=context,
            lead=zeros + modulus - 1,
            doc_id=doc_ids[text_idx],
            variant=variants[text_idx],
            position=base + context_starts - offsets[text_idx],
            extent=zeros,
            windows=((1 << run_lengths) - 1) << padding,
            repeated=zeros,
        )


def index_batch(suffixes: Suffixes) -> Suffixes:
    """Build the suffix array for a batch and mark the duplicates within it.

    When several documents in the batch share a window, only the one with the smallest ``doc_id``
    remains a candidate for further matching.
    """
    suffix_array = _collapse_periodic_suffixes(suffixes.sorted())
    mark_duplicates(suffix_array, [])
    suffix_array.context[suffix_array.windows == 0] = 0
    return suffix_array


def mark_duplicates(batch: Suffixes, levels: Iterable[Suffixes]) -> None:
    """Mark duplicate windows in place, within a new suffix array and against existing ``levels``.

    The side with the larger ``doc_id`` is marked, so batches may arrive in any order.
    """
    active = np.flatnonzero(batch.windows)
    prefixes = batch.prefixes()[active]
    starts, lengths = find_runs(prefixes)
    prefixes = prefixes[starts]
    is_shared = lengths > 1

    matches = []
    for level in levels:
        level_prefixes = level.prefixes()
        low = np.searchsorted(level_prefixes, prefixes)
        in_level = level_prefixes.take(low, mode="clip") == prefixes
        low = low[in_level]
        high = np.searchsorted(level_prefixes, prefixes[in_level], "right")
        matches.append((level, concat_ranges(low, high - low)))
        is_shared |= in_level
    matches.append((batch, active[np.repeat(is_shared, lengths)]))

    duplicate_masks = _find_duplicate_windows(
        Suffixes.concat(array[indices] for array, indices in matches)
    )
    for array, indices in matches:
        masks, duplicate_masks = np.split(duplicate_masks, [len(indices)])
        array.windows[indices] &= ~masks
        array.repeated[indices] |= masks


class TieredSuffixIndex:
    """Levels of suffix arrays with geometrically decreasing sizes (Bentley and Saxe, 1980).

    Each power-of-two size tier holds at most one level. Each suffix is therefore merged a
    logarithmic number of times, and each batch is scanned against a logarithmic number of levels.
    """

    def __init__(self, levels: Iterable[Suffixes] = ()):
        self.levels = sorted(levels, key=len, reverse=True)

    def add(self, batch: Suffixes) -> None:
        """Scan a suffix array against all levels, then insert it, merging levels as needed."""
        mark_duplicates(batch, self.levels)
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(batch).bit_length()
        ):
            batch = Suffixes.concat([self.levels.pop(), batch])
            batch = batch.sorted()
        self.levels.append(batch)


def _find_duplicate_windows(suffixes: Suffixes) -> np.ndarray:
    """Return a bitmask per suffix of the windows with an exact match under a smaller ``doc_id``."""
    duplicate_masks = np.zeros_like(suffixes.windows)
    for bit in range(int(suffixes.windows.max(initial=0)).bit_length()):
        indices = np.flatnonzero(suffixes.windows & (1 << bit))
        windows = _as_byte_strings(
            suffixes.context[indices, bit : bit + suffixes.window_bytes()]
        )
        window_ids = (
            pa.array(windows, pa.binary(windows.itemsize))
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_ids = suffixes.doc_id[indices]
        min_doc_ids = np.full(len(indices), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        duplicate_masks[indices[doc_ids > min_doc_ids[window_ids]]] |= 1 << bit
    return duplicate_masks


def _collapse_periodic_suffixes(array: Suffixes) -> Suffixes:
    """Collapse identical suffixes in periodic text such as ``ababab`` to avoid shard skew."""
    gaps = np.diff(array.position)
    continues_run = (gaps > 0) & (gaps <= array.window_bytes())
    for values in (array.doc_id, array.variant, array.windows):
        continues_run &= values[1:] == values[:-1]
    candidates = np.flatnonzero(continues_run)
    continues_run[candidates] = (
        array.context[candidates] == array.context[candidates + 1]
    ).all(axis=1)

    collapsed = array[np.append(True, ~continues_run)]
    collapsed.extent = (
        array.position[np.append(~continues_run, True)] - collapsed.position
    )
    return collapsed


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
