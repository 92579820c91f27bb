import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.arrays import (
    chunk_slices,
    flatten_bytes,
    merge_intervals,
    mix64,
    sliding_argmin,
)
from tallymart.llm.words import Words

fast_settings = settings(max_examples=100, deadline=None, database=None)


def test_mix64_matches_for_scalars_and_arrays():
    numbers = [0, 1, -1, 2**63 - 1]
    assert mix64(np.array(numbers)).tolist() == [mix64(number) for number in numbers]


@fast_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    actual = sliding_argmin(np.array(values, np.uint64) << 32, width)
    assert actual.tolist() == [
        min(window, key=values.__getitem__) for window in windows
    ]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6)), max_size=10))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_intervals(starts, starts + lengths)
    covered = [
        i for start, end in zip(merged_starts, merged_ends) for i in range(start, end)
    ]
    assert covered == sorted(
        {start + i for start, length in intervals for i in range(length)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_chunk_slices_respect_size_limit_without_splitting_texts():
    bounds = flatten_bytes(
        pa.array([b"skipped", b"ab", b"", b"cd", b"longer", b"e"])[1:]
    )[1]
    assert list(chunk_slices(bounds, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@fast_settings
@given(st.lists(st.text("aAbé \n\x0b\x00", max_size=40), min_size=1, max_size=5))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = Words.of(pa.array([text.encode() for text in texts]))
    tokenized = [text.encode().lower().split() for text in texts]
    assert words.counts().tolist() == [len(tokens) for tokens in tokenized]
    for length in (1, 3):
        ngrams = [
            ngram
            for tokens in tokenized
            for ngram in zip(*(tokens[i:] for i in range(length)))
        ]
        hashes = words.phrase_hashes(length)[words.phrase_starts(length)].tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )
