"""Document-level features that separate prose from junk in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from tallymart.llm.arrays import flatten_bytes, mix64, find_runs
from tallymart.llm.words import Words

PROSE_MARKS = ".,;:'\"()-?"
# Each of these features is the fraction of a text's bytes that belong to the character class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": PROSE_MARKS,
    "symbols": "".join(char for char in string.punctuation if char not in PROSE_MARKS),
    "spacing": string.whitespace,
}
FEATURES = (
    *CHARACTER_CLASSES,
    "word_count",
    "word_length",
    "short_words",
    "long_words",
    "unlettered_words",
    "top_word",
    "repeated_words",
    "repeated_phrases",
    "line_length",
    "repeated_lines",
    "finished_lines",
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25
PHRASE_WORDS = 5


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. An empty text gets all zeros."""
    data, offsets = flatten_bytes(texts)
    words = Words.of(texts)
    features = (
        _character_features(data, offsets)
        | _word_features(data, words)
        | _line_features(data, words)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _character_features(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    text_lengths = np.maximum(np.diff(offsets), 1)
    return {
        name: byte_counts[:, list(characters.encode())].sum(axis=1) / text_lengths
        for name, characters in CHARACTER_CLASSES.items()
    }


def _word_features(data: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    text_indices = words.owners()
    lengths = words.ends - words.starts
    counts = words.counts()
    is_letter = np.array([code > 127 or chr(code).isalpha() for code in range(256)])
    starts_with_letter = is_letter[data[words.starts]]
    repeated_words, top_word = _repetition_ratios(
        text_indices, words.hashes, len(counts)
    )
    ngram_starts = words.phrase_starts(PHRASE_WORDS)
    ngram_hashes = words.phrase_hashes(PHRASE_WORDS)[ngram_starts]
    return {
        "word_count": counts,
        "word_length": _mean_per_text(text_indices, lengths, len(counts)),
        "short_words": _mean_per_text(
            text_indices,
            starts_with_letter & (lengths <= SHORT_WORD_BYTES),
            len(counts),
        ),
        "long_words": _mean_per_text(
            text_indices, lengths >= LONG_WORD_BYTES, len(counts)
        ),
        "unlettered_words": _mean_per_text(
            text_indices, ~starts_with_letter, len(counts)
        ),
        "top_word": top_word,
        "repeated_words": repeated_words,
        "repeated_phrases": _repetition_ratios(
            text_indices[ngram_starts], ngram_hashes, len(counts)
        )[0],
    }


def _line_features(data: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    words_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(data == ord("\n"))
    )
    line_offsets = np.union1d(words_after_newline, words.bounds)
    num_texts = len(words.bounds) - 1
    text_indices = np.searchsorted(words.bounds, line_offsets[:-1], "right") - 1
    line_hashes = mix64(np.add.reduceat(words.hashes, line_offsets[:-1]))
    has_end_punctuation = np.isin(
        data[words.ends[line_offsets[1:] - 1] - 1], list(b'.?!"')
    )
    return {
        "line_length": _mean_per_text(text_indices, np.diff(line_offsets), num_texts),
        "repeated_lines": _repetition_ratios(text_indices, line_hashes, num_texts)[0],
        "finished_lines": _mean_per_text(text_indices, has_end_punctuation, num_texts),
    }


def _mean_per_text(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.bincount(text_indices, values, num_texts) / np.maximum(
        np.bincount(text_indices, None, num_texts), 1
    )


def _repetition_ratios(text_indices: np.ndarray, hashes: np.ndarray, num_texts: int):
    """Return each text's fraction of duplicate items and the frequency of its most common item."""
    # text_indices is already sorted, so the sort only reorders items within each text.
    run_starts, run_lengths = find_runs(
        np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    )
    totals = np.maximum(np.bincount(text_indices, None, num_texts), 1)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_indices[run_starts], run_lengths)
    return (
        np.bincount(text_indices[run_starts], run_lengths - 1, num_texts) / totals,
        max_counts / totals,
    )
