"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words weighted by term frequency. Two texts produce the same sample with
probability equal to their generalised Jaccard similarity: the sum of the per-word minimum counts
divided by the sum of the per-word maximum counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallymart.llm.arrays import LOW_32, binary_array, flatten_bytes, mix64
from tallymart.llm.corpus import make_text_udf
from tallymart.llm.words import Words

DEFAULT_NUM_SAMPLES = 128
# Samples are stored as 16-bit hashes, so the collision probability is 1 in 65,536.
SAMPLE_TYPE = np.dtype(">u2")
# A term's random draws are reused by all texts in a chunk, so larger chunks save work.
CHUNK_BYTES = 3 * 2**20
TERMS_PER_STEP = 256
# For very large vocabularies, samples are computed in batches of at most 64 MB of scores.
MAX_SCORES = 2**24
UNIFORMS_PER_DRAW = 5


def minhash_signature(
    text: Column | str, num_samples: int = DEFAULT_NUM_SAMPLES, seed: int = 0
) -> Column:
    """Compute the binary MinHash signature of a full text; all zeros if null or without words.

    The signature depends only on the text's word counts, after lowercasing ASCII letters.
    """
    keys = mix64(
        np.arange(UNIFORMS_PER_DRAW * num_samples, dtype=np.uint64) ^ mix64(seed)
    )
    keys = keys.astype(np.uint32).reshape(UNIFORMS_PER_DRAW, num_samples)
    return make_text_udf(
        partial(_compute_signatures, keys=keys), "binary", CHUNK_BYTES
    )(text)


def add_fingerprints(
    documents: DataFrame, num_samples: int = DEFAULT_NUM_SAMPLES, seed: int = 0
) -> DataFrame:
    """Add a ``fingerprint`` column with each row's ``minhash_signature``, without a shuffle.

    Texts are never truncated, and null or empty texts get an all-zero fingerprint. Ids are ignored,
    so duplicate rows get the same fingerprint. Ties between words go to the lower hash. An existing
    ``fingerprint`` column is replaced and other columns pass through. Empty input gives empty
    output.
    """
    return documents.withColumn(
        "fingerprint", minhash_signature("text", num_samples, seed)
    )


def signature_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching samples in equal-length signatures; null if either is."""
    return arrow_udf(_compute_similarities, "double")(first, second)


def _compute_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    is_valid = np.asarray(first.is_valid()) & np.asarray(second.is_valid())
    (left, offsets), (right, right_offsets) = (
        flatten_bytes(side.filter(is_valid)) for side in (first, second)
    )
    if not np.array_equal(offsets, right_offsets):
        raise ValueError(
            "signatures with different numbers of samples can't be compared"
        )
    offsets = offsets // SAMPLE_TYPE.itemsize
    matches = left.view(SAMPLE_TYPE) == right.view(SAMPLE_TYPE)
    similarities = np.zeros(len(is_valid))
    similarities[is_valid] = np.add.reduceat(
        matches, offsets[:-1], dtype=np.int64
    ) / np.diff(offsets)
    return pa.array(similarities, mask=~is_valid)


def _compute_signatures(texts: pa.Array, keys: np.ndarray) -> pa.Array:
    words = Words.of(texts)
    num_samples = keys.shape[1]
    vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
    doc_words, counts = np.unique(words.owners() << 32 | word_ids, return_counts=True)
    offsets = np.searchsorted(doc_words >> 32, np.arange(len(texts) + 1))
    weighted_terms, term_ids = np.unique(
        counts << 32 | doc_words & LOW_32, return_inverse=True
    )
    terms = vocabulary[weighted_terms & LOW_32]
    log_weights = np.log(weighted_terms >> 32).astype(np.float32)

    nonempty_docs = np.flatnonzero(np.diff(offsets))
    bags = [term_ids[offsets[doc] : offsets[doc + 1]] for doc in nonempty_docs]
    key_batches = np.array_split(
        keys, min(len(terms) * num_samples // MAX_SCORES + 1, num_samples), axis=1
    )
    min_terms = np.hstack(
        [_select_min_terms(terms, log_weights, bags, batch) for batch in key_batches]
    )
    levels = _draw_weighted_samples(terms[min_terms], log_weights[min_terms], keys)[1]

    signatures = np.zeros((len(texts), num_samples), SAMPLE_TYPE)
    signatures[nonempty_docs] = mix64(terms[min_terms] + mix64(levels)).astype(
        SAMPLE_TYPE
    )
    return binary_array(
        signatures, np.arange(len(texts) + 1) * num_samples * SAMPLE_TYPE.itemsize
    )


def _select_min_terms(
    terms: np.ndarray, log_weights: np.ndarray, bags: list, keys: np.ndarray
):
    """Return the index of the lowest-scoring term for each bag of term indices and each sample."""
    scores = np.empty((len(terms), keys.shape[1]), np.float32)
    for start in range(0, len(terms), TERMS_PER_STEP):
        batch = slice(start, start + TERMS_PER_STEP)
        scores[batch] = _draw_weighted_samples(
            terms[batch, None], log_weights[batch, None], keys
        )[0]
    min_terms = [bag[scores.take(bag, axis=0).argmin(axis=0)] for bag in bags]
    return np.array(min_terms, np.int64).reshape(len(bags), keys.shape[1])


def _draw_weighted_samples(
    terms: np.ndarray, log_weights: np.ndarray, keys: np.ndarray
):
    """Return the score to minimise and the quantised weight level for each term and sample.

    The random numbers depend only on the term and the sample, which makes the sampling consistent.
    A Gamma(2, 1) variate is the negative logarithm of the product of two uniform variates.
    """
    low = terms.astype(np.uint32)
    high = (terms >> 32).astype(np.uint32)
    u1, u2, u3, u4, offset = (_hash_to_uniform(low, high, key) for key in keys)
    step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
    level = np.floor(log_weights / step + offset)
    return np.log(scale) - step * (level - offset + 1), level


def _hash_to_uniform(low: np.ndarray, high: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Hash to floats in the open interval (0, 1), using 32-bit arithmetic that vectorises well."""
    # The multipliers come from the MurmurHash3 finaliser.
    bits = (low ^ key) * 0x85EBCA6B
    bits ^= bits >> 15
    bits += high
    bits *= 0xC2B2AE35
    return ((bits >> 8) | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)
