"""SimHash near-duplicate detection, using Golay-code bucket keys to find all close fingerprints.

A fingerprint has two halves of three blocks each. A segment is a half with one block removed. A
key combines one exact segment with a codeword near the corresponding segment of the other half.

If two fingerprints differ in at most three bits, one half contains at most one differing bit, so
one of its segments matches exactly. The opposite segment then differs in at most two bits, unless
the first half is identical, in which case any segment that omits a differing block works. Either
way the fingerprints share a key, while unrelated ones collide a few times in a hundred million.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tallymart.llm.arrays import LOW_32, mix64, find_runs
from tallymart.llm.corpus import (
    compute_group_count,
    make_text_udf,
    unwrap_row,
    wrap_row,
)
from tallymart.llm.golay import INDEX_BITS, WORD_BITS, GolayCode
from tallymart.operators.components import connected_components
from tallymart.operators.joins import lookup_join
from tallymart.runtime import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3
# Bit offset and width of each block within a half.
BLOCKS = ((0, 11), (11, 11), (22, 10))
# Six segments, each with up to six nearby codewords.
MAX_KEYS = 36

MAX_BUCKET_SIZE = 1024
KEYS_PER_GROUP = 500_000
SHINGLES_PER_STEP = 2**15
KEY_SCHEMA = "key bigint, fingerprint bigint"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Shingles are
    space-joined and weighted by frequency. A text with too few words forms a single shingle. A text
    that is null or has no words gets fingerprint zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, dropping other columns.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts without words are
    linked like any other. Rows with a null or duplicate ID are each clustered by their own text. A
    component with only null IDs gets a null ``component_id``. Empty input gives empty output.
    """
    members = _assign_clusters(documents, shingle_words, max_distance)
    component_ids = members.groupBy("cluster").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, "cluster").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``near_duplicate_groups``.

    Null IDs sort last, ties are broken by a hash of the text, and only one of any exact copies is
    kept. Rows are selected by ID and hash, so the texts are shuffled only if the set of rows to
    drop is too large to broadcast.
    """
    members = _assign_clusters(
        documents, shingle_words, max_distance, identity=_document_identity()
    )
    duplicate_ids = _find_duplicate_identities(members)
    wrapped = wrap_row(documents, identity=_document_identity())
    deduplicated = lookup_join(
        wrapped, duplicate_ids, "identity", "left_anti", keys_from=members
    )
    if not (retained_ids := materialize(duplicate_ids.filter("stays"))).isEmpty():
        copies = lookup_join(
            wrapped, retained_ids, "identity", "left_semi", keys_from=members
        )
        deduplicated = deduplicated.union(_deduplicate_copies(copies))
    return unwrap_row(deduplicated, {})


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges that connect all close values of ``fingerprint``, which must be distinct.

    Transitively implied edges are omitted, so a dense cluster yields about one edge per member. Hot
    keys with more than ``max_bucket_size`` fingerprints are split repeatedly, with no loss of
    recall, until every bucket is within the limit.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            f"buckets of up to {2**max_distance} fingerprints can't always be split"
        )
    estimated_keys = fingerprints.count() * MAX_KEYS
    # Fingerprints are tiny, so without repartitioning a few tasks would generate all the keys.
    repartitioned = fingerprints.repartition(estimated_keys // KEYS_PER_GROUP + 1)
    keyed = repartitioned.mapInArrow(golay_keys, KEY_SCHEMA)
    buckets = []
    while not (hot_keys := _find_hot_keys(keyed, max_bucket_size)).isEmpty():
        joined = lookup_join(keyed, hot_keys, "key")
        buckets.append(joined.filter("varying IS NULL").drop("varying"))
        hot_rows = materialize(joined.filter("varying IS NOT NULL"))
        keyed = hot_rows.mapInArrow(
            partial(_split_hot_keys, parts=max_distance + 1), KEY_SCHEMA
        )
        estimated_keys += hot_rows.count() * max_distance

    def find_edges(group: pa.Table) -> pa.Table:
        return _find_spanning_edges(group, max_distance)

    group_id = pmod(
        xxhash64("key"), lit(compute_group_count(keyed, estimated_keys, KEYS_PER_GROUP))
    )
    grouped = (
        reduce(DataFrame.union, buckets, keyed)
        .withColumn("group", group_id)
        .groupBy("group")
    )
    return grouped.applyInArrow(find_edges, "fingerprint bigint, other bigint")


def golay_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield between 6 and ``MAX_KEYS`` (``key``, ``fingerprint``) rows for each fingerprint."""
    code = GolayCode()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        halves = (fingerprints & LOW_32, fingerprints >> 32 & LOW_32)
        for table_id, (pair, (start, width)) in enumerate(
            product((halves, halves[::-1]), BLOCKS)
        ):
            exact, fuzzy = (
                half >> (start + width) << start | half % 2**start for half in pair
            )
            row_idx, codewords = code.nearby(fuzzy)
            keys = (table_id << WORD_BITS | exact[row_idx]) << INDEX_BITS | codewords
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_idx]})


def _document_identity() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int, **extra_columns: Column
) -> DataFrame:
    """Return each row's ID, fingerprint and ``cluster`` (its component's minimum fingerprint)."""
    columns = {
        "doc_id": col("doc_id"),
        "fingerprint": simhash("text", shingle_words),
        **extra_columns,
    }
    hashed = materialize(wrap_row(documents, **columns).drop("row"))
    edges = find_near_duplicate_edges(
        materialize(hashed.select("fingerprint").distinct()), max_distance
    )
    clusters = connected_components(edges).toDF("fingerprint", "cluster")
    members = lookup_join(hashed, clusters, "fingerprint")
    return materialize(
        members.withColumn("cluster", coalesce("cluster", "fingerprint"))
    )


def _find_duplicate_identities(members: DataFrame) -> DataFrame:
    """Return each ``identity`` with rows to drop, and whether to keep one copy (``stays``)."""
    canonical = members.groupBy("cluster").agg(F.min("identity").alias("winner"))
    flagged = lookup_join(members, canonical, "cluster").withColumn(
        "stays", expr("identity = winner")
    )
    counts = flagged.groupBy("identity", "stays").count()
    return materialize(counts.filter("count > 1 OR NOT stays").drop("count"))


def _deduplicate_copies(copies: DataFrame) -> DataFrame:
    """Keep one row per ``identity``.

    Spark also applies the one-row window limit before the shuffle, so copies cannot cause skew.
    """
    window = Window.partitionBy("identity").orderBy("content")
    hashed = copies.withColumn("content", xxhash64(col("row").cast("string")))
    numbered = hashed.withColumn("copy", row_number().over(window))
    return numbered.filter("copy = 1").select(*copies.columns)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(shingle_words)[: len(words)]))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        row_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _find_hot_keys(keyed: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the keys of oversized buckets, with a mask of the bits ``varying`` within each."""
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bucket_stats = keyed.groupBy("key").agg(
        count("*").alias("size"), varying.alias("varying")
    )
    return materialize(bucket_stats.filter(col("size") > max_bucket_size).drop("size"))


def _split_hot_keys(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Split hot keys by distributing each bucket's varying bits round-robin over ``parts`` masks.

    By the pigeonhole principle, close fingerprints agree under at least one mask.
    """
    for batch in batches:
        keys, fingerprints, varying = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("key", "fingerprint", "varying")
        )
        masks = np.zeros((parts, len(keys)), np.uint64)
        for i in range(64):
            lowest_bit = varying & -varying
            masks[i % parts] |= lowest_bit
            varying = varying ^ lowest_bit
        for mask in masks:
            subkeys = mix64(mix64(mix64(keys) ^ mask) ^ fingerprints & mask).view(
                np.int64
            )
            yield pa.record_batch({"key": subkeys, "fingerprint": batch["fingerprint"]})


def _find_spanning_edges(group: pa.Table, max_distance: int) -> pa.Table:
    """Compare all pairs within each bucket and link each fingerprint to its component's minimum."""
    order = np.argsort(group["key"].to_numpy())
    keys = group["key"].to_numpy()[order]
    fingerprints = group["fingerprint"].to_numpy()[order]
    sizes = find_runs(keys)[1]
    fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)

    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_ends[left]]
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matched = left[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_components(roots, node_ids[matched], node_ids[matched + offset])
    is_non_root = nodes != nodes[roots]
    return pa.table(
        {"fingerprint": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the smallest node in each node's component."""
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
