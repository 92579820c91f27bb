"""Predefined jobs, each of which applies one operator to a full table in a corpus directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. When
an operator's output is as large as the corpus, most jobs report sizes and checksums instead.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tallymart.llm.additive_model import AdditiveModel
from tallymart.llm.corpus import text_bytes
from tallymart.llm.neighbours import VectorIndex
from tallymart.llm.packing import tokenize_and_split, pack
from tallymart.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tallymart.llm.quality import score_documents, train_classifier
from tallymart.llm.repeats import remove_duplicate_substrings
from tallymart.llm.secrets import FORMAT_RULES, GENERIC_RULES, find_secrets
from tallymart.llm.sharding import assign_shards
from tallymart.llm.simhash import near_duplicate_groups
from tallymart.llm.tokens import resolve_tokenizer_path

PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
PIECE_VOCABULARY = "piece_bpe_32k.model"
SHARDS, ROW_OVERHEAD_BYTES = 40, 16
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_STRIDE = 20
NEIGHBOURS = 20
PRUNING_FACTOR = 3.0


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most 4,096 word BPE tokens, each ending in token ID 1."""
    return tokenize_and_split(
        documents, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), END_ID
    )


def train_quality_model(spark: SparkSession, corpus_dir: str) -> AdditiveModel:
    """Train the quality classifier on the corpus labels, holding out one of four folds."""
    labels = read_table(spark, corpus_dir, "labels").filter(~_is_held_out())
    return train_classifier(_read_texts(spark, corpus_dir), labels)


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    pieces = build_training_pieces(_read_texts(spark, corpus_dir), tokenizer_dir)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and report per-document stats."""
    n_bytes = octet_length(text_bytes()).cast("bigint")
    return remove_duplicate_substrings(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards balanced by row count (``law`` is ``rows``).

    Changing the shard count reassigns nearly every row, so ``grown_shard`` is always null.
    """
    manifest = _read_texts(spark, corpus_dir).select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(manifest, SHARDS).select(
        *manifest.columns, "shard", "slot", lit(None).cast("int").alias("grown_shard")
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 3."""
    groups = near_duplicate_groups(_read_texts(spark, corpus_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a checksum for the generic rules.

    Generic rules report the span of the full match, so an assignment starts at the variable name.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(replace(rule, spans_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return find_secrets(_read_texts(spark, corpus_dir), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute a quality score for every document and flag those in the held-out fold."""
    scored = score_documents(
        _read_texts(spark, corpus_dir), train_quality_model(spark, corpus_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an ID divisible by 20."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex.build(vectors).search(queries, NEIGHBOURS, PRUNING_FACTOR)


def sampled_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with 10% BPE dropout and check that decoding round-trips."""
    model = PieceModel(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    decoded = decode_pieces(
        encode_pieces(_read_texts(spark, corpus_dir), model), model, into="decoded"
    )
    return decoded.select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (text_bytes("decoded") == text_bytes()).alias("round_trip"),
    )


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
