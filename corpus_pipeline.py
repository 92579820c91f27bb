"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Each result is checkpointed to the shared directory, so
losing an executor requires recomputing at most one stage.

See each stage's operator for how it handles null or empty text, duplicate rows and null or
duplicate IDs. Extra columns pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from tallymart.llm.corpus import store_step
from tallymart.llm.packing import pack
from tallymart.llm.passages import drop_passages
from tallymart.llm.quality import filter_by_quality
from tallymart.llm.queries import train_quality_model, read_table, build_training_pieces
from tallymart.llm.secrets import redact_secrets
from tallymart.llm.simhash import drop_near_duplicates
from tallymart.runtime import releasing_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop documents scoring below 0.7."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate passages of 50+ words and drop documents left with no words."""
    return _update_char_count(drop_passages(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _update_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with token IDs and position in a 4,096-token sequence."""
    return pack(build_training_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first ``num_stages`` stages and return the checkpointed result.

    Each stage releases its input and scratch data when it finishes.
    """
    if not num_stages:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with releasing_scratch(spark) as retain:
        return retain(
            store_step, stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
        )


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the modified text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
