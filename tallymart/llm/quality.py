"""Document quality classifier: an additive model over features extracted from the full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallymart.llm.additive_model import AdditiveModel, BoostingParams
from tallymart.llm.arrays import list_array
from tallymart.llm.corpus import make_text_udf
from tallymart.llm.text_features import FEATURES, extract_features

MAX_EXAMPLES = 30_000
QUALITY_THRESHOLD = 0.7


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model to predict ``label_col`` of ``labels``, joined to the documents on ``doc_id``.

    At most ``max_examples`` documents are sampled by id hash, and only their features are collected
    to the driver. Null ids and labels other than 0 and 1 are ignored. For a duplicate id, the
    lowest label and one of its texts are used. With no training examples, every score is 0.5.
    """
    typed_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = (
        typed_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(expr("min(label) label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_features = texts.withColumn(
        "features", make_text_udf(_extract_feature_lists, "array<double>")("text")
    )
    examples = with_features.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )
    examples = examples.toArrow().sort_by("doc_id")
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return AdditiveModel.fit(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy(), boosting
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1 for a full text, treating null as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return make_text_udf(score, "double")(text)


def score_documents(
    documents: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    The score depends only on the full text, so duplicate rows get the same score and ids may be
    null. A null text is treated as empty. Existing columns with those two names are replaced and
    others pass through. There is no shuffle, and empty input gives empty output.
    """
    scored = documents.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_documents`` predicts 1, without adding columns."""
    return documents.filter(quality_score("text", model) >= threshold)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return list_array(
        extract_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )
