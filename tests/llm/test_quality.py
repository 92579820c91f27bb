import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymart.llm.additive_model import AdditiveModel, BoostingParams
from tallymart.llm.quality import filter_by_quality, score_documents, train_classifier
from tallymart.llm.queries import train_quality_model, quality_scores
from tallymart.llm.text_features import FEATURES, extract_features
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    count_value_combinations,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.spark import make_df


def is_holdout(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def evaluate_on_holdout(
    label_fn, params: BoostingParams
) -> tuple[float, AdditiveModel]:
    x_train, x_test = np.random.default_rng(1).uniform(-1, 1, (2, 3000, 4))
    model = AdditiveModel.fit(x_train, label_fn(x_train).astype(int), params)
    return np.mean((model.probabilities(x_test) > 0.5) == label_fn(x_test)), model


def test_main_effect_learns_non_monotonic_function():
    accuracy, model = evaluate_on_holdout(
        lambda features: abs(features[:, 2]) < 0.5, BoostingParams(pairs=0)
    )
    assert accuracy > 0.98
    assert max(model.tables, key=lambda term: np.ptp(model.tables[term])) == (2,)


def test_pairwise_term_learns_feature_interaction():
    def has_opposite_signs(features):
        return features[:, 1] * features[:, 3] < 0

    accuracy, model = evaluate_on_holdout(has_opposite_signs, BoostingParams(pairs=1))
    assert (1, 3) in model.tables
    assert accuracy > 0.95
    assert evaluate_on_holdout(has_opposite_signs, BoostingParams(pairs=0))[0] < 0.6


def test_features_match_hand_computed_values():
    texts = pa.array([b"", b"Go go 12 #!\nend here.\nend here.", b" \n"])
    empty, mixed, blank = (dict(zip(FEATURES, row)) for row in extract_features(texts))
    assert set(empty.values()) == {0}
    assert blank == empty | {"spacing": 1}
    assert mixed == pytest.approx(
        {
            "capitals": 1 / 31,
            "digits": 2 / 31,
            "prose_marks": 2 / 31,
            "symbols": 2 / 31,
            "spacing": 7 / 31,
            "word_count": 8,
            "word_length": 3,
            "short_words": 4 / 8,
            "long_words": 0,
            "unlettered_words": 2 / 8,
            "top_word": 2 / 8,
            "repeated_words": 3 / 8,
            "repeated_phrases": 0,
            "line_length": 8 / 3,
            "repeated_lines": 1 / 3,
            "finished_lines": 1,
        }
    )


def test_classifier_predicts_holdout_labels(spark, larger_sample):
    labels = dict(read_sample_rows(larger_sample, "labels", ["doc_id", "quality"]))
    rows = quality_scores(spark, larger_sample).collect()
    assert len(rows) == len(read_sample_rows(larger_sample))
    assert all(row.held_out == is_holdout(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout_rows]) > 0.92


def test_holdout_labels_do_not_leak_into_training(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_holdout(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    assert count_value_combinations(
        quality_scores(spark, str(tmp_path))
    ) == count_value_combinations(quality_scores(spark, sample))


def test_edge_case_scores_depend_only_on_text(spark, sample, odd, nothing):
    model = train_quality_model(spark, sample)
    scored_df = score_documents(
        with_conflicting_columns(odd, "score", "predicted"), model
    )
    scores = count_value_combinations(scored_df, "text", "score")
    assert scores.total() == len(EDGE_CASE_ROWS)
    assert len(scores) == len({text for _, text in EDGE_CASE_ROWS})
    assert dict(scores.keys())[None] == dict(scores.keys())[""]
    assert_conflicting_columns_preserved(scored_df)
    assert count_value_combinations(
        filter_by_quality(odd, model)
    ) == count_value_combinations(scored_df.filter("predicted = 1"), *odd.columns)
    assert score_documents(nothing, model).collect() == []


def test_training_ignores_invalid_and_unmatched_labels(spark, odd):
    labels_df = make_df(
        spark, "doc_id bigint, quality int", [(None, 1), (3, None), (4, 7), (99, 0)]
    )
    scored_df = score_documents(odd, train_classifier(odd, labels_df))
    assert set(count_value_combinations(scored_df, "score", "predicted")) == {(0.5, 0)}


def test_training_respects_max_examples_and_deduplicates_ids(spark):
    documents_df = make_corpus(
        spark, [(doc_id, generate_prose(doc_id, 9)) for doc_id in range(30)] * 2
    )
    labels_df = make_df(
        spark, "doc_id bigint, quality int", [(doc_id, 1) for doc_id in range(90)] * 2
    )
    model = train_classifier(documents_df, labels_df, max_examples=10)
    assert model.intercept == pytest.approx(np.log(10.5 / 0.5))
