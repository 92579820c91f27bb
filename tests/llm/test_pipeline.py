import pytest
from pyspark.sql.functions import col, expr, length

from corpus_pipeline import STAGES, run
from tallymart.llm.queries import read_table
from tallymart.runtime import materialize
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    count_value_combinations,
    with_conflicting_columns,
)

# The spam text and the credential are fake test data.
JUNK, CREDENTIAL = "buy### now$$$ cheap%%% " * 60, "Zx9-made-up-Qw7"


@pytest.fixture(scope="module")
def steps(spark, sample) -> list:
    """Return the sample documents followed by the output of each pipeline stage."""
    results = [read_table(spark, sample, "documents")]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], sample)))
    return results


def test_stages_preserve_schema_and_pack_all_remaining_documents(spark, sample, steps):
    *document_dfs, packed_df = steps
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    assert document_dfs[-1].filter(col("n_chars") != length("text")).isEmpty()
    assert (
        count_value_combinations(packed_df, "doc_id").keys()
        == count_value_combinations(document_dfs[-1], "doc_id").keys()
    )
    assert (
        0.6 * document_dfs[0].count()
        < document_dfs[-1].count()
        < document_dfs[1].count()
    )
    piece_columns = ("doc_id", "piece", "ids")
    assert count_value_combinations(
        run(spark, sample), *piece_columns
    ) == count_value_combinations(packed_df, *piece_columns)


def test_each_stage_removes_its_target_defect(spark, larger_sample, steps):
    clean_df = steps[4].intersect(steps[0]).filter("n_chars > 3000").orderBy("doc_id")
    first, second, third = (row.text for row in clean_df.take(3))
    passage = " ".join(first.split()[20:100])
    texts = [
        first,
        JUNK,
        first + " Ok.",
        f"{second} {passage}",
        f"{third} token={CREDENTIAL}",
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    stage_outputs = []
    for _, stage in STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, larger_sample))
        stage_outputs.append(dict(documents_df.collect()))
    assert [sorted(output) for output in stage_outputs] == [
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 3, 4],
        [0, 3, 4],
    ]
    assert stage_outputs[2] == {0: first, 3: f"{second} ", 4: texts[4]}
    assert stage_outputs[3] == stage_outputs[2] | {4: f"{third} token=[REDACTED]"}


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample, odd, nothing, name, stage
):
    documents_df = with_conflicting_columns(odd, "score", "kept", "secrets").withColumn(
        "n_chars", expr("int(null)")
    )
    result_df = materialize(stage(spark, documents_df, sample))
    if name != STAGES[-1][0]:
        assert result_df.dtypes == documents_df.dtypes
        assert_conflicting_columns_preserved(result_df)
    assert stage(spark, nothing, sample).collect() == []
