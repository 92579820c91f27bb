"""Compare every job with its SQL definition on the sample, messy and empty datasets.

The physical plan of each DataFrame a job writes or returns is also checked for unscalable operators.
"""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallymart import sql_definitions
from tallymart.jobs import JOBS
from tests.support.compare import assert_same_rows, run_sql_definition, collect_sorted
from tests.support.spark import NO_BROADCASTS, setting

SQL_DEFINED_JOBS = [name for name in JOBS if name in sql_definitions.names()]
# Surrogate key assignment is unspecified, so the SQL definitions of these jobs omit the keys.
SURROGATE_KEY_JOBS = {
    "dim_customer": "customer_members",
    "dim_product": "product_members",
    "dim_warehouse": "warehouse_members",
    "merge_dim_customer": "merged_customer_members",
    "merge_dim_product": "merged_product_members",
    "merge_dim_warehouse": "merged_warehouse_members",
}
APPROXIMATE_JOBS = {
    "approx_distinct_profile",
    "approx_quantiles",
    "demand_forecast",
    "forecast_accuracy",
    "inventory_optimization",
    "order_quantity_recommendation",
    "purchase_plan",
}
# The messy dataset runs with broadcast joins disabled to force large-table plans, and in a time
# zone where one of its event timestamps falls in a daylight saving time gap.
SESSION_SETTINGS_BY_DATASET = {
    "sample": {},
    "messy": {**NO_BROADCASTS, "spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|collect_list|collect_set"
)


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop joins, collect aggregates or Python UDFs.

    Only applies when broadcast joins are disabled to simulate large tables.
    """
    if all(
        df.sparkSession.conf.get(name) == value for name, value in NO_BROADCASTS.items()
    ):
        assert not UNSCALABLE_PLAN_PATTERN.findall(
            df._jdf.queryExecution().sparkPlan().toString()
        )


@pytest.fixture(scope="module", params=SESSION_SETTINGS_BY_DATASET)
def source(request, spark) -> Iterator[str]:
    with setting(spark, SESSION_SETTINGS_BY_DATASET[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plans_are_checked() -> Iterator[None]:
    """Patch Parquet writes so that a job fails if it writes a DataFrame with an unscalable plan."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
        yield


@pytest.fixture(scope="module")
def results(request, spark, source, plans_are_checked) -> Iterator[dict[str, Future]]:
    """Run the jobs for all selected tests concurrently, since one job leaves most cores idle."""
    tests = [test for test in request.session.items if "results" in test.fixturenames]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name: str) -> pa.Table:
        result_df = JOBS[name](spark, source)
        assert_scalable(result_df)
        return result_df.toArrow()

    pool = ThreadPoolExecutor(8)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SURROGATE_KEY_JOBS)
def test_dimension_matches_sql_definition_with_unique_stable_surrogate_keys(
    name, source, results
):
    dimension = results[name].result()
    key_columns = [
        column for column in dimension.column_names if column.endswith("_key")
    ]
    assert_same_rows(
        dimension.drop_columns(key_columns),
        run_sql_definition(SURROGATE_KEY_JOBS[name], source),
    )

    keys = dimension[0].to_pylist()
    assert len(set(keys)) == len(keys)
    assert all(key > 0 for key in keys)
    if "previous_key" in key_columns:
        for key, previous_key, merge_action in collect_sorted(
            dimension, *key_columns, dimension.column_names[-1]
        ):
            assert previous_key == (None if merge_action in ("INSERTED", True) else key)
