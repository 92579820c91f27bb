import threading
from types import SimpleNamespace

import pytest

from tallymart.runtime import (
    fits_broadcast,
    map_concurrently,
    materialize,
    materialize_partitions,
    new_scratch_path,
    session_settings,
    run_concurrently,
)
from tests.support.compare import collect_sorted
from tests.support.spark import NO_BROADCASTS, make_df, setting


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {new_scratch_path(session, "scratch") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/tallymart/") for path in paths)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "scratch")


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.inputFiles()
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]


def test_materialize_partitions_splits_by_column_value(spark):
    df = make_df(spark, "kind string, number int", [("A", 1), ("B", 2), ("A", None)])
    partitions = {
        kind: collect_sorted(part_df)
        for kind, part_df in materialize_partitions(df, "kind").items()
    }
    assert partitions == {"A": [(None,), (1,)], "B": [(2,)]}
    assert materialize_partitions(df.limit(0), "kind") == {}


def test_fits_broadcast_sums_input_sizes_and_ignores_filters(spark):
    df = materialize(
        spark.range(1_000, numPartitions=1).selectExpr("id", "xxhash64(id) AS hash")
    )
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert fits_broadcast(df)
        assert not fits_broadcast(df.union(df).filter("id = 1").select("id"))
    with setting(spark, NO_BROADCASTS):
        assert not fits_broadcast(df)


def test_map_concurrently_runs_in_parallel_and_preserves_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def wait_and_multiply(item: int) -> int:
        barrier.wait()
        return item * 10

    assert list(map_concurrently(spark, [3, 1, 2], wait_and_multiply).items()) == [
        (3, 30),
        (1, 10),
        (2, 20),
    ]


def test_run_concurrently_raises_after_remaining_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def test_session_settings_persist_until_last_overlapping_context_exits(spark):
    first, second = (
        session_settings(spark, {"tallymart.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("tallymart.example") == "on"
    assert spark.conf.get("tallymart.example", None) is None
