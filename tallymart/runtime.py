"""Spark session setup, shared scratch storage, size estimates and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# A key compresses to a few bytes in a file or shuffle, but needs about 100 in memory to be counted.
KEY_FILE_BYTES, KEY_SHUFFLE_BYTES = 2**24, 2**22

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # One CDC batch uses several hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dirs_to_release: ContextVar[list[str]] = ContextVar("scratch_to_release")
_previous_settings: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and shuffle partitions are left to spark-submit."""
    builder = SparkSession.builder.appName("tallymart")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override configs within a block. If threads overlap, the last to exit restores them."""
    with _settings_lock:
        for key, value in values.items():
            _previous_settings.setdefault((spark, key), []).append(
                spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in values:
                if (previous_value := _previous_settings[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)
                if not _previous_settings[spark, key]:
                    del _previous_settings[spark, key]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a block, delete each query's shuffle files when it ends instead of waiting for GC."""
    return session_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"})


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session that names no such folder is given a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_local_temp_dir()
    return f"{root.rstrip('/')}/tallymart/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage, which survives executor loss, and read it back."""
    spark = rows.sparkSession
    scratch_dir = _allocate_scratch_dir(spark)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_counts(rows: DataFrame) -> DataFrame:
    """Materialize counts by high-cardinality keys, adding small partitions as the input grows."""
    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), get_input_bytes(rows) // KEY_FILE_BYTES
    )
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": str(KEY_FILE_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(KEY_SHUFFLE_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    with session_settings(spark, small_partition_settings):
        return materialize(rows)


def materialize_partitions(rows: DataFrame, partition_col: str) -> dict[str, DataFrame]:
    """Materialize one DataFrame per value of ``partition_col``. Expects a few path-safe strings."""
    spark = rows.sparkSession
    scratch_dir = _allocate_scratch_dir(spark)
    rows.write.partitionBy(partition_col).parquet(scratch_dir)
    reader = spark.read.schema(rows.drop(partition_col).schema)
    partition_dirs = [
        name
        for name in HadoopFileSystem(spark, scratch_dir).names_in(scratch_dir)
        if name.startswith(f"{partition_col}=")
    ]
    return {
        name.removeprefix(f"{partition_col}="): reader.parquet(f"{scratch_dir}/{name}")
        for name in partition_dirs
    }


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[Callable[..., Any]]:
    """Delete data materialized within a block on exit. That data must not be read afterwards.

    Yields a function that runs a callable in the outer context, so its output outlives the block.
    """
    scratch_dirs: list[str] = []
    outer_context = copy_context()
    token = _scratch_dirs_to_release.set(scratch_dirs)
    try:
        yield outer_context.run
    finally:
        _scratch_dirs_to_release.reset(token)
        for scratch_dir in scratch_dirs:
            HadoopFileSystem(spark, scratch_dir).remove(scratch_dir)


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total input file size of ``rows`` from the file listing, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the session's broadcast threshold.

    This is stricter than the planner's estimate, which accounts for column pruning.
    """
    return (
        get_input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. If a step fails, its error is raised after all have finished.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``func`` to all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(func, item) for item in items)))
    )


def _allocate_scratch_dir(spark: SparkSession) -> str:
    scratch_dir = new_scratch_path(spark, "scratch")
    _scratch_dirs_to_release.get([]).append(scratch_dir)
    return scratch_dir


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tallymart-")
