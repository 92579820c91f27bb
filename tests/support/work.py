"""Capture Spark execution metrics for a block of code using a temporary event log."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from tests.support.spark import setting

_TABLE_PATH_PATTERN = re.compile(
    r"/(?:staged|curated|state)/(\w+)/v\d+-|/(\w+)\.parquet"
)


@dataclass
class ExecutionMetrics:
    """Executed physical plans, total rows read by tasks, and scan and row counts per table."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    scans: Counter = field(default_factory=Counter)
    rows_of: Counter = field(default_factory=Counter)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(60_000)
        context.listenerBus().addToEventLogQueue(listener)
        try:
            with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
                yield metrics
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "log").open(encoding="utf-8") as log_file:
            _accumulate_metrics(metrics, map(json.loads, log_file))


def _accumulate_metrics(metrics: ExecutionMetrics, events: Iterator[dict]) -> None:
    table_by_accumulator, row_counts = {}, Counter()
    for event in events:
        if "sparkPlanInfo" in event:
            table_by_accumulator.update(_scans(event["sparkPlanInfo"]))
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics.rows_read += event["Task Metrics"]["Input Metrics"]["Records Read"]
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["Name"] == "number of output rows":
                    row_counts[accumulator["ID"]] += int(accumulator["Update"])
    for accumulator_id in row_counts.keys() & table_by_accumulator.keys():
        metrics.scans[table_by_accumulator[accumulator_id]] += 1
        metrics.rows_of[table_by_accumulator[accumulator_id]] += row_counts[
            accumulator_id
        ]


def _scans(node: dict) -> Iterator[tuple[int, str]]:
    """Yield the row count accumulator ID and table name for each file scan in a plan."""
    if match := _TABLE_PATH_PATTERN.search(node["metadata"].get("Location", "")):
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"], match[1] or match[2]
    for child in node["children"]:
        yield from _scans(child)
