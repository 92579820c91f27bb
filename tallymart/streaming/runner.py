"""Run a single streaming query that consumes change logs and writes to a warehouse."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymart.operators.frames import union_with_label
from tallymart.plans.staging.entities import Entity
from tallymart.runtime import (
    map_concurrently,
    materialize_partitions,
    releasing_scratch,
    shuffle_cleanup,
)
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import ConcurrentWriteError, Warehouse

TRIGGER_INTERVAL = "5 minutes"
# On startup, a job compacts tables with at least this many patches (12 hours of default triggers).
MAX_PATCHES = 144
SECONDS_BETWEEN_COMPACTIONS = 24 * 3600

Step = Callable[[Warehouse, Mapping[Entity, DataFrame]], object]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeJob:
    """A job that, once started, passes each micro-batch of cleaned changes to ``steps``.

    One query reads all the logs, so steps see every entity of a batch together. Each step's writes
    are published atomically, and the checkpoint advances after the last step. A crash before then
    replays the batch, so steps must be idempotent.

    Attributes:
        name: jobs with the same name on the same warehouse share a checkpoint.
        target: the warehouse root.
        max_batch_bytes: maximum bytes read from each log per batch; defaults to all available data.
    """

    name: str
    landing: Landing
    target: str
    entities: Sequence[Entity]
    steps: Sequence[Step]
    max_batch_bytes: int | None = None

    def start(self, every: str = TRIGGER_INTERVAL) -> StreamingQuery:
        """Run at an interval, skipping triggers with no new data. Stop the query to pause the job."""
        return self._start(processingTime=every)

    def follow(self, every: str = TRIGGER_INTERVAL) -> None:
        """Run at an interval until stopped, restarting once a day to compact the tables."""
        while not (query := self.start(every)).awaitTermination(
            SECONDS_BETWEEN_COMPACTIONS
        ):
            _stop_between_batches(query)

    def run_pending(self) -> Warehouse:
        """Process all data that arrived since the last run, then stop and return the warehouse."""
        self._start(availableNow=True).awaitTermination()
        return Warehouse(self.landing.spark, self.target)

    def _start(self, **trigger_options) -> StreamingQuery:
        streams = {
            entity.name: entity.judge(
                self.landing.stream(entity.log, self.max_batch_bytes)
            )
            for entity in self.entities
        }
        columns = {name: stream.columns for name, stream in streams.items()}
        with Warehouse(self.landing.spark, self.target) as warehouse:
            compact = partial(warehouse.compact, min_patches=MAX_PATCHES)
            map_concurrently(warehouse.spark, warehouse.tables, compact)
        checkpoint_path = warehouse.stream_position(self.name)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with releasing_scratch(batch_df.sparkSession), shuffle_cleanup(
                batch_df.sparkSession
            ):
                self._process(batch_df, columns, checkpoint_path)

        return (
            union_with_label("entity", streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )

    def _process(
        self, batch_df: DataFrame, columns: Mapping[str, list[str]], position: str
    ) -> None:
        """Run the steps on a batch, materialized once per entity since steps read it repeatedly."""
        entity_dfs = materialize_partitions(batch_df, "entity")
        changes = {
            entity: entity_dfs[entity.name].selectExpr(*columns[entity.name])
            for entity in self.entities
            if entity.name in entity_dfs
        }
        if not changes:
            return
        _log.info("%s has a batch of changes to %s", self.name, ", ".join(entity_dfs))
        for step in self.steps:
            with Warehouse(batch_df.sparkSession, self.target) as warehouse:
                if warehouse.stream_position(self.name) != position:
                    raise ConcurrentWriteError(
                        f"{self.target} was reloaded; restart {self.name}"
                    )
                step(warehouse, changes)


def _stop_between_batches(query: StreamingQuery) -> None:
    def get_last_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(1)
    query.stop()
