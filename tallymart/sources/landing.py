"""The landing directory, where the source system delivers raw tables, extracts and change logs."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.json_fields import with_json_fields
from tallymart.runtime import map_concurrently, materialize
from tallymart.sources.files import HadoopFileSystem
from tallymart.sources.tables import EVENT_FIELDS, RAW_EVENTS, RAW_TABLES, Table


class LandingError(Exception):
    """Raised when landing tables are missing or don't match their declared schema."""


class Landing:
    """Reads ``<folder>/<table>.parquet``, a file or directory, using the declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[Table, DataFrame] = {}

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table, reusing the file listing from this instance's first read of it."""
        if table not in self._opened:
            df = self.spark.read.schema(table.schema).parquet(self.path(table))
            # If two threads list the files concurrently, both use the listing cached first.
            self._opened.setdefault(table, df)
        return self._opened[table]

    def substitute(self, overrides: Mapping[Table, DataFrame]) -> "Landing":
        """Return a copy with the given tables overridden. Events must already be parsed."""
        landing = Landing(self.spark, self.folder)
        landing._opened = self._opened | {
            table: table.conform(overrides[table]) for table in overrides
        }
        if RAW_EVENTS in overrides:
            landing.events = overrides[RAW_EVENTS]
        return landing

    def stream(self, table: Table, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a file stream, with at most ``max_batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(table.schema)
        # Don't skip late-arriving files that were copied in with an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    @cached_property
    def events(self) -> DataFrame:
        """Raw events with their five fields extracted as uncleaned strings alongside the JSON."""
        return with_json_fields(self.read(RAW_EVENTS), "raw", EVENT_FIELDS)

    def parse_events_once(self) -> None:
        """Materialize the parsed events for jobs that read them more than once."""
        self.events = materialize(self.events)

    def flat(self, table: Table) -> DataFrame:
        """Read a raw table, flattening events into their five fields. Others are unchanged."""
        return (
            self.events.select(*EVENT_FIELDS)
            if table == RAW_EVENTS
            else self.read(table)
        )

    def verify(self, tables: Iterable[Table] = RAW_TABLES) -> None:
        """Raise ``LandingError`` listing every table that is missing or has a schema mismatch."""
        errors_by_table = map_concurrently(self.spark, tables, self._problems)
        errors = [
            f"{table.name} {error}"
            for table in errors_by_table
            for error in errors_by_table[table]
        ]
        if errors:
            raise LandingError(f"in {self.folder}: " + "; ".join(errors))

    def _problems(self, table: Table) -> list[str]:
        if not HadoopFileSystem(self.spark, self.folder).exists(self.path(table)):
            return ["is missing"]
        dtypes = self.spark.read.parquet(self.path(table)).dtypes
        actual_types = {name.lower(): dtype for name, dtype in dtypes}
        return [
            (
                f"has {name} as {actual_types[name]}, not {expected_type}"
                if name in actual_types
                else f"lacks column {name}"
            )
            for name, expected_type in table.columns.items()
            if actual_types.get(name) != expected_type
        ]
