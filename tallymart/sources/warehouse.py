"""Table storage for one environment: Parquet folders plus a manifest listing the current ones.

Parquet can't be overwritten while it is being read, so every write goes to a new folder and the
manifest is published last. Files are never deleted here: a failed job leaves the published tables
unchanged, and a DataFrame keeps reading the version it was created from.
"""

import copy
import json
import logging
import uuid
from dataclasses import asdict, dataclass, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallymart.operators.clustering import (
    SMALL_PAGE_OPTIONS,
    cluster_by_key,
    compute_key_ranges,
    in_key_ranges,
)
from tallymart.operators.joins import filter_by_keys
from tallymart.operators.patches import (
    PATCH_COLUMNS,
    make_insert_patch,
    apply_patches,
    make_replace_patch,
    make_upsert_patch,
)
from tallymart.runtime import get_input_bytes, new_scratch_path, shuffle_cleanup
from tallymart.sources.files import HadoopFileSystem
from tallymart.sources.tables import REPORTS, STATE, Table

# Computing key ranges for data skipping pays off if the key set is tiny, or if the table is many
# times larger than it. Otherwise the cost of a full scan is proportional to the key set anyway.
FEW_KEYS_BYTES, WORTH_SKIPPING = 2**15, 16
# Manifests are grouped into folders so that opening a warehouse lists only the latest folder.
MANIFESTS_PER_FOLDER = 1000
# Makes the fact table 25% smaller than the default codec does, with the same write time.
COMPRESSION = "zstd"

_log = logging.getLogger(__name__)


class MissingTableError(Exception):
    """Raised when a job needs a table that hasn't been loaded into the warehouse."""


class ConcurrentWriteError(Exception):
    """Raised when another job published first. This job published nothing and can be retried."""


@dataclass(frozen=True)
class _Stored:
    table: Table
    base: tuple[str, ...] = ()
    patches: tuple[str, ...] = ()
    loaded_in: int = 0
    changed_in: int = 0
    # (patch number, SQL predicate) for each patch written by ``replace_where``.
    conditions: tuple[tuple[int, str], ...] = ()

    @classmethod
    def from_json(cls, entry: dict) -> "_Stored":
        table = Table(**{**entry["table"], "key": tuple(entry["table"]["key"])})
        folders = {field: tuple(entry[field]) for field in ("base", "patches")}
        conditions = tuple(map(tuple, entry.get("conditions", ())))
        return cls(**{**entry, **folders, "table": table, "conditions": conditions})


class Warehouse:
    """The latest published tables under ``root``, plus this instance's pending writes.

    As a context manager it publishes those writes atomically if the block succeeds. Only one job
    may write to a warehouse at a time; its threads may write to different tables concurrently.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root or new_scratch_path(spark, "warehouse"))
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualify(root)
        manifest = self._latest_manifest()
        self.version: int = manifest.get("version", 0)
        self.environment: str = manifest.get("environment", "dev")
        self._load_id: str = manifest.get("load_id", "initial")
        self._stored = {
            entry["table"]["name"]: _Stored.from_json(entry)
            for entry in manifest.get("tables", [])
        }
        self._published = self._manifest()
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __enter__(self) -> "Warehouse":
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None:
            self.publish()

    def __contains__(self, table: Table) -> bool:
        return table.name in self._stored

    @property
    def tables(self) -> list[Table]:
        return [stored.table for stored in self._stored.values()]

    @property
    def next_version(self) -> int:
        """The version under which pending writes will be published."""
        return self.version + 1

    def table(self, name: str) -> Table:
        """Return the definition of a stored table."""
        if name not in self._stored:
            raise MissingTableError(f"{name} has not been loaded into {self.root}")
        return self._stored[name].table

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows matching the distinct keys in ``among``.

        A state-layer table reads as empty until its first write.
        """
        return self._rows(table, among, only_live=True).drop(*PATCH_COLUMNS)

    def read_marked(
        self, table: Table, flag_column: str, since: "Warehouse"
    ) -> DataFrame:
        """Read the table, with ``flag_column`` marking rows patched in after snapshot ``since``."""
        is_newer = expr(f"coalesce(_patch, 0) > {len(since._find(table).patches)}")
        df = self._rows(table, None, only_live=True)
        return df.withColumn(flag_column, is_newer).drop(*PATCH_COLUMNS)

    def read_versions(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Read the table, including rows superseded since the last compaction.

        Cheaper than ``read``. Use it for tables without deletes when the caller deduplicates to
        the latest version anyway.
        """
        return self._rows(table, among, only_live=False).drop(*PATCH_COLUMNS)

    def snapshot(self) -> "Warehouse":
        """Return a point-in-time view for reading that is unaffected by later writes."""
        snapshot = copy.copy(self)
        snapshot._stored = dict(self._stored)
        return snapshot

    def loaded_in(self, table: Table) -> int:
        """Return the version in which the table was last fully overwritten."""
        return self._find(table).loaded_in

    def changed_in(self, table: Table) -> int:
        """Return the version in which the table was last overwritten or patched."""
        return self._find(table).changed_in

    def declare(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        self._stored.setdefault(table.name, _Stored(table))

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return its stored contents."""
        self._set_base(table, self._save_whole(table, table.conform(rows)))
        return self.read(table)

    def write_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a reports-layer table, taking its schema from ``rows``."""
        return self.write(Table.like(name, REPORTS, rows), rows)

    def attach(self, table: Table, path: str) -> None:
        """Register the files at ``path`` as an external table, without copying them."""
        self._set_base(table, HadoopFileSystem(self.spark, path).qualify(path))

    def copy_from(self, other: "Warehouse", table: Table) -> None:
        """Copy a table from another warehouse into a single folder of plain Parquet."""
        # The table's metadata holds versions of the other warehouse, which later writes must exceed.
        self.version = max(self.version, other.version)
        stored = other._find(table)
        # Without patches, the files are already sorted by key.
        save = self._save_whole if stored.patches else self._save
        folder = save(table, other.read(table))
        self._stored[table.name] = replace(
            stored, base=(folder,), patches=(), conditions=()
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self._add_patch(table, make_insert_patch(rows))

    def upsert(
        self, table: Table, rows: DataFrame, delete_if: str = "false"
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key; those matching ``delete_if`` are deletes.

        Returns the upserted rows as stored.
        """
        return self._add_patch(table, make_upsert_patch(rows, delete_if))

    def replace_keys(self, table: Table, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Delete rows matching the distinct ``keys``, insert ``rows`` and return them as stored."""
        return self._add_patch(table, make_replace_patch(keys, table.conform(rows)))

    def replace_where(self, table: Table, condition: str, rows: DataFrame) -> DataFrame:
        """Delete rows matching a SQL predicate, insert ``rows`` and return them as stored.

        Readers apply these deletes with a filter, whereas deletes by key require a join.
        """
        inserted_df = self.append(table, rows)
        stored = self._find(table)
        conditions = (*stored.conditions, (len(stored.patches), condition))
        self._stored[table.name] = replace(stored, conditions=conditions)
        return inserted_df

    def drop(self, *tables: Table) -> None:
        """Remove tables from the manifest without deleting their files."""
        for table in tables:
            self._stored.pop(table.name, None)

    def compact(self, table: Table, min_patches: int = 1) -> None:
        """Rewrite a patched table as a single folder of plain Parquet, so reads need no join."""
        if len(self._find(table).patches) >= min_patches:
            self.copy_from(self, table)

    def stream_position(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/_streams/{self._load_id}/{job_name}"

    def rewind_streams(self) -> None:
        """Reset streaming checkpoints so that jobs replay the logs, as required after a reload."""
        self._load_id = uuid.uuid4().hex

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and failed runs, for a retention policy to remove."""
        referenced_paths = {
            self._path(folder)
            for stored in self._stored.values()
            for folder in stored.base + stored.patches
        }
        folders = self._files.glob(f"{self.root}/[a-z]*/*/v[0-9]*-*")
        return [folder for folder in folders if folder not in referenced_paths]

    def publish(self) -> None:
        """Atomically commit pending writes, making them visible to other readers."""
        manifest = self._manifest()
        if manifest == self._published:
            return
        version = self.next_version
        content = json.dumps({"version": version, **manifest}, indent=1)
        folder = f"{self.root}/_manifests/{version // MANIFESTS_PER_FOLDER:07d}"
        try:
            self._files.create_text(f"{folder}/{version:010d}.json", content)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed while this job ran"
            ) from error
        self.version, self._published = version, manifest
        _log.info("published version %d of %s", version, self.root)

    def _latest_manifest(self) -> dict:
        for folder in reversed(self._files.glob(f"{self.root}/_manifests/*")):
            if latest_path := self._files.last_match(f"{folder}/*.json"):
                return json.loads(self._files.read_text(latest_path))
        return {}

    def _manifest(self) -> dict:
        tables = [asdict(self._stored[name]) for name in sorted(self._stored)]
        return {
            "environment": self.environment,
            "load_id": self._load_id,
            "tables": tables,
        }

    def _find(self, table: Table) -> _Stored:
        if table.layer == STATE and table not in self:
            return _Stored(table)
        return self._stored[self.table(table.name).name]

    def _rows(
        self, table: Table, among: DataFrame | None, only_live: bool
    ) -> DataFrame:
        """Read the table and its patch columns in one scan, with data skipping where possible."""
        stored = self._find(table)
        if not stored.base + stored.patches:
            return table.empty(self.spark)
        df = self._scan(table, stored.base + stored.patches)
        range_filter = lit(True)
        if among is not None:
            is_small_key_set = get_input_bytes(among) < max(
                FEW_KEYS_BYTES, get_input_bytes(df) / WORTH_SKIPPING
            )
            if is_small_key_set and table.cluster in among.columns:
                range_filter = in_key_ranges(
                    table.cluster, compute_key_ranges(among, table.cluster)
                )
            df = filter_by_keys(df.filter(range_filter), among)
        if not only_live:
            return df
        keyed_patches = dict(enumerate(stored.patches, 1))
        for patch_number, condition in stored.conditions:
            df = df.filter(
                f"coalesce(_patch, 0) >= {patch_number} OR ({condition}) IS NOT TRUE"
            )
            del keyed_patches[patch_number]
        if not (table.key and keyed_patches):
            return df
        patches_df = self._scan(table, tuple(keyed_patches.values()))
        if table.cluster in table.key:
            patches_df = patches_df.filter(range_filter)
        return apply_patches(df, patches_df, table.key)

    def _path(self, folder: str) -> str:
        return folder if urlparse(folder).scheme else f"{self.root}/{folder}"

    def _scan(self, table: Table, folders: tuple[str, ...]) -> DataFrame:
        """Return a memoized scan. Folders are immutable, so their files are listed only once."""
        if folders not in self._scans:
            extended_table = replace(table, columns={**table.columns, **PATCH_COLUMNS})
            reader = self.spark.read.schema(extended_table.schema)
            self._scans[folders] = reader.parquet(*map(self._path, folders))
        return self._scans[folders]

    def _save_whole(self, table: Table, rows: DataFrame) -> str:
        return self._save(
            table, cluster_by_key(rows, table.cluster) if table.cluster else rows
        )

    def _save(self, table: Table, rows: DataFrame) -> str:
        folder = (
            f"{table.layer}/{table.name}/v{self.next_version}-{uuid.uuid4().hex[:12]}"
        )
        writer = (
            rows.write.options(**SMALL_PAGE_OPTIONS) if table.cluster else rows.write
        )
        with shuffle_cleanup(rows.sparkSession):
            writer.parquet(self._path(folder), compression=COMPRESSION)
        _log.info("wrote %s", self._path(folder))
        return folder

    def _set_base(self, table: Table, folder: str) -> None:
        version = self.next_version
        self._stored[table.name] = _Stored(
            table, (folder,), loaded_in=version, changed_in=version
        )

    def _add_patch(self, table: Table, patch_df: DataFrame) -> DataFrame:
        stored = self._find(table)
        numbered_df = patch_df.withColumn("_patch", lit(len(stored.patches) + 1))
        conformed_df = table.conform(numbered_df, *PATCH_COLUMNS)
        sorted_df = (
            conformed_df.sortWithinPartitions(table.cluster)
            if table.cluster
            else conformed_df
        )
        folder = self._save(table, sorted_df)
        patches = (*stored.patches, folder)
        self._stored[table.name] = replace(
            stored, patches=patches, changed_in=self.next_version
        )
        return self._scan(table, (folder,)).filter("NOT _deleted").drop(*PATCH_COLUMNS)
