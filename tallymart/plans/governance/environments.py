"""Promotion of the development warehouse to test and production."""

from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.frames import create_literal_df, union_with_label
from tallymart.operators.integrity import count_differing_rows, fingerprints
from tallymart.plans.governance.access import (
    READABLE_LAYERS,
    audit_access,
    ensure_customers,
)
from tallymart.plans.star.load import ensure_loaded
from tallymart.plans.star.reconciliation import VIEW_INPUTS, VIEW_NAME, publish_view
from tallymart.runtime import map_concurrently, new_scratch_path
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse

DEVELOPMENT = "dev"
COPIED_ENVIRONMENTS = ("test", "prod")
DATA_LAYERS = (t.RAW, t.STAGED, t.CURATED)

_REPORT_SCHEMA = {
    **t.text("environment", "table_name", "layer"),
    "row_count": "bigint",
    "differing_rows": "bigint",
}


class _TableComparison(NamedTuple):
    environment: str
    table_name: str
    layer: str
    row_count: int
    differing_rows: int


def promote(origin: Warehouse, copies: Sequence[Warehouse]) -> DataFrame:
    """Deep-copy ``origin`` to each warehouse in ``copies`` and validate every copied table.

    Existing tables in each copy are dropped. Job state is also copied so that each copy can keep
    merging changes independently. A copy that differs from ``origin`` is reported but not published.
    """
    if len({warehouse.root for warehouse in (origin, *copies)}) <= len(copies):
        raise ValueError("every environment needs a folder of its own")
    for copy in copies:
        copy.drop(*copy.tables)
        copy.rewind_streams()
    tables = [table for table in origin.tables if table.layer != t.REPORTS]
    results_by_table = map_concurrently(
        origin.spark, tables, partial(_copy_and_compare, origin, copies)
    )
    results = list(chain.from_iterable(results_by_table.values()))

    mismatched_envs = {
        result.environment for result in results if result.differing_rows
    }
    for copy in copies:
        if copy.environment not in mismatched_envs:
            copy.publish()
            if all(table in copy for table in VIEW_INPUTS):
                publish_view(copy, f"{copy.environment}_{VIEW_NAME}")
    report = [
        result
        for result in results
        if result.layer in DATA_LAYERS or result.differing_rows
    ]
    return create_literal_df(origin.spark, report, _REPORT_SCHEMA)


def promote_environments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    environments: Sequence[str] = COPIED_ENVIRONMENTS,
) -> DataFrame:
    """Copy ``<target>/dev`` to ``<target>/test`` and ``<target>/prod``, and validate the copies.

    Runs a full load first if the development warehouse is empty. Each copy's reconciliation is
    published as a view, such as prod_inventory_reconciliation.
    """
    root = target or new_scratch_path(spark, "environments")
    origin = ensure_loaded(spark, source, f"{root}/{DEVELOPMENT}")
    return promote(
        origin, [_open_environment(spark, root, name) for name in environments]
    )


def environment_role_access(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Audit the access of global and environment-scoped roles in each environment.

    Any environment missing under ``target`` is first copied from development.
    """
    root = target or new_scratch_path(spark, "environments")
    origin = ensure_customers(spark, source, f"{root}/{DEVELOPMENT}")
    copies = [_open_environment(spark, root, name) for name in COPIED_ENVIRONMENTS]
    if empty_copies := [copy for copy in copies if not copy.tables]:
        promote(origin, empty_copies)
    warehouses = {warehouse.environment: warehouse for warehouse in (origin, *copies)}
    scoped_roles = [
        f"{environment}_{role}"
        for environment in warehouses
        for role in READABLE_LAYERS
    ]
    roles = [*READABLE_LAYERS, *scoped_roles]
    audits = {
        name: audit_access(warehouse, roles) for name, warehouse in warehouses.items()
    }
    return union_with_label("environment", audits)


def _open_environment(spark: SparkSession, root: str, environment: str) -> Warehouse:
    warehouse = Warehouse(spark, f"{root}/{environment}")
    warehouse.environment = environment
    return warehouse


def _copy_and_compare(
    origin: Warehouse, copies: Sequence[Warehouse], table: t.Table
) -> list[_TableComparison]:
    """Copy ``table`` to each warehouse in ``copies`` and compare it with the original.

    Checksums need a scan but no shuffle, so the row-level diff runs only on a checksum mismatch.
    """
    for copy in copies:
        copy.copy_from(origin, table)
    dfs_by_root = {
        warehouse.root: warehouse.read(table) for warehouse in (origin, *copies)
    }
    fingerprint_rows = fingerprints(
        union_with_label("_root", dfs_by_root), "_root"
    ).collect()
    row_counts = {row["_root"]: row.row_count for row in fingerprint_rows}
    checksums = {row["_root"]: row.checksum for row in fingerprint_rows}

    def compare(copy: Warehouse) -> _TableComparison:
        row_count = row_counts.get(copy.root, 0)
        differing_rows = 0
        if checksums.get(copy.root) != checksums.get(origin.root):
            differing_rows = count_differing_rows(
                dfs_by_root[origin.root], dfs_by_root[copy.root]
            )
        return _TableComparison(
            copy.environment, table.name, table.layer, row_count, differing_rows
        )

    return [compare(copy) for copy in copies]
