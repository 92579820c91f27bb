"""Export of the star schema and reconciliation as plain Parquet for downstream consumers.

Each table has the stable path ``<location>/<table>``. A new export is fully written to a temporary
directory before being swapped in, so a failed write leaves the previous export intact. As in the
warehouse, nothing is deleted: replaced data moves to ``<location>/_replaced``, which Parquet readers
ignore, and cleanup is left to a retention policy.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from tallymart.operators.frames import union_with_label
from tallymart.plans.governance.access import read_as
from tallymart.plans.incremental.curated import refresh_from_logs
from tallymart.plans.star.load import build_control_aggregates, run_full_load
from tallymart.plans.star.reconciliation import VIEW_NAME
from tallymart.runtime import map_concurrently, materialize, shuffle_cleanup
from tallymart.sources import tables as t
from tallymart.sources.files import HadoopFileSystem
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import COMPRESSION, Warehouse

EXPORTED_TABLES = (*(table.name for table in t.CURATED_TABLES), VIEW_NAME)
# Column summed as each table's control total, to check that the export is complete.
CONTROL_COLUMNS = {
    t.DIM_PRODUCT.name: "total_stock_quantity",
    t.FACT_ORDER.name: "line_total",
    VIEW_NAME: "total_qty_ordered",
}


def export_star_schema(
    warehouse: Warehouse, location: str, role: str
) -> dict[str, DataFrame]:
    """Export the curated layer with the masks of ``role``, and read back the exported tables.

    Each location is restricted to one role so that earlier exports there can't leak masked values.
    """
    spark = warehouse.spark
    fs = HadoopFileSystem(warehouse.spark, location)
    tables = {name: read_as(warehouse, name, role) for name in EXPORTED_TABLES}
    _claim_export_location(fs, location, role)
    run_id = f"v{warehouse.version}-{uuid.uuid4().hex[:12]}"
    temp_paths = {name: f"{location}/_drafts/{name}-{run_id}" for name in tables}
    writers = {
        name: tables[name].write.option("compression", COMPRESSION) for name in tables
    }
    with shuffle_cleanup(spark):
        map_concurrently(
            spark, tables, lambda name: writers[name].parquet(temp_paths[name])
        )
    for name, temp_path in temp_paths.items():
        if fs.exists(f"{location}/{name}"):
            fs.move(f"{location}/{name}", f"{location}/_replaced/by-{run_id}/{name}")
        fs.move(temp_path, f"{location}/{name}")
    return map_concurrently(
        spark, tables, lambda name: spark.read.parquet(f"{location}/{name}")
    )


def export_curated(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    location: str | None = None,
    role: str = "analyst",
) -> DataFrame:
    """Export the star schema after a full load and again after a refresh; return control totals.

    Totals are read back from ``location``, which defaults to ``export`` under the warehouse root.
    """
    loaded = run_full_load(Landing(spark, source), target)
    location = location or f"{loaded.root}/export"
    initial_totals = materialize(
        _compute_control_totals(export_star_schema(loaded, location, role))
    )
    refreshed = refresh_from_logs(loaded, source)
    refreshed_totals = materialize(
        _compute_control_totals(export_star_schema(refreshed, location, role))
    )
    return union_with_label("export_run", {1: initial_totals, 2: refreshed_totals})


def _claim_export_location(fs: HadoopFileSystem, location: str, role: str) -> None:
    """Reserve ``location`` for ``role``; raise if it has another role's or unmanaged tables."""
    marker_path = f"{location}/_role"
    if not fs.exists(marker_path):
        if any(fs.exists(f"{location}/{name}") for name in EXPORTED_TABLES):
            raise FileExistsError(f"{location} holds tables that no export has written")
        fs.create_text(marker_path, role)
    elif (owner := fs.read_text(marker_path)) != role:
        raise FileExistsError(
            f"{location} holds the export for {owner}; give {role} another"
        )


def _compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    def aggregate_table(name: str) -> DataFrame:
        email_count = (
            count_distinct("email") if name == t.DIM_CUSTOMER.name else lit(None)
        )
        return tables[name].select(
            *build_control_aggregates(CONTROL_COLUMNS.get(name)),
            email_count.cast("bigint").alias("distinct_email_count"),
        )

    return union_with_label(
        "table_name", {name: aggregate_table(name) for name in tables}
    )
