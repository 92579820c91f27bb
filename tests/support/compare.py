"""Helpers for order-insensitive row comparison and for running the SQL definitions in DuckDB."""

from collections import Counter
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallymart import sql_definitions
from tallymart.runtime import map_concurrently
from tallymart.sources.warehouse import Warehouse

# Maps each staged table to the SQL definition it should match once all change logs are merged.
MERGED_TABLES = {
    name: f"merge_{name}"
    for name in ("stg_orders", "stg_shipments", "stg_inventory", "stg_events")
}
# The same mapping for the tables that track keys awaiting a star schema refresh.
PENDING_TABLES = {
    "pending_orders": "changed_orders",
    "pending_products": "changed_products",
}


def run_sql(query: str, landing_dir: str) -> pa.Table:
    """Run a DuckDB query that can reference the landing tables and any SQL definition."""
    with duckdb.connect() as connection:
        for path in Path(landing_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql_definitions.prepend_ctes(query)).to_arrow_table()


def run_sql_definition(name: str, landing_dir: str) -> pa.Table:
    """Run the named SQL definition and return its rows."""
    return run_sql(f"SELECT * FROM {name}", landing_dir)


def read_stored_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a warehouse table by name."""
    return warehouse.read(warehouse.table(name))


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each row, keyed by a tuple of ``columns`` (default: all)."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(to_multiset(data, *columns).elements(), key=_nulls_first_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    extra = sorted(
        (to_multiset(actual) - to_multiset(expected)).elements(), key=_nulls_first_key
    )
    missing = sorted(
        (to_multiset(expected) - to_multiset(actual)).elements(), key=_nulls_first_key
    )
    is_approx_equal = extra == [tuple(map(_approx_if_float, row)) for row in missing]
    assert (
        is_approx_equal
    ), f"{len(extra)} extra {extra[:3]}, {len(missing)} missing {missing[:3]}"


def assert_tables_match_definitions(
    warehouse: Warehouse, landing_dir: str, definitions: Mapping[str, str]
) -> None:
    """Assert that each table in ``definitions`` matches the result of its SQL definition."""
    tables = map_concurrently(
        warehouse.spark,
        definitions,
        lambda name: read_stored_table(warehouse, name).toArrow(),
    )
    for name, definition in definitions.items():
        assert_same_rows(tables[name], run_sql_definition(definition, landing_dir))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return list(zip(table.column_names, table.schema.types))


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
