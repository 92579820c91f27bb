import pyarrow.parquet as pq
import pytest

from tallymart.plans.governance.access import AccessDeniedError, read_as
from tallymart.plans.governance.export import (
    EXPORTED_TABLES,
    export_curated,
    export_star_schema,
)
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, to_multiset, collect_sorted
from tests.support.rows import (
    make_customer,
    delete,
    insert,
    make_order,
    make_product,
    write_landing,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory containing a warehouse and its export, written before and after a refresh."""
    folder = tmp_path_factory.mktemp("export")
    source = write_landing(
        folder / "landing",
        raw_customers=[make_customer("C1")],
        raw_products=[make_product("P1")],
        raw_orders=[make_order("deleted"), make_order("same")],
        order_changes=[delete(1, make_order("deleted")), insert(2, make_order("new"))],
    )
    export_curated(spark, source, str(folder / "warehouse"), str(folder / "out"))
    return folder


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, str(folder / "warehouse"))


def test_export_is_idempotent_and_contains_only_current_rows(folder, warehouse):
    previous_export = {
        name: pq.read_table(folder / "out" / name) for name in EXPORTED_TABLES
    }
    assert to_multiset(previous_export["fact_order"], "order_id").keys() == {
        ("same",),
        ("new",),
    }
    export_star_schema(warehouse, str(folder / "out"), "analyst")
    for name in EXPORTED_TABLES:
        assert_same_rows(pq.read_table(folder / "out" / name), previous_export[name])
        assert_same_rows(previous_export[name], read_as(warehouse, name, "analyst"))


def test_customer_pii_is_masked_in_export_but_not_in_warehouse(folder, warehouse):
    exported_customers = pq.read_table(folder / "out/dim_customer")
    assert collect_sorted(exported_customers, "email", "phone") == [
        ("*****@example.org", "XXX-XXX-XXXX")
    ]
    assert collect_sorted(warehouse.read(t.DIM_CUSTOMER), "email") == [
        ("C1@example.org",)
    ]


def test_export_only_overwrites_previous_export_for_same_role(
    folder, warehouse, tmp_path
):
    with pytest.raises(AccessDeniedError):
        export_star_schema(warehouse, str(tmp_path), "intern")
    with pytest.raises(FileExistsError, match="for analyst"):
        export_star_schema(warehouse, str(folder / "out"), "admin")
    (tmp_path / "dim_date").mkdir()
    with pytest.raises(FileExistsError, match="no export has written"):
        export_star_schema(warehouse, str(tmp_path), "analyst")


def test_exported_facts_are_compressed_and_have_short_unique_keys(folder):
    file_metadata = [
        pq.read_metadata(path) for path in (folder / "out/fact_order").glob("*.parquet")
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}
    keys = pq.read_table(folder / "out/fact_order")["fact_order_key"].to_pylist()
    assert len(set(keys)) == len(keys) and max(map(len, keys)) == len("same-1")
