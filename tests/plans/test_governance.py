import pytest

from tallymart.plans.governance.access import (
    AccessDeniedError,
    ensure_customers,
    read_as,
)
from tallymart.plans.governance.environments import promote, promote_environments
from tallymart.plans.incremental.curated import incremental_star_refresh
from tallymart.plans.incremental.staged import merge_stg_orders
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse
from tests.support.compare import to_multiset, collect_sorted
from tests.support.rows import (
    make_customer,
    insert,
    make_order,
    make_product,
    make_shipment,
    write_landing,
)

# Synthetic contact details, not real PII.
CONTACT = ("sam@example.org", "555-010-0000")
MASKED_PHONE = "XXX-XXX-XXXX"


@pytest.fixture(scope="module")
def customers(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("customers")
    rows = [
        make_customer("C1", email=CONTACT[0], phone=CONTACT[1]),
        make_customer("C2", email=None, phone=None),
    ]
    return ensure_customers(
        spark, write_landing(base_dir / "in", raw_customers=rows), base_dir / "dev"
    )


@pytest.mark.parametrize(
    ("role", "table", "seen"),
    [
        ("admin", "dim_customer", [(None, None), CONTACT]),
        (
            "analyst",
            "dim_customer",
            [(None, MASKED_PHONE), ("*****@example.org", MASKED_PHONE)],
        ),
        ("dev_admin", "dim_customer", [("********", MASKED_PHONE)] * 2),
        ("operations", "stg_customers", [(None, None), CONTACT]),
    ],
)
def test_read_as_masks_customer_pii_by_role(customers, role, table, seen):
    assert collect_sorted(read_as(customers, table, role), "email", "phone") == seen


def test_filter_cannot_reveal_masked_values(customers):
    assert (
        read_as(customers, "dim_customer", "analyst")
        .filter(f"email = '{CONTACT[0]}'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("role", "table"),
    [
        ("operations", "raw_customers"),
        ("analyst", "stg_customers"),
        ("intern", "dim_customer"),
        ("intern", "inventory_reconciliation"),
        ("prod_admin", "dim_customer"),
    ],
)
def test_read_as_denies_access_to_unauthorized_layers_and_environments(
    customers, role, table
):
    with pytest.raises(AccessDeniedError):
        read_as(customers, table, role)


def test_dimensions_still_refresh_after_promoting_long_lived_warehouse(
    spark, inbox, target
):
    source = write_landing(
        inbox,
        raw_products=[make_product("P1")],
        raw_orders=[make_order("O1")],
        shipment_changes=[insert(1, make_shipment("S1", "O1", warehouse_id="W7"))],
    )
    for _ in range(9):
        with Warehouse(spark, f"{target}/dev") as dev_warehouse:
            dev_warehouse.rewind_streams()
    promote_environments(spark, source, target, environments=["prod"])

    facts_df = incremental_star_refresh(spark, source, f"{target}/prod")
    assert to_multiset(facts_df, "warehouse_id").keys() == {("W7",)}


def test_corrupted_copy_is_reported_and_not_published(
    spark, customers, target, monkeypatch
):
    def copy_with_corruption(
        destination: Warehouse, origin: Warehouse, table: t.Table
    ) -> None:
        destination.write(table, origin.read(table).fillna({"email": ""}))

    monkeypatch.setattr(Warehouse, "copy_from", copy_with_corruption)
    report = promote(customers, [Warehouse(spark, target)])
    assert to_multiset(report, "row_count", "differing_rows") == {(2, 2): 3}
    assert Warehouse(spark, target).tables == []


def test_promote_rejects_same_source_and_target(spark, customers):
    with pytest.raises(ValueError, match="folder of its own"):
        promote(customers, [Warehouse(spark, customers.root)])
