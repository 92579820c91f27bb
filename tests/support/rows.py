"""Factories for synthetic source rows with valid defaults, and helpers to write landing tables."""

import json
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.sources import tables as t

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    t.MONEY_TYPE: pa.decimal128(10, 2),
}


def make_customer(customer_id, **overrides) -> dict:
    # Names, addresses and phone numbers are synthetic test data.
    return {
        "customer_id": customer_id,
        "customer_name": "Sam Sample",
        "email": f"{customer_id}@example.org",
        "phone": "555-010-0000",
        "city": "Springfield",
        "state": "IL",
        "region": "NORTH",
        "customer_segment": "RETAIL",
    } | overrides


def make_product(product_id, price="10.00", **overrides) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "category": "Home",
        "sub_category": "Kitchen",
        "price": to_decimal(price),
    } | overrides


def make_order(order_id, total_amount="100.00", **overrides) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "order_date": "3/1/2025",
        "order_status": "PLACED",
        "total_amount": to_decimal(total_amount),
        "payment_method": "CARD",
        "channel": "WEB",
    } | overrides


def make_shipment(shipment_id, order_id, **overrides) -> dict:
    return {
        "shipment_id": shipment_id,
        "order_id": order_id,
        "warehouse_id": "W1",
        "shipment_date": "3/2/2025",
        "delivery_date": "3/5/2025",
        "shipment_status": "DELIVERED",
    } | overrides


def make_inventory(
    inventory_id, product_id, stock_quantity=20, reorder_level=10, **overrides
) -> dict:
    return {
        "inventory_id": inventory_id,
        "product_id": product_id,
        "warehouse_id": "W1",
        "stock_quantity": stock_quantity,
        "reorder_level": reorder_level,
        "last_updated": datetime(2025, 3, 1, 8),
    } | overrides


def make_event(event_id, order_id, **overrides) -> dict:
    document = {
        "event_id": event_id,
        "order_id": order_id,
        "event_type": "PAYMENT",
        "event_timestamp": "2025-03-01T10:00:00",
        "event_status": "SUCCESS",
    }
    return {"raw": json.dumps(document | overrides)}


def make_change(change_id: int, change_type: str, row: dict, **header) -> dict:
    return {
        "change_id": change_id,
        "committed_at": datetime(2025, 3, 26, 12),
        "change_type": change_type,
        "is_update": False,
        **header,
        **row,
    }


def insert(change_id: int, row: dict, **header) -> dict:
    return make_change(change_id, "INSERT", row, **header)


def delete(change_id: int, row: dict, **header) -> dict:
    return make_change(change_id, "DELETE", row, **header)


def update(change_id: int, old_row: dict, new_row: dict, **header) -> list[dict]:
    """Return an update as a DELETE/INSERT pair with IDs ``change_id`` and ``change_id + 1``."""
    header["is_update"] = True
    return [
        delete(change_id, old_row, **header),
        insert(change_id + 1, new_row, **header),
    ]


def to_decimal(amount: str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def write_landing(landing_dir: Path, **rows: list[dict]) -> str:
    """Create a landing directory with the given rows per table name. Other tables are empty."""
    append_to_landing(
        landing_dir, **({table.name: [] for table in t.LANDING_TABLES} | rows)
    )
    return str(landing_dir)


def append_to_landing(landing_dir: Path | str, **rows: list[dict]) -> None:
    """Append one Parquet file to each of the named tables in a landing directory."""
    tables_by_name = {table.name: table for table in t.LANDING_TABLES}
    for name, records in rows.items():
        arrow_types = {
            column: _ARROW_TYPES[dtype]
            for column, dtype in tables_by_name[name].columns.items()
        }
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_path = Path(landing_dir, f"{name}.parquet", "_draft")
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(records, pa.schema(arrow_types)), temp_path)
        temp_path.rename(temp_path.with_name(f"part-{uuid.uuid4().hex}.parquet"))
