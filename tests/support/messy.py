"""A small dataset with frequent data quality issues and a hot key in about a third of the rows.

All data is synthetic, including the personal data and the corrupted text.
"""

import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from tallymart.sources.tables import CHANGE_LOGS
from tests.support import rows

CORRUPTION_RATE = 0.12

EDGE_CASE_IDS = (None, "", " ", "é", "\U0001f600", "￮", "7", "x-1")
INVALID_DATES = (
    None,
    "",
    "soon",
    "2/30/2025",
    "2/29/2025",
    "13/1/2025",
    "0/1/2025",
    "1/1/0000",
)
MALFORMED_DATES = (
    "2025-03-01",
    " 3/1/2025",
    "3/1/2025\n",
    "3/1/25",
    "003/1/2025",
    "٣/١/٢٠٢٥",
)
OUT_OF_RANGE_DATES = (
    "12/31/2024",
    "4/1/2025",
    "2/29/2024",
    "1/1/0001",
    "10/10/1582",
    "12/31/9999",
)
EDGE_CASE_DATES = (*INVALID_DATES, *MALFORMED_DATES, *OUT_OF_RANGE_DATES, "3/1/20250")

INVALID_TIMESTAMPS = (
    None,
    "",
    "2025-02-30T10:00:00",
    "2025-03-01T24:00:00",
    "2025-03-01T10:00:60",
)
MALFORMED_TIMESTAMPS = (
    "noon",
    "2025-03-01",
    "2025-03-01T10:00:00+01:00",
    "2025-03-01t10:00:00",
)
UNUSUAL_TIMESTAMPS = (
    "2025-03-09 02:30:00",
    "2025-03-01T10:00:00.9999999Z",
    "1500-03-01 10:00:00.5",
)
EDGE_CASE_TIMESTAMPS = (
    *INVALID_TIMESTAMPS,
    *MALFORMED_TIMESTAMPS,
    *UNUSUAL_TIMESTAMPS,
    "2025-3-1 1:0:0",
    1740823200,
)

EDGE_CASE_CODES = (None, "", "  ", "\tWEB", "café", " APP", "x" * 40, "PROCESSING")
EDGE_CASE_AMOUNTS = (
    None,
    "0.00",
    "-10.00",
    "0.01",
    "99999999.99",
    "-99999999.99",
    "499.50",
    "99.99",
)
EDGE_CASE_QUANTITIES = (None, -1, 0, 2**31 - 1, -(2**31))
INVALID_EMAILS = (None, "", "nobody", "a.b@localhost", "********")
UNUSUAL_EMAILS = ("@example.org", "@@.", "a@b@example.org", "line\nbreak@example\n.org")
EDGE_CASE_EMAILS = (
    *INVALID_EMAILS,
    *UNUSUAL_EMAILS,
    "*****@example.org",
    " USER1@EXAMPLE.ORG ",
)
EDGE_CASE_PHONES = (None, "", "n/a", "9" * 18, "9" * 19, "0012", "12 ", "١٢٣")
EDGE_CASE_DOCUMENTS = (
    None,
    "",
    "null",
    "42",
    "plain text",
    "{}",
    '{"event_id": "E1", "order_id": "O',
    '[{"event_id": "E1"}]',
    '{"event_id": "E1"},',
    '{"event_id": "E1"} trailing',
    '{"event_id": "E1"}{"event_id": "E2"}',
    "{'event_id': 'E1'}",
    '{"EVENT_ID": "E1", "nested": {"event_id": "E2", "order_id": "O1"}}',
    '{"event_id": true, "order_id": [1,2], "event_type": {"a":1}}',
)


class MessyDataGenerator:
    """Generate rows for all landing tables, deterministically for a given seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        orders = self._table(self._order, 500)
        shipments = self._table(self._shipment, 450)
        inventory = self._table(self._stock, 150)
        events = self._table(self._event, 400)
        customers = self._table(self._customer, 90)
        products = self._table(self._product, 50)
        return {
            "raw_customers": customers,
            "raw_products": products,
            "raw_orders": orders,
            "raw_shipments": shipments,
            "raw_inventory": inventory,
            "raw_events_json": events,
            "raw_customers_next": customers[20:] + self._table(self._customer, 30),
            "raw_products_next": products[15:] + self._table(self._product, 20),
            "order_changes": self._log(orders, self._order),
            "shipment_changes": self._log(shipments, self._shipment),
            "inventory_changes": self._log(inventory, self._stock),
            "event_changes": self._log(events, self._event),
            "order_promises": self._numbered("promise_id", self._promise, 500),
            "sales_lines": self._numbered("line_id", self._line, 900),
            "supply_terms": self._numbered("terms_id", self._terms, 150),
        }

    def _numbered(
        self, id_column: str, row_factory: Callable[[], dict], num_rows: int
    ) -> list[dict]:
        ids = iter(range(2**40, 2**41))
        return self._table(lambda: {id_column: next(ids), **row_factory()}, num_rows)

    def _table(self, row_factory: Callable[[], dict], num_rows: int) -> list[dict]:
        records = [row_factory() for _ in range(num_rows)]
        return records + self._random.choices(records, k=num_rows // 10)

    def _log(
        self, existing_rows: list[dict], row_factory: Callable[[], dict]
    ) -> list[dict]:
        changes = []
        for i in range(150):
            committed_at = datetime(2025, 3, 26) + timedelta(
                hours=i // 3 * 3, minutes=i % 3 * 2.5
            )
            old_row = self._random.choice(existing_rows)
            new_row = row_factory()
            operations = (
                [rows.insert(i * 3, new_row, committed_at=committed_at)],
                [rows.delete(i * 3, old_row, committed_at=committed_at)],
                rows.update(i * 3, old_row, new_row, committed_at=committed_at),
            )
            changes += self._random.choice(operations)
        changes += self._random.choices(changes, k=20)
        self._random.shuffle(changes)
        return changes

    def _customer(self) -> dict:
        return rows.make_customer(
            self._id("C", 70),
            customer_name=self._usually(
                "Sam Sample", (None, "", "名前\n'x'", "\U0001f600" * 101)
            ),
            email=self._usually(
                f"user{self._random.randrange(70)}@example.org", EDGE_CASE_EMAILS, 0.3
            ),
            phone=self._usually(
                str(self._random.randrange(10**10)), EDGE_CASE_PHONES, 0.3
            ),
            city=self._usually(f"City {self._random.randrange(20)}", EDGE_CASE_CODES),
            state=self._code("IL", "TX"),
            region=self._code("NORTH", "SOUTH"),
            customer_segment=self._code("RETAIL", "TRADE"),
        )

    def _product(self) -> dict:
        price = self._random.choice(("10.00", "49.99", "50.00", "249.01"))
        return rows.make_product(
            self._id("P", 35),
            self._usually(price, EDGE_CASE_AMOUNTS, 0.4),
            product_name=self._usually(
                f" Item {self._random.randrange(40)} ", EDGE_CASE_CODES
            ),
            category=self._code("Home", "Garden"),
            sub_category=self._code("Tools", "Lamps"),
        )

    def _order(self) -> dict:
        return rows.make_order(
            self._id("O", 300),
            self._usually(
                f"{self._random.randrange(600_000) / 100:.2f}", EDGE_CASE_AMOUNTS
            ),
            customer_id=self._id("C", 75),
            order_date=self._date(0),
            order_status=self._code(
                "PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"
            ),
            payment_method=self._code("CARD", "CASH"),
            channel=self._code("WEB", "STORE"),
        )

    def _shipment(self) -> dict:
        return rows.make_shipment(
            self._id("S", 350),
            self._id("O", 320),
            warehouse_id=self._id("W", 5),
            shipment_date=self._date(5),
            delivery_date=self._date(10),
            shipment_status=self._code("DELIVERED", "IN_TRANSIT"),
        )

    def _stock(self) -> dict:
        last_updated = datetime(2025, 1, 1) + timedelta(
            hours=self._random.randrange(1500)
        )
        return rows.make_inventory(
            self._id("I", 150),
            self._id("P", 40),
            self._usually(
                self._random.choice((0, 1, 10, 30, 31, 50, 51, 500)),
                EDGE_CASE_QUANTITIES,
            ),
            self._usually(self._random.choice((5, 10, 200)), EDGE_CASE_QUANTITIES),
            warehouse_id=self._id("W", 6),
            last_updated=self._usually(
                last_updated, (None, datetime(1500, 3, 1), datetime.max)
            ),
        )

    def _event(self) -> dict:
        day = self._random.randint(1, 14)
        separator = self._random.choice("T ")
        well_formed_event = rows.make_event(
            self._usually(self._id("E", 300), (7, 8)),
            self._id("O", 320),
            event_type=self._code("PAYMENT", "PACKED"),
            event_timestamp=self._usually(
                f"2025-03-{day:02}{separator}10:00:00", EDGE_CASE_TIMESTAMPS, 0.2
            ),
            event_status=self._code("SUCCESS", "FAILED"),
            note={"event_id": "decoy", "text": json.dumps({"order_id": "O1"})},
        )
        return {"raw": self._usually(well_formed_event["raw"], EDGE_CASE_DOCUMENTS)}

    def _promise(self) -> dict:
        return {"order_id": self._id("O", 320), "promised_date": self._date(3)}

    def _line(self) -> dict:
        return {
            "order_id": self._id("O", 320),
            "product_id": self._id("P", 40),
            "quantity": self._usually(self._random.randint(1, 5), EDGE_CASE_QUANTITIES),
        }

    def _terms(self) -> dict:
        return {
            "product_id": self._id("P", 40),
            "warehouse_id": self._id("W", 6),
            "lead_time_days": self._usually(
                self._random.randint(1, 14), EDGE_CASE_QUANTITIES
            ),
            "ordering_cost": rows.to_decimal(self._usually("20.00", EDGE_CASE_AMOUNTS)),
            "holding_cost": rows.to_decimal(self._usually("2.00", EDGE_CASE_AMOUNTS)),
        }

    def _id(self, prefix: str, cardinality: int) -> str | None:
        number = (
            1 if self._random.random() < 0.38 else self._random.randint(2, cardinality)
        )
        return self._usually(
            f"{prefix}{number}", (*EDGE_CASE_IDS, f"{prefix.lower()}1", f"{prefix}1 ")
        )

    def _date(self, offset_days: int) -> str | None:
        day = self._random.randint(1, 12) + offset_days
        return self._usually(
            self._random.choice((f"3/{day}/2025", f"03/{day:02}/2025")), EDGE_CASE_DATES
        )

    def _code(self, *codes: str) -> str | None:
        code = self._random.choice(codes)
        return self._usually(
            self._random.choice((code, code.lower(), f" {code} ")), EDGE_CASE_CODES
        )

    def _usually(
        self,
        valid_value,
        edge_cases: Sequence,
        corruption_rate: float = CORRUPTION_RATE,
    ):
        return (
            self._random.choice(edge_cases)
            if self._random.random() < corruption_rate
            else valid_value
        )


class IncrementalLanding:
    """A messy landing directory whose change logs arrive out of order in overlapping batches."""

    deliveries = 3

    def __init__(self, landing_dir: Path):
        tables = MessyDataGenerator(seed=2).tables()
        self._logs = {log.name: tables.pop(log.name) for log in CHANGE_LOGS}
        self._pending = list(range(self.deliveries))
        self.source = rows.write_landing(landing_dir, **tables)

    def deliver_next(self) -> None:
        batch_slice = slice(self._pending.pop(), None, self.deliveries)
        changes = {name: log[batch_slice] + log[:9] for name, log in self._logs.items()}
        rows.append_to_landing(self.source, **changes)
