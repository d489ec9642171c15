"""Test data builders. All names, amounts and corrupted values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillbook.model import MODEL, Field, TableSpec

_ARRIVAL_TIME = datetime(2025, 6, 1, 12)


def make_valid_row(table: str, **values) -> dict:
    """Build a valid row with ``values`` as overrides, parsing decimal and date strings."""
    defaults = {
        "long": 1,
        "integer": 1,
        "decimal": "1",
        "date": "2025-01-01",
        "boolean": True,
    }
    parsers = {"decimal": Decimal, "date": date.fromisoformat}
    row = {"received_at": values.get("received_at", _ARRIVAL_TIME)}
    for field in MODEL[table].fields:
        type_name = field.type.typeName()
        value = values.get(
            field.name,
            field.values[0] if field.values else defaults.get(type_name, "any"),
        )
        row[field.name] = (
            parsers.get(type_name, str)(value) if isinstance(value, str) else value
        )
    return row


def make_rows(table: str, columns: str, *rows: tuple) -> list[dict]:
    """Build rows from valid defaults, overriding the space-separated ``columns``."""
    return [
        make_valid_row(table, **dict(zip(columns.split(), row, strict=True)))
        for row in rows
    ]


def record(
    record_id: int, table: str | None, payload: dict | str | None, minute: int = 0
) -> dict:
    """Build a change feed record."""
    return {
        "record_id": record_id,
        "table_name": table,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "changed_at": datetime(2026, 1, 1) + timedelta(minutes=minute),
    }


def make_payload(table: str, exclude: str = "", **overrides: str | None) -> dict:
    """Build a valid payload, then drop the ``exclude`` columns and apply ``overrides``."""
    row = make_valid_row(table)
    fields = {
        name: str(row[name])
        for name in MODEL[table].columns
        if name not in exclude.split()
    }
    return fields | overrides


def make_small_dataset() -> dict[str, list[dict]]:
    """Build an eight-order dataset.

    Covers duplicate names, a fully discounted order, an order with no lines and half-cent amounts.
    """
    return {
        "stores": make_rows(
            "stores",
            "store_id name",
            (1, "Central"),
            (2, "North"),
            (3, "Central"),
            (4, "South"),
        ),
        "customers": make_rows(
            "customers",
            "customer_id segment",
            *enumerate(["VIP", "regular", "regular", "new", "regular"], start=1),
        ),
        "categories": make_rows(
            "categories",
            "category_id name department",
            (1, "Audio", "Tech"),
            (2, "Phones", "Tech"),
            (3, "Kitchen", "Home"),
            (4, "Samples", "Promo"),
        ),
        "products": make_rows(
            "products",
            "product_id name category_id unit_cost",
            (1, "Headset", 1, "60.00"),
            (2, "Phone", 2, "300.00"),
            (3, "Pan", 3, "12.00"),
            (4, "Headset", 2, "20.00"),
            (5, "Sticker", 4, "1.00"),
        ),
        "sales_orders": make_rows(
            "sales_orders",
            "order_id customer_id store_id order_date status channel",
            (1, 1, 1, "2025-01-05", "completed", "store"),
            (2, 1, 2, "2025-01-31", "completed", "online"),
            (3, 2, 3, "2025-02-01", "completed", "store"),
            (4, 3, 2, "2025-02-10", "returned", "online"),
            (5, 4, 1, "2025-02-11", "pending", "store"),
            (6, 4, 4, "2025-02-12", "cancelled", "online"),
            (7, 3, 1, "2025-02-20", "completed", "store"),
            (8, 2, 2, "2025-04-02", "completed", "online"),
        ),
        "order_lines": make_rows(
            "order_lines",
            "line_id order_id product_id quantity unit_price discount_pct",
            (1, 1, 1, 2, "100.00", "10.00"),
            (2, 1, 3, 1, "10.05", "50.00"),
            (3, 2, 2, 1, "500.00", "0.00"),
            (4, 3, 4, 3, "50.00", "12.50"),
            (5, 3, 3, 1, "10.05", "50.00"),
            (6, 4, 2, 2, "500.00", "0.00"),
            (7, 5, 1, 1, "100.00", "0.00"),
            (8, 6, 1, 1, "100.00", "0.00"),
            (9, 8, 5, 4, "2.00", "100.00"),
        ),
        "payments": make_rows(
            "payments", "payment_id order_id amount", (1, 1, "185.03")
        ),
        "refunds": make_rows(
            "refunds",
            "refund_id order_id product_id refund_date amount",
            (1, 4, 2, "2025-02-15", "500.00"),
            (2, 4, 2, "2025-03-03", "500.00"),
        ),
        "inventory": make_rows(
            "inventory",
            "product_id store_id on_hand min_stock",
            *[(1, 1, 2, 5), (2, 1, 5, 5), (1, 3, 0, 1), (3, 2, 1, 4), (3, 4, 9, 4)],
        ),
        "campaigns": make_rows(
            "campaigns",
            "campaign_id campaign_type budget",
            *[
                (1, "email", "100"),
                (2, "email", "50"),
                (3, "SMS", "80"),
                (4, "social", "70"),
            ],
        ),
        "campaign_contacts": make_rows(
            "campaign_contacts",
            "campaign_id customer_id responded",
            *[(1, 1, True), (1, 2, False), (1, 3, True), (2, 1, False), (3, 4, False)],
        ),
        "incoming_rows": [],
    }


_TABLE_SIZES = {
    "stores": 10,
    "customers": 40,
    "employees": 8,
    "categories": 8,
    "suppliers": 6,
    "products": 60,
    "campaigns": 20,
    "sales_orders": 400,
    "order_lines": 1500,
    "payments": 500,
    "refunds": 300,
    "inventory": 500,
    "campaign_contacts": 500,
}
# Duplicate and near-duplicate names, plus two characters whose UTF-16 and code point orders differ.
_NAMES = ["North", "north", "North ", "", "Café", "Café", 'a"b\nc', "\U0001f6d2", "～"]
_AMOUNTS = ["0.01", "1.05", "5.00", "10.05", "10.05", "20.00"]
# Dates on either side of the jobs' default reference dates and window boundaries.
_BOUNDARY_DATES = [
    "2025-12-31",
    "2026-01-01",
    "2025-10-02",
    "2025-10-03",
    "2025-07-04",
    "2025-07-05",
]
_MALFORMED_STRINGS = [
    "",
    "2.7",
    "1e3",
    "+-1",
    "2025",
    "2025-02-30",
    "y",
    "7\n",
    "٣",
    ".5",
    "9" * 30,
]


class _DirtyDataGenerator:
    """Samples from small value pools to make ties common, and injects some invalid values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = {
            name: [*range(1, size - 1), -7, 2**40]
            for name, size in _TABLE_SIZES.items()
        }

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def is_filled(self, spec: TableSpec, field: Field) -> bool:
        return field.name in spec.key or self.sometimes(0.97)

    def value(self, field: Field):
        choice = self.random.choice
        type_name = field.type.typeName()
        is_dirty = self.sometimes(0.04)
        if field.parent:
            return (
                999
                if is_dirty
                else 1 if self.sometimes(1 / 3) else choice(self.ids[field.parent])
            )
        if field.values:
            valid = choice([*field.values, field.values[1], field.values[1]])
            return (
                choice([valid.upper(), f"{valid} ", "", "both"]) if is_dirty else valid
            )
        if type_name == "string":
            valid = _NAMES + list("abcdefgh") if field.name == "name" else _NAMES[:3]
            return (
                "\U0001f6d2" * (field.max_length + choice([0, 1]))
                if is_dirty
                else choice(valid)
            )
        if type_name == "date":
            if self.sometimes(0.15):
                return date.fromisoformat(choice(_BOUNDARY_DATES))
            return date(2025, 12, 31) - timedelta(15 * self.random.randrange(45))
        if field.name == "discount_pct":
            candidates = (
                ["-5", "100.01", "999.99"] if is_dirty else ["0", "50", "90", "100"]
            )
            return Decimal(choice(candidates))
        if type_name == "decimal":
            return Decimal(
                choice(["0", "-4.99", "99999999.99"] if is_dirty else _AMOUNTS)
            )
        if type_name == "integer":
            return choice([0, -2, 1000]) if is_dirty else self.random.randint(1, 6)
        return self.sometimes(0.5)

    def row(self, table: str, serial_id: int) -> dict:
        spec = MODEL[table]
        row = {
            field.name: self.value(field) if self.is_filled(spec, field) else None
            for field in spec.fields
        }
        if spec.serial_key:
            row[spec.serial_key] = serial_id
        hours = 84 * self.random.randint(-4, 2)
        seconds = self.random.choice([0, 0, 1])
        received_at = datetime(2025, 12, 1) + timedelta(hours=hours, seconds=seconds)
        return row | {"received_at": received_at}

    def text(self, value) -> str | None:
        if value is None:
            return None
        if self.sometimes(0.02):
            return self.random.choice(_MALFORMED_STRINGS)
        if isinstance(value, Decimal) and self.sometimes(0.2):
            return f"{value:+.2f}5"
        return f" {value} " if self.sometimes(0.03) else str(value)

    def record(self, record_id: int) -> dict:
        table = self.random.choice(
            [*MODEL, *["sales_orders", "inventory"] * 5, "customers"]
        )
        row = self.row(
            table, self.random.choice([1] * 8 + self.ids[table][:20] + [5000, 5001])
        )
        included_columns = [
            name for name in MODEL[table].columns if self.sometimes(0.95)
        ]
        payload = json.dumps(
            {name: self.text(row[name]) for name in included_columns}
            | {"Name": "extra"}
        )
        if self.sometimes(0.04):
            truncated = payload[: self.random.randrange(len(payload))]
            payload = self.random.choice(
                [truncated, truncated, f"{payload}x", f"[{payload}]", "null", None]
            )
        if self.sometimes(0.02):
            table = self.random.choice([None, "", table.title(), "gift_cards"])
        return record(record_id, table, payload, minute=self.random.randrange(60))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 20)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))


def make_dirty_dataset(seed: int) -> dict[str, list[dict]]:
    """Build dirty tables that satisfy only the guarantees of the source extracts.

    Foreign keys are skewed: about a third of each column's values reference ID 1.
    """
    generator = _DirtyDataGenerator(seed)
    tables = {
        name: [
            make_valid_row(name),
            *(generator.row(name, serial_id) for serial_id in ids[1:]),
        ]
        for name, ids in generator.ids.items()
        if name not in ("employees", "suppliers")
    }
    for order in tables["sales_orders"][:3]:
        order["status"] = "completed"
        for product_id in generator.random.sample(generator.ids["products"], 40):
            line = generator.row("order_lines", 10_000 + len(tables["order_lines"]))
            overrides = {"order_id": order["order_id"], "product_id": product_id}
            tables["order_lines"].append(line | overrides)
    tables["incoming_rows"] = [
        generator.record(record_id) for record_id in range(1, 1500)
    ]
    for name in tables.keys() - {
        "stores",
        "customers",
        "categories",
        "products",
        "campaigns",
    }:
        generator.random.seed(f"{seed} {name}")
        tables[name] = generator.with_copies(tables[name])
    return tables
