"""The retail data model: thirteen tables with their types, keys, defaults and validation rules.

Parquet does not enforce these constraints. All readers, checks and loads use the declarations
here, so each rule is defined only once.
"""

from dataclasses import dataclass
from enum import StrEnum
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
MONEY = DecimalType(10, 2)
INSTANT = TimestampNTZType()


class RuleKind(StrEnum):
    """Categories of row-level validation rules."""

    REQUIRED = "required"
    LENGTH = "length"
    DOMAIN = "domain"
    RANGE = "range"
    ROW = "row"


@dataclass(frozen=True)
class Rule:
    """A row-level SQL predicate. As with a ``CHECK`` constraint, false fails and null passes."""

    kind: RuleKind
    column: str
    condition: str


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``default`` is the string used for an omitted value, ``values`` lists the allowed strings
    (case-sensitive), ``bound`` is a SQL comparison, and ``parent`` is the referenced table if the
    column is a foreign key.
    """

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = True
    default: str | None = None
    values: tuple[str, ...] = ()
    bound: str | None = None
    parent: str | None = None

    @property
    def rules(self) -> list[Rule]:
        """The validation rules derived from this column definition."""
        allowed_values = ", ".join(f"'{value}'" for value in self.values)
        candidates = [
            (self.required, RuleKind.REQUIRED, f"{self.name} IS NOT NULL"),
            (
                self.max_length,
                RuleKind.LENGTH,
                f"length({self.name}) <= {self.max_length}",
            ),
            (self.values, RuleKind.DOMAIN, f"{self.name} IN ({allowed_values})"),
            (self.bound, RuleKind.RANGE, f"{self.name} {self.bound}"),
        ]
        return [
            Rule(kind, self.name, sql) for declared, kind, sql in candidates if declared
        ]


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first ``key_width`` fields form the primary key.

    Extracts of a ``stamped`` table also have ``received_at``, the time the row first arrived.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    row_rules: tuple[Rule, ...] = ()
    stamped: bool = False

    @property
    def columns(self) -> list[str]:
        """Names of the declared columns."""
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        """Names of the primary key columns."""
        return self.columns[: self.key_width]

    @property
    def serial_key(self) -> str | None:
        """The key column to generate when missing, or ``None`` for a composite key."""
        return self.columns[0] if self.key_width == 1 else None

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        """The extract schema. All columns are nullable because extracts are not yet validated."""
        schema = StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )
        return schema.add("received_at", INSTANT) if self.stamped else schema

    def field(self, name: str) -> Field:
        """Return the definition of the named column."""
        return self.fields[self.columns.index(name)]

    def rules(self, *kinds: RuleKind) -> list[Rule]:
        """Return the table's rules of the given kinds, or all rules if no kind is given."""
        rules = [rule for field in self.fields for rule in field.rules] + list(
            self.row_rules
        )
        return [rule for rule in rules if not kinds or rule.kind in kinds]


# Allowed values for the seven categorical columns.
SEGMENTS = ("VIP", "regular", "new")
ORDER_STATUSES = ("pending", "completed", "cancelled", "returned")
ORDER_CHANNELS = ("store", "online")
PAYMENT_METHODS = ("cash", "card", "transfer")
REFUND_REASONS = (
    "defective",
    "wrong item",
    "below expectations",
    "shipping damage",
    "other",
)
CAMPAIGN_TYPES = ("email", "social", "SMS", "direct discount")
CAMPAIGN_CHANNELS = ("store", "online", "both")

STORES = TableSpec(
    "stores",
    (
        Field("store_id", ID),
        Field("name", TEXT, max_length=100),
        Field("city", TEXT, max_length=100),
        Field("region", TEXT, max_length=50),
        Field("opened_on", DATE),
    ),
)
CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", ID),
        Field("name", TEXT, max_length=150),
        Field("segment", TEXT, max_length=20, values=SEGMENTS),
        Field("city", TEXT, max_length=100),
        Field("registered_on", DATE),
    ),
)
EMPLOYEES = TableSpec(
    "employees",
    (
        Field("employee_id", ID),
        Field("name", TEXT, max_length=150),
        Field("job_title", TEXT, max_length=100),
        Field("store_id", ID, parent="stores"),
        Field("salary", MONEY, bound="> 0"),
        Field("hired_on", DATE),
        Field("active", FLAG, default="true"),
    ),
)
CATEGORIES = TableSpec(
    "categories",
    (
        Field("category_id", ID),
        Field("name", TEXT, max_length=100),
        Field("department", TEXT, max_length=100),
    ),
)
SUPPLIERS = TableSpec(
    "suppliers",
    (
        Field("supplier_id", ID),
        Field("name", TEXT, max_length=150),
        Field("country", TEXT, max_length=100),
        Field("lead_time_days", INT, bound="> 0"),
        Field("rating", DecimalType(3, 1), bound="BETWEEN 1.0 AND 5.0"),
    ),
)
PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", ID),
        Field("name", TEXT, max_length=150),
        Field("category_id", ID, parent="categories"),
        Field("supplier_id", ID, parent="suppliers"),
        Field("unit_cost", MONEY, bound="> 0"),
        Field("list_price", MONEY, bound="> 0"),
    ),
)
SALES_ORDERS = TableSpec(
    "sales_orders",
    (
        Field("order_id", ID),
        Field("customer_id", ID, parent="customers"),
        Field("employee_id", ID, parent="employees"),
        Field("store_id", ID, parent="stores"),
        Field("order_date", DATE),
        Field("status", TEXT, max_length=20, values=ORDER_STATUSES),
        Field("channel", TEXT, max_length=20, values=ORDER_CHANNELS),
    ),
    stamped=True,
)
ORDER_LINES = TableSpec(
    "order_lines",
    (
        Field("line_id", ID),
        Field("order_id", ID, parent="sales_orders"),
        Field("product_id", ID, parent="products"),
        Field("quantity", INT, bound="> 0"),
        Field("unit_price", MONEY, bound="> 0"),
        Field(
            "discount_pct", DecimalType(5, 2), default="0.00", bound="BETWEEN 0 AND 100"
        ),
    ),
    stamped=True,
)
PAYMENTS = TableSpec(
    "payments",
    (
        Field("payment_id", ID),
        Field("order_id", ID, parent="sales_orders"),
        Field("method", TEXT, max_length=20, values=PAYMENT_METHODS),
        Field("amount", MONEY, bound="> 0"),
        Field("paid_on", DATE),
    ),
    stamped=True,
)
INVENTORY = TableSpec(
    "inventory",
    (
        Field("product_id", ID, parent="products"),
        Field("store_id", ID, parent="stores"),
        Field("on_hand", INT, bound=">= 0"),
        Field("min_stock", INT, bound=">= 0"),
        Field("restocked_on", DATE, required=False),
    ),
    key_width=2,
)
REFUNDS = TableSpec(
    "refunds",
    (
        Field("refund_id", ID),
        Field("order_id", ID, parent="sales_orders"),
        Field("product_id", ID, parent="products"),
        Field("refund_date", DATE),
        Field("reason", TEXT, max_length=50, values=REFUND_REASONS),
        Field("amount", MONEY, bound="> 0"),
    ),
    stamped=True,
)
CAMPAIGNS = TableSpec(
    "campaigns",
    (
        Field("campaign_id", ID),
        Field("name", TEXT, max_length=150),
        Field("campaign_type", TEXT, max_length=50, values=CAMPAIGN_TYPES),
        Field("starts_on", DATE),
        Field("ends_on", DATE),
        Field("budget", DecimalType(12, 2), bound="> 0"),
        Field("channel", TEXT, max_length=20, values=CAMPAIGN_CHANNELS),
    ),
    row_rules=(Rule(RuleKind.ROW, "ends_on", "ends_on >= starts_on"),),
)
CAMPAIGN_CONTACTS = TableSpec(
    "campaign_contacts",
    (
        Field("campaign_id", ID, parent="campaigns"),
        Field("customer_id", ID, parent="customers"),
        Field("responded", FLAG, default="false"),
    ),
    key_width=2,
)

# The change feed: each record holds a full inserted or updated row of a model table as JSON.
INCOMING_ROWS = TableSpec(
    "incoming_rows",
    (
        Field("record_id", ID),
        Field("table_name", TEXT),
        Field("payload", TEXT),
        Field("changed_at", INSTANT),
    ),
)

MODEL = {
    spec.name: spec
    for spec in (
        STORES,
        CUSTOMERS,
        EMPLOYEES,
        CATEGORIES,
        SUPPLIERS,
        PRODUCTS,
        SALES_ORDERS,
        ORDER_LINES,
        PAYMENTS,
        INVENTORY,
        REFUNDS,
        CAMPAIGNS,
        CAMPAIGN_CONTACTS,
    )
}
# Master data extracts have unique keys. Other extracts may contain duplicate rows.
MASTER_DATA = (STORES, CUSTOMERS, CATEGORIES, PRODUCTS, CAMPAIGNS)
# Employees and suppliers normally arrive only through the change feed.
FEED_ONLY = (EMPLOYEES, SUPPLIERS)
EXTRACTED = tuple(spec for spec in MODEL.values() if spec not in FEED_ONLY)
SPECS = {**MODEL, INCOMING_ROWS.name: INCOMING_ROWS}


def group_by_dependency_level(specs: list[TableSpec]) -> list[list[TableSpec]]:
    """Group tables into topological levels, placing each table after its parents in ``specs``."""
    by_name = {spec.name: spec for spec in specs}
    sorter = TopologicalSorter(
        {
            spec.name: {key.parent for key in spec.foreign_keys} & by_name.keys()
            for spec in specs
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([by_name[name] for name in sorted(ready)])
        sorter.done(*ready)
    return levels
