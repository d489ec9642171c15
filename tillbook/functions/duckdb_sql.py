"""Shared SQL fragments for the DuckDB reference queries that compute expected job results.

Each package defines these queries, independently of Spark, in its own ``duckdb_sql`` module. Jobs
never run them; the tests compare their results with the jobs' output.
"""

from tillbook.model import Field, TableSpec

NET_AMOUNT = (
    "quantity::DECIMAL(18,0) * unit_price::DECIMAL(20,2) * (1 - discount_pct * 0.01)"
)
MONTH = "date_trunc('month', order_date)::DATE"

# Common table expressions for shared business definitions. DuckDB skips unreferenced CTEs.
COMMON_CTES = f"""
all_orders AS (SELECT DISTINCT * FROM sales_orders),
all_lines AS (SELECT DISTINCT * FROM order_lines),
all_refunds AS (SELECT DISTINCT * FROM refunds),
completed AS (SELECT * FROM all_orders WHERE status = 'completed'),
sold AS (
    SELECT o.* EXCLUDE (received_at), l.* EXCLUDE (order_id, received_at),
           {NET_AMOUNT} AS net, {MONTH} AS month, greatest(o.received_at, l.received_at) AS known_at
    FROM all_orders o JOIN all_lines l USING (order_id)
    WHERE status IN ('completed', 'returned') AND {NET_AMOUNT} IS NOT NULL
),
sales AS (SELECT * FROM sold WHERE status = 'completed'),
stock AS (
    SELECT * FROM inventory
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id
        ORDER BY restocked_on DESC NULLS LAST, on_hand DESC NULLS LAST, min_stock DESC NULLS LAST
    ) = 1
),
reached AS (
    SELECT campaign_id, customer_id, coalesce(bool_or(responded), false) AS responded
    FROM campaign_contacts GROUP BY ALL
)"""

RECORDS_CTE = """
records AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{]')
                   THEN payload END AS doc
    FROM (SELECT DISTINCT * FROM incoming_rows)
)"""


def round_to_cents(amount: str) -> str:
    """Build SQL that rounds a decimal amount to two places."""
    return f"round({amount}, 2)::DECIMAL(38,2)"


def ratio(numerator: str, denominator: str, factor: int = 1) -> str:
    """Build SQL for an exact quotient times ``factor``, rounded to two decimal places.

    Uses integer arithmetic because DuckDB performs decimal division in double precision.
    """
    num, denom = (
        f"(({operand}) * 1000000::HUGEINT)::HUGEINT"
        for operand in (numerator, denominator)
    )
    hundredths = (
        f"({200 * factor} * abs({num}) + abs({denom})) // nullif(2 * abs({denom}), 0)"
    )
    return round_to_cents(
        f"(sign({num}) * sign({denom}) * ({hundredths}))::DECIMAL(30,0) * 0.01"
    )


def percent(part: str, total: str) -> str:
    """Build SQL for an exact percentage, rounded to two decimal places."""
    return ratio(part, total, 100)


def has_field(field: Field) -> str:
    """Build SQL that checks whether a record's JSON payload contains the field."""
    return f"list_contains(json_keys(doc), '{field.name}')"


def extract_field_text(field: Field) -> str:
    """Build SQL that extracts a field as text, using its default if the key is missing."""
    text = f"(doc ->> '{field.name}')"
    return (
        f"if({has_field(field)}, {text}, '{field.default}')" if field.default else text
    )


def parse_field_value(field: Field) -> str:
    """Build SQL that parses a field as its declared type, yielding null if parsing fails."""
    text = extract_field_text(field)
    data_type = field.type.simpleString()
    if data_type == "string":
        return f"(CASE WHEN length({text}) <= {field.max_length} THEN {text} END)"
    trimmed = f"trim({text}, ' ')"
    if data_type == "boolean":
        return f"""(CASE WHEN lower({trimmed}) IN ('true', 't', 'yes', '1') THEN true
                         WHEN lower({trimmed}) IN ('false', 'f', 'no', '0') THEN false END)"""
    patterns = {"date": r"\d{4}-\d\d-\d\d", "int": r"[-+]?\d+", "bigint": r"[-+]?\d+"}
    pattern = patterns.get(data_type, r"[-+]?\d+(\.\d+)?")
    return f"""(CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000-%'
                     THEN try_cast({trimmed} AS {data_type}) END)"""


def select_parsed_records(spec: TableSpec) -> str:
    """Build a subquery over ``records`` with a table's typed columns and an ``unreadable`` flag."""
    columns = ", ".join(
        f"{parse_field_value(field)} AS {field.name}" for field in spec.fields
    )
    has_parse_error = " OR ".join(
        f"({extract_field_text(field)} IS NOT NULL AND {parse_field_value(field)} IS NULL)"
        for field in spec.fields
    )
    return f"""(SELECT record_id, table_name, changed_at, doc, {columns}, {has_parse_error} AS unreadable
                FROM records WHERE table_name = '{spec.name}')"""


def select_latest_valid_records(spec: TableSpec) -> str:
    """Build a subquery over ``records`` that selects the latest valid record for each key."""
    return f"""(SELECT {", ".join(spec.columns)} FROM {select_parsed_records(spec)}
                WHERE NOT unreadable AND {" AND ".join(rule.condition for rule in spec.rules())}
                QUALIFY row_number() OVER (
                    PARTITION BY {", ".join(spec.key)} ORDER BY changed_at DESC, record_id DESC
                ) = 1)"""
