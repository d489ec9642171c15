"""DuckDB reference queries that give tests the expected load, merge and report results."""

from collections.abc import Collection

from tillbook.analytics import duckdb_sql as analytics
from tillbook.functions.duckdb_sql import (
    MONTH,
    NET_AMOUNT,
    RECORDS_CTE,
    COMMON_CTES,
    round_to_cents,
    select_parsed_records,
    has_field,
    select_latest_valid_records,
    percent,
)
from tillbook.model import (
    EXTRACTED,
    FEED_ONLY,
    INVENTORY,
    MODEL,
    PRODUCTS,
    SALES_ORDERS,
    STORES,
    RuleKind,
    TableSpec,
)

_UNION = "\nUNION ALL "


def _any_sql(conditions: list[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def _validated_extract_sql(
    spec: TableSpec, looked_up: Collection[TableSpec] = EXTRACTED
) -> str:
    orphan_conditions = [
        f"{field.name} NOT IN (SELECT {field.name} FROM valid_{field.parent})"
        for field in spec.foreign_keys
        if MODEL[field.parent] in looked_up
    ]
    return f"""
    screened_{spec.name} AS MATERIALIZED (
        SELECT *, CASE
            WHEN {_any_sql([f"NOT ({rule.condition})" for rule in spec.rules()])} THEN 'bad_value'
            WHEN count(*) OVER (PARTITION BY {", ".join(spec.key)}) > 1 THEN 'bad_key'
            WHEN {_any_sql(orphan_conditions)} THEN 'orphan'
            ELSE 'loaded' END AS verdict
        FROM (SELECT DISTINCT * FROM {spec.name})
    ),
    valid_{spec.name} AS (
        SELECT * EXCLUDE (verdict) FROM screened_{spec.name} WHERE verdict = 'loaded'
    )"""


VALID_ROWS = ",".join(map(_validated_extract_sql, EXTRACTED))

LOAD_RECONCILIATION = f"WITH {VALID_ROWS} " + _UNION.join(
    f"""SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM {spec.name}) AS rows_read,
               (SELECT count(*) FROM {spec.name}) - count(*) AS copies,
               count(*) FILTER (verdict = 'bad_value') AS bad_value,
               count(*) FILTER (verdict = 'bad_key') AS bad_key,
               count(*) FILTER (verdict = 'orphan') AS orphan,
               count(*) FILTER (verdict = 'loaded') AS loaded
        FROM screened_{spec.name}"""
    for spec in EXTRACTED
)

MARGIN_OF_VALID_ROWS = f"""
WITH {VALID_ROWS},
departments AS (
    SELECT department, sum({NET_AMOUNT}) AS net, sum({NET_AMOUNT} - quantity * unit_cost) AS margin
    FROM valid_order_lines JOIN valid_sales_orders USING (order_id)
    JOIN valid_products USING (product_id) JOIN valid_categories USING (category_id)
    WHERE status = 'completed' GROUP BY 1
)
SELECT department, {round_to_cents("margin")} AS gross_margin, {percent("margin", "net")} AS margin_pct
FROM departments
"""

# Report KPIs by tab, in display order, as (indicator, label expression, measure columns).
_REPORT = {
    "commercial performance": [
        ("total_net_revenue", "NULL", ["net_revenue"]),
        ("monthly_net_revenue", "month", ["net_revenue"]),
        ("revenue_by_store", "store", ["net_revenue"]),
        ("revenue_by_category", "category", ["net_revenue"]),
        ("average_ticket_by_channel", "channel", ["average_ticket"]),
        ("top_products", "product", ["units_sold", "net_revenue"]),
    ],
    "profitability and customer": [
        ("gross_margin_by_department", "department", ["gross_margin", "margin_pct"]),
        ("monthly_refund_rate", "month", ["refunded_amount", "refund_rate_pct"]),
        ("revenue_by_segment", "segment", ["net_revenue"]),
        (
            "purchase_frequency_by_segment",
            "segment",
            ["completed_orders", "customers", "orders_per_customer"],
        ),
        ("low_stock_by_store", "store", ["products_below_minimum"]),
        (
            "campaign_efficiency",
            "campaign_type",
            ["contacts", "responses", "response_rate_pct", "cost_per_response"],
        ),
    ],
}

PUBLISHED_FIGURES = _UNION.join(
    f"""SELECT '{tab}' AS tab, '{indicator}' AS indicator, {position} AS tab_position,
               {label}::VARCHAR AS label, unnest({measures}) AS measure,
               unnest([{", ".join(f"{name}::DECIMAL(38,2)" for name in measures)}]) AS value
        FROM ({getattr(analytics, indicator.upper())})"""
    for tab, indicators in _REPORT.items()
    for position, (indicator, label, measures) in enumerate(indicators, start=1)
)


def _validated_records_sql(spec: TableSpec, prefix: str = "") -> str:
    null_conditions = [
        f"{field.name} IS NULL AND {has_field(field) if field.name == spec.serial_key else 'true'}"
        for field in spec.fields
        if field.required
    ]
    rules = spec.rules(RuleKind.DOMAIN, RuleKind.RANGE, RuleKind.ROW)
    orphan_conditions = [
        f"{field.name} NOT IN (SELECT id FROM known_{field.parent} WHERE id IS NOT NULL)"
        for field in spec.foreign_keys
    ]
    return f"""
    checked_{spec.name} AS MATERIALIZED (
        SELECT *, {spec.key[0]} AS id, CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN unreadable THEN 'unreadable'
            WHEN {_any_sql(null_conditions)} THEN 'missing_value'
            WHEN {_any_sql([f"NOT ({rule.condition})" for rule in rules])} THEN 'bad_value'
            WHEN {_any_sql(orphan_conditions)} THEN 'orphan'
            ELSE 'accepted' END AS verdict
        FROM {select_parsed_records(spec)}
    ),
    known_{spec.name} AS (
        SELECT id FROM checked_{spec.name} WHERE verdict = 'accepted'
        {f"UNION SELECT {spec.key[0]} FROM {prefix}{spec.name}" if spec in EXTRACTED else ""}
    )"""


RECORD_VERDICTS = f"""
WITH {RECORDS_CTE}, {",".join(map(_validated_records_sql, MODEL.values()))},
screened AS ({_UNION.join(f"SELECT record_id, verdict FROM checked_{name}" for name in MODEL)})
SELECT record_id, table_name, coalesce(verdict, 'unknown_table') AS verdict
FROM records LEFT JOIN screened USING (record_id)
"""

_ORDER_CHANGES = f"""{COMMON_CTES}, {RECORDS_CTE},
changes AS (
    SELECT * FROM {select_parsed_records(SALES_ORDERS)}
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND employee_id IS NOT NULL
      AND store_id IS NOT NULL AND order_date IS NOT NULL AND channel IN ('store', 'online')
      AND status IN ('pending', 'completed', 'cancelled', 'returned')
)"""

MERGED_ORDERS = f"""
WITH {_ORDER_CHANGES}
SELECT order_id, customer_id, employee_id, store_id, order_date, status, channel,
       if(order_id IN (SELECT order_id FROM all_orders), 'updated', 'inserted') AS action,
       changed_at AS updated_at
FROM changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, record_id DESC) = 1
UNION ALL
SELECT * EXCLUDE (received_at), 'kept', received_at
FROM all_orders ANTI JOIN changes USING (order_id)
"""

MERGED_INVENTORY = f"""
WITH {COMMON_CTES}, {RECORDS_CTE},
changes AS (
    SELECT product_id, store_id, on_hand, min_stock, restocked_on FROM {select_parsed_records(INVENTORY)}
    WHERE NOT unreadable AND product_id IS NOT NULL AND store_id IS NOT NULL
      AND on_hand >= 0 AND min_stock >= 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id ORDER BY changed_at DESC, record_id DESC
    ) = 1
)
SELECT *, 'updated' AS action FROM changes SEMI JOIN stock USING (product_id, store_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN stock USING (product_id, store_id)
UNION ALL SELECT *, 'kept' FROM stock ANTI JOIN changes USING (product_id, store_id)
"""

MERGED_PRODUCTS = f"""
WITH {RECORDS_CTE}, changes AS {select_latest_valid_records(PRODUCTS)}
SELECT *, 'updated' AS action FROM changes SEMI JOIN products USING (product_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN products USING (product_id)
UNION ALL SELECT *, 'kept' FROM products ANTI JOIN changes USING (product_id)
"""

ORDER_STATUS_HISTORY = f"""
WITH {_ORDER_CHANGES},
states AS (
    SELECT order_id, status, changed_at AS valid_from, record_id FROM changes
    UNION ALL SELECT order_id, status, NULL, NULL FROM all_orders
),
steps AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, record_id)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT order_id, (row_number() OVER kept)::INT AS version, status, valid_from,
       lead(valid_from) OVER kept AS valid_to
FROM steps WINDOW kept AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, record_id)
"""

REFRESHED_MONTHLY_REVENUE = f"""
WITH {COMMON_CTES}
SELECT month, {round_to_cents("sum(net) FILTER (known_at < '2025-12-01')")} AS revenue_before,
       {round_to_cents("sum(net)")} AS net_revenue, max(known_at) >= '2025-12-01' AS restated
FROM sales GROUP BY 1
"""

CLUSTERED_ROW_COUNTS = f"""
WITH {COMMON_CTES},
placed AS (
    SELECT 'sales_orders' AS table_name, {MONTH} AS month, status, order_id FROM all_orders
    UNION ALL
    SELECT 'order_lines', {MONTH}, status, order_id
    FROM all_lines LEFT JOIN all_orders USING (order_id)
    UNION ALL
    SELECT 'refunds', date_trunc('month', refund_date)::DATE, status, order_id
    FROM all_refunds LEFT JOIN all_orders USING (order_id)
)
SELECT table_name, month, status, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM placed GROUP BY ALL
"""

SALES_FACTS = f"""
WITH {COMMON_CTES}
SELECT line_id, order_id, product_id, order_date, status, channel, stores.name AS store, segment,
       products.name AS product, categories.name AS category, department, quantity,
       net::DECIMAL(38,6) AS net, (net - quantity * unit_cost)::DECIMAL(38,6) AS margin
FROM sold LEFT JOIN stores USING (store_id) LEFT JOIN customers USING (customer_id)
     LEFT JOIN products USING (product_id) LEFT JOIN categories USING (category_id)
"""


def _row_key_sql(spec: TableSpec) -> str:
    return f"concat_ws(':', {', '.join(spec.key)})"


def _feed_table_sql(spec: TableSpec) -> str:
    return f"""
    {spec.name} AS (
        SELECT coalesce(id, record_id + {2**70}) AS {", ".join(spec.columns)}
        FROM checked_{spec.name} WHERE verdict = 'accepted'
        QUALIFY id IS NULL
             OR row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, record_id DESC) = 1
    )"""


FULL_MODEL = ",".join(
    [
        RECORDS_CTE,
        *map(_validated_records_sql, (STORES, *FEED_ONLY)),
        *map(_feed_table_sql, FEED_ONLY),
        *(_validated_extract_sql(spec, MODEL.values()) for spec in MODEL.values()),
    ]
)

REFERENCE_RECONCILIATION = f"WITH {FULL_MODEL} " + _UNION.join(
    f"""SELECT '{name}' AS table_name, '{key.name}' AS column_name, '{key.parent}' AS parent_table,
               count(*) AS child_rows, (SELECT count(*) FROM valid_{key.parent}) AS parent_rows,
               count(DISTINCT {key.name}) AS parents_used,
               (SELECT count(*) FROM screened_{name} ANTI JOIN valid_{key.parent} USING ({key.name})
                WHERE verdict = 'orphan') AS orphans
        FROM valid_{name}"""
    for name, spec in MODEL.items()
    for key in spec.foreign_keys
)


def _updated_table_sql(spec: TableSpec) -> str:
    """Build the CTEs for a table's change record outcomes, orphan outcomes and final rows."""
    name = spec.name
    id_col = spec.key[0]
    columns = ", ".join(spec.columns)
    empty_relation = f"(FROM checked_{name} LIMIT 0)"
    raw_table, valid_cte, validation_cte = (
        prefix + name if spec in EXTRACTED else empty_relation
        for prefix in ("", "valid_", "screened_")
    )
    missing_parent_cases = " ".join(
        f"""WHEN {key.name} NOT IN (SELECT {key.name} FROM final_{key.parent})
            THEN struct_pack(name := '{key.name}', id := {key.name})"""
        for key in spec.foreign_keys
    )
    return f"""{_validated_records_sql(spec, "valid_")},
    keyed_{name} AS (
        SELECT * REPLACE (coalesce(id,
            greatest(0, max(id) OVER (), (SELECT max({id_col}) FROM {raw_table}))
            + count(*) FILTER (NOT {has_field(spec.fields[0])}) OVER (ORDER BY record_id)) AS {id_col})
        FROM checked_{name}
    ),
    applied_{name} AS MATERIALIZED (
        SELECT *, {_row_key_sql(spec)} AS row_key, CASE
            WHEN row_number() OVER (
                PARTITION BY {", ".join(spec.key)} ORDER BY changed_at DESC, record_id DESC
            ) > 1 THEN 'superseded'
            WHEN {_row_key_sql(spec)} IN (SELECT {_row_key_sql(spec)} FROM {valid_cte}) THEN 'updated'
            ELSE 'inserted' END AS outcome
        FROM keyed_{name} WHERE verdict = 'accepted'
    ),
    orphans_{name} AS MATERIALIZED (
        SELECT *, {_row_key_sql(spec)} IN (SELECT row_key FROM applied_{name}) AS taken,
               {f"CASE {missing_parent_cases} END" if missing_parent_cases else "NULL"} AS blocker
        FROM {validation_cte} WHERE verdict = 'orphan'
    ),
    final_{name} AS MATERIALIZED (
        SELECT {columns} FROM applied_{name} WHERE outcome != 'superseded'
        UNION ALL SELECT {columns} FROM {valid_cte}
                  WHERE {_row_key_sql(spec)} NOT IN (SELECT row_key FROM applied_{name})
        UNION ALL SELECT {columns} FROM orphans_{name} WHERE NOT taken AND blocker IS NULL
    )"""


_UPDATE_CTES = ",".join(
    [VALID_ROWS, RECORDS_CTE, *map(_updated_table_sql, MODEL.values())]
)

MERGE_OUTCOMES = f"""
WITH {_UPDATE_CTES},
checked AS ({_UNION.join(f"SELECT record_id, verdict FROM checked_{name}" for name in MODEL)}),
applied AS ({_UNION.join(f"SELECT record_id, outcome, row_key FROM applied_{name}" for name in MODEL)})
SELECT record_id, table_name, coalesce(outcome, verdict, 'unknown_table') AS outcome, row_key
FROM records LEFT JOIN checked USING (record_id) LEFT JOIN applied USING (record_id)
"""

RELEASE_OUTCOMES = f"WITH {_UPDATE_CTES} " + _UNION.join(
    f"""SELECT '{spec.name}' AS table_name, {_row_key_sql(spec)} AS row_key,
               if(taken, 'superseded', if(blocker IS NULL, 'released', 'held')) AS outcome,
               if(taken, NULL, blocker.name) AS blocked_by,
               if(taken, NULL, blocker.id) AS missing_id
        FROM orphans_{spec.name}""" for spec in EXTRACTED if spec.foreign_keys
)

# Expected contents of each table after a load, a merge and a quarantine release.
UPDATED_TABLES = {name: f"WITH {_UPDATE_CTES} FROM final_{name}" for name in MODEL}


def _orphan_roots_sql(spec: TableSpec) -> str:
    """Build a CTE that traces each orphan row to its distinct root causes, with blocked revenue."""
    is_completed = (
        "order_id IN (SELECT order_id FROM sales_orders WHERE status = 'completed')"
    )
    net = f"if({is_completed}, {NET_AMOUNT}, 0)" if spec.name == "order_lines" else "0"
    orphans = f"""(SELECT *, {_row_key_sql(spec)} AS row_key, {net} AS net
                   FROM screened_{spec.name} WHERE verdict = 'orphan') AS child"""
    queries = []
    for key in (key for key in spec.foreign_keys if MODEL[key.parent] in EXTRACTED):
        queries.append(
            f"""SELECT row_key, net, '{key.parent}' AS table_name, child.{key.name} AS root_id,
                       coalesce(parent.verdict, 'missing') AS cause
                FROM {orphans} LEFT JOIN screened_{key.parent} AS parent USING ({key.name})
                WHERE cause IN ('missing', 'bad_value')"""
        )
        if MODEL[key.parent].foreign_keys:
            queries.append(
                f"""SELECT child.row_key, child.net, table_name, root_id, cause FROM {orphans}
                    JOIN roots_{key.parent} AS parent ON parent.row_key = {key.name}::VARCHAR"""
            )
    return f"roots_{spec.name} AS ({' UNION '.join(queries)})"


_CHILD_SPECS = [spec for spec in EXTRACTED if spec.foreign_keys]
_ROOTS = _UNION.join(
    f"SELECT *, count(*) OVER (PARTITION BY row_key) AS roots FROM roots_{spec.name}"
    for spec in _CHILD_SPECS
)
ROOT_CAUSES = f"""
WITH {VALID_ROWS}, {",".join(map(_orphan_roots_sql, _CHILD_SPECS))}
SELECT table_name, root_id, cause, count(*) AS orphans, count(*) FILTER (roots = 1) AS sole_orphans,
       {round_to_cents("sum(net)")} AS blocked_revenue
FROM ({_ROOTS}) GROUP BY ALL
"""
