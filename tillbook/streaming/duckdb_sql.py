"""DuckDB reference queries for tests: each stream's expected result over its full input."""

from tillbook.functions.duckdb_sql import (
    RECORDS_CTE,
    COMMON_CTES,
    round_to_cents,
    select_parsed_records,
    percent,
)
from tillbook.model import CUSTOMERS, INVENTORY

MONTHLY_REVENUE_BY_CHANNEL = f"""
WITH {COMMON_CTES}
SELECT month, channel, count(*) AS line_count, {round_to_cents("sum(net)")} AS net_revenue
FROM sales GROUP BY ALL
"""

TOP_PRODUCTS_BY_MONTH = f"""
WITH {COMMON_CTES},
names AS (
    SELECT month, name AS product, sum(quantity)::BIGINT AS units_sold,
           {round_to_cents("sum(net)")} AS net_revenue
    FROM sales JOIN products USING (product_id) WHERE month IS NOT NULL GROUP BY ALL
)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY net_revenue DESC, product NULLS LAST)::INT
           AS place,
       product, units_sold, net_revenue
FROM names QUALIFY place <= 10
"""

REFUND_RATE_BY_REASON = f"""
WITH {COMMON_CTES},
reasons AS (
    SELECT date_trunc('month', refund_date)::DATE AS month, reason, count(*) AS refund_count,
           {round_to_cents("sum(amount)")} AS refunded_amount
    FROM all_refunds WHERE refund_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT reasons.*, {percent("refunded_amount", "net")} AS refund_rate_pct
FROM reasons LEFT JOIN (SELECT month, sum(net) AS net FROM sold GROUP BY 1) USING (month)
"""

ORDER_ARRIVALS = f"""
WITH {COMMON_CTES}
SELECT store_id, arrival_date, count(*) AS order_count,
       count(*) FILTER (arrival_date > order_date) AS late_orders,
       count(*) FILTER (date_diff('month', order_date, arrival_date) > 0) AS earlier_month_orders,
       max(arrival_date - order_date)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE AS arrival_date FROM all_orders) GROUP BY ALL
"""

UNPAID_ORDERS = f"""
WITH {COMMON_CTES}
SELECT order_id, store_id, received_at FROM completed o
WHERE NOT EXISTS (
    FROM payments p WHERE p.order_id = o.order_id AND amount > 0
    AND abs(date_diff('microsecond', o.received_at, p.received_at)) <= 168 * 3600 * 1000000::BIGINT
)
"""

LINE_VERDICTS = """
SELECT DISTINCT line_id, CASE
    WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
         OR discount_pct IS NULL THEN 'missing_value'
    WHEN quantity <= 0 OR unit_price <= 0 OR discount_pct NOT BETWEEN 0 AND 100 THEN 'out_of_range'
    WHEN order_id NOT IN (SELECT order_id FROM sales_orders) THEN 'unknown_order'
    WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
    ELSE 'accepted' END AS verdict
FROM order_lines
"""

MERGED_CUSTOMERS = f"""
WITH {RECORDS_CTE},
changes AS (
    SELECT customer_id, name, segment, city, registered_on, changed_at AS updated_at
    FROM {select_parsed_records(CUSTOMERS)}
    WHERE customer_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL
      AND registered_on IS NOT NULL AND segment IN ('VIP', 'regular', 'new')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, record_id DESC
    ) = 1
)
SELECT * FROM changes UNION ALL SELECT *, NULL FROM customers ANTI JOIN changes USING (customer_id)
"""

STOCK_ALERTS = f"""
WITH {RECORDS_CTE}
SELECT record_id, product_id, store_id, changed_at, on_hand, min_stock,
       if(on_hand < min_stock, 'low', 'recovered') AS alert
FROM {select_parsed_records(INVENTORY)}
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND on_hand >= 0 AND min_stock >= 0
QUALIFY (on_hand < min_stock) != lag(on_hand < min_stock, 1, false) OVER (
    PARTITION BY product_id, store_id ORDER BY changed_at, record_id
)
"""
