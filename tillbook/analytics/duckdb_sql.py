"""Reference DuckDB SQL queries that compute the expected results for the analytics tests."""

from tillbook.functions.duckdb_sql import (
    MONTH,
    NET_AMOUNT,
    RECORDS_CTE,
    COMMON_CTES,
    round_to_cents,
    select_latest_valid_records,
    percent,
    ratio,
)
from tillbook.model import EMPLOYEES, SUPPLIERS

_REVENUE = f"{round_to_cents('sum(net)')} AS net_revenue"
_MARGIN = "sum(net - quantity * unit_cost)"
_COSTED = """
JOIN products USING (product_id) JOIN categories USING (category_id) WHERE unit_cost IS NOT NULL"""

TOTAL_NET_REVENUE = f"WITH {COMMON_CTES} SELECT {_REVENUE} FROM sales"

MONTHLY_NET_REVENUE = (
    f"WITH {COMMON_CTES} SELECT month, {_REVENUE} FROM sales GROUP BY 1"
)

REVENUE_BY_STORE = f"""
WITH {COMMON_CTES} SELECT name AS store, {_REVENUE} FROM sales JOIN stores USING (store_id) GROUP BY 1
"""

REVENUE_BY_CATEGORY = f"""
WITH {COMMON_CTES}
SELECT categories.name AS category, {_REVENUE}
FROM sales JOIN products USING (product_id) JOIN categories USING (category_id) GROUP BY 1
"""

REVENUE_BY_SEGMENT = f"""
WITH {COMMON_CTES} SELECT segment, {_REVENUE} FROM sales JOIN customers USING (customer_id) GROUP BY 1
"""

AVERAGE_TICKET_BY_CHANNEL = f"""
WITH {COMMON_CTES}
SELECT channel, {ratio("sum(net)", "count(DISTINCT order_id)")} AS average_ticket
FROM sales GROUP BY 1
"""

TOP_PRODUCTS = f"""
WITH {COMMON_CTES}
SELECT name AS product, sum(quantity)::BIGINT AS units_sold, {_REVENUE}
FROM sales JOIN products USING (product_id)
GROUP BY 1 ORDER BY net_revenue DESC, product NULLS LAST LIMIT 10
"""

GROSS_MARGIN_BY_DEPARTMENT = f"""
WITH {COMMON_CTES}
SELECT department, {round_to_cents(_MARGIN)} AS gross_margin, {percent(_MARGIN, "sum(net)")} AS margin_pct
FROM sales {_COSTED} GROUP BY 1
"""

MONTHLY_REFUND_RATE = f"""
WITH {COMMON_CTES},
months AS (
    SELECT month, net, (SELECT coalesce(sum(amount), 0) FROM all_refunds
                        WHERE date_trunc('month', refund_date) = month) AS refunded
    FROM (SELECT month, sum(net) AS net FROM sold GROUP BY 1)
)
SELECT month, {round_to_cents("refunded")} AS refunded_amount,
       {percent("refunded", "net")} AS refund_rate_pct
FROM months
"""

PURCHASE_FREQUENCY_BY_SEGMENT = f"""
WITH {COMMON_CTES}
SELECT segment, count(*) AS completed_orders, count(DISTINCT customer_id) AS customers,
       {ratio("count(*)", "count(DISTINCT customer_id)")} AS orders_per_customer
FROM completed JOIN customers USING (customer_id) GROUP BY 1
"""

LOW_STOCK_BY_STORE = f"""
WITH {COMMON_CTES}
SELECT name AS store, count(*) AS products_below_minimum
FROM stock JOIN stores USING (store_id) WHERE on_hand < min_stock GROUP BY 1
"""

_RESPONSES = "count(*) FILTER (responded)"
_RESPONSE_RATES = f"""
campaign_type, count(*) AS contacts, {_RESPONSES} AS responses,
{percent(_RESPONSES, "count(*)")} AS response_rate_pct"""

CAMPAIGN_EFFICIENCY = f"""
WITH {COMMON_CTES}
SELECT {_RESPONSE_RATES}, {ratio("sum(coalesce(budget, 0))", _RESPONSES)} AS cost_per_response
FROM reached JOIN campaigns USING (campaign_id) GROUP BY 1
"""

CAMPAIGN_EFFICIENCY_BUDGET_ONCE = f"""
WITH {COMMON_CTES},
charged AS (
    SELECT *, if(row_number() OVER (PARTITION BY campaign_id) = 1, coalesce(budget, 0), 0) AS cost
    FROM reached JOIN campaigns USING (campaign_id)
)
SELECT {_RESPONSE_RATES}, {round_to_cents("sum(cost)")} AS total_budget,
       {ratio("sum(cost)", _RESPONSES)} AS cost_per_response
FROM charged GROUP BY 1
"""

ORDER_SPREAD = f"""
WITH {COMMON_CTES}
SELECT region, channel, status, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM all_orders LEFT JOIN stores USING (store_id) GROUP BY ALL
"""

REVENUE_CUBE = f"""
WITH {COMMON_CTES}
SELECT grouping(month, region, department, channel)::INT AS rolled_up,
       month, region, department, channel,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold, {_REVENUE}
FROM sales LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
     LEFT JOIN categories USING (category_id)
GROUP BY CUBE (month, region, department, channel) HAVING count(*) > 0
"""

MONTHLY_REVENUE_GROWTH = f"""
WITH {COMMON_CTES},
earned AS (
    SELECT store_id, month, sum(net) AS net FROM sales
    WHERE store_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT store_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM earned GROUP BY 1
),
months AS (
    SELECT store_id, month, coalesce(net, 0) AS net
    FROM calendar LEFT JOIN earned USING (store_id, month)
)
SELECT m.store_id, m.month, {round_to_cents("m.net")} AS net_revenue,
       {percent("m.net - p.net", "p.net")} AS mom_pct,
       {percent("m.net - y.net", "y.net")} AS yoy_pct,
       {round_to_cents("sum(m.net) OVER (PARTITION BY m.store_id, year(m.month) ORDER BY m.month)")}
           AS year_to_date
FROM months m
LEFT JOIN months p ON p.store_id = m.store_id AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.store_id = m.store_id AND y.month = m.month - INTERVAL 1 YEAR
"""

STORE_DAILY_REVENUE_TREND = f"""
WITH {COMMON_CTES},
days AS (SELECT store_id, order_date, sum(net) AS net FROM sales GROUP BY ALL),
spans AS (
    SELECT d.*, sum(e.net) FILTER (d.order_date - e.order_date < 7) AS week, sum(e.net) AS weeks
    FROM days d JOIN days e
      ON e.store_id = d.store_id AND d.order_date - e.order_date BETWEEN 0 AND 27
    GROUP BY ALL
)
SELECT store_id, order_date, {round_to_cents("net")} AS net_revenue, {ratio("week", "7")} AS mean_7d,
       {ratio("weeks", "28")} AS mean_28d, {percent("28 * net", "weeks")} AS index_pct
FROM spans
"""

TOP_PRODUCTS_BY_STORE = f"""
WITH {COMMON_CTES},
names AS (
    SELECT store_id, name AS product, sum(quantity)::BIGINT AS units_sold, {_REVENUE}
    FROM sales JOIN products USING (product_id) WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY net_revenue DESC, product NULLS LAST)::INT
           AS place,
       product, units_sold, net_revenue
FROM names QUALIFY place <= 10
"""

PRODUCT_ABC_CLASSES = f"""
WITH {COMMON_CTES},
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(net) OVER best AS so_far,
           sum(net) OVER () AS whole
    FROM (SELECT product_id, sum(net) AS net FROM sales GROUP BY 1)
    WHERE product_id IS NOT NULL AND net > 0
    WINDOW best AS (ORDER BY net DESC, product_id)
)
SELECT product_id, {round_to_cents("net")} AS net_revenue, place,
       {percent("so_far", "whole")} AS cumulative_pct,
       CASE WHEN so_far - net < whole * 0.80 THEN 'A' WHEN so_far - net < whole * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

EMPLOYEE_SALES_RANKING = f"""
WITH {COMMON_CTES},
sellers AS (
    SELECT store_id, month, employee_id, count(DISTINCT order_id) AS order_count, {_REVENUE},
           {round_to_cents("sum(quantity * unit_price - net)")} AS discount_given, sum(net) AS exact
    FROM sales WHERE store_id IS NOT NULL AND month IS NOT NULL AND employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (exact),
       {percent("exact", "sum(exact) OVER (PARTITION BY store_id, month)")} AS share_pct,
       rank() OVER (PARTITION BY store_id, month ORDER BY net_revenue DESC)::INT AS place
FROM sellers
"""

STORE_SCORECARD = f"""
WITH {COMMON_CTES},
trade AS (
    SELECT store_id, count(DISTINCT order_id) AS orders, sum(net) AS net FROM sales GROUP BY 1
),
given_back AS (
    SELECT store_id, sum(amount) AS refunded
    FROM all_refunds JOIN all_orders USING (order_id) GROUP BY 1
),
low AS (SELECT store_id, count(*) AS lows FROM stock WHERE on_hand < min_stock GROUP BY 1)
SELECT store_id, name AS store, coalesce(orders, 0) AS order_count,
       {round_to_cents("coalesce(net, 0)")} AS net_revenue, {ratio("net", "orders")} AS average_ticket,
       {round_to_cents("coalesce(refunded, 0)")} AS refunded_amount,
       coalesce(lows, 0) AS products_below_minimum
FROM stores LEFT JOIN trade USING (store_id) LEFT JOIN given_back USING (store_id)
     LEFT JOIN low USING (store_id)
"""

STORE_PAYROLL_PRODUCTIVITY = f"""
WITH {COMMON_CTES}, {RECORDS_CTE},
staff AS (SELECT store_id, salary FROM {select_latest_valid_records(EMPLOYEES)}
          WHERE active AND year(hired_on) <= 2025),
figures AS (
    SELECT store_id, count(salary) AS heads, coalesce(sum(salary), 0) AS pay,
           (SELECT coalesce(sum(net), 0) FROM sales
            WHERE sales.store_id = stores.store_id AND year(order_date) = 2025) AS net
    FROM stores LEFT JOIN staff USING (store_id) GROUP BY 1
)
SELECT store_id, heads AS active_employees, {round_to_cents("pay")} AS payroll,
       {round_to_cents("net")} AS net_revenue, {ratio("net", "heads")} AS revenue_per_employee,
       {ratio("net", "pay")} AS revenue_per_payroll
FROM figures
"""

MARGIN_BY_DISCOUNT = f"""
WITH {COMMON_CTES}
SELECT department, discount_pct, count(*) AS line_count,
       count(*) FILTER (net < quantity * unit_cost) AS lines_below_cost,
       {round_to_cents("sum(quantity * unit_price - net)")} AS discount_given, {_REVENUE},
       {round_to_cents(_MARGIN)} AS gross_margin
FROM sales {_COSTED} GROUP BY ALL
"""

MARGIN_AFTER_REFUNDS = f"""
WITH {COMMON_CTES},
entries AS (
    SELECT product_id, quantity, net, 0 AS amount FROM sold
    UNION ALL
    SELECT product_id, 0, 0, amount FROM all_refunds JOIN all_orders USING (order_id)
    WHERE amount IS NOT NULL AND status IN ('completed', 'returned')
)
SELECT department, {_REVENUE}, {round_to_cents(_MARGIN)} AS gross_margin,
       {round_to_cents("sum(amount)")} AS refunded_amount,
       {round_to_cents(f"{_MARGIN} - sum(amount)")} AS margin_after_refunds
FROM entries {_COSTED} GROUP BY 1
"""

REFUND_RATE_BY_ORDER_MONTH = f"""
WITH {COMMON_CTES},
tickets AS (
    SELECT order_id, month, channel, order_date, sum(net) AS net
    FROM sold WHERE order_date IS NOT NULL GROUP BY ALL
),
charged AS (
    SELECT t.*, coalesce(sum(amount), 0) AS refunded,
           coalesce(sum(amount) FILTER (refund_date - order_date BETWEEN 0 AND 30), 0) AS early
    FROM tickets t LEFT JOIN all_refunds USING (order_id) GROUP BY ALL
)
SELECT month, channel, {_REVENUE}, {round_to_cents("sum(refunded)")} AS refunded_amount,
       {round_to_cents("sum(early)")} AS refunded_30d,
       {percent("sum(refunded)", "sum(net)")} AS refund_rate_pct
FROM charged GROUP BY ALL
"""

SUPPLIER_REFUND_SCORECARD = f"""
WITH {COMMON_CTES},
entries AS (
    SELECT * FROM (
        SELECT product_id, net FROM sold
        UNION ALL BY NAME
        SELECT product_id, amount, reason FROM all_refunds WHERE amount IS NOT NULL
    ) JOIN products USING (product_id) WHERE supplier_id IS NOT NULL
),
reasons AS (
    SELECT supplier_id, reason AS top_reason FROM entries WHERE reason IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY count(*) DESC, reason) = 1
)
SELECT supplier_id, {round_to_cents("coalesce(sum(net), 0)")} AS net_revenue, count(amount) AS refund_count,
       {round_to_cents("coalesce(sum(amount), 0)")} AS refunded_amount,
       {percent("coalesce(sum(amount), 0)", "sum(net)")} AS refund_rate_pct, top_reason
FROM entries LEFT JOIN reasons USING (supplier_id) GROUP BY ALL
"""

REFUND_AUDIT = f"""
WITH {COMMON_CTES},
items AS (
    SELECT order_id, product_id, {round_to_cents(f"sum(coalesce({NET_AMOUNT}, 0))")} AS sold_for
    FROM all_lines GROUP BY ALL
),
marked AS (
    SELECT *, order_id IS NOT NULL AND product_id IS NOT NULL AND refund_date IS NOT NULL
              AND amount IS NOT NULL AS complete
    FROM all_refunds
)
SELECT refund_id, CASE
    WHEN NOT complete THEN 'incomplete'
    WHEN o.received_at IS NULL THEN 'unknown_order'
    WHEN coalesce(status, '') NOT IN ('completed', 'returned') THEN 'not_sold'
    WHEN sold_for IS NULL THEN 'not_in_order'
    WHEN refund_date < order_date THEN 'before_order'
    WHEN sold_for < sum(amount) OVER (
        PARTITION BY complete, order_id, product_id ORDER BY refund_date, refund_id
    ) THEN 'over_refunded'
    ELSE 'ok' END AS finding
FROM marked LEFT JOIN all_orders o USING (order_id) LEFT JOIN items USING (order_id, product_id)
"""

PAYMENT_METHOD_MIX = f"""
WITH dated AS (
    SELECT DISTINCT *, date_trunc('month', paid_on)::DATE AS month FROM payments
    WHERE paid_on IS NOT NULL AND amount IS NOT NULL
)
SELECT month, method, count(*) AS payment_count, {round_to_cents("sum(amount)")} AS amount_paid,
       {percent("sum(amount)", "min(takings)")} AS share_pct
FROM dated JOIN (SELECT month, sum(amount) AS takings FROM dated GROUP BY 1) USING (month)
GROUP BY 1, 2
"""

PAYMENT_RECONCILIATION = f"""
WITH {COMMON_CTES},
ids AS (SELECT order_id FROM sales_orders UNION SELECT order_id FROM payments),
due AS (SELECT order_id, sum(net) AS net FROM sold GROUP BY 1),
paid AS (SELECT order_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
amounts AS (
    SELECT order_id, {round_to_cents("coalesce(net, 0)")} AS amount_due,
           {round_to_cents("coalesce(amount, 0)")} AS amount_paid
    FROM ids LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT *, amount_due - amount_paid AS balance, CASE
    WHEN order_id NOT IN (SELECT order_id FROM sales_orders) THEN 'unknown_order'
    WHEN amount_due = amount_paid THEN 'settled'
    WHEN amount_due < amount_paid THEN 'overpaid'
    WHEN amount_paid = 0 THEN 'unpaid'
    ELSE 'short' END AS outcome
FROM amounts
"""

RESTOCK_PRIORITIES = f"""
WITH {COMMON_CTES},
demand AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM completed JOIN all_lines USING (order_id)
    WHERE quantity > 0 AND DATE '2025-12-31' - order_date BETWEEN 0 AND 89 GROUP BY ALL
),
low AS (
    SELECT store_id, product_id, min_stock::BIGINT - on_hand AS shortfall,
           coalesce(units, 0)::BIGINT AS units_90d,
           {ratio("greatest(on_hand, 0)", "units", 90)} AS days_of_cover
    FROM stock LEFT JOIN demand USING (store_id, product_id) WHERE on_hand < min_stock
)
SELECT *, row_number() OVER (
    PARTITION BY store_id ORDER BY days_of_cover NULLS LAST, shortfall DESC, product_id
) AS priority
FROM low
"""

SUPPLIER_REORDER_PLAN = f"""
WITH {COMMON_CTES}, {RECORDS_CTE},
held AS (
    SELECT product_id, sum(greatest(on_hand, 0))::BIGINT AS on_hand,
           sum(greatest(min_stock, 0))::BIGINT AS min_stock
    FROM stock GROUP BY 1
),
demand AS (
    SELECT product_id, sum(quantity) AS units FROM completed JOIN all_lines USING (order_id)
    WHERE quantity > 0 AND DATE '2025-12-31' - order_date BETWEEN 0 AND 89 GROUP BY 1
)
SELECT supplier_id, product_id, on_hand, min_stock, lead_time_days,
       ceil(coalesce(units, 0) * lead_time_days / 90)::BIGINT AS lead_time_demand,
       min_stock + coalesce(lead_time_demand, 0) - on_hand AS order_units,
       {round_to_cents("order_units * unit_cost")} AS order_cost
FROM held LEFT JOIN demand USING (product_id) LEFT JOIN products USING (product_id)
     LEFT JOIN {select_latest_valid_records(SUPPLIERS)} USING (supplier_id)
WHERE order_units > 0
"""

IDLE_STOCK_VALUE = f"""
WITH {COMMON_CTES},
last_sales AS (
    SELECT store_id, product_id, max(order_date) AS last_sold
    FROM completed JOIN all_lines USING (order_id)
    WHERE order_date <= DATE '2025-12-31' GROUP BY ALL
)
SELECT store_id, product_id, on_hand, last_sold, {round_to_cents("on_hand * unit_cost")} AS stock_value
FROM stock LEFT JOIN last_sales USING (store_id, product_id) LEFT JOIN products USING (product_id)
WHERE on_hand > 0 AND (last_sold IS NULL OR DATE '2025-12-31' - last_sold >= 180)
"""

# Explode surpluses and shortfalls to one row per unit, then join them on row number.
STOCK_TRANSFER_PLAN = f"""
WITH {COMMON_CTES},
single_units AS (
    SELECT product_id, region, store_id, on_hand > min_stock AS spare,
           abs(on_hand - min_stock) AS amount, unnest(range(abs(on_hand - min_stock)))
    FROM stock JOIN stores USING (store_id) WHERE on_hand >= 0 AND min_stock >= 0
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, region, spare ORDER BY amount DESC, store_id
    ) AS turn
    FROM single_units
)
SELECT product_id, giver.store_id AS from_store_id, taker.store_id AS to_store_id, count(*) AS units
FROM numbered giver JOIN numbered taker USING (product_id, region, turn)
WHERE giver.spare AND NOT taker.spare GROUP BY ALL
"""

CUSTOMER_SUMMARY = f"""
WITH {COMMON_CTES},
placed AS (
    SELECT customer_id, count(*) AS orders, min(order_date) AS first_order,
           max(order_date) AS last_order
    FROM completed GROUP BY 1
),
spent AS (SELECT customer_id, sum(net) AS net FROM sales GROUP BY 1),
given_back AS (
    SELECT customer_id, sum(amount) AS refunded
    FROM all_refunds JOIN all_orders USING (order_id) GROUP BY 1
),
asked AS (SELECT customer_id, count(*) AS calls, {_RESPONSES} AS answers FROM reached GROUP BY 1)
SELECT customer_id, segment, coalesce(orders, 0) AS completed_orders, first_order, last_order,
       {round_to_cents("coalesce(net, 0)")} AS net_revenue,
       {round_to_cents("coalesce(refunded, 0)")} AS refunded_amount,
       coalesce(calls, 0) AS contacts, coalesce(answers, 0) AS responses
FROM customers LEFT JOIN placed USING (customer_id) LEFT JOIN spent USING (customer_id)
     LEFT JOIN given_back USING (customer_id) LEFT JOIN asked USING (customer_id)
"""

CUSTOMER_RFM_SCORES = f"""
WITH {COMMON_CTES},
buyers AS (
    SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS order_count,
           {_REVENUE}
    FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
"""

COHORT_RETENTION = f"""
WITH {COMMON_CTES},
cohorts AS (
    SELECT customer_id, min({MONTH}) AS cohort_month FROM completed
    WHERE customer_id IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM completed JOIN cohorts USING (customer_id) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, {percent("active_customers", "cohort_size")} AS retention_pct
FROM active JOIN sizes USING (cohort_month)
"""

REPURCHASE_GAPS_BY_SEGMENT = f"""
WITH {COMMON_CTES},
gaps AS (
    SELECT segment, customer_id,
           lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - order_date AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM completed WHERE order_date IS NOT NULL)
    JOIN customers USING (customer_id) QUALIFY gap IS NOT NULL
)
SELECT segment, count(DISTINCT customer_id) AS repeat_customers, count(*) AS gap_count,
       {ratio("sum(gap)", "count(*)")} AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2]::INT AS median_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM gaps GROUP BY 1
"""

CAMPAIGN_ATTRIBUTED_REVENUE = f"""
WITH {COMMON_CTES},
credits AS (
    SELECT order_id, campaign_id
    FROM completed o JOIN reached USING (customer_id) JOIN campaigns c USING (campaign_id)
    WHERE responded AND order_date BETWEEN starts_on AND ends_on
      AND (c.channel = 'both' OR c.channel = o.channel)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY starts_on DESC, campaign_id) = 1
)
SELECT campaign_id, count(DISTINCT order_id) AS order_count,
       {round_to_cents("coalesce(sum(net), 0)")} AS net_revenue,
       if(budget > 0, {ratio("coalesce(sum(net), 0)", "budget")}, NULL) AS revenue_per_budget
FROM campaigns LEFT JOIN (credits JOIN sales USING (order_id)) USING (campaign_id)
GROUP BY campaign_id, budget
"""

CAMPAIGN_CONVERSION = f"""
WITH {COMMON_CTES},
counted AS (
    SELECT campaign_id, responded, count(DISTINCT customer_id) AS contacts,
           count(DISTINCT customer_id) FILTER (order_date BETWEEN starts_on AND ends_on)
               AS buyers_during,
           count(DISTINCT customer_id)
               FILTER (starts_on - order_date BETWEEN 1 AND ends_on - starts_on + 1)
               AS buyers_before
    FROM reached JOIN campaigns USING (campaign_id) LEFT JOIN completed USING (customer_id)
    WHERE ends_on >= starts_on GROUP BY ALL
)
SELECT *, {percent("buyers_during", "contacts")} AS conversion_pct,
       {percent("buyers_during - buyers_before", "contacts")} AS change_points
FROM counted
"""

_BASKETS = f"""{COMMON_CTES},
members AS (
    SELECT DISTINCT order_id, product_id FROM completed JOIN order_lines USING (order_id)
    WHERE product_id IS NOT NULL
),
everything AS (SELECT count(DISTINCT order_id) AS n FROM members),
supports AS (SELECT product_id, count(*) AS support FROM members GROUP BY 1),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared,
           sx.support AS with_a, sy.support AS with_b
    FROM members x JOIN members y ON x.order_id = y.order_id AND x.product_id < y.product_id
    JOIN supports sx ON sx.product_id = x.product_id
    JOIN supports sy ON sy.product_id = y.product_id
    GROUP BY ALL HAVING count(*) >= 3
)"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_BASKETS}
SELECT a AS product_a, b AS product_b, shared AS shared_baskets, shared / with_a AS confidence_ab,
       shared / with_b AS confidence_ba, shared * n / (with_a * with_b) AS lift
FROM pairs, everything
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKETS},
holdings(order_id, ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id) FROM holdings JOIN members USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id)
        >= (SELECT greatest(5, n / 1000) FROM everything)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count
FROM holdings WHERE len(ids) > 1 GROUP BY ids
"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE {_BASKETS},
strong AS (SELECT a, b FROM pairs WHERE 20 * shared >= with_a + with_b - shared),
links AS (SELECT a, b FROM strong UNION ALL SELECT b, a FROM strong),
reachable(product_id, other) AS (
    SELECT product_id, product_id FROM supports
    UNION
    SELECT product_id, b FROM reachable JOIN links ON other = a
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE {_BASKETS},
edges AS (SELECT a, b, shared FROM pairs UNION ALL SELECT b, a, shared FROM pairs),
shares AS (SELECT a, b, shared / sum(shared) OVER (PARTITION BY a) AS share FROM edges),
nodes AS (SELECT a AS product_id, count(*) AS links, count(*) OVER () AS n FROM edges GROUP BY 1),
scores(step, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share)
    FROM scores JOIN shares ON product_id = a WHERE step < 20 GROUP BY step, b
)
SELECT product_id, links, score FROM scores JOIN nodes USING (product_id) WHERE step = 20
"""

# DuckDB divides in double precision, so the effect columns may be off by a cent.
MARGIN_CHANGE_DRIVERS = f"""
WITH {COMMON_CTES},
yearly AS (
    SELECT department, product_id, year(order_date)::INT AS year, sum(quantity) AS q,
           sum(quantity * unit_price) AS g, g - sum(net) AS d, {_MARGIN} AS m
    FROM sales {_COSTED} AND order_date IS NOT NULL GROUP BY 1, 2, 3
),
paired AS (
    SELECT coalesce(a.department, b.department) AS department, coalesce(a.year, b.year + 1) AS year,
           a.m AS margin, coalesce(a.m, 0) - coalesce(b.m, 0) AS moved,
           coalesce(a.q > 0 AND b.q > 0, false) AS stayed, (a.q - b.q) * b.m / b.q AS volume,
           a.g - a.q * b.g / b.q AS price, a.q * b.d / b.q - a.d AS discount
    FROM yearly a FULL JOIN yearly b ON a.product_id = b.product_id AND a.year = b.year + 1
)
SELECT department, year, {round_to_cents("sum(margin)")} AS gross_margin,
       {round_to_cents("sum(moved)")} AS margin_change,
       {round_to_cents("sum(if(stayed, volume, 0))")} AS volume_effect,
       {round_to_cents("sum(if(stayed, price, 0))")} AS price_effect,
       {round_to_cents("sum(if(stayed, discount, 0))")} AS discount_effect,
       {round_to_cents("sum(if(stayed, 0, moved))")} AS assortment_effect
FROM paired GROUP BY 1, 2 HAVING count(margin) > 0
"""
