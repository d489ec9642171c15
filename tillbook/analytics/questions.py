"""Ad hoc Spark SQL queries over the data model's tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import FEED_ONLY, INCOMING_ROWS, SPECS
from tillbook.session import rebind_to_session, create_child_session
from tillbook.sources.feed import read_feed_table
from tillbook.sources.tables import Source, Tables

ORDER_DISTRIBUTION_SQL = """
SELECT stores.region, orders.channel, orders.status,
       count(*) AS order_count,
       count(DISTINCT orders.customer_id) AS customers,
       min(orders.order_date) AS first_order,
       max(orders.order_date) AS last_order
FROM sales_orders AS orders
LEFT JOIN stores USING (store_id)
GROUP BY stores.region, orders.channel, orders.status
"""


def run_sql(
    spark: SparkSession, source: Source, question: str = ORDER_DISTRIBUTION_SQL
) -> DataFrame:
    """Run a SQL query, by default the order distribution by region, channel and status.

    Tables are registered as temp views under their own names, with exact duplicates removed.
    Employees and suppliers are read from the change feed unless the source provides them. The
    query runs in a child session, so the caller's temp views are unaffected.
    """
    tables = Tables.of(spark, source)
    session = create_child_session(spark)
    for name, spec in SPECS.items():
        if name not in question.lower():
            continue
        if name in tables:
            rebind_to_session(session, tables.distinct(name)).createTempView(name)
        elif spec in FEED_ONLY and INCOMING_ROWS.name in tables:
            rebind_to_session(session, read_feed_table(tables, spec)).createTempView(
                name
            )
    return session.sql(question)
