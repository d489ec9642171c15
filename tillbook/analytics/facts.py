"""Shared business definitions and base datasets for all analyses.

These accept raw extracts as well as loaded tables. Identical rows are deduplicated, strings are
compared exactly, and values outside their declared bounds are included unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from tillbook.functions.dates import month_start
from tillbook.functions.money import gross_amount, net_amount
from tillbook.model import INVENTORY, ORDER_LINES, SALES_ORDERS
from tillbook.operators.grouping import Combine
from tillbook.operators.joins import skew_safe_join, never_broadcast
from tillbook.operators.merge import get_latest_records
from tillbook.session import run_concurrently
from tillbook.sources.tables import Tables
from tillbook.workspace import stage

# Revenue counts completed orders. Refunds are measured against completed and returned orders.
COMPLETED_STATUSES = ("completed",)
SOLD_STATUSES = ("completed", "returned")


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_priced() -> Column:
    """Check that an order line has every field required to contribute to an order total."""
    return all_not_null("order_id", "quantity", "unit_price", "discount_pct")


def has_status(statuses: Sequence[str]) -> Column:
    """Check that an order's status exactly matches one of ``statuses``."""
    return col("status").isin(*statuses)


def _build_order_filter(statuses: Sequence[str], where: Column | None) -> Column:
    return has_status(statuses) if where is None else has_status(statuses) & where


def orders(
    tables: Tables,
    statuses: Sequence[str] = COMPLETED_STATUSES,
    where: Column | None = None,
) -> DataFrame:
    """Return orders that match one of ``statuses`` and the optional ``where`` filter."""
    return tables.distinct("sales_orders", _build_order_filter(statuses, where)).select(
        *SALES_ORDERS.columns
    )


def priced_lines(tables: Tables) -> DataFrame:
    """Return the priced lines of all orders, with their unrounded ``net`` amount."""
    lines = tables.distinct("order_lines", is_priced())
    return lines.select(*ORDER_LINES.columns, net_amount().alias("net"))


def product_lines(tables: Tables) -> DataFrame:
    """Return lines with non-null order and product ids, regardless of their amounts."""
    return tables.distinct("order_lines", all_not_null("order_id", "product_id"))


def sales(
    tables: Tables,
    statuses: Sequence[str] = COMPLETED_STATUSES,
    where: Column | None = None,
) -> DataFrame:
    """Join priced lines to the matching :func:`orders`, returning one row per sales line."""
    return skew_safe_join(
        priced_lines(tables), orders(tables, statuses, where), "order_id"
    )


def aggregate_lines_by_order(
    tables: Tables, lines: DataFrame, combine: Combine
) -> DataFrame:
    """Aggregate lines per order with ``combine``, ready for a sort-merge join on ``order_id``."""
    reference_lines = tables["order_lines"].filter(all_not_null("order_id"))
    return never_broadcast(
        tables.grouped("order_lines", lines, ["order_id"], combine, reference_lines)
    )


def line_totals(tables: Tables) -> DataFrame:
    """Sum the ``net`` and ``gross`` amounts of priced lines per order id."""
    aggregations = [F.sum("net").alias("net"), F.sum(gross_amount()).alias("gross")]

    def sum_by_order(lines: DataFrame) -> DataFrame:
        return lines.groupBy("order_id").agg(*aggregations)

    # Loaded lines are clustered by order, so partial aggregation reduces them during the scan.
    # Deduplicating raw lines shuffles them and loses that clustering.
    lines = priced_lines(tables)
    return (
        sum_by_order(lines)
        if tables.unique_keys
        else aggregate_lines_by_order(tables, lines, sum_by_order)
    )


def order_totals(
    tables: Tables,
    statuses: Sequence[str] = COMPLETED_STATUSES,
    where: Column | None = None,
) -> DataFrame:
    """Return one row per order with priced lines, pre-aggregated so the join is one-to-one."""
    if "per_order" in tables.derived:
        return tables.derived["per_order"].filter(_build_order_filter(statuses, where))
    return orders(tables, statuses, where).join(line_totals(tables), "order_id")


def product_totals(sales_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``quantity`` and ``net`` per product, so best sellers do not skew downstream joins."""
    return sales_df.groupBy("product_id", *extra_keys).agg(
        F.sum("quantity").alias("quantity"), F.sum("net").alias("net")
    )


def product_revenue(tables: Tables) -> DataFrame:
    """Return :func:`product_totals` for all completed orders."""
    if "per_product" in tables.derived:
        return tables.derived["per_product"]
    return product_totals(sales(tables))


def with_shared_totals(spark: SparkSession, tables: Tables) -> Tables:
    """Return ``tables`` with net revenue precomputed per order and per product.

    The indicators need nothing else from the order lines, so a full report scans them only twice.
    """
    totals = {
        "per_order": order_totals(tables, SOLD_STATUSES).drop("gross"),
        "per_product": product_revenue(tables),
    }
    return tables.deriving(
        **run_concurrently(spark, lambda name: stage(totals[name]), totals)
    )


def monthly_totals(sales_df: DataFrame) -> DataFrame:
    """Sum ``net`` by order month, without rounding."""
    return sales_df.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("net").alias("net")
    )


def buyer_totals(tables: Tables) -> DataFrame:
    """Return ``last_order``, ``order_count`` and ``net`` per customer, excluding undated sales."""
    return (
        order_totals(tables, where=all_not_null("customer_id", "order_date"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            F.sum("net").alias("net"),
        )
    )


def purchase_days(tables: Tables) -> DataFrame:
    """Return each customer's completed order dates. One row per customer and day limits skew."""
    completed_orders = tables["sales_orders"].filter(has_status(COMPLETED_STATUSES))
    return completed_orders.select("customer_id", "order_date").dropna().distinct()


def product_names(tables: Tables) -> DataFrame:
    """Return each product's id and its name, aliased as ``product``."""
    return tables["products"].select("product_id", col("name").alias("product"))


def catalogue(tables: Tables) -> DataFrame:
    """Return products in a known category, with ``unit_cost``, ``category`` and ``department``."""
    categories = tables["categories"].withColumnRenamed("name", "category")
    return (
        tables["products"]
        .join(categories, "category_id")
        .select("product_id", "unit_cost", "category", "department")
    )


def costed_catalogue(tables: Tables) -> DataFrame:
    """Return catalogue products with a non-null ``unit_cost``, as required to compute margins."""
    return catalogue(tables).filter(all_not_null("unit_cost"))


def refunds_with_amount(tables: Tables) -> DataFrame:
    """Return refunds with a non-null amount."""
    return tables.distinct("refunds", all_not_null("amount"))


def order_ledger(tables: Tables) -> DataFrame:
    """Return every order with its ``net`` sales and ``refunded`` total, each null if absent."""
    refund_totals = (
        refunds_with_amount(tables)
        .groupBy("order_id")
        .agg(F.sum("amount").alias("refunded"))
    )
    return (
        tables.distinct("sales_orders")
        .join(line_totals(tables).select("order_id", "net"), "order_id", "left")
        .join(refund_totals, "order_id", "left")
        .withColumn("net", when(has_status(COMPLETED_STATUSES), col("net")))
    )


def current_stock(tables: Tables) -> DataFrame:
    """Return the most recently restocked row per product and store, with ties by highest stock."""
    inventory = tables["inventory"]
    if tables.unique_keys:
        return inventory
    return get_latest_records(
        inventory, INVENTORY.key, ["restocked_on", "on_hand", "min_stock"]
    )


def low_stock(tables: Tables) -> DataFrame:
    """Return current inventory rows that are strictly below their minimum stock."""
    return current_stock(tables).filter("on_hand < min_stock")


def contacts(tables: Tables) -> DataFrame:
    """Deduplicate contacts by campaign and customer; ``responded`` is true if true in any row."""
    contacts_df = tables["campaign_contacts"].fillna({"responded": False})
    if tables.unique_keys:
        return contacts_df
    return contacts_df.groupBy("campaign_id", "customer_id").agg(
        bool_or("responded").alias("responded")
    )
