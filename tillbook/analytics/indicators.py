"""The twelve KPIs of the sales dashboard.

"Net" means after line discounts; refunds are not deducted. Amounts are summed exactly and rounded
once. Stores, categories and products are grouped by name, so those sharing a name are combined.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc_nulls_first

from tillbook.analytics import facts
from tillbook.functions.dates import month_start
from tillbook.functions.money import cents, margin_amount, zero_if_null, percent, ratio
from tillbook.sources.tables import Source, Tables


def net_revenue() -> Column:
    """Build the net revenue aggregate: the sum of ``net``, rounded to cents."""
    return cents(F.sum("net")).alias("net_revenue")


def ranking_order(metric_col: str, label_col: str) -> list[Column]:
    """Return sort expressions that rank by metric descending, breaking ties by label."""
    return [desc_nulls_first(metric_col), asc_nulls_last(label_col)]


def total_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the net revenue of all completed orders as one row, null if there are no sales."""
    return facts.order_totals(Tables.of(spark, source)).agg(net_revenue())


def monthly_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return net revenue per month with sales, oldest first, with undated sales in a final row."""
    monthly_totals = facts.monthly_totals(facts.order_totals(Tables.of(spark, source)))
    revenue = monthly_totals.select("month", cents("net").alias("net_revenue"))
    return revenue.orderBy(asc_nulls_last("month"))


def _sum_revenue_by_label(amounts: DataFrame, label_lookup: DataFrame) -> DataFrame:
    """Sum net revenue by label. ``label_lookup`` has two columns: the join key, then the label."""
    join_key, label_col = label_lookup.columns
    totals_by_key = amounts.groupBy(join_key).agg(F.sum("net").alias("net"))
    revenue = (
        totals_by_key.join(label_lookup, join_key).groupBy(label_col).agg(net_revenue())
    )
    return revenue.orderBy(ranking_order("net_revenue", label_col))


def revenue_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return net revenue by store name, highest first."""
    tables = Tables.of(spark, source)
    store_names = tables["stores"].select("store_id", col("name").alias("store"))
    return _sum_revenue_by_label(facts.order_totals(tables), store_names)


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return net revenue by product category name, highest first."""
    tables = Tables.of(spark, source)
    categories = facts.catalogue(tables).select("product_id", "category")
    return _sum_revenue_by_label(facts.product_revenue(tables), categories)


def revenue_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return net revenue by customer segment, highest first."""
    tables = Tables.of(spark, source)
    segments = tables["customers"].select("customer_id", "segment")
    return _sum_revenue_by_label(facts.order_totals(tables), segments)


def average_ticket_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return average completed order value by channel, excluding orders with no priced lines."""
    return (
        facts.order_totals(Tables.of(spark, source))
        .groupBy("channel")
        .agg(ratio(F.sum("net"), count("*")).alias("average_ticket"))
        .orderBy(ranking_order("average_ticket", "channel"))
    )


def top_products(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Return the top ``size`` product names by net revenue, with their units sold."""
    tables = Tables.of(spark, source)
    return (
        facts.product_revenue(tables)
        .join(facts.product_names(tables), "product_id")
        .groupBy("product")
        .agg(F.sum("quantity").alias("units_sold"), net_revenue())
        .orderBy(ranking_order("net_revenue", "product"))
        .limit(size)
    )


def gross_margin_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross margin by department at current cost, as an amount and a percent of revenue."""
    tables = Tables.of(spark, source)
    margin = F.sum(margin_amount())
    return (
        facts.product_revenue(tables)
        .join(facts.costed_catalogue(tables), "product_id")
        .groupBy("department")
        .agg(
            cents(margin).alias("gross_margin"),
            percent(margin, F.sum("net")).alias("margin_pct"),
        )
        .orderBy(ranking_order("gross_margin", "department"))
    )


def monthly_refund_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's refunds as a percentage of its completed and returned order value.

    A refund may belong to an earlier month's order, so the rate can exceed 100. Months without
    sales are excluded.
    """
    tables = Tables.of(spark, source)
    monthly_refunds = (
        facts.refunds_with_amount(tables)
        .groupBy(month_start("refund_date").alias("month"))
        .agg(F.sum("amount").alias("refunded"))
    )
    return (
        facts.monthly_totals(facts.order_totals(tables, facts.SOLD_STATUSES))
        .join(monthly_refunds, "month", "left")
        .select(
            "month",
            cents(zero_if_null("refunded")).alias("refunded_amount"),
            percent(zero_if_null("refunded"), "net").alias("refund_rate_pct"),
        )
        .orderBy(asc_nulls_last("month"))
    )


def purchase_frequency_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed orders per buyer in each segment, including orders with no lines."""
    tables = Tables.of(spark, source)
    return (
        facts.orders(tables)
        .groupBy("customer_id")
        .count()
        .join(tables["customers"], "customer_id")
        .groupBy("segment")
        .agg(F.sum("count").alias("completed_orders"), count("*").alias("customers"))
        .withColumn("orders_per_customer", ratio("completed_orders", "customers"))
        .orderBy(ranking_order("orders_per_customer", "segment"))
    )


def low_stock_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Count products below their minimum stock, by store name."""
    tables = Tables.of(spark, source)
    return (
        facts.low_stock(tables)
        .groupBy("store_id")
        .count()
        .join(tables["stores"], "store_id")
        .groupBy(col("name").alias("store"))
        .agg(F.sum("count").alias("products_below_minimum"))
        .orderBy(ranking_order("products_below_minimum", "store"))
    )


def _aggregate_by_campaign_type(tables: Tables, campaign_cost: Column) -> DataFrame:
    """Aggregate contacts, responses and cost by type, for campaigns with at least one contact."""
    return (
        facts.contacts(tables)
        .groupBy("campaign_id")
        .agg(count("*").alias("contacts"), count_if("responded").alias("responses"))
        .join(tables["campaigns"], "campaign_id")
        .groupBy("campaign_type")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum("responses").alias("responses"),
            percent(F.sum("responses"), F.sum("contacts")).alias("response_rate_pct"),
            cents(F.sum(zero_if_null(campaign_cost))).alias("total_budget"),
        )
        .withColumn("cost_per_response", ratio("total_budget", "responses"))
        .orderBy(ranking_order("response_rate_pct", "campaign_type"))
    )


def campaign_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Return response rate and cost per response by campaign type (legacy dashboard definition).

    A campaign's full budget is counted once per contact, which overstates the cost.
    Use :func:`campaign_efficiency_budget_once` for the correct figure.
    """
    campaign_cost = col("budget") * col("contacts")
    return _aggregate_by_campaign_type(Tables.of(spark, source), campaign_cost).drop(
        "total_budget"
    )


def campaign_efficiency_budget_once(spark: SparkSession, source: Source) -> DataFrame:
    """Return campaign efficiency with each campaign's budget counted once."""
    return _aggregate_by_campaign_type(Tables.of(spark, source), col("budget"))
