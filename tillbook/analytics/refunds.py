"""Refund rates by order month and supplier, and validation of refunds against sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.analytics import facts
from tillbook.analytics.indicators import net_revenue
from tillbook.functions.dates import month_start
from tillbook.functions.money import cents, net_amount, zero_if_null, percent
from tillbook.operators.joins import skew_safe_join, union_all
from tillbook.operators.ordering import over_ordered_groups, running_sum
from tillbook.sources.tables import Source, Tables

EARLY_REFUND_DAYS = 30


def refund_rate_by_order_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the refund rate, total refunds and 30-day refunds by order month and channel."""
    tables = Tables.of(spark, source)
    has_order_date = facts.all_not_null("order_date")
    is_early = datediff("refund_date", "order_date").between(0, EARLY_REFUND_DAYS)
    order_refunds = (
        skew_safe_join(
            facts.refunds_with_amount(tables),
            facts.orders(tables, facts.SOLD_STATUSES, has_order_date),
            "order_id",
        )
        .groupBy("order_id")
        .agg(
            F.sum("amount").alias("refunded"),
            F.sum(when(is_early, col("amount"))).alias("refunded_early"),
        )
    )
    refunded_amount = zero_if_null(F.sum("refunded"))
    return (
        facts.order_totals(tables, facts.SOLD_STATUSES, has_order_date)
        .join(order_refunds, "order_id", "left")
        .groupBy(month_start("order_date").alias("month"), "channel")
        .agg(
            net_revenue(),
            cents(refunded_amount).alias("refunded_amount"),
            cents(zero_if_null(F.sum("refunded_early"))).alias("refunded_30d"),
            percent(refunded_amount, F.sum("net")).alias("refund_rate_pct"),
        )
    )


def supplier_refund_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sales, refunds and the most frequent refund reason for each supplier."""
    tables = Tables.of(spark, source)
    product_suppliers = tables["products"].select("product_id", "supplier_id").dropna()
    product_sales = facts.product_totals(facts.sales(tables, facts.SOLD_STATUSES))
    product_refunds = (
        facts.refunds_with_amount(tables)
        .groupBy("product_id", "reason")
        .agg(count("*").alias("refunds"), F.sum("amount").alias("amount"))
    )
    reason_sort_key = when(isnotnull("reason"), struct(-col("refunds"), "reason"))
    refunded_amount = zero_if_null(F.sum("amount"))
    return (
        skew_safe_join(
            union_all([product_sales, product_refunds]), product_suppliers, "product_id"
        )
        .groupBy("supplier_id", "reason")
        .agg(*(F.sum(name).alias(name) for name in ("net", "refunds", "amount")))
        .groupBy("supplier_id")
        .agg(
            cents(zero_if_null(F.sum("net"))).alias("net_revenue"),
            zero_if_null(F.sum("refunds")).alias("refund_count"),
            cents(refunded_amount).alias("refunded_amount"),
            percent(refunded_amount, F.sum("net")).alias("refund_rate_pct"),
            F.min(reason_sort_key)["reason"].alias("top_reason"),
        )
    )


def refund_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Label each refund with the first audit check it fails, or ``ok``.

    The checks cover errors that key and range constraints cannot catch: ``incomplete``,
    ``unknown_order``, ``not_sold``, ``not_in_order``, ``before_order`` and ``over_refunded``. The
    last means that cumulative refunds for the order and product, by date, exceed its net sales.
    """
    tables = Tables.of(spark, source)
    item_key = ["order_id", "product_id"]
    is_complete = facts.all_not_null(*item_key, "refund_date", "amount")
    incomplete_refunds = tables.distinct("refunds", ~is_complete)
    complete_refunds = over_ordered_groups(
        tables.distinct("refunds", is_complete).drop("reason", "received_at"),
        group=item_key,
        order=["refund_date", "refund_id"],
        refunded=running_sum("amount"),
    )
    refunded_items = tables["refunds"].filter(is_complete).select(*item_key).distinct()
    item_sales = (
        skew_safe_join(
            facts.product_lines(tables), refunded_items, item_key, "left_semi"
        )
        .groupBy(*item_key)
        .agg(cents(zero_if_null(F.sum(net_amount()))).alias("sold"))
    )
    orders = tables.distinct("sales_orders").withColumn("known", lit(True))
    finding = (
        when(isnull("known"), "unknown_order")
        .when(isnull("status") | ~facts.has_status(facts.SOLD_STATUSES), "not_sold")
        .when(isnull("sold"), "not_in_order")
        .when(col("refund_date") < col("order_date"), "before_order")
        .when(col("refunded") > col("sold"), "over_refunded")
        .otherwise("ok")
    )
    enriched_refunds = skew_safe_join(
        skew_safe_join(complete_refunds, orders, "order_id", "left"),
        item_sales,
        item_key,
        "left",
    )
    return enriched_refunds.select("refund_id", finding.alias("finding")).union(
        incomplete_refunds.select("refund_id", lit("incomplete"))
    )
