"""Store and employee performance reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillbook.analytics import facts
from tillbook.analytics.indicators import net_revenue
from tillbook.functions.dates import YEAR_END, month_start
from tillbook.functions.money import cents, zero_if_null, percent, ratio
from tillbook.model import EMPLOYEES
from tillbook.operators.ordering import group_sum, over_ordered_groups, rank
from tillbook.sources.feed import read_feed_table
from tillbook.sources.tables import Source, Tables


def employee_sales_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank employees by revenue per store and month, with revenue share and discounts given.

    Ties receive the same rank.
    """
    has_group_keys = facts.all_not_null("store_id", "employee_id", "order_date")
    employee_sales = (
        facts.order_totals(Tables.of(spark, source), where=has_group_keys)
        .groupBy("store_id", month_start("order_date").alias("month"), "employee_id")
        .agg(
            count("*").alias("order_count"),
            net_revenue(),
            cents(F.sum("gross") - F.sum("net")).alias("discount_given"),
            F.sum("net").alias("net"),
        )
    )
    ranked = over_ordered_groups(
        employee_sales,
        group=["store_id", "month"],
        order=[desc("net_revenue")],
        place=rank(),
        whole=group_sum("net"),
    )
    revenue_share = percent("net", "whole").alias("share_pct")
    return ranked.select(
        *employee_sales.columns, revenue_share, col("place").cast("int")
    ).drop("net")


def store_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize revenue, average order value, refunds and low-stock counts for each store."""
    tables = Tables.of(spark, source)
    store_sales = (
        facts.order_ledger(tables)
        .groupBy("store_id")
        .agg(
            count("net").alias("orders"),
            F.sum("net").alias("net"),
            F.sum("refunded").alias("refunded"),
        )
    )
    low_stock_counts = (
        facts.low_stock(tables).groupBy("store_id").agg(count("*").alias("low"))
    )
    return (
        tables["stores"]
        .join(store_sales, "store_id", "left")
        .join(low_stock_counts, "store_id", "left")
        .select(
            "store_id",
            col("name").alias("store"),
            zero_if_null("orders").alias("order_count"),
            cents(zero_if_null("net")).alias("net_revenue"),
            ratio("net", "orders").alias("average_ticket"),
            cents(zero_if_null("refunded")).alias("refunded_amount"),
            zero_if_null("low").alias("products_below_minimum"),
        )
    )


def store_payroll_productivity(
    spark: SparkSession, source: Source, today: date = YEAR_END
) -> DataFrame:
    """Compute each store's year-to-date revenue per active employee and per unit of payroll."""
    tables = Tables.of(spark, source)
    is_ytd = col("order_date").between(today.replace(month=1, day=1), today)
    store_sales = (
        facts.sales(tables, where=is_ytd)
        .groupBy("store_id")
        .agg(F.sum("net").alias("net"))
    )
    store_payroll = (
        read_feed_table(tables, EMPLOYEES)
        .filter(col("active") & (col("hired_on") <= today))
        .groupBy("store_id")
        .agg(count("*").alias("employees"), F.sum("salary").alias("salaries"))
    )
    return (
        tables["stores"]
        .join(store_sales, "store_id", "left")
        .join(store_payroll, "store_id", "left")
        .select(
            "store_id",
            zero_if_null("employees").alias("active_employees"),
            cents(zero_if_null("salaries")).alias("payroll"),
            cents(zero_if_null("net")).alias("net_revenue"),
            ratio(zero_if_null("net"), "employees").alias("revenue_per_employee"),
            ratio(zero_if_null("net"), "salaries").alias("revenue_per_payroll"),
        )
    )
