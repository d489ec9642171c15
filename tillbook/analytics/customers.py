"""Customer summaries, RFM scores, cohort retention and repurchase intervals.

Orders are aggregated by customer and day or month before any window function. This bounds window
partition size by the date range, even for a walk-in account with a large share of all orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    row_number,
    unix_date,
    when,
)

from tillbook.analytics import facts
from tillbook.functions.dates import month_index, month_start
from tillbook.functions.money import cents, zero_if_null, percent, ratio
from tillbook.operators.ordering import quantile_scores
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize

BEST_SCORE = 5


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize completed orders, revenue, refunds and campaign responses for each customer."""
    tables = Tables.of(spark, source)
    is_completed = facts.has_status(facts.COMPLETED_STATUSES)
    completed_order_date = when(is_completed, col("order_date"))
    order_stats_df = (
        facts.order_ledger(tables)
        .groupBy("customer_id")
        .agg(
            count_if(is_completed).alias("orders"),
            F.min(completed_order_date).alias("first_order"),
            F.max(completed_order_date).alias("last_order"),
            F.sum("net").alias("net"),
            F.sum("refunded").alias("refunded"),
        )
    )
    contact_stats_df = (
        facts.contacts(tables)
        .groupBy("customer_id")
        .agg(count("*").alias("contacts"), count_if("responded").alias("responses"))
    )
    return (
        tables["customers"]
        .join(order_stats_df, "customer_id", "left")
        .join(contact_stats_df, "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            zero_if_null("orders").alias("completed_orders"),
            "first_order",
            "last_order",
            cents(zero_if_null("net")).alias("net_revenue"),
            cents(zero_if_null("refunded")).alias("refunded_amount"),
            zero_if_null("contacts").alias("contacts"),
            zero_if_null("responses").alias("responses"),
        )
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score buyers by quintile (1-5) on recency, frequency and spend. Ties get the same score."""
    totals_df = facts.buyer_totals(Tables.of(spark, source))
    buyers_df = materialize(
        totals_df.withColumn("net_revenue", cents("net")).drop("net")
    )
    rfm_metrics = {
        "recency_score": unix_date("last_order"),
        "frequency_score": col("order_count"),
        "spend_score": col("net_revenue"),
    }
    return buyers_df.withColumns(quantile_scores(buyers_df, rfm_metrics, BEST_SCORE))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of the first completed order."""
    orders_df = Tables.of(spark, source)["sales_orders"].filter(
        facts.has_status(facts.COMPLETED_STATUSES)
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        orders_df.select("customer_id", month_start("order_date").alias("month"))
        .dropna()
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def _gap_percentile(pct: int) -> Column:
    """Return the nearest-rank ``pct`` percentile of a segment's repurchase gaps."""
    return F.min(when(col("up_to") * 100 >= col("all_gaps") * pct, col("days")))


def repurchase_gaps_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, median and 90th percentile of days between purchases, by segment.

    Percentiles are exact. They are computed from a histogram of gap lengths, whose size is
    bounded by the date range.
    """
    tables = Tables.of(spark, source)
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gaps_df = facts.purchase_days(tables).select(
        "customer_id",
        datediff("order_date", lag("order_date").over(customer_window)).alias("days"),
        (row_number().over(customer_window) == 2).alias("is_first"),
    )
    segment_window = Window.partitionBy("segment")
    return (
        gaps_df.dropna()
        .join(tables["customers"], "customer_id")
        .groupBy("segment", "days")
        .agg(count("*").alias("gaps"), count_if("is_first").alias("customers"))
        .withColumn("up_to", F.sum("gaps").over(segment_window.orderBy("days")))
        .withColumn("all_gaps", F.sum("gaps").over(segment_window))
        .groupBy("segment")
        .agg(
            F.sum("customers").alias("repeat_customers"),
            F.sum("gaps").alias("gap_count"),
            ratio(F.sum(col("days") * col("gaps")), F.sum("gaps")).alias("mean_days"),
            _gap_percentile(50).alias("median_days"),
            _gap_percentile(90).alias("p90_days"),
        )
    )
