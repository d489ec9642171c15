"""Streaming jobs that incrementally update revenue, best sellers and refund rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.analytics import facts
from tillbook.analytics.revenue import rank_best_sellers, name_totals
from tillbook.functions.dates import month_start
from tillbook.functions.money import cents, net_amount, percent
from tillbook.model import ORDER_LINES, REFUNDS, SALES_ORDERS
from tillbook.operators.joins import skew_safe_join, union_all, filter_to_id_range
from tillbook.sources.store import Change
from tillbook.sources.tables import Tables
from tillbook.streaming.runner import (
    Pace,
    StreamJob,
    deduplicate_across_batches,
    read_or_empty,
    union_with_stored,
)
from tillbook.workspace import materialize

_ORDER_HEADER_COLUMNS = ("order_id", "status", "order_date", "channel")
_LINE_AMOUNT_COLUMNS = ("line_id", "order_id", "quantity", "unit_price", "discount_pct")


def _sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    value_columns = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )


def _add_to_monthly_revenue(change: Change, batch: DataFrame) -> None:
    """Add the lines of completed orders to monthly revenue.

    Lines whose order has not arrived are aggregated by order and buffered for a later batch.
    """
    headers = batch.filter("line_id IS NULL").select(*_ORDER_HEADER_COLUMNS)
    new_orders = deduplicate_across_batches(change, headers, "order_id").select(
        "order_id",
        facts.has_status(facts.COMPLETED_STATUSES).eqNullSafe(True).alias("completed"),
        month_start("order_date").alias("month"),
        "channel",
    )
    new_lines = deduplicate_across_batches(
        change, batch.select(*_LINE_AMOUNT_COLUMNS), "line_id"
    ).select("order_id", lit(1).alias("line_count"), net_amount().alias("net"))
    stored_orders = read_or_empty(change, "orders_seen", like=new_orders)
    orders = filter_to_id_range(stored_orders, new_lines, "order_id").unionByName(
        new_orders
    )
    lines = _sum_by_key(
        union_with_stored(change, "waiting_lines", new_lines), "order_id"
    )
    joined = materialize(lines.join(orders, "order_id", "left"))
    increments = joined.filter("completed").select(
        "month", "channel", "line_count", "net"
    )
    change.append("orders_seen", new_orders)
    change.replace(
        "waiting_lines", joined.filter("completed IS NULL").select(*lines.columns)
    )
    totals = _sum_by_key(
        union_with_stored(change, "monthly_sums", increments), "month", "channel"
    )
    totals = change.replace("monthly_sums", totals)
    change.replace(
        "monthly_revenue", totals.withColumn("net_revenue", cents("net")).drop("net")
    )


def stream_monthly_revenue(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update ``monthly_revenue`` by channel from separate order and line streams.

    A line may arrive at any time before or after its order.
    """
    job = StreamJob(spark, source, target, pace)
    orders = job.read(SALES_ORDERS).select(*_ORDER_HEADER_COLUMNS)
    lines = (
        job.read(ORDER_LINES).filter(facts.is_priced()).select(*_LINE_AMOUNT_COLUMNS)
    )
    return job.run(union_all([orders, lines]), _add_to_monthly_revenue).read(
        "monthly_revenue"
    )


def stream_top_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    size: int = 10,
) -> DataFrame:
    """Update ``top_products`` with each month's best-selling product names as order lines arrive.

    Orders and products are read as static tables. Only the months affected by a batch are re-ranked.
    """
    tables = Tables.of(spark, source)
    orders = facts.orders(tables, where=facts.all_not_null("order_date"))
    orders = orders.select("order_id", month_start("order_date").alias("month"))

    def update_rankings(change: Change, batch: DataFrame) -> None:
        lines = deduplicate_across_batches(change, batch, "line_id").withColumn(
            "net", net_amount()
        )
        sales = skew_safe_join(
            lines, filter_to_id_range(orders, lines, "order_id"), "order_id"
        )
        increments = materialize(name_totals(tables, sales, "month"))
        affected_months = materialize(increments.select("month").distinct())
        stored_totals = read_or_empty(change, "name_totals", like=increments)
        amounts = increments.unionByName(
            stored_totals.join(affected_months, "month", "left_semi")
        )
        # Sorting clusters each month's totals into a few files, so later batches rewrite only those.
        totals = materialize(
            _sum_by_key(amounts, "month", "product").orderBy("month", "product")
        )
        change.replace_keys("name_totals", affected_months, totals)
        change.replace_keys(
            "top_products", affected_months, rank_best_sellers(totals, "month", size)
        )

    job = StreamJob(spark, source, target, pace)
    lines = job.read(ORDER_LINES).filter(facts.is_priced()).select(*ORDER_LINES.columns)
    return job.run(lines, update_rankings).read("top_products")


def stream_refund_rate(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update ``refund_rate`` by month and reason as refunds arrive.

    Monthly revenue from completed and returned orders is computed once, when the job starts.
    """
    revenue = materialize(
        facts.monthly_totals(facts.sales(Tables.of(spark, source), facts.SOLD_STATUSES))
    )

    def update_refund_rates(change: Change, batch: DataFrame) -> None:
        increments = deduplicate_across_batches(change, batch, "refund_id").selectExpr(
            "month", "reason", "1 AS refund_count", "amount AS refunded_amount"
        )
        totals = _sum_by_key(
            union_with_stored(change, "refund_rate", increments), "month", "reason"
        )
        rates = totals.join(revenue, "month", "left").withColumns(
            {
                "refunded_amount": cents("refunded_amount"),
                "refund_rate_pct": percent("refunded_amount", "net"),
            }
        )
        change.replace("refund_rate", rates.drop("net"))

    job = StreamJob(spark, source, target, pace)
    refunds = job.read(REFUNDS).filter(facts.all_not_null("refund_date", "amount"))
    refunds_with_month = refunds.select(
        "refund_id", month_start("refund_date").alias("month"), "reason", "amount"
    )
    return job.run(refunds_with_month, update_refund_rates).read("refund_rate")
