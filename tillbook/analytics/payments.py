"""Payment method mix and reconciliation of payments against order totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tillbook.analytics import facts
from tillbook.functions.dates import month_start
from tillbook.functions.money import cents, zero_if_null, percent
from tillbook.operators.ordering import group_sum, over_ordered_groups
from tillbook.sources.tables import Source, Tables


def payment_method_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate dated payments by month and method, with each method's share of the monthly total."""
    method_totals = (
        Tables.of(spark, source)
        .distinct("payments", facts.all_not_null("paid_on", "amount"))
        .groupBy(month_start("paid_on").alias("month"), "method")
        .agg(
            count("*").alias("payment_count"),
            cents(F.sum("amount")).alias("amount_paid"),
        )
    )
    with_monthly_total = over_ordered_groups(
        method_totals, ["month"], ["method"], takings=group_sum("amount_paid")
    )
    return with_monthly_total.withColumn(
        "share_pct", percent("amount_paid", "takings")
    ).drop("takings")


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each order as ``settled``, ``overpaid``, ``unpaid`` or ``short``.

    Only completed and returned orders have an amount due. Payments that reference a nonexistent
    order are reported as ``unknown_order``.
    """
    tables = Tables.of(spark, source)
    amount_due = zero_if_null(when(facts.has_status(facts.SOLD_STATUSES), col("net")))
    due_by_order = (
        tables.distinct("sales_orders")
        .join(facts.line_totals(tables), "order_id", "left")
        .select("order_id", amount_due.alias("due"))
    )
    paid_by_order = (
        tables.distinct("payments", facts.all_not_null("order_id"))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )
    outcome = (
        when(isnull("due"), "unknown_order")
        .when(col("balance") == 0, "settled")
        .when(col("balance") < 0, "overpaid")
        .when(col("amount_paid") == 0, "unpaid")
        .otherwise("short")
    )
    return (
        due_by_order.join(paid_by_order, "order_id", "full")
        .withColumns(
            {
                "amount_due": cents(zero_if_null("due")),
                "amount_paid": cents(zero_if_null("paid")),
            }
        )
        .withColumn("balance", cents(col("amount_due") - col("amount_paid")))
        .select(
            "order_id", "amount_due", "amount_paid", "balance", outcome.alias("outcome")
        )
    )
