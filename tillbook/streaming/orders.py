"""Streaming order monitoring: arrival delays and unpaid orders."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    make_dt_interval,
    when,
)

from tillbook.analytics import facts
from tillbook.functions.dates import month_start
from tillbook.model import PAYMENTS, SALES_ORDERS
from tillbook.operators.joins import skew_safe_join, union_all, filter_to_id_range
from tillbook.sources.store import Change
from tillbook.streaming.runner import (
    Pace,
    StreamJob,
    deduplicate_across_batches,
    read_or_empty,
    union_with_stored,
)
from tillbook.workspace import materialize


def _count_arrivals(change: Change, batch: DataFrame) -> None:
    delay = datediff("arrival_date", "order_date")
    conditions = {
        "order_count": lit(True),
        "late_orders": delay > 0,
        "earlier_month_orders": col("order_date") < month_start("arrival_date"),
    }
    increments = deduplicate_across_batches(change, batch, "order_id").select(
        "store_id",
        "arrival_date",
        *(
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
        delay.alias("max_delay_days"),
    )
    grouped = union_with_stored(change, "order_arrivals", increments).groupBy(
        "store_id", "arrival_date"
    )
    counts = [F.sum(name).alias(name) for name in conditions]
    max_delay = F.max("max_delay_days").alias("max_delay_days")
    change.replace("order_arrivals", grouped.agg(*counts, max_delay))


def stream_order_arrivals(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``order_arrivals``: order counts and delays per store and arrival date.

    Orders dated in an earlier month change figures that may already have been reported.
    """
    job = StreamJob(spark, source, target, pace)
    orders = job.read(SALES_ORDERS).selectExpr(
        "order_id", "store_id", "order_date", "date(received_at) AS arrival_date"
    )
    return job.run(orders, _count_arrivals).read("order_arrivals")


def _find_paid_orders(
    orders: DataFrame, payments: DataFrame, wait: Column
) -> DataFrame:
    """Return the ids of orders with a payment within ``wait`` before or after their arrival."""
    in_window = col("paid_at").between(
        col("received_at") - wait, col("received_at") + wait
    )
    return (
        skew_safe_join(payments, orders, "order_id")
        .filter(in_window)
        .select("order_id")
        .distinct()
    )


def _advance_watermark(change: Change, batch: DataFrame) -> Column:
    """Update each stream's watermark and return the minimum; null until both streams have data."""
    watermarks = []
    for column in ("received_at", "paid_at"):
        key = f"latest_{column}"
        previous = lit(change.notes.get(key)).cast("timestamp_ntz")
        change.notes[key] = batch.agg(
            greatest(previous, F.max(column)).cast("string")
        ).first()[0]
        watermarks.append(lit(change.notes[key]).cast("timestamp_ntz"))
    return when(
        watermarks[0].isNotNull() & watermarks[1].isNotNull(), least(*watermarks)
    )


def _flag_unpaid(change: Change, batch: DataFrame, wait: Column) -> None:
    """Clear paid orders, flag those whose payment window has expired, and keep the rest pending."""
    new_orders = deduplicate_across_batches(
        change, batch.filter("paid_at IS NULL").drop("paid_at"), "order_id"
    )
    new_payments = (
        batch.filter("paid_at IS NOT NULL").select("order_id", "paid_at").distinct()
    )
    prior_payments = read_or_empty(change, "payments_seen", like=new_payments)
    new_payments = change.append("payments_seen", new_payments)
    payments = filter_to_id_range(prior_payments, new_orders, "order_id").unionByName(
        new_payments
    )
    orders = union_with_stored(change, "waiting_orders", new_orders)
    unpaid_df = materialize(
        orders.join(_find_paid_orders(orders, payments, wait), "order_id", "left_anti")
    )
    flagged_df = read_or_empty(change, "unpaid_orders", like=new_orders)
    cleared_ids = _find_paid_orders(
        filter_to_id_range(flagged_df, new_payments, "order_id"), new_payments, wait
    )
    is_expired = (
        col("received_at") + wait < _advance_watermark(change, batch)
    ).eqNullSafe(True)
    change.replace_keys(
        "unpaid_orders", materialize(cleared_ids), unpaid_df.filter(is_expired)
    )
    change.replace("waiting_orders", unpaid_df.filter(~is_expired))


def stream_unpaid_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    wait_hours: int = 168,
    streams_end: bool = True,
) -> DataFrame:
    """Maintain ``unpaid_orders``: completed orders with no payment within ``wait_hours``.

    An order is flagged once both streams' watermarks pass the end of its payment window. The flag
    is retracted if a payment within that window arrives late. With ``streams_end``, all pending
    orders are flagged when the input is exhausted; disable it if a later run will add more data.
    """
    job = StreamJob(spark, source, target, pace)
    wait = make_dt_interval(hours=lit(wait_hours))
    orders = job.read(SALES_ORDERS).filter(facts.has_status(facts.COMPLETED_STATUSES))
    payments = job.read(PAYMENTS).filter("amount > 0 AND order_id IS NOT NULL")
    events = [
        orders.select("order_id", "store_id", "received_at"),
        payments.selectExpr("order_id", "received_at AS paid_at"),
    ]
    store = job.run(union_all(events), functools.partial(_flag_unpaid, wait=wait))
    if streams_end and not pace.interval:
        with store.change() as change:
            pending_df = change.append("unpaid_orders", store.read("waiting_orders"))
            change.replace("waiting_orders", pending_df.limit(0))
    return store.read("unpaid_orders")
