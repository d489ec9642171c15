"""Streaming customer upserts and stock alerts, driven by the change feed."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillbook.model import CUSTOMERS, INCOMING_ROWS, INVENTORY
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.merge import get_latest_records
from tillbook.operators.ordering import over_ordered_groups, group_lag
from tillbook.sources import feed
from tillbook.sources.store import Change, Store
from tillbook.sources.tables import Tables
from tillbook.streaming.runner import (
    Pace,
    StreamJob,
    deduplicate_across_batches,
    read_or_empty,
)
from tillbook.workspace import materialize

CUSTOMER_CHANGES = "customer_changes"
# Compact the change log once it exceeds this fraction of the customer count. This keeps write
# amplification constant regardless of table size.
COMPACTION_RATIO = 0.25
_UNTIL_COMPACTION_KEY = "changes_until_fold"
_VERSION_COLUMNS = ["updated_at", "record_id"]
# Only the inventory fields that alerts need, so an invalid restock date does not reject a count.
STOCK_COUNTS = dataclasses.replace(
    INVENTORY, fields=tuple(field for field in INVENTORY.fields if field.required)
)


def _append_customer_changes(change: Change, batch: DataFrame) -> None:
    """Append a batch's valid records to the change log, compacting it once over the threshold."""
    validated_df = deduplicate_across_batches(change, batch, "record_id")
    updates = feed.accepted(validated_df, CUSTOMERS).withColumnRenamed(
        "changed_at", "updated_at"
    )
    appended_df = change.append(
        CUSTOMER_CHANGES, get_latest_records(updates, CUSTOMERS.key, _VERSION_COLUMNS)
    )
    change.append("quarantine/customers_changes", feed.rejected(validated_df))
    change.notes[_UNTIL_COMPACTION_KEY] = (
        change.notes.get(_UNTIL_COMPACTION_KEY, 0) - appended_df.count()
    )
    if change.notes[_UNTIL_COMPACTION_KEY] < 0:
        _compact_customer_changes(change)


def _resolve_customer_changes(store: Store | Change) -> DataFrame:
    """Return each changed customer's latest row, ignoring changes older than the stored row."""
    changes = store.read(CUSTOMER_CHANGES)
    stored_df = store.read("customers").join(changes, "customer_id", "left_semi")
    return get_latest_records(
        changes.unionByName(stored_df), CUSTOMERS.key, _VERSION_COLUMNS
    )


def read_current_customers(store: Store) -> DataFrame:
    """Read the customers as of the last batch. Safe to call while the stream is running."""
    if CUSTOMER_CHANGES not in store:
        return store.read("customers")
    unchanged_df = store.read("customers").join(
        store.read(CUSTOMER_CHANGES), "customer_id", "left_anti"
    )
    return unchanged_df.unionByName(_resolve_customer_changes(store))


def _compact_customer_changes(change: Change) -> None:
    changed_df = materialize(_resolve_customer_changes(change))
    change.replace_keys("customers", changed_df.select("customer_id"), changed_df)
    change.forget(CUSTOMER_CHANGES)
    change.notes[_UNTIL_COMPACTION_KEY] = int(
        COMPACTION_RATIO * change.read("customers").count()
    )


def stream_customer_upsert(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the feed's customer records into ``customers``, which is seeded from the source.

    Invalid records are quarantined. ``updated_at`` is null for customers that never changed.
    Batches append to a change log, which :func:`read_current_customers` merges on read. The log is
    compacted into the base table on the first change, whenever it exceeds :data:`COMPACTION_RATIO`
    of the customer count, and when the job ends.
    """
    job = StreamJob(spark, source, target, pace)
    if "customers" not in job.store:
        seed_df = Tables.of(spark, source)["customers"].selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS updated_at",
            "CAST(NULL AS bigint) AS record_id",
        )
        with job.store.change() as change:
            change.replace("customers", seed_df)
    records = feed.decode(job.read(INCOMING_ROWS))
    store = job.run(feed.validate_records(records, CUSTOMERS), _append_customer_changes)
    if CUSTOMER_CHANGES in store:
        with store.change() as change:
            _compact_customer_changes(change)
    return read_current_customers(store).drop("record_id")


def stock_alerts(counts: DataFrame) -> DataFrame:
    """Return the counts where a product's stock in a store changes to ``low`` or ``recovered``."""
    states = counts.withColumn(
        "alert", expr("if(on_hand < min_stock, 'low', 'recovered')")
    )
    lagged_df = over_ordered_groups(
        states, INVENTORY.key, feed.RECORD_ORDER, before=group_lag("alert")
    )
    return lagged_df.filter("alert != coalesce(before, 'recovered')").drop("before")


def _recompute_stock_alerts(change: Change, batch: DataFrame) -> None:
    """Recompute alerts for the (product, store) keys in a batch.

    Existing alerts summarize all counts before the batch's earliest timestamp, so only late
    records require reading far back in the history.
    """
    counts = deduplicate_across_batches(change, batch, "record_id")
    min_changed_at = counts.agg(F.min("changed_at").cast("string")).first()[0]
    is_before_batch = col("changed_at") < lit(min_changed_at).cast("timestamp_ntz")
    batch_keys = materialize(counts.select(*INVENTORY.key).distinct())
    prior_alerts = (
        read_or_empty(change, "stock_alerts", like=counts)
        .filter(is_before_batch)
        .drop("alert")
    )
    recent_counts = read_or_empty(change, "stock_counts", like=counts).filter(
        ~is_before_batch
    )
    history = skew_safe_join(
        prior_alerts.unionByName(recent_counts), batch_keys, INVENTORY.key, "left_semi"
    )
    change.replace_keys(
        "stock_alerts", batch_keys, stock_alerts(counts.unionByName(history))
    )
    change.append("stock_counts", counts)


def stream_low_stock_alerts(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``stock_alerts``: one row each time stock falls below its minimum or recovers.

    Counts are ordered by event time, so a late count corrects the alerts that follow it.
    """
    job = StreamJob(spark, source, target, pace)
    records = feed.decode(job.read(INCOMING_ROWS))
    counts = feed.accepted(
        feed.validate_records(records, STOCK_COUNTS), STOCK_COUNTS
    ).select("record_id", *INVENTORY.key, "changed_at", "on_hand", "min_stock")
    return job.run(counts, _recompute_stock_alerts).read("stock_alerts")
