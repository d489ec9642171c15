"""Upsert change feed records into stored tables.

Records that are malformed or fail row-level validation are skipped and written to
``quarantine/<table>_changes``. Foreign keys are not checked. Records are deduplicated per key by
latest ``changed_at``, then highest ``record_id``, so arrival order and duplicates have no effect.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit

from tillbook.analytics import facts
from tillbook.model import CAMPAIGN_CONTACTS, INVENTORY, MODEL, SALES_ORDERS, TableSpec
from tillbook.operators.joins import union_all, filter_to_id_range
from tillbook.operators.merge import get_latest_records, upsert
from tillbook.operators.ordering import group_lead, over_ordered_groups, group_lag, rank
from tillbook.sources import feed
from tillbook.sources.store import Change, Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize, stage


def _validate_changes(change: Change, tables: Tables, spec: TableSpec) -> DataFrame:
    """Return a table's valid change records and quarantine the rest as part of ``change``."""
    validated_df = materialize(
        feed.validate_records(feed.read_feed(tables, spec), spec)
    )
    change.replace(f"quarantine/{spec.name}_changes", feed.rejected(validated_df))
    return feed.accepted(validated_df, spec)


def _read_current_rows(
    change: Change, tables: Tables, spec: TableSpec
) -> DataFrame | None:
    """Read one row per key from the target, else the source; ``None`` if neither has the table."""
    resolvers = {INVENTORY: facts.current_stock, CAMPAIGN_CONTACTS: facts.contacts}
    if spec.name in change:
        df = change.read(spec.name)
    elif spec.name in tables:
        df = (
            resolvers[spec](tables) if spec in resolvers else tables.distinct(spec.name)
        )
    else:
        return None
    needs_updated_at = spec.stamped and "updated_at" not in df.columns
    return df.withColumn("updated_at", col("received_at")) if needs_updated_at else df


def _find_replaced_rows(
    current_df: DataFrame, updates_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Find the rows to be updated, in one scan that skips files outside the updates' id range."""
    candidates = filter_to_id_range(current_df, updates_df, spec.key[0])
    return materialize(candidates.join(updates_df, spec.key, "left_semi"))


def _with_timestamps(
    updates_df: DataFrame, replaced_df: DataFrame | None, spec: TableSpec
) -> DataFrame:
    """Add ``updated_at`` and the original ``received_at`` to the updates of a timestamped table."""
    if not spec.stamped:
        return updates_df.select(*spec.columns)
    received_at = col("changed_at")
    if replaced_df is not None:
        updates_df = updates_df.join(
            replaced_df.select(*spec.key, "received_at"), spec.key, "left"
        )
        received_at = coalesce("received_at", received_at)
    timestamp_cols = [
        received_at.alias("received_at"),
        col("changed_at").alias("updated_at"),
    ]
    return updates_df.select(*spec.columns, *timestamp_cols)


def _merge(
    change: Change, spec: TableSpec, current_df: DataFrame | None, updates_df: DataFrame
) -> DataFrame:
    """Write the merged table and a merge log, and return the table with each row's ``action``.

    The first merge writes the whole table. Later merges rewrite only the affected files.
    """
    replaced_df = (
        None
        if current_df is None
        else _find_replaced_rows(current_df, updates_df, spec)
    )
    timestamped_df = _with_timestamps(updates_df, replaced_df, spec)
    merge_log = change.replace(
        f"last_merge/{spec.name}", upsert(replaced_df, timestamped_df, spec.key)
    )
    keys = merge_log.select(*spec.key)
    upserted_df = merge_log.drop("action")
    if spec.name in change and change.read(spec.name).columns == upserted_df.columns:
        change.replace_keys(spec.name, keys, upserted_df)
    else:
        unchanged_dfs = (
            [] if current_df is None else [current_df.join(keys, spec.key, "left_anti")]
        )
        change.replace(spec.name, union_all([upserted_df, *unchanged_dfs]))
    merged_df = change.read(spec.name).join(
        merge_log.select(*spec.key, "action"), spec.key, "left"
    )
    return merged_df.fillna({"action": "kept"})


def upsert_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "products",
) -> DataFrame:
    """Upsert one table's change feed records into ``target``.

    If ``target`` lacks the table, it is initialized from the source, or starts empty. Returns the
    table with the ``action`` taken on each row. Timestamped tables keep ``received_at`` and gain
    ``updated_at``: the time of the latest change, or ``received_at`` for a row never updated.
    """
    tables = Tables.of(spark, source)
    spec = MODEL[table]
    timestamp_cols = ["updated_at"] if spec.stamped else []
    with Store.at(spark, target).change(edition=uuid.uuid4().hex) as change:
        updates_df = get_latest_records(
            _validate_changes(change, tables, spec), spec.key, feed.RECORD_ORDER
        )
        merged_df = _merge(
            change, spec, _read_current_rows(change, tables, spec), stage(updates_df)
        )
    return merged_df.select(*spec.columns, "action", *timestamp_cols)


def upsert_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert new and changed orders into the stored orders. See :func:`upsert_table`."""
    return upsert_table(spark, source, target, SALES_ORDERS.name)


def upsert_inventory(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert stock counts into the stored inventory, initialized from the source's current stock."""
    return upsert_table(spark, source, target, INVENTORY.name)


def build_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 status history, with ``valid_from`` and ``valid_to``.

    The original order row is the first version and has a null ``valid_from``. Changes that repeat
    the previous status are dropped. Only orders with changes are sorted.
    """
    orders = orders.select("order_id", "status")
    changes = changes.selectExpr(
        "order_id", "status", "changed_at AS valid_from", "record_id"
    )
    changed_ids = stage(changes.select("order_id").distinct())
    sort_order = [asc_nulls_first("valid_from"), "record_id"]
    states = union_all([orders.join(changed_ids, "order_id", "left_semi"), changes])
    transitions = over_ordered_groups(
        states, ["order_id"], sort_order, before=group_lag("status")
    ).filter("valid_from IS NULL OR status IS DISTINCT FROM before")
    versions = over_ordered_groups(
        transitions,
        ["order_id"],
        sort_order,
        version=rank(),
        valid_to=group_lead("valid_from"),
    )
    unchanged_orders = orders.join(changed_ids, "order_id", "left_anti").withColumn(
        "version", lit(1)
    )
    return union_all([versions, unchanged_orders]).select(
        "order_id", col("version").cast("int"), "status", "valid_from", "valid_to"
    )


def order_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write every order's status history, so that past reports can be audited."""
    tables = Tables.of(spark, source)
    with Store.at(spark, target).change() as change:
        changes = _validate_changes(change, tables, SALES_ORDERS)
        versions = build_status_history(tables.distinct(SALES_ORDERS.name), changes)
        history = change.replace("order_status_history", versions)
    return history
