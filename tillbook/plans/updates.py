"""Validated updates to a loaded store: merge the change feed and release resolved orphans.

Each step updates all tables in one commit and enforces every declared rule, so the ready marker
stays valid throughout. If the target has not been loaded yet, a job loads the source first.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from tillbook.model import (
    FEED_ONLY,
    INCOMING_ROWS,
    MODEL,
    TableSpec,
    group_by_dependency_level,
)
from tillbook.operators.integrity import (
    build_all_key_masks,
    select_with_row_key,
    foreign_key_rule_name,
    get_parent_specs,
    with_missing_parent,
)
from tillbook.operators.joins import never_broadcast, union_all, filter_to_id_range
from tillbook.operators.merge import get_latest_records
from tillbook.plans import ingest, markers
from tillbook.plans.load import MERGE_LOG, ByTable, loaded_store
from tillbook.plans.report import PREVIOUS_FIGURES, publish, read_report
from tillbook.session import run_concurrently, create_empty_df
from tillbook.sources.feed import RECORD_ORDER, targets_tables
from tillbook.sources.store import Change, Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import stage

_ROW_ID_COLUMNS = ["table_name", "row_key"]


def _prepare_feed_tables(change: Change, records_df: DataFrame) -> None:
    """Create missing feed-only tables, and remove rows that a load derived from these records."""
    for spec in FEED_ONLY:
        if spec.name not in change:
            change.replace(
                spec.name, create_empty_df(records_df.sparkSession, spec.schema)
            )
        elif f"origins/{spec.name}" in change:
            lineage_df = change.read(f"origins/{spec.name}")
            replayed_df = lineage_df.join(
                never_broadcast(records_df), "record_id", "left_semi"
            )
            change.replace(
                spec.name,
                change.read(spec.name).join(replayed_df, spec.key, "left_anti"),
            )


def _get_used_keys(change: Change) -> Tables:
    """Return each table's stored and quarantined keys, which generated keys must not reuse."""

    def read_keys(spec: TableSpec) -> DataFrame:
        table_names = [
            name for name in (spec.name, f"quarantine/{spec.name}") if name in change
        ]
        return union_all(change.read(name).select(*spec.key) for name in table_names)

    return Tables.from_frames({name: read_keys(spec) for name, spec in MODEL.items()})


def _apply_table_changes(
    change: Change, spec: TableSpec, updates_df: DataFrame
) -> DataFrame:
    """Upsert the latest records into one table, and return each record's ``outcome``."""
    target_df = change.read(spec.name)
    extra_columns = [name for name in target_df.columns if name not in spec.columns]
    existing_df = target_df.select(
        *spec.key, *extra_columns, lit("updated").alias("outcome")
    )
    joined_df = updates_df.join(never_broadcast(existing_df), spec.key, "left")
    merged_df = stage(joined_df.fillna({"outcome": "inserted"}))
    if spec.stamped:
        received_at = coalesce("received_at", "changed_at")
        merged_df = merged_df.withColumns(
            {"received_at": received_at, "updated_at": col("changed_at")}
        )
    change.replace_keys(
        spec.name, merged_df.select(*spec.key), merged_df.select(*target_df.columns)
    )
    return merged_df.select("record_id", "outcome")


def _merge(store: Store, feed: Tables) -> None:
    """Validate and apply the feed records that are not yet in the store's merge log."""
    records_df = feed.distinct(INCOMING_ROWS.name)
    log_dfs = [store.read(MERGE_LOG)] if MERGE_LOG in store else []
    if log_dfs:
        processed_df = filter_to_id_range(
            *log_dfs, feed[INCOMING_ROWS.name], "record_id"
        )
        records_df = stage(
            records_df.join(never_broadcast(processed_df), "record_id", "left_anti")
        )
        if records_df.isEmpty():
            return
    with store.change(edition=uuid.uuid4().hex) as change:
        _prepare_feed_tables(change, records_df)
        parent_tables = Tables.from_frames({name: change.read(name) for name in MODEL})
        accepted_dfs, rejected_df = ingest.sort_records(
            records_df, parent_tables, _get_used_keys(change)
        )
        versions_df = stage(
            union_all(
                select_with_row_key(accepted_dfs[s], s, *RECORD_ORDER)
                for s in accepted_dfs
            )
        )
        prior_version_dfs = [
            log_df.join(never_broadcast(versions_df), _ROW_ID_COLUMNS, "left_semi")
            for log_df in log_dfs
        ]
        latest_df = stage(
            get_latest_records(
                union_all([versions_df, *prior_version_dfs]).drop("outcome"),
                _ROW_ID_COLUMNS,
                RECORD_ORDER,
            )
        )

        def upsert_table(spec: TableSpec) -> DataFrame:
            table_latest_df = never_broadcast(latest_df.filter(targets_tables(spec)))
            return _apply_table_changes(
                change,
                spec,
                accepted_dfs[spec].join(table_latest_df, "record_id", "left_semi"),
            )

        applied_df = never_broadcast(
            union_all(
                run_concurrently(store.spark, upsert_table, accepted_dfs).values()
            )
        )
        outcomes_df = versions_df.join(applied_df, "record_id", "left").fillna(
            {"outcome": "superseded"}
        )
        quarantined_df = change.append(
            ingest.QUARANTINE, rejected_df
        ).withColumnRenamed("verdict", "outcome")
        change.append(
            MERGE_LOG, union_all([outcomes_df, quarantined_df.drop("payload")])
        )


def _release_table(change: Change, spec: TableSpec, parent_masks: ByTable) -> DataFrame:
    """Release one table's orphans whose parents all exist, and return each orphan's outcome."""
    quarantine_table = f"quarantine/{spec.name}"
    target_df = change.read(spec.name)
    orphans_df = change.read(quarantine_table).filter("verdict = 'orphan'")
    orphans_df = with_missing_parent(orphans_df, spec, parent_masks)
    existing_keys_df = never_broadcast(
        target_df.select(*spec.key, lit("superseded").alias("outcome"))
    )
    outcome = expr("coalesce(outcome, if(missing_parent IS NULL, 'released', 'held'))")
    outcomes_df = stage(
        orphans_df.join(existing_keys_df, spec.key, "left").withColumn(
            "outcome", outcome
        )
    )
    resolved_df = outcomes_df.filter("outcome != 'held'")
    if not resolved_df.isEmpty():
        audit_columns = {"updated_at": col("received_at")} if spec.stamped else {}
        released_df = resolved_df.filter("outcome = 'released'").withColumns(
            audit_columns
        )
        change.append(spec.name, released_df.select(*target_df.columns))
        change.replace_keys(
            quarantine_table,
            resolved_df.select(*spec.key),
            change.read(quarantine_table).limit(0),
        )
    blocking_conditions = {
        fk.name: (col("outcome") == "held")
        & (col("missing_parent") == foreign_key_rule_name(fk))
        for fk in spec.foreign_keys
    }
    blocked_by = coalesce(
        *(when(condition, name) for name, condition in blocking_conditions.items())
    )
    missing_id = coalesce(
        *(when(condition, col(name)) for name, condition in blocking_conditions.items())
    )
    return select_with_row_key(
        outcomes_df,
        spec,
        "outcome",
        blocked_by.alias("blocked_by"),
        missing_id.alias("missing_id"),
    )


def _release_orphans(store: Store) -> DataFrame:
    """Revalidate all orphans in dependency order, so that releases cascade to child tables."""
    specs = [
        s for s in MODEL.values() if s.foreign_keys and f"quarantine/{s.name}" in store
    ]
    spark, edition, parent_masks, outcome_dfs = store.spark, uuid.uuid4().hex, {}, {}
    with store.change(edition=edition, released_edition=edition) as change:
        for level in group_by_dependency_level(specs):
            pending_parents = get_parent_specs(level) - parent_masks.keys()
            parent_masks |= build_all_key_masks(
                spark, lambda spec: change.read(spec.name), pending_parents
            )
            outcome_dfs |= run_concurrently(
                spark, lambda spec: _release_table(change, spec, parent_masks), level
            )
    return union_all(outcome_dfs.values())


def merge_incoming_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Validate the change feed and upsert it into the loaded tables.

    ``feed`` is a directory containing ``incoming_rows`` and defaults to the source. Records that
    violate a rule or foreign key are quarantined. The latest valid record per key is kept, even
    across merges, and no record is applied twice. Updated rows keep their ``received_at``. Returns
    the ``outcome`` of every record merged so far, and the ``row_key`` of accepted records.
    """
    store = loaded_store(Store.at(spark, target), source)
    _merge(store, Tables.of(spark, feed or source))
    return store.read(MERGE_LOG).select("record_id", "table_name", "outcome", "row_key")


def release_from_quarantine(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Merge the feed's corrections, and load the quarantined orphans whose parents now exist.

    Returns each orphan's ``outcome``: ``released``, ``superseded`` if the merge wrote its key, or
    ``held`` with the first foreign key that is still unresolved. Only held rows stay quarantined.
    """
    store = loaded_store(Store.at(spark, target), source)
    _merge(store, Tables.of(spark, feed or source))
    return _release_orphans(store)


def merge_and_republish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Run the full update cycle: merge the feed, release orphans, republish and diff the report.

    Stages completed before an interruption are skipped. Returns every value in the report's last
    two editions, classified as ``added``, ``removed``, ``changed`` or ``same``.
    """
    store = loaded_store(Store.at(spark, target), source)
    report_store = Store.at(spark, report)
    is_same_load = report_store.notes.get("source_load") == store.notes["load"]
    if not (is_same_load and markers.is_marked(report_store, markers.PUBLISHED)):
        publish(report_store, store.path, store.notes)
    _merge(store, Tables.of(spark, feed or source))
    if store.notes.get("released_edition") != store.notes["edition"]:
        _release_orphans(store)
    if report_store.notes["source_edition"] != store.notes["edition"]:
        publish(report_store, store.path, store.notes, keep_previous=True)
    after_df = read_report(report_store)
    before_df = (
        report_store.read(PREVIOUS_FIGURES)
        if PREVIOUS_FIGURES in report_store
        else after_df
    )
    # Wrap the value in a struct to distinguish a null value from a missing row.
    value_struct = struct("value")
    return (
        union_all(
            [
                before_df.withColumn("before", value_struct),
                after_df.withColumn("after", value_struct),
            ]
        )
        .groupBy("indicator", "label", "measure")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .selectExpr(
            "indicator",
            "label",
            "measure",
            "before.value AS value_before",
            "after.value AS value_after",
            """CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                    WHEN before.value <=> after.value THEN 'same' ELSE 'changed' END AS change""",
        )
    )
