"""Incremental refresh of monthly revenue from newly arrived rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillbook.analytics import facts
from tillbook.functions.money import cents, zero_if_null
from tillbook.operators.joins import skew_safe_join, union_all, filter_to_id_range
from tillbook.sources.store import Change, Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import stage

TABLE = "monthly_revenue"
RESTATEMENTS = "last_restatements"
_KEYS = {"sales_orders": "order_id", "order_lines": "line_id"}
_FILE_COLUMNS = ["file", "modified"]


def _arrived_before(cutoff: str) -> Column:
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def _get_arrival_cutoff(tables: Tables) -> str | None:
    arrivals = union_all([tables["sales_orders"], tables["order_lines"]])
    return arrivals.selectExpr(
        "string(max(received_at) + INTERVAL 1 MICROSECOND)"
    ).first()[0]


def _build_sales(tables: Tables, orders: DataFrame, lines: DataFrame) -> DataFrame:
    frames = {"sales_orders": orders, "order_lines": lines}
    return facts.sales(Tables.from_frames(frames, tables.unique_keys))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata_exprs = ("file_path AS file", "file_modification_time AS modified")
    return df.selectExpr("*", *(f"_metadata.{expr}" for expr in metadata_exprs))


def _split_old_and_new(
    df: DataFrame, key: str, added_files: DataFrame, watermark: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into previously processed rows and new rows.

    New rows were received at or after ``watermark``, or before it but in a late-arriving file.
    Late-arriving duplicates of processed rows are excluded from both.
    """
    min_modified = lit(added_files.agg(unix_micros(F.min("modified"))).first()[0])
    before_watermark_df = df.filter(_arrived_before(watermark))
    processed_df = before_watermark_df.join(added_files, _FILE_COLUMNS, "left_anti")
    recent_df = before_watermark_df.filter(
        col("modified") >= timestamp_micros(min_modified.cast("bigint"))
    )
    late_df = stage(recent_df.join(added_files, _FILE_COLUMNS, "left_semi"))
    unseen_df = skew_safe_join(
        late_df,
        filter_to_id_range(processed_df, late_df, key).select(key).distinct(),
        key,
        "left_anti",
    )
    return processed_df, df.filter(~_arrived_before(watermark)).unionByName(
        stage(unseen_df)
    )


def _get_incremental_sales(
    tables: Tables, added_files: Mapping[str, DataFrame], watermark: str, until: str
) -> DataFrame:
    """Return the sales whose line or order is new since the last run."""
    (old_orders, new_orders), (old_lines, new_lines) = (
        _split_old_and_new(
            _with_file_metadata(tables[name]).filter(_arrived_before(until)),
            key,
            added_files[name],
            watermark,
        )
        for name, key in _KEYS.items()
    )
    orders = old_orders.unionByName(new_orders)
    new_line_sales = _build_sales(
        tables, filter_to_id_range(orders, new_lines, "order_id"), new_lines
    )
    early_lines = filter_to_id_range(old_lines, new_orders, "order_id")
    return new_line_sales.unionByName(_build_sales(tables, new_orders, early_lines))


def _update_file_manifest(
    change: Change, tables: Tables
) -> dict[str, DataFrame] | None:
    """Update the manifest of extract files and return the files added since the last run.

    Returns ``None`` unless the changes are known to be append-only: that is, if a file was modified
    or deleted, there is no previous manifest, or the source is not an extract directory and so may
    have had rows updated in place.
    """
    added_files = {}
    for name in _KEYS:
        manifest_table = f"covered_files/{name}"
        previous_files = (
            change.read(manifest_table) if manifest_table in change else None
        )
        change.forget(manifest_table)
        if tables.extracts:
            current_files = change.replace(
                manifest_table,
                _with_file_metadata(tables[name]).select(*_FILE_COLUMNS).distinct(),
            )
            if (
                previous_files is not None
                and previous_files.subtract(current_files).isEmpty()
            ):
                added_files[name] = stage(current_files.subtract(previous_files))
    return added_files if len(added_files) == len(_KEYS) else None


def _join_previous_totals(
    totals: DataFrame, previous_totals: DataFrame, how: str
) -> DataFrame:
    """Null-safe join on ``month``, aliasing ``net`` in ``previous_totals`` as ``before``."""
    renamed_df = previous_totals.selectExpr("month AS other_month", "net AS before")
    return totals.join(renamed_df, F.expr("month <=> other_month"), how).drop(
        "other_month"
    )


def advance_monthly_revenue(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Add the sales received before ``until`` (default: all) to the stored monthly totals.

    Totals are stored unrounded and committed together with the file manifest and watermark, so
    files can arrive arbitrarily late without double counting. If rows may have changed, as in a
    store that receives upserts, all months are recomputed and those that differ are restated.
    Returns each month's revenue before and after the refresh.
    """
    tables = Tables.of(spark, source)
    store = Store.at(spark, target)
    watermark = store.notes.get("covered_until")
    until = until or _get_arrival_cutoff(tables) or watermark
    if watermark:
        until = max(watermark, until, key=datetime.fromisoformat)
    received_dfs = (tables[name].filter(_arrived_before(until)) for name in _KEYS)
    totals = facts.monthly_totals(_build_sales(tables, *received_dfs))
    stored_totals = store.read(TABLE) if TABLE in store else totals.limit(0)
    with store.change(covered_until=until) as change:
        if (added_files := _update_file_manifest(change, tables)) and watermark:
            incremental_totals = facts.monthly_totals(
                _get_incremental_sales(tables, added_files, watermark, until)
            )
            restated_totals = _join_previous_totals(
                incremental_totals, stored_totals, "left"
            )
            restated_totals = restated_totals.withColumn(
                "net", zero_if_null("before") + col("net")
            )
        else:
            totals = stage(totals)
            restated_totals = _join_previous_totals(
                totals, stored_totals, "left"
            ).filter("NOT before <=> net")
            stored_totals = _join_previous_totals(stored_totals, totals, "left_semi")
        restated_totals = change.replace(RESTATEMENTS, restated_totals)
        unchanged_totals = _join_previous_totals(
            stored_totals, restated_totals, "left_anti"
        )
        change.replace(
            TABLE, unchanged_totals.unionByName(restated_totals.drop("before"))
        )
    monthly_dfs = [
        restated_totals.withColumn("restated", lit(True)),
        unchanged_totals.withColumns({"before": col("net"), "restated": lit(False)}),
    ]
    amount_cols = [
        cents("before").alias("revenue_before"),
        cents("net").alias("net_revenue"),
    ]
    return union_all(monthly_dfs).select("month", *amount_cols, "restated")


def refresh_monthly_revenue(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    closed_on: str = "2025-12-01",
) -> DataFrame:
    """Refresh the stored monthly revenue, flagging the months restated by late-arriving rows.

    If the table does not exist yet, it is first initialized with the totals as of ``closed_on``.
    """
    store = Store.at(spark, target)
    if TABLE not in store:
        advance_monthly_revenue(spark, source, store.path, closed_on)
    return advance_monthly_revenue(spark, source, store.path)
