"""Trace quarantined orphan rows back to the parent rows that need correcting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillbook.analytics import facts
from tillbook.functions.money import cents, net_amount, zero_if_null
from tillbook.model import (
    MODEL,
    ORDER_LINES,
    Field,
    TableSpec,
    group_by_dependency_level,
)
from tillbook.operators.joins import skew_safe_join, union_all
from tillbook.plans.load import loaded_store
from tillbook.session import run_concurrently
from tillbook.sources.store import Store
from tillbook.sources.tables import Source
from tillbook.workspace import stage

_ROOT_CAUSE_COLUMNS = ["table_name", "root_id", "cause"]


def _read_rejected_rows(store: Store, table_name: str) -> DataFrame:
    return (
        store.read(f"quarantine/{table_name}")
        .filter("verdict != 'copies'")
        .drop("table_name")
    )


def _trace_roots_by_id(
    store: Store, orphans_df: DataFrame, fk: Field, parent_roots_df: DataFrame | None
) -> DataFrame:
    """Return the root causes for each unresolved value of a foreign key.

    ``parent_roots_df`` holds the root causes of parents that are themselves orphans.
    """
    missing_ids_df = (
        orphans_df.select(fk.name)
        .distinct()
        .join(store.read(fk.parent), fk.name, "left_anti")
    )
    causes_df = (
        _read_rejected_rows(store, fk.parent)
        .groupBy(fk.name)
        .agg(F.min("verdict").alias("cause"))
    )
    direct_roots_df = (
        missing_ids_df.join(causes_df, fk.name, "left")
        .fillna({"cause": "missing"})
        .filter("cause != 'orphan'")
        .withColumns({"table_name": lit(fk.parent), "root_id": col(fk.name)})
    )
    return (
        direct_roots_df
        if parent_roots_df is None
        else direct_roots_df.unionByName(
            parent_roots_df.select(fk.name, *_ROOT_CAUSE_COLUMNS)
        )
    )


def _get_blocked_sales(store: Store) -> DataFrame:
    """Return the ``net`` amount of each orphaned line whose order, loaded or not, is completed."""
    orders_df = union_all(
        [store.read("sales_orders"), _read_rejected_rows(store, "sales_orders")]
    )
    lines_df = _read_rejected_rows(store, "order_lines").filter("verdict = 'orphan'")
    completed_lines_df = skew_safe_join(
        lines_df,
        orders_df.filter(facts.has_status(facts.COMPLETED_STATUSES)),
        "order_id",
        "left_semi",
    )
    return completed_lines_df.select("line_id", net_amount().alias("net"))


def quarantine_root_causes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report the invalid or missing parents that cause orphan rows, to help prioritize fixes.

    Reads the quarantine of ``target``, which is loaded from the source if empty. Per root cause,
    ``orphans`` counts the affected rows, ``sole_orphans`` counts those with no other root cause,
    and ``blocked_revenue`` sums the completed sales among all affected rows.
    """
    store = loaded_store(Store.at(spark, target), source)
    checked_tables = store.notes["looked_up"]
    roots_by_table: dict[TableSpec, DataFrame] = {}

    def trace_root_causes(spec: TableSpec) -> DataFrame:
        orphans_df = _read_rejected_rows(store, spec.name).filter("verdict = 'orphan'")
        root_dfs = [
            skew_safe_join(
                orphans_df,
                _trace_roots_by_id(store, orphans_df, fk, roots_by_table.get(parent)),
                fk.name,
            )
            for fk in spec.foreign_keys
            if (parent := MODEL[fk.parent]).name in checked_tables
        ]
        # The model's foreign keys bound the number of root causes per row.
        root_count = count("*").over(Window.partitionBy(*spec.key))
        distinct_roots_df = (
            union_all(root_dfs).select(*spec.key, *_ROOT_CAUSE_COLUMNS).distinct()
        )
        return stage(distinct_roots_df.withColumn("is_sole", root_count == 1))

    for level in group_by_dependency_level(
        [MODEL[name] for name in checked_tables if MODEL[name].foreign_keys]
    ):
        roots_by_table |= run_concurrently(spark, trace_root_causes, level)
    roots_by_table[ORDER_LINES] = roots_by_table[ORDER_LINES].join(
        _get_blocked_sales(store), "line_id", "left"
    )
    return (
        union_all(roots_by_table.values())
        .groupBy(*_ROOT_CAUSE_COLUMNS)
        .agg(
            count("*").alias("orphans"),
            count_if("is_sole").alias("sole_orphans"),
            cents(zero_if_null(F.sum("net"))).alias("blocked_revenue"),
        )
    )
