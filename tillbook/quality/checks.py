"""Data quality checks across all tables, one per rule type. Valid tables produce no rows.

A violation identifies its row by ``table_name`` and ``row_key``, the key columns joined with
``:``. If the source has no employee or supplier table, those rows are checked in the change feed,
where the key is the record id and only parseable values are considered.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillbook.model import CAMPAIGNS, EXTRACTED, MODEL, RuleKind, TableSpec
from tillbook.operators import integrity
from tillbook.operators.integrity import select_with_row_key
from tillbook.operators.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sources import feed
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import stage


def _read_typed_rows(
    tables: Tables, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Read each table, including duplicates, falling back to the feed if the table is absent."""
    typed_dfs = {}
    for spec in specs:
        if spec in EXTRACTED or spec.name in tables:
            typed_dfs[spec] = tables[spec.name]
        elif "incoming_rows" in tables:
            records_df = feed.to_typed_rows(feed.decode(tables["incoming_rows"]), spec)
            typed_dfs[spec] = records_df.withColumnRenamed("record_id", "row_key")
        else:
            raise ValueError(
                f"The source has neither {spec.name} nor a feed to check them in"
            )
    return typed_dfs


def _get_source_specs(tables: Tables) -> list[TableSpec]:
    """Return the extract specs, plus employees and suppliers if the source has those tables."""
    return [spec for spec in MODEL.values() if spec in EXTRACTED or spec.name in tables]


def _find_rule_violations(
    tables: Tables, specs: Iterable[TableSpec], kind: RuleKind
) -> DataFrame:
    typed_dfs = _read_typed_rows(tables, (spec for spec in specs if spec.rules(kind)))
    return union_all(
        select_with_row_key(
            integrity.find_violations(df, spec.rules(kind)),
            spec,
            "column_name",
            "value",
        )
        for spec, df in typed_dfs.items()
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in the extracts' required columns, with a row count per key and column."""
    tables = Tables.of(spark, source)
    violations_df = _find_rule_violations(
        tables, _get_source_specs(tables), RuleKind.REQUIRED
    )
    grouped = violations_df.groupBy("table_name", "row_key", "column_name")
    return grouped.agg(count("*").alias("row_count"))


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings outside their column's allowed values. Case and whitespace are significant."""
    return _find_rule_violations(
        Tables.of(spark, source), MODEL.values(), RuleKind.DOMAIN
    ).distinct()


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find numeric values outside their column's allowed range."""
    violations_df = _find_rule_violations(
        Tables.of(spark, source), MODEL.values(), RuleKind.RANGE
    )
    return violations_df.withColumn(
        "value", col("value").cast("decimal(12,2)")
    ).distinct()


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find campaigns that end before they start. This is the model's only cross-column rule."""
    campaigns_df = Tables.of(spark, source)["campaigns"]
    violations_df = integrity.find_violations(
        campaigns_df, CAMPAIGNS.rules(RuleKind.ROW)
    )
    return violations_df.select("campaign_id", "starts_on", "ends_on", "rule")


def check_primary_key(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Find duplicate primary keys. One variant means exact duplicates; more mean a conflict.

    All rows with these keys are written to ``target`` as ``repeated_keys/<table>`` for inspection.
    """
    tables = Tables.of(spark, source)
    with Store.at(spark, target).change() as change:

        def check_table(spec: TableSpec) -> DataFrame:
            duplicates_df = integrity.find_duplicate_key_rows(tables[spec.name], spec)
            stored_df = change.replace(f"repeated_keys/{spec.name}", duplicates_df)
            return select_with_row_key(
                integrity.count_key_variants(stored_df, spec),
                spec,
                "row_count",
                "variants",
            )

        summary_dfs = run_concurrently(spark, check_table, _get_source_specs(tables))
    return union_all(summary_dfs.values())


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find non-null foreign keys that match no parent row. The parent itself need not be valid.

    Only distinct ids are anti-joined against the parent keys. The missing ids, usually few enough
    to broadcast, are then joined back to the child rows.
    """
    typed_dfs = _read_typed_rows(Tables.of(spark, source), MODEL.values())
    references_df = integrity.get_foreign_key_references(typed_dfs)
    join_keys = integrity.REFERENCE_COLUMNS
    missing_ids_df = stage(
        references_df[join_keys]
        .distinct()
        .join(integrity.get_parent_keys(typed_dfs), join_keys, "left_anti")
    )
    violations_df = references_df.join(
        missing_ids_df, join_keys, "left_semi"
    ).distinct()
    return violations_df.selectExpr(
        "table_name", "row_key", "column_name", "id AS missing_id"
    )
