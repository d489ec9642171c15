"""Column-level profiling of the extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit

from tillbook.model import EXTRACTED, INCOMING_ROWS, TEXT, TableSpec
from tillbook.operators.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sources.extracts import read_table, verify_schema


def _aggregate_column_metrics(spec: TableSpec) -> Column:
    """Build an aggregate expression that returns an array with one metrics struct per column."""
    metric_exprs = []
    for ordinal, field in enumerate(spec.schema, start=1):
        max_length = (
            f"max(length({field.name}))"
            if field.dataType == TEXT
            else "CAST(NULL AS int)"
        )
        metric_exprs.append(
            f"""struct('{field.name}' AS column_name, {ordinal} AS ordinal, count(*) AS row_count,
                       count(*) - count({field.name}) AS null_count, {max_length} AS max_length)"""
        )
    return array(*map(expr, metric_exprs)).alias("measures")


def profile_extract(
    spark: SparkSession, extracts_dir: str, spec: TableSpec
) -> DataFrame:
    """Compute each column's row count, null count and maximum string length in a single scan."""
    verify_schema(spark, extracts_dir, spec)
    metrics_df = read_table(spark, extracts_dir, spec).agg(
        _aggregate_column_metrics(spec)
    )
    return metrics_df.select(lit(spec.name).alias("table_name"), inline("measures"))


def profile_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Read every extract with its declared schema and profile it, including duplicates.

    Raises an error naming the table and column if a file has a missing column or a type mismatch.
    """
    specs = (*EXTRACTED, INCOMING_ROWS)
    profile_dfs = run_concurrently(
        spark, lambda spec: profile_extract(spark, source, spec), specs
    )
    return union_all(profile_dfs.values())
