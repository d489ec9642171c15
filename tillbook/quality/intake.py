"""Reports for the three feed ingestion steps: type parsing, default values and key generation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.functions.parsing import parse_sql
from tillbook.model import INCOMING_ROWS, MODEL, TableSpec
from tillbook.operators.conform import assign_keys
from tillbook.operators.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sources import feed
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize, stage

_SERIAL_KEY_SPECS = [spec for spec in MODEL.values() if spec.serial_key]


def _lookup_by_table(values: Mapping[str, str | int]) -> Column:
    """Build an expression that looks up each record's ``table_name`` in ``values``."""
    return create_map(*(lit(item) for pair in values.items() for item in pair))[
        col("table_name")
    ]


def _parse_field_values(records_df: DataFrame) -> DataFrame:
    """Return one row per declared field present in a record, parsed as the field's type."""
    columns_by_parser: dict[str, list[str]] = {}
    for spec in MODEL.values():
        for field in spec.fields:
            parser = parse_sql("text", field)
            columns_by_parser.setdefault(parser, []).append(f"{spec.name}.{field.name}")
    qualified_name = concat_ws(".", "table_name", "column_name")
    typed_value = coalesce(
        *(
            when(col("place").isin(columns), expr(parser).cast("string"))
            for parser, columns in columns_by_parser.items()
        )
    )
    return (
        records_df.select(
            "record_id", "table_name", explode("fields").alias("column_name", "text")
        )
        .withColumn("place", qualified_name)
        .filter(
            col("place").isin(
                [name for columns in columns_by_parser.values() for name in columns]
            )
        )
        .withColumn("typed_value", typed_value)
        .withColumn("rejected", isnotnull("text") & isnull("typed_value"))
        .drop("text", "place")
    )


def conform_feed_types(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse every declared field in the feed as its type, and flag the rejected values.

    Well-formed records with no rejected values are written to ``target`` as one typed table per
    target table. The rest go to ``quarantine/incoming_rows`` with their raw text.
    """
    records_df = stage(
        feed.read_feed(Tables.of(spark, source), *MODEL.values()), "table_name"
    )
    values_df = _parse_field_values(records_df)
    rejected_ids_df = values_df.filter("rejected").select("record_id")
    with Store.without_load(spark, target).change(unique_keys=False) as change:

        def write_typed_table(spec: TableSpec) -> None:
            typed_df = feed.to_typed_rows(records_df, spec).filter(
                "fields IS NOT NULL AND unreadable = ''"
            )
            change.replace(
                spec.name, typed_df.select(*spec.columns, *feed.RECORD_ORDER)
            )

        run_concurrently(spark, write_typed_table, MODEL.values())
        malformed_df = records_df.filter("fields IS NULL")
        quarantined_df = records_df.join(
            rejected_ids_df, "record_id", "left_semi"
        ).unionByName(malformed_df)
        change.replace(
            "quarantine/incoming_rows", quarantined_df.select(*INCOMING_ROWS.columns)
        )
    return values_df


def apply_feed_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the text value of each column that has a default, and whether the default was used.

    Defaults apply only to omitted fields. Null, empty and unparseable values are left unchanged.
    """
    default_fields = {
        spec: field
        for spec in MODEL.values()
        for field in spec.fields
        if field.default is not None
    }
    column_name = _lookup_by_table(
        {spec.name: field.name for spec, field in default_fields.items()}
    )
    default_value = _lookup_by_table(
        {spec.name: field.default for spec, field in default_fields.items()}
    )
    is_omitted = feed.is_omitted(column_name)
    records_df = feed.read_feed(Tables.of(spark, source), *default_fields).filter(
        "fields IS NOT NULL"
    )
    return records_df.select(
        "record_id",
        "table_name",
        column_name.alias("column_name"),
        when(is_omitted, default_value)
        .otherwise(col("fields")[column_name])
        .alias("value"),
        is_omitted.alias("defaulted"),
    )


def generate_missing_keys(tables: Tables, decoded_df: DataFrame) -> DataFrame:
    """Generate an ``assigned_id`` for each distinct decoded record that omits its serial key.

    Ids follow record order and start above the highest key in the table and its other records.
    """
    key_name = _lookup_by_table(
        {spec.name: spec.serial_key for spec in _SERIAL_KEY_SPECS}
    )
    feed_keys_df = materialize(
        decoded_df.filter(feed.targets_tables(*_SERIAL_KEY_SPECS))
        .withColumn("text", col("fields")[key_name])
        .select(
            "record_id",
            "table_name",
            feed.is_omitted(key_name).alias("keyless"),
            expr(parse_sql("text", _SERIAL_KEY_SPECS[0].fields[0])).alias("key"),
        )
    )
    stored_key_dfs = [
        tables[spec.name].selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.serial_key} AS key"
        )
        for spec in _SERIAL_KEY_SPECS
        if spec.name in tables
    ]
    used_keys_df = union_all(
        [feed_keys_df.select("table_name", "key"), *stored_key_dfs]
    ).filter("key > 0")
    max_keys = dict(used_keys_df.groupBy("table_name").max("key").collect())
    start_id = (
        _lookup_by_table(
            {spec.name: max_keys.get(spec.name, 0) for spec in _SERIAL_KEY_SPECS}
        ).cast("bigint")
        + 1
    )
    keyless_df = feed_keys_df.filter("keyless").select("record_id", "table_name")
    return assign_keys(
        keyless_df, "assigned_id", ["record_id"], start_id, per=["table_name"]
    )


def assign_feed_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Deterministically assign consecutive unused keys to feed records that omit their key."""
    tables = Tables.of(spark, source)
    return generate_missing_keys(tables, feed.read_feed(tables, *_SERIAL_KEY_SPECS))
