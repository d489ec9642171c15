"""DuckDB reference queries that give tests the expected results of the quality reports."""

from tillbook.functions.duckdb_sql import (
    RECORDS_CTE,
    select_parsed_records,
    has_field,
    extract_field_text,
    parse_field_value,
)
from tillbook.model import (
    EXTRACTED,
    FEED_ONLY,
    INCOMING_ROWS,
    MODEL,
    TEXT,
    RuleKind,
    TableSpec,
)

_UNION = "\nUNION ALL "


def _row_source_sql(spec: TableSpec) -> str:
    return select_parsed_records(spec) if spec in FEED_ONLY else spec.name


def _row_identifier_sql(spec: TableSpec) -> str:
    key = "record_id" if spec in FEED_ONLY else ", ".join(spec.key)
    return f"'{spec.name}' AS table_name, concat_ws(':', {key}) AS row_key"


EXTRACT_PROFILE = _UNION.join(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
               count(*) AS row_count, count(*) FILTER (t.{field.name} IS NULL) AS null_count,
               {f"max(length(t.{field.name}))" if field.dataType == TEXT else "NULL"}::INT
                   AS max_length
        FROM {spec.name} t"""
    for spec in (*EXTRACTED, INCOMING_ROWS)
    for ordinal, field in enumerate(spec.schema, start=1)
)

MISSING_VALUES = _UNION.join(
    f"""SELECT {_row_identifier_sql(spec)}, '{column}' AS column_name, count(*) AS row_count
        FROM {spec.name} WHERE {column} IS NULL GROUP BY 2"""
    for spec in EXTRACTED
    for column in spec.columns
    if column != "restocked_on"
)

DUPLICATE_KEYS = _UNION.join(
    f"""SELECT {_row_identifier_sql(spec)}, count(*) AS row_count, count(DISTINCT t) AS variants
        FROM {spec.name} t GROUP BY 2 HAVING count(*) > 1"""
    for spec in EXTRACTED
)

UNRESOLVED_FOREIGN_KEYS = f"WITH {RECORDS_CTE} " + _UNION.join(
    f"""SELECT DISTINCT {_row_identifier_sql(spec)}, '{field.name}' AS column_name,
               {field.name} AS missing_id
        FROM {_row_source_sql(spec)} child
        WHERE {field.name} IS NOT NULL AND NOT EXISTS (
            FROM {_row_source_sql(MODEL[field.parent])} parent WHERE parent.{field.name} = child.{field.name}
        )""" for spec in MODEL.values() for field in spec.foreign_keys
)


def _invalid_values_sql(kind: RuleKind, value_type: str) -> str:
    return f"WITH {RECORDS_CTE} " + _UNION.join(
        f"""SELECT DISTINCT {_row_identifier_sql(spec)}, '{rule.column}' AS column_name,
                   {rule.column}::{value_type} AS value
            FROM {_row_source_sql(spec)} WHERE NOT ({rule.condition})"""
        for spec in MODEL.values()
        for rule in spec.rules(kind)
    )


VALUES_OUT_OF_DOMAIN = _invalid_values_sql(RuleKind.DOMAIN, "VARCHAR")

VALUES_OUT_OF_RANGE = _invalid_values_sql(RuleKind.RANGE, "DECIMAL(12,2)")

REVERSED_CAMPAIGNS = """
SELECT campaign_id, starts_on, ends_on, 'ends_on >= starts_on' AS rule
FROM campaigns WHERE ends_on < starts_on
"""

CONFORMED_VALUES = f"WITH {RECORDS_CTE} " + _UNION.join(
    f"""SELECT record_id, table_name, '{field.name}' AS column_name,
               {parse_field_value(field)}::VARCHAR AS typed_value,
               {extract_field_text(field)} IS NOT NULL AND {parse_field_value(field)} IS NULL AS rejected
        FROM records WHERE table_name = '{spec.name}' AND {has_field(field)}"""
    for spec in MODEL.values()
    for field in spec.fields
)

DEFAULTED_VALUES = f"WITH {RECORDS_CTE} " + _UNION.join(
    f"""SELECT record_id, table_name, '{field.name}' AS column_name, {extract_field_text(field)} AS value,
               NOT {has_field(field)} AS defaulted
        FROM records WHERE table_name = '{spec.name}' AND doc IS NOT NULL"""
    for spec in MODEL.values()
    for field in spec.fields
    if field.default
)

ASSIGNED_KEYS = f"WITH {RECORDS_CTE} " + _UNION.join(
    f"""SELECT record_id, table_name, row_number() OVER (ORDER BY record_id) + greatest(
                   0,
                   (SELECT max({spec.serial_key}) FROM {_row_source_sql(spec)}),
                   (SELECT max({spec.serial_key}) FROM {select_parsed_records(spec)})
               ) AS assigned_id
        FROM records WHERE table_name = '{spec.name}' AND NOT {has_field(spec.fields[0])}"""
    for spec in MODEL.values()
    if spec.serial_key
)
