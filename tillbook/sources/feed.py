"""Change feed parsing. Each record holds a full new or updated row as a flat JSON object of strings.

All functions except :func:`read_feed` and :func:`read_feed_table` also support streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    md5,
    size,
    transform,
    when,
)

from tillbook.functions.parsing import parse_sql
from tillbook.model import INCOMING_ROWS, Field, RuleKind, TableSpec
from tillbook.operators.conform import cast_fields
from tillbook.operators.integrity import first_violated_rule
from tillbook.operators.merge import get_latest_records
from tillbook.sources.tables import Tables

ACCEPTED = "accepted"
# Ordering columns that determine the latest record for a key.
RECORD_ORDER = ("changed_at", "record_id")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def targets_tables(*specs: TableSpec) -> Column:
    """Return whether a record targets one of the given tables."""
    return col("table_name").isin(*(spec.name for spec in specs))


def is_accepted() -> Column:
    """Return whether a record passed validation."""
    return col("verdict") == ACCEPTED


def is_omitted(column: Column | str) -> Column:
    """Return whether a field is absent from a decoded record. Explicit nulls count as present."""
    return ~map_contains_key("fields", column)


def parsed_value(field: Field) -> Column:
    """Parse a decoded field to its declared type; null if it is omitted, null or unparseable."""
    return expr(parse_sql(f"fields['{field.name}']", field))


def decode(records: DataFrame) -> DataFrame:
    """Parse the payload into a ``fields`` map; null unless it is exactly one valid JSON object."""
    # Spark ignores text after the first JSON value, so wrap the payload in an array to reject it.
    # A payload could close the array itself, but it cannot forge the sentinel, its own hash.
    sentinel = md5("payload")
    wrapped = concat(lit("["), "payload", lit(',{"seal":"'), sentinel, lit('"}]'))
    values = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    # The explode blocks predicate pushdown, which would repeat the JSON parsing in every filter.
    checked = transform(
        array(values), lambda pair: _first_if_sentinel_intact(pair, sentinel)
    )
    return records.withColumn("fields", explode(checked))


def _first_if_sentinel_intact(values: Column, sentinel: Column) -> Column:
    return when(
        (size(values) == 2) & (get(values, 1)["seal"] == sentinel), get(values, 0)
    )


def read_feed(tables: Tables, *specs: TableSpec) -> DataFrame:
    """Read deduplicated, decoded records for the given tables, or for all tables by default."""
    return decode(
        tables.distinct("incoming_rows", targets_tables(*specs) if specs else "true")
    )


def to_typed_rows(decoded_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a table's records to its schema, defaulting omitted fields and adding ``unreadable``."""
    raw_values = {field.name: col("fields")[field.name] for field in spec.fields}
    for field in spec.fields:
        if field.default:
            default = when(is_omitted(field.name), field.default)
            raw_values[field.name] = default.otherwise(raw_values[field.name])
    return cast_fields(
        decoded_df.filter(targets_tables(spec)).withColumns(raw_values), spec.fields
    )


def validate_records(
    decoded_df: DataFrame, spec: TableSpec, allow_missing_key: bool = False
) -> DataFrame:
    """Return a table's records with typed columns and the first matching ``verdict``.

    The verdicts are ``malformed``, ``unreadable``, ``missing_value``, ``bad_value`` and
    ``accepted``. Foreign keys are not checked. With ``allow_missing_key``, a record may omit an
    auto-generated key.
    """
    optional_key = spec.serial_key if allow_missing_key else None
    required_rules = [
        rule for rule in spec.rules(RuleKind.REQUIRED) if rule.column != optional_key
    ]
    has_missing_value = first_violated_rule(required_rules).isNotNull()
    if optional_key:
        has_missing_value |= isnull(optional_key) & ~is_omitted(optional_key)
    value_rules = spec.rules(RuleKind.DOMAIN, RuleKind.RANGE, RuleKind.ROW)
    verdict = (
        when(isnull("fields"), "malformed")
        .when(col("unreadable") != "", "unreadable")
        .when(has_missing_value, "missing_value")
        .when(first_violated_rule(value_rules).isNotNull(), "bad_value")
        .otherwise(ACCEPTED)
    )
    columns = [*INCOMING_ROWS.columns, *spec.columns, verdict.alias("verdict")]
    return to_typed_rows(decoded_df, spec).select(*columns)


def accepted(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the accepted records as typed rows, with ``changed_at`` and ``record_id``."""
    return validated_df.filter(is_accepted()).select(*spec.columns, *RECORD_ORDER)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records in their raw form, with their verdict."""
    return validated_df.filter(~is_accepted()).select(*INCOMING_ROWS.columns, "verdict")


def read_feed_table(tables: Tables, spec: TableSpec) -> DataFrame:
    """Read employees or suppliers, falling back to the latest accepted feed record per key."""
    if spec.name in tables:
        return tables.distinct(spec.name)
    versions = accepted(validate_records(read_feed(tables, spec), spec), spec)
    return get_latest_records(versions, spec.key, RECORD_ORDER).select(*spec.columns)
