"""Conform rows from any reader to the declared schema: types, defaults and keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit

from tillbook.functions.parsing import parse_sql
from tillbook.model import Field, TableSpec
from tillbook.operators.ordering import Order, over_ordered_groups, rank

_UTC_NOW = "convert_timezone('UTC', localtimestamp())"


def _parse_field_sql(field: Field) -> str:
    return parse_sql(f"CAST({field.name} AS string)", field)


def _format_parse_errors(fields: Sequence[Field]) -> Column:
    """Format unparseable values as ``column=text`` pairs, or an empty string if there are none."""
    pairs = [
        f"CASE WHEN {_parse_field_sql(field)} IS NULL THEN concat('{field.name}=', {field.name}) END"
        for field in fields
    ]
    return concat_ws("; ", *map(expr, pairs))


def cast_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the given fields to their declared types without dropping rows.

    Unparseable values become null, and their raw text is recorded in a new ``unreadable`` column.
    """
    typed_columns = {field.name: expr(_parse_field_sql(field)) for field in fields}
    return df.withColumns({**typed_columns, "unreadable": _format_parse_errors(fields)})


def conform_types(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Return valid rows cast to the declared types, and rejected rows with their raw values.

    Extra decimal places are rounded. Malformed values, overflows, fractions in integer columns and
    strings over the length limit are rejected. Nulls are accepted.
    """
    valid_df = cast_fields(df, spec.fields).filter("unreadable = ''").drop("unreadable")
    flagged_df = df.withColumn("unreadable", _format_parse_errors(spec.fields))
    return valid_df, flagged_df.filter("unreadable != ''")


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add missing declared columns, filled with their default or null if there is none.

    Explicit nulls in existing columns are preserved so that validation can detect them.
    """
    missing = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(field.default).cast(field.type) for field in missing}
    )


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Order,
    start: Column | int = 1,
    per: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive ids to the ``key`` column, from ``start`` within each ``per`` group.

    Keys are deterministic because they depend on ``order_by`` rather than on partitioning. Rows
    that tie on ``order_by`` get the same key.
    """
    ranked_df = over_ordered_groups(df, per, order_by, **{key: rank()})
    return ranked_df.withColumn(key, col(key) - 1 + start)


def prepare(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Prepare rows for loading: generate a missing key, apply defaults and cast mismatched types.

    Undeclared columns are dropped, and ``unreadable`` is added as in :func:`cast_fields`.
    """
    df = df.select(*(name for name in spec.schema.names if name in df.columns))
    if spec.serial_key and spec.serial_key not in df.columns:
        df = assign_keys(df, spec.serial_key, df.columns)
    df = apply_defaults(df, spec)
    if spec.stamped:
        received_at = (
            col("received_at") if "received_at" in df.columns else expr(_UTC_NOW)
        )
        df = df.withColumn("received_at", received_at.cast("timestamp_ntz"))
    mismatched = [
        field for field in spec.fields if df.schema[field.name].dataType != field.type
    ]
    return cast_fields(df.select(*spec.schema.names), mismatched)
