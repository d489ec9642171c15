"""Strict parsing of strings into their declared types.

A plain cast is too permissive: it accepts ``2025`` as a date, ``1e3`` as a decimal and ``y`` as
true. Strings must therefore match their type's regex before being cast. The expressions are SQL
strings, like the model's validation rules that they are combined with.
"""

from tillbook.model import Field

# Regex for the accepted format of each type. Leading and trailing spaces are allowed.
_TYPE_PATTERNS = {
    "long": "[+-]?[0-9]+",
    "integer": "[+-]?[0-9]+",
    "decimal": "[+-]?[0-9]+([.][0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false|t|f|yes|no|1|0)",
}


def parse_sql(string_expr: str, field: Field) -> str:
    """Build SQL that parses ``string_expr`` as the type of ``field``, yielding null on failure.

    Extra decimal places are rounded half away from zero. Numeric overflow and strings that exceed
    the field's maximum length yield null.
    """
    pattern = _TYPE_PATTERNS.get(field.type.typeName())
    if pattern:
        cast_expr = f"try_cast(trim({string_expr}) AS {field.type.simpleString()})"
        return (
            rf"CASE WHEN {string_expr} RLIKE r'\A *{pattern} *\z' THEN {cast_expr} END"
        )
    if field.max_length:
        return f"CASE WHEN length({string_expr}) <= {field.max_length} THEN {string_expr} END"
    return string_expr
