"""Exact decimal arithmetic for amounts and ratios.

Amounts remain unrounded decimals until they are reported. A single floating-point literal would
promote an expression to double and cause rounding errors, so all factors are decimals or integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

EXACT_DECIMAL_TYPE = "decimal(38,6)"
REPORT_DECIMAL_TYPE = "decimal(38,2)"

Number = Column | str | int


def _column(value: Number) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def gross_amount() -> Column:
    """Return the order line amount before discount."""
    return expr("quantity * unit_price")


def net_amount() -> Column:
    """Return the order line amount after discount, keeping all six decimal places."""
    return expr("quantity * unit_price * (1 - discount_pct * 0.01)")


def margin_amount() -> Column:
    """Return ``net`` minus the cost of ``quantity`` units, for an order line or a product total."""
    return expr("net - quantity * unit_cost")


def zero_if_null(value: Number) -> Column:
    """Replace null with zero."""
    return coalesce(_column(value), lit(0))


def cents(amount: Number) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(_column(amount), 2).cast(REPORT_DECIMAL_TYPE)


def ratio(numerator: Number, denominator: Number) -> Column:
    """Return the exact quotient rounded to two decimal places, or null if the denominator is zero.

    Spark's decimal division rounds to six places, so rounding its result again can be off by a
    cent. Subtracting the remainder first truncates to thousandths and avoids double rounding.
    """
    scaled_numerator = _column(numerator).cast(EXACT_DECIMAL_TYPE) * 1000
    divisor = _column(denominator).cast(EXACT_DECIMAL_TYPE)
    return when(
        divisor != 0,
        cents((scaled_numerator - scaled_numerator % divisor) / divisor / 1000),
    )


def percent(part: Number, total: Number) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`ratio`."""
    return ratio(_column(part).cast(EXACT_DECIMAL_TYPE) * 100, total)
