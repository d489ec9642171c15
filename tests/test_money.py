"""Check monetary arithmetic against exact fractions."""

import itertools
import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import create_df, collect_tuples
from tillbook.functions.money import cents, net_amount, percent, ratio

AMOUNTS = st.decimals(min_value=-(10**18), max_value=10**18, places=6)


def round_to_cents(amount: Fraction) -> Fraction:
    whole_cents = math.floor(abs(amount) * 100 + Fraction(1, 2))
    return Fraction(whole_cents if amount >= 0 else -whole_cents, 100)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30, max_size=60))
@example(
    [
        (Decimal(49996), Decimal(10**7)),
        (Decimal(1), Decimal(0)),
        (Decimal(1), Decimal(-200)),
    ]
)
def test_ratios_avoid_double_rounding(spark, pairs):
    df = create_df(spark, "a decimal(38,6), b decimal(38,6)", pairs)
    for a, b, quotient, percentage in collect_tuples(
        df.select("*", ratio("a", "b"), percent("a", "b"))
    ):
        assert quotient == (round_to_cents(Fraction(a) / Fraction(b)) if b else None)
        assert percentage == (
            round_to_cents(100 * Fraction(a) / Fraction(b)) if b else None
        )


def test_net_amount_preserves_precision_at_type_limits(spark):
    prices = map(Decimal, ["1.05", "10.05", "-0.01", "99999999.99"])
    discounts = map(Decimal, ["90", "50", "33.33", "-999.99", "999.99"])
    rows = itertools.product([1, 3, 2**31 - 1, -(2**31)], prices, discounts)
    schema = "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)"
    lines_df = create_df(spark, schema, rows).select(
        "*", net_amount(), cents(net_amount())
    )
    for quantity, price, discount, net, rounded_net in collect_tuples(lines_df):
        expected = quantity * Fraction(price) * (1 - Fraction(discount) / 100)
        assert (net, rounded_net) == (expected, round_to_cents(expected))
