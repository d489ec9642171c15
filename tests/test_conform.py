"""Tests for type casting, defaults and surrogate keys. All malformed inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.made_up import make_payload, record, make_small_dataset
from tests.support import format_rows, create_df, collect_tuples, write_extracts
from tillbook.functions.parsing import parse_sql
from tillbook.model import CAMPAIGN_CONTACTS, ORDER_LINES, STORES
from tillbook.operators.conform import apply_defaults, assign_keys, conform_types
from tillbook.quality.intake import conform_feed_types
from tillbook.sources.feed import decode
from tillbook.sources.store import Store

PARSING_CASES = {
    ORDER_LINES.field("quantity"): {
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "2.7", "2.0", "", "1 2", "7\n", "\t7", "٣", "0x1"]
        ),
    },
    ORDER_LINES.field("line_id"): {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1L": None,
    },
    ORDER_LINES.field("unit_price"): {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "3": Decimal("3.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "100000000", "9" * 60, "1e3", "1,5", ".5", "5.", "NaN"]
        ),
    },
    STORES.field("opened_on"): {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025", "2025-1-5", "2025-01-05T00:00", "0000-01-01"]
        ),
    },
    CAMPAIGN_CONTACTS.field("responded"): {
        **dict.fromkeys(["true", " T", "Yes", "1"], True),
        **dict.fromkeys(["FALSE", "f ", "no", "0"], False),
        **dict.fromkeys(["y", "n", "on", "01", ""]),
    },
    STORES.field("region"): {
        **{text: text for text in (" a ", "", "\U0001f6d2" * 50)},
        "a" * 51: None,
    },
}


@pytest.mark.parametrize("field", PARSING_CASES, ids=lambda field: field.name)
def test_strings_are_parsed_strictly(spark, field):
    raw_df = create_df(spark, "text string", zip(PARSING_CASES[field]))
    assert (
        dict(collect_tuples(raw_df.selectExpr("text", parse_sql("text", field))))
        == PARSING_CASES[field]
    )


def test_decode_accepts_only_a_single_complete_json_object(spark):
    valid_json = json.dumps({"a": 'x"}', "b": None})
    malformed = [valid_json[:length] for length in range(len(valid_json))]
    malformed += [None, "null", "{'a':'1'}", f"[{valid_json}]"]
    malformed += [
        valid_json + suffix for suffix in ("]", "x", valid_json, f",{valid_json}")
    ]
    malformed += [
        valid_json + suffix for suffix in (",null]", ",{}] junk", ',{"seal":""}]')
    ]
    payloads_df = create_df(
        spark, "payload string", zip([f" {valid_json}\n", "{}", *malformed])
    )
    decoded = [row.fields for row in decode(payloads_df).collect()]
    assert decoded == [json.loads(valid_json), {}, *[None] * len(malformed)]


def test_conform_types_accepts_nulls_and_preserves_raw_rejected_values(spark):
    schema = "campaign_id double, customer_id string, responded string"
    raw_df = create_df(spark, schema, [(None, " 7", "yes"), (2.7, "8", "maybe")])
    typed_df, rejected_df = conform_types(raw_df, CAMPAIGN_CONTACTS)
    assert typed_df.schema == CAMPAIGN_CONTACTS.schema
    assert collect_tuples(typed_df) == [(None, 7, True)]
    assert collect_tuples(rejected_df) == [
        (2.7, "8", "maybe", "campaign_id=2.7; responded=maybe")
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    missing_column_df = create_df(spark, "campaign_id long, customer_id long", [(1, 1)])
    assert collect_tuples(apply_defaults(missing_column_df, CAMPAIGN_CONTACTS)) == [
        (1, 1, False)
    ]
    null_value_df = missing_column_df.selectExpr(
        "*", "CAST(NULL AS boolean) AS responded"
    )
    assert collect_tuples(apply_defaults(null_value_df, CAMPAIGN_CONTACTS)) == [
        (1, 1, None)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(
    cluster_like, partitions
):
    df = cluster_like.range(0, 900, 3).repartition(partitions)
    keyed_df = assign_keys(df, "key", ["id"], start=2**40)
    assert dict(collect_tuples(keyed_df)) == {3 * n: 2**40 + n for n in range(300)}


def test_writes_conformed_records_and_quarantines_invalid_records(spark, tmp_path):
    records = [
        record(
            1,
            "order_lines",
            make_payload("order_lines", "discount_pct", unit_price="1.005"),
        ),
        record(2, "order_lines", make_payload("order_lines", quantity="2.7")),
        record(3, "stores", '{"store_id":'),
    ]
    source = write_extracts(tmp_path, make_small_dataset() | {"incoming_rows": records})
    conform_feed_types(spark, source, str(tmp_path / "target"))
    store = Store(spark, str(tmp_path / "target"))
    assert (
        format_rows(store.read("order_lines").select("unit_price", "discount_pct"))
        == "1.01,0.00"
    )
    quarantined_df = store.read("quarantine/incoming_rows").orderBy("record_id")
    assert [row.asDict() for row in quarantined_df.collect()] == records[1:]
