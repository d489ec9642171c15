"""Check that each rule type detects injected violations and accepts valid and boundary values."""

import pytest

from tests.made_up import make_payload, record, make_small_dataset, make_valid_row
from tests.support import format_rows, write_extracts
from tillbook.quality import checks
from tillbook.sources.store import Store

INVALID_ROWS = {
    "customers": [{"customer_id": 6, "segment": "vip"}],
    "sales_orders": [{"order_id": 9, "order_date": None, "channel": "both"}],
    "order_lines": [
        {"line_id": 10, "order_id": 99, "quantity": 0, "discount_pct": "100.01"},
        {"line_id": 11, "discount_pct": None},
    ],
    "inventory": [
        {"product_id": 1, "store_id": 1, "on_hand": 0, "restocked_on": None},
        {"product_id": 5, "store_id": 2, "on_hand": -1},
    ],
    "campaigns": [
        {
            "campaign_id": 5,
            "starts_on": "2025-01-02",
            "ends_on": "2025-01-01",
            "channel": "both",
        }
    ],
}
EXPECTED_VIOLATIONS = {
    checks.check_not_null: "order_lines,11,discount_pct,1; sales_orders,9,order_date,1",
    checks.check_primary_key: "inventory,1:1,2,2; sales_orders,1,2,1",
    checks.check_foreign_keys: "order_lines,10,order_id,99",
    checks.check_domains: "customers,6,segment,vip; sales_orders,9,channel,both",
    checks.check_ranges: (
        "inventory,5:2,on_hand,-1.00; order_lines,10,discount_pct,100.01; "
        "order_lines,10,quantity,0.00; suppliers,4,rating,0.90"
    ),
    checks.check_row_rules: "5,2025-01-02,2025-01-01,ends_on >= starts_on",
}


def make_clean_tables():
    employees = [record(1, "employees", make_payload("employees"))]
    suppliers = [
        record(2, "suppliers", make_payload("suppliers", rating="0.95")),
        record(3, "suppliers", make_payload("suppliers", rating="5.0")),
    ]
    return make_small_dataset() | {"incoming_rows": employees + suppliers}


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    tables = make_clean_tables()
    for name, invalid_rows in INVALID_ROWS.items():
        tables[name] += [
            make_valid_row(name, **overrides) for overrides in invalid_rows
        ]
    tables["sales_orders"].append(tables["sales_orders"][0])
    tables["incoming_rows"].append(
        record(4, "suppliers", make_payload("suppliers", rating="0.94"))
    )
    return write_extracts(tmp_path_factory.mktemp("faulty"), tables)


@pytest.mark.parametrize("check", EXPECTED_VIOLATIONS)
def test_reports_exactly_the_injected_violations(spark, faulty, check):
    violations_df = check(spark, faulty)
    assert (
        format_rows(violations_df.orderBy(*violations_df.columns))
        == EXPECTED_VIOLATIONS[check]
    )


def test_clean_tables_have_no_range_violations(spark, tmp_path):
    assert checks.check_ranges(
        spark, write_extracts(tmp_path, make_clean_tables())
    ).isEmpty()


def test_primary_key_check_writes_all_rows_with_duplicate_keys(spark, faulty, tmp_path):
    checks.check_primary_key(spark, faulty, str(tmp_path))
    store = Store(spark, str(tmp_path))
    inventory_df = (
        store.read("repeated_keys/inventory")
        .select("on_hand", "rule")
        .orderBy("on_hand")
    )
    assert (
        format_rows(inventory_df)
        == "0,UNIQUE (product_id, store_id); 2,UNIQUE (product_id, store_id)"
    )
    assert store.read("repeated_keys/sales_orders").count() == 2
    assert store.read("repeated_keys/stores").isEmpty()
