"""Tests for analytics jobs against hand-calculated results and consistency invariants."""

from datetime import date
from decimal import Decimal

import pytest

from tests.made_up import make_payload, record, make_rows, make_small_dataset
from tests.support import (
    format_rows,
    query_duckdb,
    sort_rows,
    collect_tuples,
    write_extracts,
)
from tillbook.analytics import (
    campaigns,
    customers,
    duckdb_sql,
    estimates,
    margins,
    payments,
    refunds,
    revenue,
    stock,
    stores,
)
from tillbook.learning import discounts

EXPECTED_RESULTS = {
    margins.margin_by_discount: (
        "Home,50.00,2,2,10.05,10.05,-13.95; Promo,100.00,1,1,8.00,0.00,-4.00; "
        "Tech,0.00,1,0,0.00,500.00,200.00; Tech,10.00,1,0,20.00,180.00,60.00; "
        "Tech,12.50,1,0,18.75,131.25,71.25"
    ),
    margins.margin_after_refunds: (
        "Home,10.05,-13.95,0.00,-13.95; Promo,0.00,-4.00,0.00,-4.00; "
        "Tech,1811.25,731.25,1000.00,-268.75"
    ),
    stores.store_scorecard: (
        "1,Central,1,185.03,185.03,0.00,1; 2,North,2,500.00,250.00,1000.00,1; "
        "3,Central,1,136.28,136.28,0.00,1; 4,South,0,0.00,None,0.00,0"
    ),
    stores.employee_sales_ranking: (
        "1,2025-01-01,1,1,185.03,25.03,100.00,1; 2,2025-01-01,1,1,500.00,0.00,100.00,1; "
        "2,2025-04-01,1,1,0.00,8.00,None,1; 3,2025-02-01,1,1,136.28,23.78,100.00,1"
    ),
    stock.restock_priorities: "1,1,3,0,None,1; 2,3,3,0,None,1; 3,1,1,0,None,1",
    stock.idle_stock_value: (
        "1,1,2,2025-01-05,120.00; 1,2,5,None,1500.00; 2,3,1,None,12.00; 4,3,9,None,108.00"
    ),
    stock.stock_transfer_plan: "3,4,2,3",
    # The dataset has no supplier records, but the understocked headsets are still reported.
    stock.supplier_reorder_plan: "1,1,2,6,None,None,4,240.00",
    revenue.monthly_revenue_growth: (
        "1,2025-01-01,185.03,None,None,185.03; 2,2025-01-01,500.00,None,None,500.00; "
        "2,2025-02-01,0.00,-100.00,None,500.00; 2,2025-03-01,0.00,None,None,500.00; "
        "2,2025-04-01,0.00,None,None,500.00; 3,2025-02-01,136.28,None,None,136.28"
    ),
    revenue.store_daily_revenue_trend: (
        "1,2025-01-05,185.03,26.43,6.61,2800.00; 2,2025-01-31,500.00,71.43,17.86,2800.00; "
        "2,2025-04-02,0.00,0.00,0.00,None; 3,2025-02-01,136.28,19.47,4.87,2800.00"
    ),
    revenue.top_products_by_store: (
        "1,1,Headset,2,180.00; 1,2,Pan,1,5.03; 2,1,Phone,1,500.00; 2,2,Sticker,4,0.00; "
        "3,1,Headset,3,131.25; 3,2,Pan,1,5.03"
    ),
    # Products 1 and 4 cross the 80% and 95% thresholds respectively; both stay in the higher class.
    revenue.product_abc_classes: (
        "1,180.00,2,82.80,A; 2,500.00,1,60.88,A; 3,10.05,4,100.00,C; 4,131.25,3,98.78,B"
    ),
    refunds.refund_rate_by_order_month: (
        "2025-01-01,online,500.00,0.00,0.00,0.00; 2025-01-01,store,185.03,0.00,0.00,0.00; "
        "2025-02-01,online,1000.00,1000.00,1000.00,100.00; "
        "2025-02-01,store,136.28,0.00,0.00,0.00; 2025-04-01,online,0.00,0.00,0.00,None"
    ),
    customers.customer_summary: (
        "1,VIP,2,2025-01-05,2025-01-31,685.03,0.00,2,1; "
        "2,regular,2,2025-02-01,2025-04-02,136.28,0.00,1,0; "
        "3,regular,1,2025-02-20,2025-02-20,0.00,1000.00,1,1; "
        "4,new,0,None,None,0.00,0.00,1,0; 5,regular,0,None,None,0.00,0.00,0,0"
    ),
    customers.customer_rfm_scores: "1,2025-01-31,2,685.03,1,1,3; 2,2025-04-02,2,136.28,3,1,1",
    customers.cohort_retention: (
        "2025-01-01,0,1,1,100.00; 2025-02-01,0,2,2,100.00; 2025-02-01,2,1,2,50.00"
    ),
    customers.repurchase_gaps_by_segment: "VIP,1,1,26.00,26,26; regular,1,1,60.00,60,60",
}

# Overrides for the small dataset: every payment and refund scenario, plus overlapping campaigns.
ACTIVITY_TABLES = {
    "payments": make_rows(
        "payments",
        "payment_id order_id paid_on method amount",
        (1, 1, "2025-01-05", "cash", "185.03"),
        (2, 2, "2025-02-01", "card", "150.00"),
        (2, 2, "2025-02-01", "card", "150.00"),
        (3, 3, "2025-02-01", "cash", "140.00"),
        (4, 99, "2025-02-28", "card", "10.00"),
    ),
    "refunds": make_rows(
        "refunds",
        "refund_id order_id product_id refund_date amount reason",
        (1, 4, 2, "2025-02-15", "1000.00", "late"),
        (2, 4, 2, "2025-02-16", "0.01", "late"),
        (3, 99, 2, "2025-02-16", "1.00", "broken"),
        (4, 5, 1, "2025-02-16", "1.00", "broken"),
        (5, 1, 2, "2025-02-16", "1.00", "unwanted"),
        (6, 1, 1, "2025-01-04", "1.00", None),
        (7, 1, 1, "2025-02-16", None, "late"),
    ),
    "campaigns": make_rows(
        "campaigns",
        "campaign_id channel starts_on ends_on budget",
        (1, "both", "2025-01-01", "2025-02-28", "100"),
        (2, "online", "2025-01-20", "2025-02-05", "50"),
        (3, "store", "2025-02-01", "2025-02-28", "0"),
    ),
    "campaign_contacts": make_rows(
        "campaign_contacts",
        "campaign_id customer_id responded",
        *[(1, 1, True), (1, 2, False), (2, 1, True), (3, 1, False), (3, 2, True)],
    ),
}
EXPECTED_ACTIVITY_RESULTS = {
    payments.payment_method_mix: (
        "2025-01-01,cash,1,185.03,100.00; 2025-02-01,card,2,160.00,53.33; "
        "2025-02-01,cash,1,140.00,46.67"
    ),
    payments.payment_reconciliation: (
        "1,185.03,185.03,0.00,settled; 2,500.00,150.00,350.00,short; "
        "3,136.28,140.00,-3.72,overpaid; 4,1000.00,0.00,1000.00,unpaid; "
        "5,0.00,0.00,0.00,settled; 6,0.00,0.00,0.00,settled; 7,0.00,0.00,0.00,settled; "
        "8,0.00,0.00,0.00,settled; 99,0.00,10.00,-10.00,unknown_order"
    ),
    refunds.refund_audit: (
        "1,ok; 2,over_refunded; 3,unknown_order; 4,not_sold; 5,not_in_order; 6,before_order; "
        "7,incomplete"
    ),
    # Two refund reasons tie because the refund with a null amount is excluded.
    refunds.supplier_refund_scorecard: "1,1821.30,6,1004.01,55.13,broken",
    # Two campaigns are active on the date of order 2; it is attributed to the later one.
    campaigns.campaign_attributed_revenue: "1,1,185.03,1.85; 2,1,500.00,10.00; 3,1,136.28,None",
    campaigns.campaign_conversion: (
        "1,False,1,1,0,100.00,100.00; 1,True,1,1,0,100.00,100.00; 2,True,1,1,1,100.00,0.00; "
        "3,False,1,0,1,0.00,-100.00; 3,True,1,1,0,100.00,100.00"
    ),
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_output_on_small_dataset(spark, shop, job):
    result_df = job(spark, shop)
    assert format_rows(result_df.orderBy(*result_df.columns)) == EXPECTED_RESULTS[job]


@pytest.mark.parametrize("job", EXPECTED_ACTIVITY_RESULTS)
def test_job_output_with_activity_tables(spark, tmp_path, job):
    result_df = job(
        spark, write_extracts(tmp_path, make_small_dataset() | ACTIVITY_TABLES)
    )
    assert (
        format_rows(result_df.orderBy(*result_df.columns))
        == EXPECTED_ACTIVITY_RESULTS[job]
    )


def test_revenue_cube_counts_distinct_orders_across_departments(spark, shop):
    cube_df = (
        revenue.revenue_cube(spark, shop)
        .filter("rolled_up >= 13")
        .drop("month", "region")
    )
    assert format_rows(cube_df.orderBy(*cube_df.columns)) == (
        "13,Home,None,2,2,10.05; 13,Promo,None,1,4,0.00; 13,Tech,None,3,6,811.25; "
        "14,None,online,2,5,500.00; 14,None,store,2,7,321.30; 15,None,None,4,12,821.30"
    )


def test_discount_response_requires_two_distinct_discounts(spark, shop):
    """Category 2 sells one unit at full price and three at 12.5 percent off."""
    assert sorted(
        collect_tuples(discounts.discount_response_by_category(spark, shop))
    ) == [
        (1, 1, None, None, None),
        pytest.approx((2, 2, 0.16, 1, 1)),
        (3, 2, None, None, None),
        (4, 1, None, None, None),
    ]


def test_payroll_excludes_employees_hired_after_report_date(spark, tmp_path):
    records = [
        record(
            1,
            "employees",
            make_payload("employees", salary="50", hired_on="2025-06-30"),
        ),
        record(
            2,
            "employees",
            make_payload("employees", employee_id="2", hired_on="2025-07-01"),
        ),
    ]
    source = write_extracts(tmp_path, make_small_dataset() | {"incoming_rows": records})
    result_df = stores.store_payroll_productivity(
        spark, source, today=date(2025, 6, 30)
    )
    assert (
        format_rows(result_df.filter("store_id = 1")) == "1,1,50.00,185.03,185.03,3.70"
    )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    max_line = (2**31 - 1, "99999999.99", "0")
    lines = make_rows("order_lines", "quantity unit_price discount_pct", max_line)
    source = write_extracts(tmp_path, make_small_dataset() | {"order_lines": lines})
    quantiles_df = estimates.approx_ticket_quantiles(spark, source).select("ticket")
    assert collect_tuples(quantiles_df) == [(Decimal("214748364678525163.53"),)] * 5


def test_margin_change_is_decomposed_into_drivers(spark, tmp_path):
    """Headset sales go from 2 units at 100 to 3 at 110 with 10% off; phone sales drop to zero."""
    orders = [(1, "2024-05-01", "completed"), (2, "2025-05-01", "completed")]
    lines = [
        (1, 1, 1, 2, "100", "0"),
        (2, 1, 2, 1, "500", "0"),
        (3, 2, 1, 3, "110", "10"),
    ]
    tables = make_small_dataset() | {
        "sales_orders": make_rows(
            "sales_orders", "order_id order_date status", *orders
        ),
        "order_lines": make_rows(
            "order_lines",
            "line_id order_id product_id quantity unit_price discount_pct",
            *lines,
        ),
    }
    drivers_df = margins.margin_change_drivers(
        spark, write_extracts(tmp_path, tables)
    ).orderBy("year")
    assert format_rows(drivers_df) == (
        "Tech,2024,280.00,280.00,0.00,0.00,0.00,280.00; "
        "Tech,2025,117.00,-163.00,40.00,30.00,-33.00,-200.00"
    )


def test_margin_drivers_match_duckdb_within_one_cent(spark, messy):
    actual = sort_rows(collect_tuples(margins.margin_change_drivers(spark, messy)))
    expected = sort_rows(
        collect_tuples(query_duckdb(messy, duckdb_sql.MARGIN_CHANGE_DRIVERS))
    )
    assert actual
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:4] + actual_row[7:] == expected_row[:4] + expected_row[7:]
        assert all(
            abs(a - b) <= Decimal("0.01")
            for a, b in zip(actual_row[4:7], expected_row[4:7])
        )
        assert abs(sum(actual_row[4:]) - actual_row[3]) <= Decimal("0.02")
