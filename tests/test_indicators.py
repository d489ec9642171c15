"""Check dashboard indicators against hand-calculated results, including row order."""

import pytest

from tests.made_up import make_rows, make_small_dataset
from tests.support import format_rows, get_executed_plan, write_extracts
from tillbook.analytics import indicators
from tillbook.sources.tables import Tables

EXPECTED = {
    # Rounding each line first would give 821.31.
    indicators.total_net_revenue: "821.30",
    indicators.monthly_net_revenue: "2025-01-01,685.03; 2025-02-01,136.28; 2025-04-01,0.00",
    # Two stores are named Central.
    indicators.revenue_by_store: "North,500.00; Central,321.30",
    indicators.revenue_by_category: "Phones,631.25; Audio,180.00; Kitchen,10.05; Samples,0.00",
    # The order without lines is excluded; the zero-revenue order is included.
    indicators.average_ticket_by_channel: "online,250.00; store,160.65",
    indicators.top_products: "Phone,1,500.00; Headset,5,311.25; Pan,2,10.05; Sticker,4,0.00",
    indicators.gross_margin_by_department: (
        "Tech,331.25,40.83; Promo,-4.00,None; Home,-13.95,-138.81"
    ),
    # The returned order is in February's revenue. March has a refund but no sale.
    indicators.monthly_refund_rate: (
        "2025-01-01,0.00,0.00; 2025-02-01,500.00,44.00; 2025-04-01,0.00,None"
    ),
    indicators.revenue_by_segment: "VIP,685.03; regular,136.28",
    # This indicator includes the order without lines.
    indicators.purchase_frequency_by_segment: "VIP,2,1,2.00; regular,3,2,1.50",
    # Stock equal to its minimum is not low.
    indicators.low_stock_by_store: "Central,2; North,1",
    indicators.campaign_efficiency: "email,4,2,50.00,175.00; SMS,1,0,0.00,None",
    indicators.campaign_efficiency_budget_once: (
        "email,4,2,50.00,150.00,75.00; SMS,1,0,0.00,80.00,None"
    ),
}


@pytest.mark.parametrize("indicator", EXPECTED)
def test_indicator_matches_expected_on_small_dataset(spark, shop, indicator):
    assert format_rows(indicator(spark, shop)) == EXPECTED[indicator]


def test_empty_orders_return_null_total_and_no_groups(spark, tmp_path):
    source = write_extracts(tmp_path, make_small_dataset() | {"sales_orders": []})
    assert format_rows(indicators.total_net_revenue(spark, source)) == "None"
    assert indicators.monthly_refund_rate(spark, source).isEmpty()


def test_tied_products_are_ranked_by_code_point_with_nulls_last(spark, tmp_path):
    names = [None, "\U0001f6d2", "～", *"ihgfedcbA"]
    products = list(enumerate(names, start=1))
    tied_tables = {
        "products": make_rows("products", "product_id name", *products),
        "order_lines": make_rows(
            "order_lines", "line_id product_id", *((n, n) for n, _ in products)
        ),
    }
    top_df = indicators.top_products(
        spark, write_extracts(tmp_path, make_small_dataset() | tied_tables)
    )
    assert [row.product for row in top_df.collect()] == [*"Abcdefghi", "～"]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, shop):
    plan = get_executed_plan(indicators.total_net_revenue(spark, shop))
    assert "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan
    assert "product_id" not in plan and "received_at" not in plan


def test_tables_with_unique_keys_skip_deduplication(spark, shop):
    raw_tables = Tables.of(spark, shop)
    dfs = {name: raw_tables[name] for name in ("sales_orders", "order_lines")}
    total_df = indicators.total_net_revenue(
        spark, Tables.from_frames(dfs, unique_keys=True)
    )
    assert "line_id" not in get_executed_plan(total_df)
    assert format_rows(total_df) == "821.30"
