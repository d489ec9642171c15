"""Compare approximate results with exact values on dirty data and beyond sketch capacity."""

import bisect
import itertools
import math
from collections import defaultdict

import pytest

from tests.support import exact, get_sample_folder, collect_tuples
from tillbook.analytics import estimates
from tillbook.functions.duckdb_sql import MONTH
from tillbook.sources.store import Store
from tillbook.sources.tables import Tables


def is_close(estimate, expected, scale):
    return abs(estimate - expected) <= max(2, 0.05 * scale)


def test_buyers_rollup_approximates_exact_counts(spark, messy):
    expected = exact(
        messy,
        f"""SELECT store_id, month, count(DISTINCT customer_id)
            FROM (SELECT *, {MONTH} AS month FROM completed)
            WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND month IS NOT NULL
            GROUP BY CUBE (store_id, month)""",
    )
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(estimates.approx_buyers_rollup(spark, messy))
    }
    assert actual.keys() == {row[:2] for row in expected}
    assert all(
        is_close(actual[store, month], buyers, buyers)
        for store, month, buyers in expected
    )


def test_buyer_sketches_are_compact_and_accurate_at_high_cardinality(spark, tmp_path):
    orders_df = spark.range(900_000).selectExpr(
        "id % 300001 AS customer_id",
        "id % 2 AS store_id",
        "DATE '2025-01-05' AS order_date",
        "'completed' AS status",
    )
    source = Tables.from_frames({"sales_orders": orders_df})
    rollup_df = estimates.approx_buyers_rollup(spark, source, str(tmp_path))
    assert all(is_close(row.buyers, 300_001, 300_001) for row in rollup_df.collect())
    sketches_df = Store(spark, str(tmp_path)).read("buyer_sketches")
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_ticket_quantiles_are_observed_values_within_rank_tolerance(
    spark, messy, scale
):
    folder = get_sample_folder(scale) if scale else messy
    tickets = defaultdict(list)
    query = (
        "SELECT channel, round(sum(net), 2) FROM sales GROUP BY order_id, 1 ORDER BY 2"
    )
    for channel, ticket in exact(folder, query):
        tickets[channel].append(ticket)
    actual = collect_tuples(estimates.approx_ticket_quantiles(spark, folder))
    assert {row[:2] for row in actual} == set(
        itertools.product(tickets, (25, 50, 75, 90, 99))
    )
    for channel, pct, count, ticket in actual:
        min_rank = bisect.bisect_left(tickets[channel], ticket) + 1
        max_rank = bisect.bisect_right(tickets[channel], ticket)
        tolerance = 0.002 * count + 1
        assert count == len(tickets[channel]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = """CASE WHEN id % 10 = 0 THEN -1 WHEN id % 200 = 1 THEN -2
                      WHEN id % 260 = 3 THEN -3 ELSE id END"""
    lines_df = spark.range(401_000).selectExpr(
        f"if(id < 400000, {product_expr}, NULL) AS product_id"
    )
    result_df = estimates.approx_frequent_products(
        spark, Tables.from_frames({"order_lines": lines_df})
    )
    rare, common = sorted(collect_tuples(result_df))
    assert rare == (-2, pytest.approx(2000, abs=400), 400_000)
    assert common == (-1, pytest.approx(40_000, abs=400), 400_000)


def test_rejects_min_share_within_sketch_error(spark, shop):
    with pytest.raises(ValueError, match="min_share"):
        estimates.approx_frequent_products(spark, shop, min_share=0.0001)


def test_campaign_overlap_covers_every_pair_with_an_audience(spark, messy):
    query = """SELECT campaign_id, list(customer_id)
                   FROM reached JOIN campaigns USING (campaign_id) GROUP BY 1 ORDER BY 1"""
    audiences = {
        campaign: set(customers) for campaign, customers in exact(messy, query)
    }
    assert sorted(collect_tuples(estimates.approx_campaign_overlap(spark, messy))) == [
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in itertools.combinations(audiences, 2)
    ]


def test_campaign_overlap_is_within_tolerance_for_large_audiences(spark):
    contacts_df = spark.range(600_000).selectExpr(
        "id DIV 200000 AS campaign_id", "id - 80000 * campaign_id AS customer_id"
    )
    dfs = {
        "campaign_contacts": contacts_df,
        "campaigns": spark.range(3).toDF("campaign_id"),
    }
    actual = collect_tuples(
        estimates.approx_campaign_overlap(spark, Tables.from_frames(dfs))
    )
    assert len(actual) == 3
    for a, b, union_size, intersection_size in actual:
        expected_overlap = 80_000 if b == a + 1 else 0
        assert is_close(
            union_size, 400_000 - expected_overlap, 400_000 - expected_overlap
        )
        assert is_close(intersection_size, expected_overlap, 400_000 - expected_overlap)


def test_sample_keeps_whole_orders_and_ignores_duplicates_and_row_order(
    spark, messy, tmp_path
):
    raw_tables = Tables.of(spark, messy)
    deduped_dfs = {
        name: raw_tables.distinct(name).repartition(5)
        for name in ("sales_orders", "order_lines")
    }
    raw_preview_df = estimates.sampled_revenue_preview(spark, messy, str(tmp_path))
    deduped_preview_df = estimates.sampled_revenue_preview(
        spark, Tables.from_frames(deduped_dfs)
    )
    assert collect_tuples(raw_preview_df) == collect_tuples(deduped_preview_df)
    sample_store = Store(spark, str(tmp_path))
    expected_df = deduped_dfs["order_lines"].join(
        sample_store.read("sales_orders"), "order_id", "left_semi"
    )
    sampled_df = sample_store.read("order_lines")
    assert sorted(collect_tuples(sampled_df.select("line_id"))) == sorted(
        collect_tuples(expected_df.select("line_id"))
    )


def test_sample_estimates_revenue_within_five_standard_errors(spark):
    folder = get_sample_folder("sf0.01")
    (totals,) = zip(
        *exact(folder, "SELECT sum(net)::DOUBLE FROM sales GROUP BY order_id")
    )
    order_count, revenue = estimates.sampled_revenue_preview(spark, folder).first()
    assert abs(order_count - len(totals) / 10) <= 1.5 * math.sqrt(len(totals))
    assert abs(float(revenue) - sum(totals)) <= 15 * math.hypot(*totals)
