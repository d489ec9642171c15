"""Test ML models for holdout accuracy, data leakage and valid output on dirty data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.made_up import make_dirty_dataset, make_rows, make_small_dataset
from tests.support import exact, get_sample_folder, collect_tuples, write_extracts
from tillbook.learning import propensity
from tillbook.learning.budget import campaign_budget_reallocation
from tillbook.learning.clusters import customer_clusters
from tillbook.learning.forecast import revenue_forecast, forecast_seasonal_trend
from tillbook.learning.recommendations import product_recommendations
from tillbook.learning.training import HOLDOUT_START_DATE, load_model
from tillbook.sources.store import Store


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("model", "least_area", "largest_bias"),
    [
        (propensity.campaign_response_model, 0.62, 0.07),
        (propensity.order_return_model, 0.63, 0.03),
        (propensity.customer_churn_model, 0.75, 0.15),
    ],
)
def test_holdout_scores_meet_auc_and_bias_thresholds(
    spark, tmp_path, model, least_area, largest_bias
):
    scored_pdf = (
        model(spark, get_sample_folder("sf0.01"), str(tmp_path)).toArrow().to_pandas()
    )
    labels = scored_pdf.iloc[:, -2]
    auc = area_under_roc(labels, scored_pdf.score)
    assert auc >= least_area
    assert abs(scored_pdf.score.mean() - labels.mean()) <= largest_bias
    metrics = Store(spark, str(tmp_path)).read("quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write variants of the dirty dataset with the holdout-period labels flipped."""
    tables = make_dirty_dataset(seed=1)
    flipped_status = {"completed": "returned", "returned": "completed"}

    def is_holdout(day):
        return day is not None and day >= HOLDOUT_START_DATE

    holdout_ids = {
        row["campaign_id"]
        for row in tables["campaigns"]
        if is_holdout(row["starts_on"])
    }
    tables["campaign_contacts"] = [
        (
            row | {"responded": not row["responded"]}
            if row["campaign_id"] in holdout_ids
            else row
        )
        for row in tables["campaign_contacts"]
    ]
    responses_folder = write_extracts(
        tmp_path_factory.mktemp("answers"), tables, files=3
    )
    tables["sales_orders"] = [
        (
            row | {"status": flipped_status.get(row["status"])}
            if is_holdout(row["order_date"])
            else row
        )
        for row in tables["sales_orders"]
    ]
    return {
        "answers": responses_folder,
        "orders": write_extracts(tmp_path_factory.mktemp("orders"), tables),
    }


HOLDOUT_QUERIES = {
    propensity.campaign_response_model: """
        SELECT campaign_id, customer_id, responded FROM reached JOIN campaigns USING (campaign_id)
        WHERE starts_on >= '2025-07-01'""",
    propensity.order_return_model: """
        SELECT order_id, status = 'returned' FROM all_orders
        WHERE status IN ('completed', 'returned') AND order_date >= '2025-07-01'""",
    propensity.customer_churn_model: """
        SELECT customer_id, NOT bool_or(order_date BETWEEN '2025-07-01' AND '2025-12-31')
        FROM completed JOIN customers USING (customer_id)
        GROUP BY 1 HAVING min(order_date) < '2025-07-01'""",
}


@pytest.mark.parametrize("model", HOLDOUT_QUERIES)
def test_scores_all_holdout_rows_without_label_leakage(
    spark, messy, other_future, model
):
    scored = sorted(collect_tuples(model(spark, messy)))
    assert [row[:-1] for row in scored] == sorted(exact(messy, HOLDOUT_QUERIES[model]))
    assert all(0 <= row[-1] <= 1 for row in scored)
    variant = "answers" if model is propensity.campaign_response_model else "orders"
    rescored = sorted(collect_tuples(model(spark, other_future[variant])))
    assert [row[-2] for row in rescored] != [row[-2] for row in scored]
    assert [row[-1] for row in rescored] == pytest.approx(
        [row[-1] for row in scored], abs=1e-9
    )


def test_clusters_are_compact_and_saved_model_reproduces_assignments(spark, tmp_path):
    clusters_df = customer_clusters(spark, get_sample_folder("sf0.01"), str(tmp_path))
    clusters_pdf = clusters_df.toArrow().to_pandas()
    features = clusters_pdf[["recency_days", "log_orders", "log_spend"]]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(clusters_pdf.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.97
    within_cluster_distances = distances[
        np.arange(len(points)), clusters_pdf.cluster_id
    ]
    assert within_cluster_distances.sum() <= 0.35 * (points.to_numpy() ** 2).sum()
    predictions_df = load_model(Store(spark, str(tmp_path))).transform(
        clusters_df.drop("cluster_id")
    )
    assert sorted(
        collect_tuples(predictions_df.select(*clusters_df.columns))
    ) == sorted(collect_tuples(clusters_df))


def test_cluster_features_match_sql_on_dirty_data(spark, messy):
    query = """
        SELECT customer_id, DATE '2025-12-31' - max(order_date), ln(1 + count(DISTINCT order_id)),
               ln(1 + greatest(sum(net), 0))
        FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    actual = sorted(collect_tuples(customer_clusters(spark, messy).drop("cluster_id")))
    assert actual == [pytest.approx(row) for row in exact(messy, query)]


def test_assigns_one_cluster_per_buyer_when_fewer_buyers_than_clusters(spark, shop):
    assert sorted(
        row.cluster_id for row in customer_clusters(spark, shop).collect()
    ) == [0, 1]


def get_purchases(folder, date_filter):
    purchases = defaultdict(set)
    query = f"""SELECT customer_id, product_id FROM completed JOIN order_lines USING (order_id)
                    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
                      AND order_date {date_filter}"""
    for customer, product in exact(folder, query):
        purchases[customer].add(product)
    return purchases


def validate_recommendations(recommendations_df, purchase_history):
    """Assert that recommendations are unpurchased, distinct and ranked; return them by customer."""
    all_products = set().union(*purchase_history.values())
    rows_by_customer = defaultdict(list)
    for customer, *recommendation in sorted(collect_tuples(recommendations_df)):
        rows_by_customer[customer].append(recommendation)
    assert rows_by_customer.keys() == {
        customer_id
        for customer_id, purchased in purchase_history.items()
        if purchased != all_products
    }
    recommended_products = {}
    for customer, rows in rows_by_customer.items():
        ranks, products, scores = zip(*rows)
        eligible = all_products - purchase_history[customer]
        assert ranks == tuple(range(1, min(10, len(eligible)) + 1))
        assert len(eligible.intersection(products)) == len(products)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        recommended_products[customer] = set(products)
    return recommended_products


def test_recommendations_are_complete_for_customers_with_few_eligible_products(
    spark, messy
):
    validate_recommendations(
        product_recommendations(spark, messy), get_purchases(messy, "< '2025-07-01'")
    )


def test_recommendations_approach_popularity_baseline_hits_with_higher_coverage(
    spark, tmp_path
):
    folder = get_sample_folder("sf0.01")
    train = get_purchases(folder, "< '2025-07-01'")
    holdout = get_purchases(folder, ">= '2025-07-01'")
    model_recs = validate_recommendations(
        product_recommendations(spark, folder, str(tmp_path)), train
    )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_recs = {
        customer: set(
            [product for product in ranked_products if product not in purchased][:10]
        )
        for customer, purchased in train.items()
    }
    hits = [
        sum(len(recs[customer_id] & holdout[customer_id]) for customer_id in recs)
        for recs in (model_recs, baseline_recs)
    ]
    coverage = [
        len(set().union(*recs.values())) for recs in (model_recs, baseline_recs)
    ]
    assert hits[0] >= 0.7 * hits[1] and coverage[0] >= 2 * coverage[1]
    assert collect_tuples(Store(spark, str(tmp_path)).read("quality")) == [
        (*hits, *coverage)
    ]


def test_seasonal_trend_recovers_noise_free_series():
    def revenue(month):
        return 1000 * 1.01**month * (2 if month % 12 == 2 else 1)

    forecast = forecast_seasonal_trend(
        {month: revenue(month) for month in range(-30, 0)}, range(3)
    )
    assert forecast == pytest.approx({month: revenue(month) for month in range(3)})


@pytest.mark.parametrize(
    ("scale", "share_of_baseline"), [("sf0.01", 1.0), ("sf0.1", 0.7)]
)
def test_forecasts_outperform_naive_baseline(spark, scale, share_of_baseline):
    folder = get_sample_folder(scale)
    query = "SELECT store_id, sum(net) FROM sales WHERE month = '2025-09-01' GROUP BY 1"
    september_revenue = dict(exact(folder, query))
    rows = revenue_forecast(spark, folder).collect()
    forecast_error = sum(abs(row.forecast - float(row.net_revenue)) for row in rows)
    baseline_error = sum(
        abs(september_revenue.get(row.store_id, 0) - row.net_revenue) for row in rows
    )
    assert forecast_error < share_of_baseline * float(baseline_error)


def test_forecasts_do_not_leak_holdout_data(spark, messy, other_future):
    original, flipped = (
        sorted(
            collect_tuples(
                revenue_forecast(
                    spark, folder, first_month=HOLDOUT_START_DATE, months=1
                )
            )
        )
        for folder in (messy, other_future["orders"])
    )
    query = """
        SELECT store_id, DATE '2025-07-01',
               round(coalesce(sum(net) FILTER (month = '2025-07-01'), 0), 2)
        FROM sales JOIN stores USING (store_id)
        GROUP BY 1 HAVING min(order_date) < '2025-07-01' ORDER BY 1"""
    assert [row[:3] for row in original] == exact(messy, query)
    assert all(0 <= row[3] < math.inf for row in original)
    assert original != flipped and [row[3] for row in original] == [
        row[3] for row in flipped
    ]


def test_budget_shifts_to_campaign_type_with_simulated_uplift(spark, tmp_path):
    """Every customer's margin rises 50% during the campaigns; email adds an uplift of 5."""
    rng = random.Random(11)
    days = [date(2025, 3, 1) + timedelta(offset) for offset in (0, 19)]
    orders, lines = [], []
    for customer in range(900):
        base_margin = rng.choice([10, 20, 40])
        for day, margin in zip(
            days, (base_margin, base_margin * 3 // 2 + (5 if customer < 300 else 0))
        ):
            orders.append((len(orders), customer, day, "completed"))
            lines.append((len(lines), len(lines), 5, str(margin + 1), "0"))
    tables = make_small_dataset() | {
        "customers": make_rows("customers", "customer_id", *zip(range(900))),
        "sales_orders": make_rows(
            "sales_orders", "order_id customer_id order_date status", *orders
        ),
        "order_lines": make_rows(
            "order_lines", "line_id order_id product_id unit_price discount_pct", *lines
        ),
        "campaigns": make_rows(
            "campaigns",
            "campaign_id campaign_type starts_on ends_on budget",
            (0, "email", "2025-03-11", "2025-03-20", "500"),
            (1, "SMS", "2025-03-11", "2025-03-20", "1000"),
        ),
        "campaign_contacts": make_rows(
            "campaign_contacts",
            "campaign_id customer_id",
            *((n // 300, n) for n in range(600)),
        ),
    }
    email, sms = campaign_budget_reallocation(
        spark, write_extracts(tmp_path, tables)
    ).collect()
    assert (email.campaign_type, email.proposed_budget, sms.proposed_budget) == (
        "email",
        650,
        850,
    )
    assert email.extra_margin == pytest.approx(1500, rel=0.05)
    assert sms.extra_margin == pytest.approx(0, abs=75)


def test_reallocation_preserves_total_budget_and_respects_max_shift(spark, messy):
    allocations = campaign_budget_reallocation(spark, messy, max_shift_pct=50).collect()
    assert (
        sum(row.proposed_budget - row.current_budget for row in allocations) == 0
        and allocations
    )
    expected_total = exact(messy, "SELECT sum(budget) FROM campaigns WHERE budget > 0")
    assert [(sum(row.current_budget for row in allocations),)] == expected_total
    for row in allocations:
        shift = abs(row.proposed_budget - row.current_budget)
        assert shift <= row.current_budget / 2 + Decimal("0.005")
