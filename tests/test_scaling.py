"""Test the broadcasts, shuffles and partition sizes that determine how jobs scale."""

import re
from contextlib import contextmanager

import pytest

from tests.made_up import record
from tests.support import format_rows, assert_matches_sql, create_df, collect_tuples
from tillbook.analytics import duckdb_sql as analytics_sql
from tillbook.analytics import facts
from tillbook.analytics.indicators import average_ticket_by_channel
from tillbook.analytics.revenue import revenue_cube
from tillbook.learning.recommendations import (
    recommend_popular_products,
    product_recommendations,
)
from tillbook.model import PAYMENTS, SALES_ORDERS
from tillbook.operators import integrity
from tillbook.sources.store import Store
from tillbook.sources.tables import Tables


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark):
    """Capture the physical plan of every DataFrame written within the block."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(write_spy))
        yield plans


def test_replaces_large_key_set_without_broadcast(spark, tmp_path):
    keys_df = spark.range(0, 900_000, 3).selectExpr("int(id) AS id")
    with Store(spark, str(tmp_path)).change() as transaction:
        transaction.replace(
            "notes", spark.range(600_000).selectExpr("id", "'old' AS note")
        )
        with written_plans(spark) as plans:
            transaction.replace_keys(
                "notes",
                keys_df,
                keys_df.selectExpr("bigint(id) AS id", "'new' AS note"),
            )
    notes_df = transaction.read("notes").selectExpr("note", "id % 3 = 0 AS listed")
    counts_df = notes_df.groupBy("note", "listed").count().orderBy("note")
    assert format_rows(counts_df) == "new,True,300000; old,False,400000"
    assert "BroadcastHashJoin [id" not in "".join(plans)


def test_key_masks_match_exactly_the_existing_parent_keys(spark):
    existing_ids = [-(2**63), -65, -1, 0, 63, 64, 2**40 + 7, 2**63 - 1]
    missing_ids = [None, 1 - 2**63, -64, -2, 1, 31, 62, 127, 7, 2**63 - 2]
    order_masks = integrity.build_key_masks(
        create_df(spark, "order_id long", zip([*existing_ids, None])), SALES_ORDERS
    )
    payments_df = create_df(spark, "order_id long", zip(existing_ids + missing_ids))
    actual = collect_tuples(
        integrity.with_missing_parent(
            payments_df, PAYMENTS, {SALES_ORDERS: order_masks}
        )
    )
    assert len(actual) == len(existing_ids + missing_ids)
    assert dict(actual) == dict.fromkeys(existing_ids) | dict.fromkeys(
        missing_ids, "order_id IN sales_orders"
    )


@pytest.fixture
def all_tables_large(monkeypatch):
    monkeypatch.setattr("tillbook.sources.tables.SMALL_TABLE_BYTES", 0, raising=False)


def get_repartition_columns(df):
    """Return the columns the plan hash-repartitions by with an explicit partition count."""
    return set(
        re.findall(
            r"hashpartitioning\((\w+)#\w+, \d+\), REPARTITION_BY_NUM",
            get_physical_plan(df),
        )
    )


def test_large_table_cube_is_exact_and_avoids_sort_merge_join_on_product_id(
    cluster_like, messy, all_tables_large
):
    cube_df = revenue_cube(cluster_like, messy)
    assert get_repartition_columns(cube_df) == {"line_id", "order_id"}
    assert "SortMergeJoin [~product_id" not in get_physical_plan(cube_df)
    assert assert_matches_sql(cube_df, messy, analytics_sql.REVENUE_CUBE) > 0


def test_distinct_bounds_partition_size_and_deduplicates_before_shuffle(
    spark, tmp_path, monkeypatch, all_tables_large
):
    monkeypatch.setattr("tillbook.operators.grouping.ROWS_PER_TASK", 10_000)
    lines_df = spark.range(300_000).selectExpr("if(id < 100000, 0, id) AS line_id")
    lines_df.write.parquet(f"{tmp_path}/order_lines.parquet")
    deduped_df = Tables.of(spark, str(tmp_path)).distinct("order_lines")
    partition_counts_df = (
        deduped_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in collect_tuples(partition_counts_df)]
    assert sum(sizes) == 200_001 and max(sizes) <= 10_000
    assert re.search(
        r"ENSURE_REQUIREMENTS.*\n.*HashAggregate\(keys=\[line_id",
        get_physical_plan(deduped_df),
    )


def test_recommendation_candidates_are_shuffled_once(cluster_like, messy):
    with written_plans(cluster_like) as plans:
        assert not product_recommendations(cluster_like, messy).isEmpty()
    (ranking_plan,) = (plan for plan in plans if "score#" in plan)
    assert "partial_sum(gain" in ranking_plan.split("Exchange")[0]


def test_recommends_unpurchased_popular_products_for_any_history_size(spark):
    purchased_ranks = {
        1: [60],
        2: range(1, 33),
        3: range(1, 34),
        4: range(2, 58),
        5: range(1, 61),
    }
    purchases = [
        (customer, 100 - rank)
        for customer, ranks in purchased_ranks.items()
        for rank in ranks
    ]
    purchases_df = create_df(spark, "customer_id long, product_id long", purchases)
    popularity_df = spark.range(1, 61).selectExpr(
        "100 - id product_id", "id rank", "1 / id share"
    )
    expected = [
        (customer, 100 - rank)
        for customer, ranks in purchased_ranks.items()
        for rank in [candidate for candidate in range(1, 61) if candidate not in ranks][
            :10
        ]
    ]
    result_df = recommend_popular_products(purchases_df, popularity_df, 10).select(
        "customer_id", "product_id"
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_large_table_order_totals_are_aggregated_in_bounded_partitions(
    spark, messy, all_tables_large
):
    totals_df = facts.line_totals(Tables.of(spark, messy))
    assert get_repartition_columns(totals_df) == {"line_id", "order_id"}
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(totals_df)
    averages_df = average_ticket_by_channel(spark, messy)
    assert (
        assert_matches_sql(averages_df, messy, analytics_sql.AVERAGE_TICKET_BY_CHANNEL)
        > 0
    )
