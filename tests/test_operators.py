"""Check generic operators against reference implementations on multi-partition inputs."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit

from tests.support import (
    format_rows,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_tuples,
)
from tillbook.operators import ordering
from tillbook.operators.graph import connected_components, pagerank
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import skew_safe_join, filter_to_id_range
from tillbook.operators.merge import get_latest_records, upsert
from tillbook.operators.pairs import chunk_baskets, shared_baskets, tiled_pairs


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_builtin_join_and_splits_skewed_partition(
    cluster_like, how
):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 50 > 0 THEN id % 2000 - 9 END AS key"
    )
    skewed_df = cluster_like.range(60_000, numPartitions=8).selectExpr(
        key_expr, "hash(id) AS amount"
    )
    lookup_df = cluster_like.range(3000).selectExpr("id % 1500 AS key").distinct()
    result_df, expected_df = (
        joined_df.groupBy("key").sum("amount")
        for joined_df in (
            skew_safe_join(skewed_df, lookup_df, "key", how),
            skewed_df.join(lookup_df, "key", how),
        )
    )
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        collect_tuples(expected_df)
    )
    assert "skew=true" in get_executed_plan(result_df)


def test_id_range_filter_is_inclusive_and_empty_without_ids(spark):
    ids_df = create_df(spark, "id long", [(3,), (None,), (5,)])
    assert format_rows(filter_to_id_range(spark.range(9), ids_df, "id")) == "3; 4; 5"
    assert filter_to_id_range(spark.range(9), ids_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("group", [[], ["shop"]])
def test_over_ordered_groups_matches_builtin_window_functions(cluster_like, group):
    choice = random.Random(3).choice
    rows = [
        (
            n,
            choice(["hot"] * 6 + [None] * 3 + list("abc")),
            choice(range(-3, 9)),
            choice(["x", None]),
        )
        for n in range(600)
    ]
    df = create_df(cluster_like, "id long, shop string, amount int, tag string", rows)
    order_by = [desc("amount"), "id"]
    result_df = ordering.over_ordered_groups(
        df,
        group,
        order_by,
        place=ordering.rank(),
        so_far=ordering.running_sum("amount"),
        whole=ordering.group_sum("amount"),
        before=ordering.group_lag("tag"),
        after=ordering.group_lead("id"),
    )
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected_df = df.select(
        "*",
        F.rank().over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy(*group)),
        lag("tag").over(window),
        lead("id").over(window),
    )
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        collect_tuples(expected_df)
    )


def test_ties_share_rank_and_quantile_score(cluster_like):
    values = [min(n * n % 37, 20) for n in range(203)]
    df = create_df(cluster_like, "value int", zip(values))
    ranked_df = ordering.over_ordered_groups(df, [], ["value"], place=ordering.rank())
    scored_df = ranked_df.withColumns(
        ordering.quantile_scores(df, {"grade": col("value")}, best=5)
    )
    for value, rank, score in collect_tuples(scored_df):
        lower_count = sum(other < value for other in values)
        assert (rank, score) == (lower_count + 1, 1 + 5 * lower_count // len(values))


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id", "id % 2 AS side")
    top_df = ordering.top_per_group(df, ["side"], [desc("id")], 2)
    assert sorted(collect_tuples(top_df)) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_get_latest_records_ranks_nulls_lowest_and_keeps_whole_rows(spark):
    versions = [(1, None, "a"), (1, 2, None), (1, 1, "c"), (2, None, "d")]
    df = create_df(spark, "key long, version int, note string", versions)
    assert sort_rows(collect_tuples(get_latest_records(df, ["key"], ["version"]))) == [
        (1, 2, None),
        (2, None, "d"),
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = create_df(spark, "key long, note string", [(1, "old"), (2, "old")])
    updates_df = create_df(spark, "key long, note string", [(2, None), (3, "new")])
    first_run_df = upsert(target_df, updates_df, ["key"]).orderBy("key")
    second_run_df = upsert(first_run_df.drop("action"), updates_df, ["key"]).orderBy(
        "key"
    )
    assert format_rows(first_run_df) == "1,old,kept; 2,None,updated; 3,new,inserted"
    assert format_rows(second_run_df) == "1,old,kept; 2,None,updated; 3,new,updated"
    assert (
        format_rows(upsert(None, updates_df, ["key"]))
        == "2,None,inserted; 3,new,inserted"
    )

    with pytest.raises(SparkRuntimeException, match="Several updates for the key 2"):
        upsert(target_df, updates_df.union(target_df), ["key"]).collect()


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket long, item long", rows)


def make_basket_chunks(spark, baskets):
    return chunk_baskets(
        make_basket_items(spark, baskets), spark.range(len(baskets)).toDF("basket")
    )


def test_chunk_baskets_bounds_chunk_size_and_deduplicates_items(spark):
    chunks = make_basket_chunks(
        spark, [[*range(5000), *[7] * 5000], [3, 1, 3]]
    ).collect()
    assert max(len(chunk.items) for chunk in chunks) < 64
    assert sorted(chunk.basket for chunk in chunks if chunk.is_first) == [0, 1]
    basket_items = sorted(
        (chunk.basket, item) for chunk in chunks for item in chunk.items
    )
    assert basket_items == [*((0, item) for item in range(5000)), (1, 1), (1, 3)]


def test_tiled_pairs_emits_each_pair_once(spark):
    pairs_df = tiled_pairs(spark.range(-5, 20), [], "id", lit(25), chunk_size=4)
    expected = list(itertools.combinations(range(-5, 20), 2))
    assert (
        sorted(collect_tuples(pairs_df.selectExpr("a.id AS a", "b.id AS b")))
        == expected
    )


@pytest.mark.parametrize("at_least", [1, 3, 6])
def test_shared_baskets_matches_brute_force_counts(spark, at_least):
    rng = random.Random(at_least)
    sizes = [1, 2, 3, 5] * 60 + [32, 33, 33, 40, 50, 70, 70, 80]
    baskets = [sorted(rng.sample(range(80), size)) for size in sizes]
    counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= at_least
    )
    assert (
        sorted(
            collect_tuples(shared_baskets(make_basket_chunks(spark, baskets), at_least))
        )
        == expected
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    # Enumerating every item pair would produce five billion rows.
    baskets = [range(70_000), range(70_000), [5, 69_999], [5, 6, 80_000]]
    result_df = shared_baskets(make_basket_chunks(spark, baskets), 3)
    assert sorted(collect_tuples(result_df)) == [(5, 6, 3), (5, 69_999, 3)]


def test_frequent_itemsets_matches_brute_force_counts(spark):
    rng = random.Random(5)
    baskets = [set(rng.sample(range(-2, 9), rng.randint(1, 7))) for _ in range(80)]
    baskets.append(set(range(-2, 3000)))
    subsets = (
        s for size in range(2, 12) for s in itertools.combinations(range(-2, 9), size)
    )
    counts = {
        subset: sum(basket.issuperset(subset) for basket in baskets)
        for subset in subsets
    }
    actual = collect_tuples(
        frequent_itemsets(make_basket_items(spark, baskets), at_least=4)
    )
    assert sorted(actual) == sorted(
        (list(s), count) for s, count in counts.items() if count >= 4
    )
    assert max(len(items) for items, _ in actual) >= 5


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(7).sample(range(100, 200), 100)
    edges = [
        *itertools.pairwise(chain),
        *((50, n) for n in range(-3, 40)),
        (300, 301),
        (301, 300),
    ]
    expected = dict.fromkeys(chain, 100) | dict.fromkeys([*range(-3, 40), 50], -3)
    actual = collect_tuples(
        connected_components(create_df(spark, "a long, b long", edges))
    )
    assert sorted(actual) == sorted([*expected.items(), (300, 300), (301, 300)])


def test_pagerank_matches_python_power_iteration(spark):
    edges = [(1, 2, 3), (1, 3, 5), (2, 3, 4), (3, 4, 9), (8, 9, 3)]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        score_per_weight = {
            node: scores[node] / sum(links.values()) for node, links in weights.items()
        }
        scores = {
            node: 0.2 / len(weights)
            + 0.8 * sum(score_per_weight[n] * w for n, w in links.items())
            for node, links in weights.items()
        }
    result_df = pagerank(
        create_df(spark, "a long, b long, weight long", edges), 7, damping=0.8
    )
    assert dict(collect_tuples(result_df.select("node", "score"))) == pytest.approx(
        scores, abs=1e-12
    )
