"""Market basket analysis. A basket is the set of products in one completed order, of any size."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, size

from tillbook.analytics import facts
from tillbook.operators.graph import connected_components, pagerank
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.pairs import chunk_baskets, members, shared_baskets
from tillbook.sources.tables import Source, Tables


def build_basket_chunks(tables: Tables, condition: Column | None = None) -> DataFrame:
    """Split the baskets of completed orders matching ``condition`` into bounded-size chunks."""
    basket_items_df = facts.product_lines(tables).selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    completed_orders_df = facts.orders(tables, where=condition).selectExpr(
        "order_id AS basket"
    )
    return chunk_baskets(basket_items_df, completed_orders_df)


def find_frequent_pairs(chunks_df: DataFrame, min_shared: int) -> DataFrame:
    """Return pairs found in at least ``min_shared`` baskets, with each product's support count."""
    pairs_df = shared_baskets(chunks_df, min_shared)
    support_df = members(chunks_df).groupBy("item").count()
    for side in "ab":
        pairs_df = skew_safe_join(
            pairs_df, support_df.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs_df


def product_pair_affinity(
    spark: SparkSession, source: Source, min_shared: int = 3
) -> DataFrame:
    """Return co-purchased product pairs with their lift and the confidence in each direction."""
    chunks_df = build_basket_chunks(Tables.of(spark, source))
    total_baskets = chunks_df.filter("is_first").count()
    shared_count = col("shared")
    return find_frequent_pairs(chunks_df, min_shared).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        shared_count.alias("shared_baskets"),
        (shared_count / col("baskets_a")).alias("confidence_ab"),
        (shared_count / col("baskets_b")).alias("confidence_ba"),
        (
            shared_count * float(total_baskets) / expr("double(baskets_a) * baskets_b")
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_baskets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` baskets and at least ``1 / one_in`` of all
    baskets. The relative support threshold caps the number of frequent products at ``one_in``
    times the mean basket size, regardless of data volume.
    """
    chunks_df = build_basket_chunks(Tables.of(spark, source))
    min_support_count = max(
        min_baskets, math.ceil(chunks_df.filter("is_first").count() / one_in)
    )
    return frequent_itemsets(members(chunks_df), min_support_count).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
    )


def product_affinity_groups(
    spark: SparkSession, source: Source, min_shared: int = 3, min_overlap_pct: int = 5
) -> DataFrame:
    """Group products into connected components, each identified by its lowest product ID.

    Two products share an edge if they co-occur in at least ``min_shared`` baskets and their
    Jaccard similarity is at least ``min_overlap_pct`` percent. A product with no edges forms
    its own group.
    """
    chunks_df = build_basket_chunks(Tables.of(spark, source))
    union_count = expr("baskets_a + baskets_b - shared")
    meets_min_overlap = col("shared") * 100 >= union_count * min_overlap_pct
    edges_df = find_frequent_pairs(chunks_df, min_shared).filter(meets_min_overlap)
    components_df = connected_components(
        edges_df.selectExpr("item_a AS a", "item_b AS b")
    )
    components_with_size_df = skew_safe_join(
        components_df, components_df.groupBy("component").count(), "component"
    )
    return (
        members(chunks_df)
        .select(col("item").alias("node"))
        .distinct()
        .join(components_with_size_df, "node", "left")
        .selectExpr(
            "node AS product_id",
            "coalesce(component, node) AS group_id",
            "coalesce(count, 1) AS group_size",
        )
    )


def product_centrality(
    spark: SparkSession,
    source: Source,
    min_shared: int = 3,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, weighted by shared basket count.

    High scores indicate the products whose absence would most affect other sales.
    """
    pairs_df = shared_baskets(build_basket_chunks(Tables.of(spark, source)), min_shared)
    scores_df = pagerank(pairs_df.toDF("a", "b", "weight"), iterations, damping)
    return scores_df.withColumnRenamed("node", "product_id")
