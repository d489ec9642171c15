"""Frequent itemset mining by pattern growth, with one pass per itemset size.

Each row of the projected database represents ``weight`` baskets containing the frequent itemset
``items``, and ``rest`` lists the higher-id items that could extend it. Unlike a prefix tree, these
rows can spill to disk and be distributed across tasks regardless of basket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    sort_array,
)

from tillbook.operators.joins import skew_safe_join, union_all
from tillbook.workspace import materialize


def _extend_itemsets(projected_df: DataFrame) -> DataFrame:
    """Extend ``items`` with each item of ``rest`` but the last, summing weights of equal rows."""
    return (
        projected_df.select("*", posexplode("rest").alias("position", "item"))
        .filter("position < size(rest) - 1")
        .groupBy(
            array_append("items", col("item")).alias("items"),
            expr("slice(rest, position + 2, size(rest))").alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def frequent_itemsets(basket_items: DataFrame, at_least: int) -> DataFrame:
    """Return all sorted sets of two or more ``items`` with support (``baskets``) >= ``at_least``.

    ``basket_items`` holds distinct pairs of ``basket`` and ``item`` ids. Only frequent items are
    collected into lists, so list length is at most the input row count divided by ``at_least``.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= at_least)
    )
    projected_df = (
        skew_safe_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .selectExpr("CAST(array() AS array<bigint>) AS items", "rest", "1L AS weight")
    )
    itemset_dfs = []
    while True:
        projected_df = materialize(_extend_itemsets(projected_df))
        extensions = materialize(
            projected_df.select("items", explode("rest").alias("item"), "weight")
            .groupBy("items", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= at_least)
        )
        itemset_dfs.append(
            extensions.selectExpr("array_append(items, item) AS items", "baskets")
        )
        candidates = extensions.groupBy("items").agg(
            collect_list("item").alias("viable")
        )
        # A larger itemset requires two frequent extensions of the same prefix.
        candidates = materialize(candidates.filter("size(viable) > 1"))
        if candidates.isEmpty():
            return union_all(itemset_dfs)
        projected_df = projected_df.join(candidates, "items").withColumn(
            "rest", array_intersect("rest", "viable")
        )
