"""Exact item co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, so only baskets of up to a few dozen items are exploded
directly. Two techniques limit the cost of larger ones without losing any pairs. First, a pair that
occurs in several baskets can be found from the smallest of them, so each item's largest baskets are
deferred: they generate no candidates for it and are only probed for pairs found elsewhere (prefix
filtering; Chaudhuri, Ganti and Kaushik, 2006). Second, the remaining items of a large basket are
self-joined in tiles of bounded size, distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.operators.joins import skew_safe_join, never_broadcast, union_all
from tillbook.operators.ordering import top_per_group
from tillbook.workspace import stage

CHUNK_SIZE = 32
# Keep this small: each deferred basket costs one probe per candidate pair.
MAX_DEFERRED_ITEMS = 2


def _chunk_count(size: Column, chunk_size: int = CHUNK_SIZE) -> Column:
    return ceil(size / chunk_size)


def chunk_baskets(
    basket_items: DataFrame, basket_ids: DataFrame | None = None
) -> DataFrame:
    """Collect ``item`` ids into sorted sets per ``basket``, optionally filtered to ``basket_ids``.

    Each basket becomes one row of ``items``, or several if it is large, so that no set greatly
    exceeds :data:`CHUNK_SIZE`. ``basket_size`` counts its input rows, including duplicates.
    ``is_first`` flags one row per basket, so that baskets can be counted without a shuffle. The
    result is staged as a scratch table.
    """
    baskets = basket_items.groupBy("basket").agg(
        count("*").alias("basket_size"), F.min("item").alias("first_item")
    )
    if basket_ids is not None:
        baskets = baskets.join(basket_ids, "basket", "left_semi")
    chunk_id = pmod(xxhash64("item"), _chunk_count(col("basket_size"))).alias("chunk")
    return stage(
        skew_safe_join(basket_items, never_broadcast(baskets), "basket")
        .groupBy("basket", "basket_size", chunk_id)
        .agg(
            sort_array(collect_set("item")).alias("items"),
            bool_or(col("item") == col("first_item")).alias("is_first"),
        )
        .drop("chunk")
    )


def members(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``basket`` and distinct ``item``, with ``basket_size``."""
    return chunks.select("basket", "basket_size", explode("items").alias("item"))


def tiled_pairs(
    df: DataFrame,
    group: Sequence[str],
    item_col: str,
    group_size: Column,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Self-join each group into pairs of structs ``a`` and ``b``, with ``a`` lower in ``item_col``.

    A group's ``group_size`` rows are hashed into chunks of about ``chunk_size``, and each pair of
    chunks forms one join key.
    """
    num_chunks = _chunk_count(group_size, chunk_size)
    chunk_id = pmod(xxhash64(item_col), num_chunks)
    all_chunk_ids = explode(sequence(lit(0), num_chunks - 1))
    left = df.select(
        *group,
        struct("*").alias("a"),
        chunk_id.alias("_row"),
        all_chunk_ids.alias("_column"),
    )
    right = df.select(
        *group,
        struct("*").alias("b"),
        all_chunk_ids.alias("_row"),
        chunk_id.alias("_column"),
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so a broadcast is unsafe.
    tiles = left.join(right.hint("merge"), [*group, "_row", "_column"])
    return tiles.filter(col("a")[item_col] < col("b")[item_col]).select(
        *group, "a", "b"
    )


def _generate_candidate_pairs(
    small_baskets: DataFrame, remaining_items: DataFrame
) -> DataFrame:
    """Return a row per pair in each small basket and in each large basket's non-deferred items."""
    small_pairs = small_baskets.select(
        "items", posexplode("items").alias("position", "item_a")
    ).selectExpr("item_a", "explode(slice(items, position + 2, size(items))) AS item_b")
    items_with_counts = skew_safe_join(
        remaining_items, remaining_items.groupBy("basket").count(), "basket"
    )
    large_pairs = tiled_pairs(items_with_counts, ["basket"], "item", col("count"))
    return small_pairs.union(large_pairs.select("a.item", "b.item"))


def _count_deferred_cooccurrences(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Count each pair's co-occurrences in the baskets deferred for either item, as ``more``."""

    def find_matches(deferred_col: str, other_col: str) -> DataFrame:
        deferred_items = large_basket_items.filter("held").selectExpr(
            "basket", f"item AS {deferred_col}"
        )
        other_items = large_basket_items.withColumnRenamed("item", other_col)
        probes = skew_safe_join(
            pairs.select("item_a", "item_b"), deferred_items, deferred_col
        )
        return skew_safe_join(probes, other_items, ["basket", other_col], "left_semi")

    matches = union_all(
        [find_matches("item_a", "item_b"), find_matches("item_b", "item_a")]
    ).distinct()
    return matches.groupBy("item_a", "item_b").agg(count("*").alias("more"))


def shared_baskets(chunks: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose ``shared`` basket count is at least ``min_support``."""
    is_large = col("basket_size") > CHUNK_SIZE
    large_df = members(chunks.filter(is_large))
    largest_first = [desc("basket_size"), "basket"]
    deferred_df = top_per_group(
        large_df, ["item"], largest_first, min(min_support - 1, MAX_DEFERRED_ITEMS)
    )
    large_df = stage(
        large_df.join(deferred_df, large_df.columns, "left").withColumn(
            "held", isnotnull("place")
        )
    )
    candidates = _generate_candidate_pairs(
        chunks.filter(~is_large), large_df.filter("NOT held")
    )
    pair_counts = stage(candidates.groupBy("item_a", "item_b").count())
    return (
        pair_counts.join(
            stage(_count_deferred_cooccurrences(pair_counts, large_df)),
            ["item_a", "item_b"],
            "left",
        )
        .selectExpr("item_a", "item_b", "count + coalesce(more, 0) AS shared")
        .filter(col("shared") >= min_support)
    )
