"""Recommend products that a customer has not purchased yet.

A product's score is its share of all buyers plus the gain in basket probability from each product
the customer has purchased. This avoids a customer-product cross join: a product with no association
gain can only rank on popularity, and the most popular unpurchased products are computed exactly.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
)

from tillbook.analytics import facts
from tillbook.analytics.baskets import find_frequent_pairs
from tillbook.learning.training import HOLDOUT_START_DATE, report_quality
from tillbook.operators.grouping import combine_in_bounded_tasks, probe
from tillbook.operators.joins import skew_safe_join, never_broadcast, union_all
from tillbook.operators.ordering import over_ordered_groups, rank, top_per_group
from tillbook.operators.pairs import chunk_baskets
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import stage

MIN_SHARED_BASKETS = 3
# Pseudo-count of baskets without the consequent, which shrinks rule confidence for rare products.
PRIOR_BASKETS = 5
_RANKS_PER_ROW = 1024
# Few customers have purchased more than this many of the top-ranked products.
_EXTRA_POPULAR_CANDIDATES = 32
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def _get_purchase_lines(tables: Tables, split: date) -> DataFrame:
    """Return customers' completed order lines, flagged ``early`` if dated before ``split``."""
    orders = facts.orders(tables, where=facts.all_not_null("customer_id", "order_date"))
    orders = orders.withColumn("early", col("order_date") < split)
    lines = skew_safe_join(facts.product_lines(tables), orders, "order_id")
    return stage(
        lines.select("order_id", *_CUSTOMER_PRODUCT_KEY, "early"), compression="zstd"
    )


def _aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Flag each customer-product pair as purchased ``before`` the split, ``after`` it or both."""
    period_flags = [
        bool_or("early").alias("before"),
        bool_or(~col("early")).alias("after"),
    ]
    purchases = lines.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(*period_flags)
    return stage(purchases.sortWithinPartitions("customer_id"), compression="zstd")


def _compute_popularity(history: DataFrame, num_customers: int) -> DataFrame:
    """Compute each product's ``rank`` by distinct buyers and its ``share`` of customers."""
    buyer_counts = history.groupBy("product_id").count()
    ranked = over_ordered_groups(
        buyer_counts, [], [desc("count"), "product_id"], rank=rank()
    )
    return ranked.select(
        "product_id", "rank", (col("count") / num_customers).alias("share")
    )


def _compute_associations(lines: DataFrame, min_gain: float) -> DataFrame:
    """Compute the ``gain`` in probability that a basket has ``product_id``, given ``bought``."""
    chunks = chunk_baskets(lines.selectExpr("order_id AS basket", "product_id AS item"))
    num_baskets = chunks.filter("is_first").count()
    rules = [
        struct(
            col(f"item_{antecedent}").alias("bought"),
            col(f"item_{consequent}").alias("product_id"),
            (
                col("shared") / (col(f"baskets_{antecedent}") + PRIOR_BASKETS)
                - col(f"baskets_{consequent}") / num_baskets
            ).alias("gain"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    pairs = find_frequent_pairs(chunks, MIN_SHARED_BASKETS)
    return pairs.select(inline(array(*rules))).filter(col("gain") >= min_gain)


def recommend_popular_products(
    history: DataFrame, popularity: DataFrame, size: int
) -> DataFrame:
    """Return each customer's ``size`` most popular unpurchased products, with their ``share``.

    A shortlist of top products covers most customers; the rest fall back to the full ranking.
    """
    top_products = broadcast(
        popularity.filter(col("rank") <= size + _EXTRA_POPULAR_CANDIDATES)
    )
    by_customer = history.join(top_products, "product_id", "left").groupBy(
        "customer_id"
    )
    purchased_ranks = stage(by_customer.agg(collect_list("rank").alias("taken")))
    has_enough_candidates = F.size("taken") <= _EXTRA_POPULAR_CANDIDATES
    available_ranks = array_except(
        sequence(lit(1), lit(size + _EXTRA_POPULAR_CANDIDATES)), "taken"
    )
    ranks = purchased_ranks.filter(has_enough_candidates).withColumn(
        "rank", explode(F.slice(available_ranks, 1, size))
    )
    fallback_customers = stage(
        purchased_ranks.filter(~has_enough_candidates).select("customer_id")
    )
    fallback = _search_popularity_ranking(
        skew_safe_join(history, fallback_customers, "customer_id", "left_semi"),
        popularity,
        size,
    )
    return (
        ranks.join(top_products, "rank")
        .select(*_CUSTOMER_PRODUCT_KEY, "share")
        .union(fallback)
    )


def _search_popularity_ranking(
    history: DataFrame, popularity: DataFrame, size: int
) -> DataFrame:
    """Compute the result of :func:`recommend_popular_products` for histories of any length.

    A customer with n purchased products only needs the top n + ``size`` ranks, so the cost is
    linear in the number of purchases. Long rank ranges are exploded in chunks across tasks.
    """
    chunks = (
        history.groupBy("customer_id")
        .agg((count("*") + size).alias("depth"))
        .withColumn("first", explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW))))
        .repartition("customer_id", "first")
    )
    last_rank = least("depth", col("first") + _RANKS_PER_ROW - 1)
    ranks = chunks.select(
        "customer_id", explode(sequence("first", last_rank)).alias("rank")
    )
    unpurchased = skew_safe_join(ranks, popularity, "rank").join(
        never_broadcast(history), _CUSTOMER_PRODUCT_KEY, "left_anti"
    )
    return top_per_group(unpurchased, ["customer_id"], ["rank"], size).select(
        *_CUSTOMER_PRODUCT_KEY, "share"
    )


def _select_top_recommendations(
    history: DataFrame,
    baseline: DataFrame,
    popularity: DataFrame,
    associations: DataFrame,
    size: int,
) -> DataFrame:
    """Score, filter and rank candidates after one shuffle, keeping the top ``size`` per customer.

    Candidates far outnumber purchases, so ``share`` is joined before the fan-out.
    """
    # Build the hash table on the rules, so a best seller's purchases are never buffered or sorted.
    rules = skew_safe_join(associations, popularity, "product_id").hint("shuffle_hash")

    def generate_candidates(
        purchases: DataFrame, popular_products: DataFrame
    ) -> DataFrame:
        parts = [
            skew_safe_join(
                purchases.withColumnRenamed("product_id", "bought"), rules, "bought"
            ),
            popular_products.withColumn("gain", lit(0.0)),
            purchases,
        ]
        return union_all(parts).select(*_CUSTOMER_PRODUCT_KEY, "share", "gain")

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        # Round so that floating-point summation order does not break ties.
        score = F.round(F.max("share") + F.sum("gain"), 9).alias("score")
        # A null gain marks a product that the customer has already purchased.
        is_new = every(isnotnull("gain")).alias("is_new")
        scored = candidates.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
            score, F.max("share").alias("share"), is_new
        )
        order_by = [desc("score"), desc("share"), "product_id"]
        return top_per_group(scored.filter("is_new"), ["customer_id"], order_by, size)

    probe_candidates = generate_candidates(probe(history), probe(baseline))
    recommendations = combine_in_bounded_tasks(
        generate_candidates(history, baseline),
        ["customer_id"],
        rank_candidates,
        probe_candidates,
    )
    return recommendations.select("customer_id", "place", "product_id", "score")


def _evaluate_against_baseline(
    recommendations: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> DataFrame:
    combined = union_all(
        [
            recommendations.select(*_CUSTOMER_PRODUCT_KEY, lit(True).alias("ours")),
            baseline,
        ]
    ).fillna(False)
    outcomes = combined.join(
        never_broadcast(holdout.withColumn("hit", lit(True))),
        _CUSTOMER_PRODUCT_KEY,
        "left",
    )
    hits_by_product = outcomes.groupBy("ours", "product_id").agg(
        count("hit").alias("hits")
    )
    return hits_by_product.selectExpr(
        "coalesce(sum(hits) FILTER (WHERE ours), 0) AS hits",
        "coalesce(sum(hits) FILTER (WHERE NOT ours), 0) AS baseline_hits",
        "count_if(ours) AS products",
        "count_if(NOT ours) AS baseline_products",
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    split: date = HOLDOUT_START_DATE,
    size: int = 10,
    min_gain: float = 0.02,
) -> DataFrame:
    """Train on purchases before ``split`` and save each buyer's top unpurchased products.

    The model consists of the ``popularity`` and ``associations`` tables. ``quality`` compares
    holdout hits and catalogue coverage with a popularity baseline.

    Associations need a gain of at least ``min_gain``; 0 keeps all with a non-negative gain. The
    probabilities conditional on one product sum to its mean basket size, so few pass the default.
    """
    tables = Tables.of(spark, source)
    lines = _get_purchase_lines(tables, split)
    purchases = _aggregate_purchases(lines)
    history = purchases.filter("before").select(*_CUSTOMER_PRODUCT_KEY)
    store = Store.at(spark, target)
    with store.change() as change:
        num_customers = history.select("customer_id").distinct().count()
        popularity = change.replace(
            "popularity", _compute_popularity(history, num_customers)
        )
        associations = change.replace(
            "associations", _compute_associations(lines.filter("early"), min_gain)
        )
        baseline = stage(recommend_popular_products(history, popularity, size))
        top_candidates = _select_top_recommendations(
            history, baseline, popularity, associations, size
        )
        recommendations = change.replace("recommendations", top_candidates)
        holdout = purchases.filter("after").select(*_CUSTOMER_PRODUCT_KEY)
        report_quality(
            change, _evaluate_against_baseline(recommendations, baseline, holdout)
        )
    return store.read("recommendations")
