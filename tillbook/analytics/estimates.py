"""Approximate queries with known error, using bounded-size sketches and deterministic sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillbook.analytics import facts
from tillbook.functions.dates import month_start
from tillbook.functions.money import cents, zero_if_null
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.pairs import tiled_pairs
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize, stage

# Sketches of 2**14 entries count distinct values with a standard error of about 0.8 percent.
SKETCH_BITS = 14
TICKET_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a product's count is under 0.035 percent of all lines.
TRACKED_PRODUCTS = 10_000
TRACKING_ERROR = 3.5 / TRACKED_PRODUCTS


def buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers from sketches by store and month, by store, by month and overall."""
    buyer_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    return sketches.cube("store_id", "month").agg(buyer_count)


def approx_buyers_rollup(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of each store's monthly buyers and return the rolled-up counts.

    A null store or month marks a total over that dimension. Each customer counts once per total.
    """
    orders = Tables.of(spark, source)["sales_orders"].filter(
        facts.has_status(facts.COMPLETED_STATUSES)
        & facts.all_not_null("customer_id", "store_id", "order_date")
    )
    sketches = orders.groupBy("store_id", month_start("order_date").alias("month")).agg(
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    )
    store = Store.at(spark, target)
    with store.change() as transaction:
        transaction.replace("buyer_sketches", sketches)
    return buyers_from_sketches(store.read("buyer_sketches"))


def approx_ticket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order value percentiles for each channel.

    The sketch uses doubles, so each quantile is joined back to its exact decimal order value.
    """
    totals = facts.order_totals(Tables.of(spark, source))
    order_values = stage(totals.select("channel", cents("net").alias("ticket")))
    fractions = [pct / 100 for pct in TICKET_PERCENTILES]
    quantiles = percentile_approx(
        col("ticket").cast("double"), fractions, QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(TICKET_PERCENTILES)), "quantiles")
    estimates = stage(
        order_values.groupBy(col("channel").alias("own_channel"))
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select(
            "own_channel",
            "order_count",
            explode(percentile_map).alias("pct", "quantile"),
        )
    )
    join_condition = expr("channel <=> own_channel AND double(ticket) = quantile")
    matched = order_values.join(estimates, join_condition)
    return matched.groupBy("channel", "pct", "order_count").agg(
        F.min("ticket").alias("ticket")
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find products on at least ``min_share`` of raw order lines, in one pass with fixed memory.

    There are no false negatives, but products just below the threshold may be included.
    """
    threshold = min_share - TRACKING_ERROR
    if threshold <= TRACKING_ERROR:
        raise ValueError(
            f"min_share must be above {2 * TRACKING_ERROR}, twice the sketch's error"
        )
    k = int(1 / (threshold - TRACKING_ERROR)) + 1
    top_k = expr(
        f"approx_top_k(product_id, {min(k, TRACKED_PRODUCTS)}, {TRACKED_PRODUCTS})"
    )
    return (
        Tables.of(spark, source)["order_lines"]
        .filter(facts.all_not_null("product_id"))
        .agg(top_k.alias("leaders"), count("*").alias("total_lines"))
        .select(inline("leaders").alias("product_id", "line_count"), "total_lines")
        .filter(col("line_count") >= col("total_lines") * threshold)
    )


def approx_campaign_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns.

    The output is inherently quadratic in the number of campaigns. It is computed from one theta
    sketch per campaign, so the self-join does not grow with the number of contacts.
    """
    tables = Tables.of(spark, source)
    sketches = materialize(
        tables["campaign_contacts"]
        .groupBy("campaign_id")
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
        .join(tables["campaigns"], "campaign_id", "left_semi")
    )
    union_size = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return (
        tiled_pairs(sketches, [], "campaign_id", lit(sketches.count()))
        .withColumn("reached_either", union_size)
        .select(
            col("a.campaign_id").alias("campaign_a"),
            col("b.campaign_id").alias("campaign_b"),
            "reached_either",
            least(intersection_size, "reached_either").alias("reached_both"),
        )
    )


def _is_sampled(one_in_n: int, seed: int) -> Column:
    """Build a hash sampling predicate on order id alone, so each table can apply it on scan."""
    return shiftrightunsigned(xxhash64(lit(seed), "order_id"), 11) < 2**53 // one_in_n


def sampled_revenue_preview(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    one_in_n: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of orders with all their lines and extrapolate total revenue.

    ``target`` can then be the source of any query that reads only orders and lines.
    """
    tables = Tables.of(spark, source)
    in_sample = _is_sampled(one_in_n, seed)
    store = Store.without_load(spark, target)
    with store.change(unique_keys=True) as transaction:
        orders = transaction.replace(
            "sales_orders", tables.distinct("sales_orders", in_sample)
        )
        lines = skew_safe_join(
            tables.distinct("order_lines", in_sample), orders, "order_id", "left_semi"
        )
        transaction.replace("order_lines", lines)
    return facts.order_totals(Tables.of(spark, store.path)).agg(
        count("*").alias("sampled_orders"),
        cents(zero_if_null(F.sum("net")) * one_in_n).alias("estimated_revenue"),
    )
