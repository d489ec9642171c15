"""Inventory analytics: replenishment, idle stock and inter-store transfers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    greatest,
    isnull,
    last,
    lead,
    lit,
    when,
)

from tillbook.analytics import facts
from tillbook.functions.dates import YEAR_END
from tillbook.functions.money import cents, zero_if_null, ratio
from tillbook.model import SUPPLIERS
from tillbook.operators.joins import skew_safe_join, filter_to_id_range
from tillbook.operators.ordering import over_ordered_groups, rank
from tillbook.sources.feed import read_feed_table
from tillbook.sources.tables import Source, Tables

DEMAND_DAYS = 90
_STOCK_KEY = ["store_id", "product_id"]


def _recent_demand(tables: Tables, today: date, *group_cols: str) -> DataFrame:
    """Sum the ``units`` sold in completed orders over the 90 days ending on ``today``."""
    is_recent = col("order_date").between(today - timedelta(DEMAND_DAYS - 1), today)
    recent_orders = tables["sales_orders"].filter(is_recent)
    candidate_lines = filter_to_id_range(
        tables["order_lines"].filter("quantity > 0"), recent_orders, "order_id"
    )
    lines = tables.without_copies("order_lines", candidate_lines)
    return (
        skew_safe_join(lines, facts.orders(tables, where=is_recent), "order_id")
        .groupBy(*group_cols)
        .agg(F.sum("quantity").alias("units"))
    )


def restock_priorities(
    spark: SparkSession, source: Source, today: date = YEAR_END
) -> DataFrame:
    """Rank each store's low-stock products by days of cover, based on the last 90 days of sales.

    Products with no recent sales rank last, in descending order of shortfall.
    """
    tables = Tables.of(spark, source)
    available_units = greatest("on_hand", lit(0)).cast("bigint")
    low_stock = (
        facts.low_stock(tables)
        .join(_recent_demand(tables, today, *_STOCK_KEY), _STOCK_KEY, "left")
        .select(
            *_STOCK_KEY,
            (col("min_stock").cast("bigint") - col("on_hand")).alias("shortfall"),
            zero_if_null("units").alias("units_90d"),
            ratio(available_units * DEMAND_DAYS, "units").alias("days_of_cover"),
        )
    )
    priority_order = [asc_nulls_last("days_of_cover"), desc("shortfall"), "product_id"]
    return over_ordered_groups(low_stock, ["store_id"], priority_order, priority=rank())


def supplier_reorder_plan(
    spark: SparkSession, source: Source, today: date = YEAR_END
) -> DataFrame:
    """Compute the supplier order quantities needed to meet chain-wide minimum stock on delivery.

    Lead time demand is estimated from the sales rate of the last 90 days, rounded up. Null and
    negative stock values count as zero. If the supplier is unknown, the lead time and lead time
    demand are null, and the order covers only the current shortfall.
    """
    tables = Tables.of(spark, source)
    stock_aggs = [
        F.sum(greatest(name, lit(0))).alias(name) for name in ("on_hand", "min_stock")
    ]
    products = (
        facts.current_stock(tables)
        .groupBy("product_id")
        .agg(*stock_aggs)
        .join(_recent_demand(tables, today, "product_id"), "product_id", "left")
        .join(tables["products"].drop("name"), "product_id", "left")
    )
    lead_time_demand_sql = (
        f"(coalesce(units, 0) * lead_time_days + {DEMAND_DAYS - 1}) DIV {DEMAND_DAYS}"
    )
    return (
        skew_safe_join(
            products, read_feed_table(tables, SUPPLIERS), "supplier_id", "left"
        )
        .withColumn("lead_time_demand", expr(lead_time_demand_sql))
        .withColumn(
            "order_units", expr("min_stock + coalesce(lead_time_demand, 0) - on_hand")
        )
        .filter("order_units > 0")
        .select(
            "supplier_id",
            "product_id",
            "on_hand",
            "min_stock",
            "lead_time_days",
            "lead_time_demand",
            "order_units",
            cents(col("order_units") * col("unit_cost")).alias("order_cost"),
        )
    )


def idle_stock_value(
    spark: SparkSession, source: Source, today: date = YEAR_END, idle_days: int = 180
) -> DataFrame:
    """List each store's stock that never sold or has not sold in ``idle_days``, valued at cost."""
    tables = Tables.of(spark, source)
    orders = facts.orders(tables, where=col("order_date") <= today)
    last_sales = (
        skew_safe_join(facts.product_lines(tables), orders, "order_id")
        .groupBy(*_STOCK_KEY)
        .agg(F.max("order_date").alias("last_sold"))
    )
    idle_stock = (
        facts.current_stock(tables)
        .filter("on_hand > 0")
        .join(last_sales, _STOCK_KEY, "left")
        .filter(
            isnull("last_sold") | (col("last_sold") <= today - timedelta(idle_days))
        )
    )
    stock_value = cents(col("on_hand") * col("unit_cost")).alias("stock_value")
    stock_with_cost = skew_safe_join(
        idle_stock, tables["products"], "product_id", "left"
    )
    return stock_with_cost.select(*_STOCK_KEY, "on_hand", "last_sold", stock_value)


def stock_transfer_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan transfers that cover shortfalls with surplus stock from stores in the same region.

    The largest shortfall is filled first, from the largest surplus. For each product and region,
    the running totals of shortfalls and surpluses form interval boundaries. Each interval between
    consecutive boundaries is one transfer, which avoids a pairwise join of stores. Each window
    partition holds at most one row per store.
    """
    tables = Tables.of(spark, source)
    imbalanced_stock = facts.current_stock(tables).filter(
        "on_hand >= 0 AND min_stock >= 0 AND on_hand != min_stock"
    )
    stock = skew_safe_join(
        imbalanced_stock,
        tables["stores"].select("store_id", "region").dropna(),
        "store_id",
    )
    has_surplus = col("on_hand") > col("min_stock")
    imbalance = F.abs(col("on_hand") - col("min_stock"))
    base_window = Window.partitionBy("product_id", "region")
    allocation_window = base_window.orderBy(imbalance.desc(), "store_id")
    running_surplus, running_shortfall = (
        F.sum(when(condition, imbalance)).over(allocation_window)
        for condition in (has_surplus, ~has_surplus)
    )
    reverse_window = base_window.orderBy(desc("end"))
    from_store, to_store = (
        last(when(condition, col("store_id")), ignorenulls=True).over(reverse_window)
        for condition in (has_surplus, ~has_surplus)
    )
    return (
        stock.withColumn(
            "end", when(has_surplus, running_surplus).otherwise(running_shortfall)
        )
        .select(
            "product_id",
            from_store.alias("from_store_id"),
            to_store.alias("to_store_id"),
            (col("end") - lead("end", default=0).over(reverse_window)).alias("units"),
        )
        .filter("units > 0")
        .dropna()
    )
