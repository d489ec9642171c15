"""Revenue analytics: drill-downs, trends and product rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    grouping_id,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from tillbook.analytics import facts
from tillbook.analytics.indicators import ranking_order, net_revenue
from tillbook.functions.dates import month_index, month_start
from tillbook.functions.money import cents, zero_if_null, percent, ratio
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.ordering import (
    group_sum,
    over_ordered_groups,
    rank,
    running_sum,
    top_per_group,
)
from tillbook.sources.tables import Source, Tables

# Upper thresholds for classes A and B, as cumulative percentages of revenue.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of orders, units and revenue by month, region, department and channel.

    ``rolled_up`` is the grouping ID, with bit values 8, 4, 2 and 1 for those dimensions in order.
    Only the department can vary within an order, so flagging one department per order makes the
    distinct order count additive. The cube's 16x row expansion can then run on pre-aggregated
    rows instead of individual sales.
    """
    tables = Tables.of(spark, source)
    dimensions = ["month", "region", "department", "channel"]
    is_first_in_order = (
        row_number().over(Window.partitionBy("order_id").orderBy("department")) == 1
    )
    measures = [F.sum("quantity").alias("quantity"), F.sum("net").alias("net")]

    def aggregate_by_department(lines: DataFrame) -> DataFrame:
        totals = lines.groupBy("order_id", "department").agg(*measures)
        return totals.withColumn("first_of_order", is_first_in_order)

    # A shuffle hash join streams the lines of a hot product key; a sort-merge join would sort them.
    catalogue = facts.catalogue(tables).hint("shuffle_hash")
    lines = skew_safe_join(facts.priced_lines(tables), catalogue, "product_id", "left")
    pre_aggregated = (
        facts.aggregate_lines_by_order(tables, lines, aggregate_by_department)
        .join(facts.orders(tables), "order_id")
        .groupBy(
            month_start("order_date").alias("month"),
            "store_id",
            "department",
            "channel",
        )
        .agg(
            count("*").alias("visits"),
            count_if("first_of_order").alias("orders"),
            *measures,
        )
        .join(tables["stores"].select("store_id", "region"), "store_id", "left")
    )
    order_count = when(grouping("department") == 1, F.sum("orders")).otherwise(
        F.sum("visits")
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        order_count.alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        net_revenue(),
    )
    return cube.select(
        "rolled_up", *dimensions, "order_count", "units_sold", "net_revenue"
    )


def _dated_store_sales(tables: Tables) -> DataFrame:
    return facts.sales(tables, where=facts.all_not_null("store_id", "order_date"))


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue per store, with MoM and YoY growth and a year-to-date total.

    Months without sales between a store's first and last sale are filled with zero.
    """
    store_window = Window.partitionBy("store_id").orderBy("month")
    months_to_next = month_index(lead("month").over(store_window)) - month_index(
        "month"
    )
    monthly_revenue = (
        _dated_store_sales(Tables.of(spark, source))
        .groupBy("store_id", month_start("order_date").alias("month"))
        .agg(F.sum("net").alias("net"))
        .withColumn("gap", zero_if_null(months_to_next - 1))
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .selectExpr(
            "store_id",
            "add_months(month, step) AS month",
            "if(step = 0, net, 0) AS net",
        )
    )
    prior_month_net, prior_year_net = (
        lag("net", offset).over(store_window) for offset in (1, 12)
    )
    ytd_window = Window.partitionBy("store_id", year("month")).orderBy("month")
    return monthly_revenue.select(
        "store_id",
        "month",
        cents("net").alias("net_revenue"),
        percent(col("net") - prior_month_net, prior_month_net).alias("mom_pct"),
        percent(col("net") - prior_year_net, prior_year_net).alias("yoy_pct"),
        cents(F.sum("net").over(ytd_window)).alias("year_to_date"),
    )


def store_daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue per store with 7-day and 28-day moving averages.

    Days without sales count as zero. ``index_pct`` is daily revenue as a percentage of the 28-day
    average.
    """
    store_window = Window.partitionBy("store_id").orderBy("day")
    return (
        _dated_store_sales(Tables.of(spark, source))
        .groupBy("store_id", "order_date")
        .agg(F.sum("net").alias("net"))
        .withColumn("day", unix_date("order_date"))
        .withColumns(
            {
                f"net_{n}d": F.sum("net").over(store_window.rangeBetween(1 - n, 0))
                for n in (7, 28)
            }
        )
        .select(
            "store_id",
            "order_date",
            cents("net").alias("net_revenue"),
            ratio("net_7d", 7).alias("mean_7d"),
            ratio("net_28d", 28).alias("mean_28d"),
            percent(col("net") * 28, "net_28d").alias("index_pct"),
        )
    )


def rank_best_sellers(totals: DataFrame, group_col: str, size: int) -> DataFrame:
    """Return the top ``size`` product names by net revenue within each ``group_col`` group."""
    product_revenue = totals.select(
        group_col,
        "product",
        col("quantity").alias("units_sold"),
        cents("net").alias("net_revenue"),
    )
    ranked = top_per_group(
        product_revenue, [group_col], ranking_order("net_revenue", "product"), size
    )
    return ranked.select(group_col, "place", "product", "units_sold", "net_revenue")


def name_totals(tables: Tables, sales: DataFrame, group_col: str) -> DataFrame:
    """Sum ``quantity`` and ``net`` by product name and ``group_col``, excluding unknown products."""
    return (
        skew_safe_join(
            facts.product_totals(sales, group_col),
            facts.product_names(tables),
            "product_id",
        )
        .groupBy(group_col, "product")
        .agg(F.sum("quantity").alias("quantity"), F.sum("net").alias("net"))
    )


def top_products_by_store(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the top product names by net revenue for each store."""
    tables = Tables.of(spark, source)
    sales = facts.sales(tables, where=facts.all_not_null("store_id"))
    return rank_best_sellers(name_totals(tables, sales, "store_id"), "store_id", size)


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes.

    Classes A, B and C cover the first 80, next 15 and last 5 percent of cumulative revenue. A
    product that crosses a threshold stays in the higher class.
    """
    product_sales = facts.product_totals(facts.sales(Tables.of(spark, source)))
    ranked = over_ordered_groups(
        product_sales.filter("product_id IS NOT NULL AND net > 0").drop("quantity"),
        group=[],
        order=[desc("net"), "product_id"],
        place=rank(),
        reached=running_sum("net"),
        whole=group_sum("net"),
    )
    preceding_net_x100 = (col("reached") - col("net")) * 100
    return ranked.select(
        "product_id",
        cents("net").alias("net_revenue"),
        "place",
        percent("reached", "whole").alias("cumulative_pct"),
        when(preceding_net_x100 < col("whole") * CLASS_A_PCT, "A")
        .when(preceding_net_x100 < col("whole") * CLASS_B_PCT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
