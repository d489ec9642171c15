"""Estimate the sensitivity of order line quantity to discount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from tillbook.analytics import facts
from tillbook.operators.joins import skew_safe_join
from tillbook.sources.tables import Source, Tables

ZERO_TOLERANCE = 1e-9


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def discount_response_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an OLS regression of quantity on discount per category, using valid, completed lines.

    The sums are exact decimals, so no tolerance is needed to detect a constant discount (null fit)
    or a constant quantity (null R squared).
    """
    tables = Tables.of(spark, source)
    lines = tables.distinct(
        "order_lines", "quantity > 0 AND discount_pct BETWEEN 0 AND 100"
    )
    x = col("discount_pct")
    y = col("quantity").cast("decimal(10,0)")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = (
        skew_safe_join(lines, facts.orders(tables), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .join(
            tables["products"].filter(facts.all_not_null("category_id")), "product_id"
        )
        .groupBy("category_id")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
    scaled_var_x, scaled_var_y, scaled_cov = (
        expr(f"double(n * {left}{right} - {left} * {right})")
        for left, right in ("xx", "yy", "xy")
    )
    slope = try_divide(scaled_cov, scaled_var_x)
    regression_stats = {
        "slope": slope,
        "intercept": (col("y") - slope * col("x")) / col("n"),
        "r_squared": slope * try_divide(scaled_cov, scaled_var_y),
    }
    return sums.select(
        "category_id",
        col("n").alias("line_count"),
        *(
            _zero_if_negligible(value).alias(name)
            for name, value in regression_stats.items()
        ),
    )
