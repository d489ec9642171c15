"""Impact of discounts and refunds on gross margin by department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, sign, when, year

from tillbook.analytics import facts
from tillbook.analytics.indicators import net_revenue
from tillbook.functions.money import (
    cents,
    gross_amount,
    margin_amount,
    net_amount,
    zero_if_null,
)
from tillbook.operators.joins import skew_safe_join, union_all
from tillbook.sources.tables import Source, Tables


def margin_by_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute margin, discount cost and below-cost line counts by department and discount level.

    Lines with the same product, price, discount and quantity sign are either all below cost or
    all at or above it, so they can be pre-aggregated before joining to product costs.
    """
    tables = Tables.of(spark, source)
    price_point_totals = (
        facts.sales(tables)
        .groupBy("product_id", "unit_price", "discount_pct", sign("quantity"))
        .agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
        .withColumn("net", net_amount())
    )
    return (
        skew_safe_join(price_point_totals, facts.costed_catalogue(tables), "product_id")
        .withColumn("margin", margin_amount())
        .groupBy("department", "discount_pct")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(expr("if(margin < 0, lines, 0)")).alias("lines_below_cost"),
            cents(F.sum(gross_amount()) - F.sum("net")).alias("discount_given"),
            net_revenue(),
            cents(F.sum("margin")).alias("gross_margin"),
        )
    )


def margin_after_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each department's margin on completed and returned orders, net of refunds.

    Assumes that no cost is recovered from returned goods.
    """
    tables = Tables.of(spark, source)
    product_sales = facts.product_totals(facts.sales(tables, facts.SOLD_STATUSES))
    orders = facts.orders(tables, facts.SOLD_STATUSES)
    product_refunds = (
        skew_safe_join(
            facts.refunds_with_amount(tables), orders, "order_id", "left_semi"
        )
        .groupBy("product_id")
        .agg(F.sum("amount").alias("amount"))
    )
    margin = zero_if_null(F.sum(margin_amount()))
    refunded_amount = zero_if_null(F.sum("amount"))
    return (
        union_all([product_sales, product_refunds])
        .join(facts.costed_catalogue(tables), "product_id")
        .groupBy("department")
        .agg(
            cents(zero_if_null(F.sum("net"))).alias("net_revenue"),
            cents(margin).alias("gross_margin"),
            cents(refunded_amount).alias("refunded_amount"),
            cents(margin - refunded_amount).alias("margin_after_refunds"),
        )
    )


def margin_change_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each department's year-over-year margin change by driver.

    The volume, price and discount effects cover products sold in both years, using the prior
    year's per-unit values as the baseline. The assortment effect covers all other products, added
    or dropped. Before rounding, the four effects sum to ``margin_change``.
    """
    tables = Tables.of(spark, source)
    yearly_totals = (
        facts.sales(tables, where=facts.all_not_null("order_date"))
        .withColumn("gross", gross_amount())
        .groupBy("product_id", year("order_date").alias("sold_in"))
        .agg(*(F.sum(name).alias(name) for name in ("quantity", "gross", "net")))
        .join(facts.costed_catalogue(tables), "product_id")
        .withColumns({"discount": expr("gross - net"), "margin": margin_amount()})
    )
    # Each year's totals are used twice: as current values and as the next year's baseline.
    period_aggs = [
        zero_if_null(F.sum(when(expr(f"sold_in {op} year"), col(name)))).alias(
            f"{name}_{period}"
        )
        for name in ("quantity", "gross", "discount", "margin")
        for period, op in (("now", "="), ("before", "<"))
    ]
    product_yoy = (
        yearly_totals.withColumn("year", expr("explode(array(sold_in, sold_in + 1))"))
        .groupBy("product_id", "department", "year")
        .agg(*period_aggs, bool_or(expr("sold_in = year")).alias("sold"))
    )
    in_both_years = "quantity_now > 0 AND quantity_before > 0"
    margin_change = "margin_now - margin_before"
    scale_prior_year = "quantity_now * {}_before / quantity_before".format
    metric_specs = {
        "gross_margin": ("true", "margin_now"),
        "margin_change": ("true", margin_change),
        "volume_effect": (
            in_both_years,
            f"{scale_prior_year('margin')} - margin_before",
        ),
        "price_effect": (in_both_years, f"gross_now - {scale_prior_year('gross')}"),
        "discount_effect": (
            in_both_years,
            f"{scale_prior_year('discount')} - discount_now",
        ),
        "assortment_effect": (f"NOT ({in_both_years})", margin_change),
    }
    metric_aggs = [
        cents(expr(f"sum(if({condition}, {amount}, 0))")).alias(name)
        for name, (condition, amount) in metric_specs.items()
    ]
    department_yoy = product_yoy.groupBy("department", "year").agg(
        *metric_aggs, bool_or("sold").alias("sold")
    )
    return department_yoy.filter("sold").drop("sold")
