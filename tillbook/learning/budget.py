"""Estimate the incremental margin of campaigns and reallocate the marketing budget accordingly.

Campaigns were not run as experiments, so the effect is estimated by difference in differences. The
treatment group is the customers reached by that campaign only; the control group is the customers
in the same segment reached by no campaign. Both are assumed to follow parallel trends from a
pre-period of equal length, and any excess margin is attributed to the campaign. Audiences selected
for unusually high or low recent sales would bias the estimate, so budget changes are capped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillbook.analytics import facts
from tillbook.analytics.campaigns import get_campaign_periods
from tillbook.functions.dates import month_index
from tillbook.functions.money import cents, margin_amount, zero_if_null
from tillbook.model import CAMPAIGN_TYPES, SEGMENTS
from tillbook.operators.joins import skew_safe_join, union_all
from tillbook.operators.ordering import group_sum, over_ordered_groups, running_sum
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize

UNMEASURED = "unmeasured"
_CELL_KEY = ["campaign_type", "segment"]


def _listed_or_other(column: str, values: Sequence[str]) -> Column:
    return when(col(column).isin(*values), col(column)).otherwise("other").alias(column)


def _sum_margins_by_period() -> list[Column]:
    """Build aggregates that sum daily ``margin`` over the pre-period and the campaign period."""
    periods = {
        "before": "order_date >= before_from AND order_date < starts_on",
        "during": "order_date BETWEEN starts_on AND ends_on",
    }
    return [
        zero_if_null(F.sum(when(expr(period), col("margin"))))
        .cast("double")
        .alias(name)
        for name, period in periods.items()
    ]


def _daily_margins(tables: Tables, segments: DataFrame) -> DataFrame:
    """Return ``margin`` per known customer and order date, with the customer's segment."""
    sales = facts.sales(tables, where=facts.all_not_null("customer_id", "order_date"))
    return (
        skew_safe_join(
            sales,
            tables["products"].filter(facts.all_not_null("unit_cost")),
            "product_id",
        )
        .groupBy("customer_id", "order_date")
        .agg(F.sum(margin_amount()).alias("margin"))
        .join(segments, "customer_id")
    )


def _explode_months(campaigns: DataFrame, start_col: str, end_col: str) -> DataFrame:
    months = sequence(month_index(start_col), month_index(end_col))
    return campaigns.withColumn("month", explode(months))


def _exposures(
    tables: Tables, measured: DataFrame, active_campaigns: DataFrame
) -> DataFrame:
    """Return the customers reached by any campaign during a measured campaign or its pre-period.

    ``reached`` flags the campaign's own audience; ``alone`` flags those reached by that one only.
    """
    overlapping = (
        _explode_months(measured, "before_from", "ends_on")
        .join(_explode_months(active_campaigns, "other_from", "other_to"), "month")
        .filter("other_from <= ends_on AND other_to >= before_from")
        .select("campaign_id", "other_id")
        .distinct()
    )
    contacts = facts.contacts(tables).withColumnRenamed("campaign_id", "other_id")
    is_same_campaign = col("other_id") == col("campaign_id")
    return (
        skew_safe_join(contacts, overlapping, "other_id")
        .groupBy("campaign_id", "customer_id")
        .agg(
            bool_or(is_same_campaign).alias("reached"),
            bool_and(is_same_campaign).alias("alone"),
        )
    )


def _aggregate_audience_margins(
    exposed: DataFrame, daily_margins: DataFrame
) -> DataFrame:
    """Sum margins per campaign and segment, for all exposed customers and the treatment group."""
    group_cols = ["campaign_id", "budget", *_CELL_KEY]

    def sum_if_treated(amount_expr: str) -> Column:
        return F.sum(when(col("alone"), expr(amount_expr)))

    return (
        skew_safe_join(exposed, daily_margins.drop("segment"), "customer_id", "left")
        .groupBy(*group_cols, "customer_id", "reached", "alone")
        .agg(*_sum_margins_by_period())
        .groupBy(*group_cols)
        .agg(
            count_if("reached").alias("contacts"),
            count_if("alone").alias("observed"),
            F.sum("before").alias("exposed_before"),
            F.sum("during").alias("exposed_during"),
            sum_if_treated("before").alias("own_before"),
            sum_if_treated("during").alias("own_during"),
            sum_if_treated("pow(during - before, 2)").alias("variance"),
        )
    )


def estimate_campaign_effects(tables: Tables) -> DataFrame:
    """Return ``contacts``, ``spend``, ``extra`` margin and ``variance`` per campaign and segment.

    A campaign is measurable only if it has a budget and the sales history covers both its periods.
    """
    segments = tables["customers"].select(
        "customer_id", _listed_or_other("segment", SEGMENTS)
    )
    daily_margins = materialize(_daily_margins(tables, segments))
    first_day, last_day = map(
        lit, daily_margins.agg(F.min("order_date"), F.max("order_date")).first()
    )
    campaigns = get_campaign_periods(tables)
    measured = campaigns.filter(
        (col("before_from") >= first_day)
        & (col("ends_on") <= last_day)
        & (col("budget") > 0)
    ).withColumn("campaign_type", _listed_or_other("campaign_type", CAMPAIGN_TYPES))
    active_campaigns = campaigns.select(
        col("campaign_id").alias("other_id"),
        greatest("starts_on", first_day).alias("other_from"),
        least("ends_on", last_day).alias("other_to"),
    ).filter("other_from <= other_to")
    exposed = skew_safe_join(
        _exposures(tables, measured, active_campaigns), measured, "campaign_id"
    )
    audiences = materialize(
        _aggregate_audience_margins(
            skew_safe_join(exposed, segments, "customer_id"), daily_margins
        )
    )
    segment_margins = daily_margins.groupBy("segment", "order_date").agg(
        F.sum("margin").alias("margin")
    )
    segment_totals = (
        measured.withColumn("order_date", explode(sequence("before_from", "ends_on")))
        .join(segment_margins, "order_date")
        .groupBy("campaign_id", "segment")
        .agg(*_sum_margins_by_period())
    )
    reach = audiences.groupBy("campaign_id").agg(F.sum("contacts").alias("reach"))
    control_before = expr("before - exposed_before")
    control_during = expr("during - exposed_during")
    control_trend = when(
        control_before >= 1, control_during / control_before
    ).otherwise(1)
    incremental_margin = col("own_during") - col("own_before") * control_trend
    audience_scale = col("contacts") / col("observed")
    return (
        audiences.filter("observed > 0")
        .join(segment_totals, ["campaign_id", "segment"])
        .join(reach, "campaign_id")
        .select(
            "campaign_id",
            *_CELL_KEY,
            "contacts",
            expr("budget * contacts / reach").alias("spend"),
            (incremental_margin * audience_scale).alias("extra"),
            (col("variance") * audience_scale**2).alias("variance"),
        )
    )


def estimate_pooled_returns(effects: DataFrame) -> DataFrame:
    """Compute measured and expected incremental margin per unit of budget, by type and segment.

    The expected return shrinks the measured one towards the overall return (empirical Bayes).
    Shrinkage increases with a cell's standard error relative to the true between-cell variation.
    """
    cells = materialize(
        effects.groupBy(*_CELL_KEY).agg(
            count("*").alias("campaigns"),
            F.sum("contacts").alias("contacts"),
            F.sum("extra").alias("extra_margin"),
            try_divide(F.sum("extra"), F.sum("spend")).alias("measured_return"),
            try_divide(sqrt(F.sum("variance")), F.sum("spend")).alias("standard_error"),
            cents(F.sum("spend")).alias("current_budget"),
        )
    )
    overall_return, prior_variance = cells.selectExpr(
        "try_divide(sum(extra_margin), sum(current_budget)) AS overall",
        """try_divide(
               sum(current_budget * (pow(measured_return, 2) - pow(standard_error, 2))),
               sum(current_budget)
           ) - overall * overall""",
    ).first()
    prior_variance = max(prior_variance or 0.0, 0.0)
    weight = zero_if_null(
        try_divide(lit(prior_variance), col("standard_error") ** 2 + prior_variance)
    )
    expected_return = (
        col("measured_return") - overall_return
    ) * weight + overall_return
    return cells.withColumn("expected_return", expected_return)


def _allocation_order() -> list[Column | str]:
    return [desc("expected_return"), desc("measured_return"), *_CELL_KEY]


def reallocate_budget(cells: DataFrame, max_shift_pct: int) -> DataFrame:
    """Add ``proposed_budget``, preserving the total and capping each change at ``max_shift_pct``.

    Each cell's movable budget is pooled, then allocated greedily by descending expected return.
    """
    movable = cells.withColumn(
        "movable", cents(col("current_budget") * max_shift_pct / 100)
    )
    running_totals = over_ordered_groups(
        movable,
        [],
        _allocation_order(),
        through=running_sum("movable"),
        pool=group_sum("movable"),
    )
    allocation = expr("greatest(0, least(2 * movable, pool - 2 * (through - movable)))")
    proposed_budget = cents(col("current_budget") - col("movable") + allocation)
    return running_totals.select(
        *cells.columns, proposed_budget.alias("proposed_budget")
    )


def _get_unmeasured_budgets(tables: Tables, cells: DataFrame) -> DataFrame:
    """Return the portion of positive budgets not covered by a measured cell, per campaign type."""
    funded = tables["campaigns"].filter("budget > 0")
    amounts = [
        funded.select(_listed_or_other("campaign_type", CAMPAIGN_TYPES), "budget"),
        cells.selectExpr("campaign_type", "-current_budget AS budget"),
    ]
    remainder = cents(F.sum("budget"))
    return (
        union_all(amounts)
        .groupBy("campaign_type", lit(UNMEASURED).alias("segment"))
        .agg(remainder.alias("current_budget"), remainder.alias("proposed_budget"))
        .filter("current_budget != 0")
    )


def campaign_budget_reallocation(
    spark: SparkSession, source: Source, max_shift_pct: int = 30
) -> DataFrame:
    """Propose a reallocation of the marketing budget across campaign types and segments.

    ``expected_gain`` is the expected margin change from a cell's budget change. Unlisted types and
    segments are grouped as ``other``. Budget whose effect cannot be measured is left unchanged
    under the segment ``unmeasured``, so both budget columns sum to all positive campaign budgets.
    """
    tables = Tables.of(spark, source)
    cells = estimate_pooled_returns(estimate_campaign_effects(tables))
    plan = union_all(
        [
            reallocate_budget(cells, max_shift_pct),
            _get_unmeasured_budgets(tables, cells),
        ]
    )
    gain = zero_if_null(expr("(proposed_budget - current_budget) * expected_return"))
    return plan.withColumn("expected_gain", gain).orderBy(_allocation_order())
