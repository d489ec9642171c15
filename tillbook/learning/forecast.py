"""Forecast monthly store revenue from each store's level and the chain's trend and seasonality.

A single store's series is too noisy to estimate seasonality, so it is fitted on the whole chain.
Only the chain's totals, one value per calendar month, are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from tillbook.analytics import facts
from tillbook.functions.dates import month_index
from tillbook.functions.money import cents, zero_if_null
from tillbook.learning.training import report_quality
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize

# Keeps the curve finite and positive when outlier dates extrapolate the trend over centuries.
_MAX_LOG = 100


def forecast_seasonal_trend(
    totals: Mapping[int, float], months: Iterable[int]
) -> dict[int, float]:
    """Fit an exponential trend with multiplicative seasonality and evaluate it at ``months``.

    Months are sequential indices and totals must be positive. The fit is log-linear least squares,
    with growth estimated only year over year within a season. Unseen seasons use the mean intercept.
    """
    logs_by_season = defaultdict(dict)
    for month, total in totals.items():
        logs_by_season[month % 12][month] = math.log(total)
    means = {
        season: (fmean(logs), fmean(logs.values()))
        for season, logs in logs_by_season.items()
    }
    deviations = [
        (month - means[season][0], log - means[season][1])
        for season, logs in logs_by_season.items()
        for month, log in logs.items()
    ]
    slope = sum(x * y for x, y in deviations) / (sum(x * x for x, _ in deviations) or 1)
    intercepts = {season: log - slope * month for season, (month, log) in means.items()}
    mean_intercept = fmean(intercepts.values() or [0])
    fitted = {
        month: intercepts.get(month % 12, mean_intercept) + slope * month
        for month in months
    }
    return {
        month: math.exp(min(max(log, -_MAX_LOG), _MAX_LOG))
        for month, log in fitted.items()
    }


def _lookup_by_month(values: Mapping[int, float], month: Column) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[month]


def revenue_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_month: date = date(2025, 10, 1),
    months: int = 3,
    level_months: int = 24,
) -> DataFrame:
    """Forecast ``months`` from ``first_month`` using earlier sales, and include actual revenue.

    A store's level is its share of chain revenue over the last ``level_months``, or since opening.
    A longer window is more stable; a shorter one adapts faster. Trend and seasonality use the full
    history. ``quality`` compares total absolute error with a naive last-month baseline per store.
    """
    tables = Tables.of(spark, source)
    start = lit(first_month.replace(day=1))
    month_offset = (month_index("order_date") - month_index(start)).alias("ahead")
    monthly_revenue = materialize(
        facts.sales(tables, where=facts.all_not_null("store_id", "order_date"))
        .groupBy("store_id", month_offset)
        .agg(F.sum("net").alias("net"))
        .join(tables["stores"], "store_id", "left_semi")
    )
    history = monthly_revenue.filter("ahead < 0")
    chain_totals = (
        history.groupBy("ahead")
        .agg(F.sum("net").cast("double").alias("net"))
        .filter("net > 0")
    )
    curve = forecast_seasonal_trend(
        dict(sorted(chain_totals.collect())), range(-level_months, months)
    )
    trailing_totals = {
        offset: sum(map(curve.get, range(offset, 0)))
        for offset in range(-level_months, 0)
    }
    recent_revenue = zero_if_null(
        F.sum(when(col("ahead") >= -level_months, col("net")))
    )
    fitted_total = _lookup_by_month(
        trailing_totals, greatest(F.min("ahead"), lit(-level_months))
    )
    forecasts = (
        history.groupBy("store_id")
        .agg(
            greatest(recent_revenue / fitted_total, lit(0.0)).alias("level"),
            zero_if_null(F.sum(when(col("ahead") == -1, col("net")))).alias(
                "last_month"
            ),
        )
        .withColumn("ahead", explode(lit(list(range(months)))))
        .join(monthly_revenue, ["store_id", "ahead"], "left")
        .select(
            "store_id",
            add_months(start, "ahead").alias("month"),
            cents(zero_if_null("net")).alias("net_revenue"),
            (col("level") * _lookup_by_month(curve, col("ahead"))).alias("forecast"),
            cents("last_month").alias("baseline"),
        )
    )
    store = Store.at(spark, target)
    with store.change() as change:
        errors = change.replace("forecasts", forecasts).selectExpr(
            "sum(abs(forecast - net_revenue)) AS absolute_error",
            "double(sum(abs(baseline - net_revenue))) AS baseline_error",
        )
        report_quality(change, errors)
    return store.read("forecasts").drop("baseline")
