"""Propensity models for campaign response, order returns and customer churn.

Each job splits its examples by date. To prevent leakage, features use only data available at
prediction time, and holdout labels are never used in training.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tillbook.analytics import facts
from tillbook.functions.money import zero_if_null
from tillbook.learning.training import HOLDOUT_START_DATE, train_and_score
from tillbook.operators.joins import skew_safe_join
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize, stage

# Pseudo-count of orders used to smooth each category's return rate towards the overall rate.
PRIOR_ORDERS = 50


def _build_purchase_features(as_of_col: str) -> list[Column]:
    """Build recency, tenure and frequency aggregates over purchase days before ``as_of_col``."""
    age_days = when(
        col("order_date") < col(as_of_col), datediff(as_of_col, "order_date")
    )
    return [
        log1p(F.min(age_days)).alias("log_days_since_last"),
        log1p(F.max(age_days)).alias("log_days_since_first"),
        log1p(count(age_days)).alias("log_purchases"),
        *(
            log1p(count_if(age_days <= days)).alias(f"log_purchases_{days}d")
            for days in (90, 365)
        ),
    ]


def campaign_response_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    split: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on campaigns that started before ``split`` and score contacts of later campaigns."""
    tables = Tables.of(spark, source)
    campaigns = tables["campaigns"].select(
        "campaign_id", "starts_on", "campaign_type", "channel"
    )
    contacts = skew_safe_join(
        facts.contacts(tables), campaigns.dropna(subset="starts_on"), "campaign_id"
    )
    segments = tables["customers"].select("customer_id", "segment")
    contacts = skew_safe_join(contacts, segments, "customer_id", "left")
    examples = (
        skew_safe_join(contacts, facts.purchase_days(tables), "customer_id", "left")
        .groupBy(*contacts.columns)
        .agg(*_build_purchase_features("starts_on"))
        .withColumn("held_out", col("starts_on") >= split)
        .drop("starts_on")
    )
    key_cols = ["campaign_id", "customer_id"]
    return train_and_score(Store.at(spark, target), examples, key_cols, "responded")


def _compute_category_return_log_odds(order_categories: DataFrame) -> DataFrame:
    """Compute each category's smoothed return log odds relative to the overall training odds."""
    counts = stage(
        order_categories.filter("NOT held_out")
        .groupBy("category_id")
        .agg(
            count_if("returned").alias("returns"),
            count_if(~col("returned")).alias("kept"),
        )
    )
    returns, non_returns = counts.agg(
        zero_if_null(F.sum("returns")) + 1, zero_if_null(F.sum("kept")) + 1
    ).first()
    prior_returns = PRIOR_ORDERS * returns / (returns + non_returns)
    odds = (col("returns") + prior_returns) / (
        col("kept") + PRIOR_ORDERS - prior_returns
    )
    return counts.select("category_id", log(odds * non_returns / returns).alias("risk"))


def order_return_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    split: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict returns from channel, segment and categories, training on orders before ``split``."""
    tables = Tables.of(spark, source)
    orders = facts.orders(tables, facts.SOLD_STATUSES, facts.all_not_null("order_date"))
    orders = materialize(
        skew_safe_join(orders, tables["customers"], "customer_id", "left").select(
            "order_id",
            "channel",
            "segment",
            (col("status") == "returned").alias("returned"),
            (col("order_date") >= split).alias("held_out"),
        )
    )
    lines = skew_safe_join(
        facts.product_lines(tables), tables["products"], "product_id"
    )
    categories = lines.select("order_id", "category_id").dropna().distinct()
    order_categories = materialize(
        skew_safe_join(categories, orders.drop("channel", "segment"), "order_id")
    )
    basket_features = (
        skew_safe_join(
            order_categories,
            _compute_category_return_log_odds(order_categories),
            "category_id",
        )
        .groupBy("order_id")
        .agg(
            avg("risk").alias("mean_risk"),
            F.max("risk").alias("top_risk"),
            log(count("*")).alias("log_categories"),
        )
    )
    examples = orders.join(basket_features, "order_id", "left")
    return train_and_score(Store.at(spark, target), examples, ["order_id"], "returned")


def customer_churn_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    split: date = HOLDOUT_START_DATE,
    horizon_days: int = 184,
) -> DataFrame:
    """Score each existing buyer's probability of no purchase in ``horizon_days`` from ``split``.

    The model is trained on a snapshot from one horizon earlier, whose labels are already known.
    """
    tables = Tables.of(spark, source)
    days_ahead = datediff("order_date", "as_of")
    examples = (
        facts.purchase_days(tables)
        .withColumn("as_of", explode(lit([split - timedelta(horizon_days), split])))
        .groupBy("customer_id", "as_of")
        .agg(
            *_build_purchase_features("as_of"),
            (count_if(days_ahead.between(0, horizon_days - 1)) == 0).alias("churned"),
        )
        .filter("log_purchases > 0")
        .join(tables["customers"].select("customer_id", "segment"), "customer_id")
        .withColumn("held_out", col("as_of") == split)
        .drop("as_of")
    )
    return train_and_score(
        Store.at(spark, target), examples, ["customer_id"], "churned"
    )
