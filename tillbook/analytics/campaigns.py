"""Campaign revenue attribution and conversion, based on the orders of contacted customers.

Orders are aggregated by customer and day before the join to campaigns, so the work per contact is
bounded by the number of days, even for high-volume accounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    struct,
    unix_date,
    when,
)

from tillbook.analytics import facts
from tillbook.functions.money import cents, zero_if_null, percent, ratio
from tillbook.operators.joins import skew_safe_join, union_all
from tillbook.sources.tables import Source, Tables


def campaign_attributed_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's attributed order count, revenue and revenue per unit of budget.

    An order is attributed to the most recently started campaign that was active in its channel
    on the order date and that its customer responded to.
    """
    tables = Tables.of(spark, source)
    campaigns_df = tables["campaigns"].withColumnRenamed("channel", "runs_in")
    responses_df = (
        tables["campaign_contacts"].filter("responded").drop("responded").distinct()
    )
    group_keys = ["customer_id", "order_date", "channel"]
    daily_orders_df = (
        facts.order_totals(
            tables, where=facts.all_not_null("customer_id", "order_date")
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("orders"), F.sum("net").alias("net"))
    )
    latest_first = struct(-unix_date("starts_on"), "campaign_id")
    attributed_df = (
        skew_safe_join(
            daily_orders_df,
            skew_safe_join(responses_df, campaigns_df, "campaign_id"),
            "customer_id",
        )
        .filter(
            "order_date BETWEEN starts_on AND ends_on AND runs_in IN ('both', channel)"
        )
        .groupBy(*daily_orders_df.columns)
        .agg(F.min(latest_first)["campaign_id"].alias("campaign_id"))
        .groupBy("campaign_id")
        .agg(F.sum("orders").alias("orders"), F.sum("net").alias("net"))
    )
    return campaigns_df.join(attributed_df, "campaign_id", "left").select(
        "campaign_id",
        zero_if_null("orders").alias("order_count"),
        cents(zero_if_null("net")).alias("net_revenue"),
        when(col("budget") > 0, ratio(zero_if_null("net"), "budget")).alias(
            "revenue_per_budget"
        ),
    )


def get_campaign_periods(tables: Tables) -> DataFrame:
    """Return campaigns with valid date ranges.

    Adds ``before_from``, the start of an equally long baseline period just before the campaign.
    """
    duration_days = datediff("ends_on", "starts_on") + 1
    campaigns_df = tables["campaigns"].filter("ends_on >= starts_on")
    return campaigns_df.withColumn("before_from", date_sub("starts_on", duration_days))


def campaign_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compare conversion during and just before each campaign for responders and non-responders."""
    tables = Tables.of(spark, source)
    group_keys = ["campaign_id", "responded"]
    contacts_df = skew_safe_join(
        facts.contacts(tables), get_campaign_periods(tables), "campaign_id"
    )
    is_during_campaign = col("order_date") >= col("starts_on")
    buyers_df = (
        skew_safe_join(contacts_df, facts.purchase_days(tables), "customer_id")
        .filter("order_date BETWEEN before_from AND ends_on")
        .groupBy(*group_keys, "customer_id")
        .agg(
            bool_or(is_during_campaign).alias("during"),
            bool_or(~is_during_campaign).alias("before"),
        )
    )
    buyer_delta = col("buyers_during") - col("buyers_before")
    return (
        union_all(
            [contacts_df.select(*group_keys, lit(True).alias("reached")), buyers_df]
        )
        .groupBy(*group_keys)
        .agg(
            count_if("reached").alias("contacts"),
            count_if("during").alias("buyers_during"),
            count_if("before").alias("buyers_before"),
        )
        .withColumn("conversion_pct", percent("buyers_during", "contacts"))
        .withColumn("change_points", percent(buyer_delta, "contacts"))
    )
