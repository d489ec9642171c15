"""Streaming validation of order lines against the declared data quality rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tillbook.model import ORDER_LINES, PRODUCTS, SALES_ORDERS, RuleKind
from tillbook.operators.integrity import (
    first_violated_rule,
    foreign_key_rule_name,
    with_missing_parent,
)
from tillbook.operators.joins import filter_to_id_range
from tillbook.sources.store import Change
from tillbook.sources.tables import Tables
from tillbook.streaming.runner import Pace, StreamJob, deduplicate_across_batches

QUARANTINE = "quarantine/order_lines"


def validate_lines(tables: Tables, lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each line's first failed check, or ``accepted`` if all pass.

    Referenced orders and products must exist but are not themselves validated.
    """
    orders = filter_to_id_range(tables.distinct("sales_orders"), lines, "order_id")
    parent_ids = {
        SALES_ORDERS: orders.select("order_id"),
        PRODUCTS: tables["products"].select("product_id"),
    }
    order_fk_rule = foreign_key_rule_name(ORDER_LINES.field("order_id"))
    verdict = (
        when(
            first_violated_rule(ORDER_LINES.rules(RuleKind.REQUIRED)).isNotNull(),
            "missing_value",
        )
        .when(
            first_violated_rule(ORDER_LINES.rules(RuleKind.RANGE)).isNotNull(),
            "out_of_range",
        )
        .when(col("missing_parent") == order_fk_rule, "unknown_order")
        .when(isnotnull("missing_parent"), "unknown_product")
        .otherwise("accepted")
    )
    checked_lines = with_missing_parent(lines, ORDER_LINES, parent_ids)
    return checked_lines.select(*lines.columns, verdict.alias("verdict"))


def stream_validate_lines(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate incoming lines, append valid ones to ``order_lines`` and quarantine the rest.

    Quarantined lines are stored with their verdict. Orders and products are read as static tables.
    Returns every line's verdict, read back from both output tables.
    """
    tables = Tables.of(spark, source)

    def validate_batch(change: Change, lines: DataFrame) -> None:
        change.split(
            validate_lines(
                tables, deduplicate_across_batches(change, lines, "line_id")
            ),
            col("verdict") == "accepted",
            table=ORDER_LINES.name,
            columns=lines.columns,
            rejects=QUARANTINE,
            append=True,
        )

    job = StreamJob(spark, source, target, pace)
    store = job.run(job.read(ORDER_LINES), validate_batch)
    accepted = store.read(ORDER_LINES.name).selectExpr(
        "line_id", "'accepted' AS verdict"
    )
    return accepted.union(store.read(QUARANTINE).select("line_id", "verdict"))
