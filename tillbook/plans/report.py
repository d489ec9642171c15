"""Publish the dashboard's twelve indicators as result tables, and run the end-to-end job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from tillbook.analytics import facts, indicators
from tillbook.functions.money import REPORT_DECIMAL_TYPE
from tillbook.operators.joins import union_all
from tillbook.plans import markers
from tillbook.plans.load import ensure_loaded
from tillbook.session import run_concurrently
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables

TABS = {
    "commercial performance": (
        indicators.total_net_revenue,
        indicators.monthly_net_revenue,
        indicators.revenue_by_store,
        indicators.revenue_by_category,
        indicators.average_ticket_by_channel,
        indicators.top_products,
    ),
    "profitability and customer": (
        indicators.gross_margin_by_department,
        indicators.monthly_refund_rate,
        indicators.revenue_by_segment,
        indicators.purchase_frequency_by_segment,
        indicators.low_stock_by_store,
        indicators.campaign_efficiency,
    ),
}
# Report table name for each indicator, such as ``commercial_performance/top_products``.
TABLE_NAMES = {
    indicator: f"{tab.replace(' ', '_')}/{indicator.__name__}"
    for tab, tab_indicators in TABS.items()
    for indicator in tab_indicators
}
PREVIOUS_FIGURES = "previous_figures"


def publish(
    report_store: Store, source: Source, metadata: dict, keep_previous: bool = False
) -> None:
    """Compute and write all indicators from shared aggregates, then write the published marker.

    ``metadata`` is the source store's ``notes``, which identify the load and edition reported on.
    """
    spark = report_store.spark
    tables = facts.with_shared_totals(spark, Tables.of(spark, source))
    lineage = {
        "source_load": metadata.get("load"),
        "source_edition": metadata.get("edition"),
    }
    with report_store.change(**lineage) as change:
        change.forget(PREVIOUS_FIGURES)
        if keep_previous:
            change.replace(PREVIOUS_FIGURES, read_report(report_store))
        run_concurrently(
            spark,
            lambda indicator: change.replace(
                TABLE_NAMES[indicator], indicator(spark, tables)
            ),
            TABLE_NAMES,
        )
        markers.stamp(report_store, change, markers.PUBLISHED)


def _unpivot_measures(df: DataFrame) -> DataFrame:
    """Unpivot a result table to one row per ``label`` and numeric column."""
    measures = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    label = next((name for name in df.columns if name not in measures), "NULL")
    cast_df = df.selectExpr(
        f"CAST({label} AS string) AS label",
        *(f"CAST({name} AS {REPORT_DECIMAL_TYPE}) AS {name}" for name in measures),
    )
    return cast_df.unpivot("label", measures, "measure", "value")


def read_report(report_store: Store, tab: str | None = None) -> DataFrame:
    """Return the published values of one or both tabs, with their indicator, label and measure."""
    return union_all(
        _unpivot_measures(report_store.read(TABLE_NAMES[indicator])).select(
            lit(tab_name).alias("tab"),
            lit(indicator.__name__).alias("indicator"),
            lit(position).alias("tab_position"),
            "*",
        )
        for tab_name in ([tab] if tab else TABS)
        for position, indicator in enumerate(TABS[tab_name], start=1)
    )


def publish_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tab: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish the report if needed, and return the published values of ``tab`` or both tabs.

    Nothing is written if the report's marker exists, unless ``overwrite`` is set.
    """
    report_store = Store.at(spark, target)
    if overwrite or not markers.is_marked(report_store, markers.PUBLISHED):
        publish(report_store, source, {})
    return read_report(report_store, tab)


def load_and_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Load the extracts into ``target`` if needed, and publish the report for that load.

    The job is idempotent: completed stages are skipped, and a report that predates the last load
    or merge is replaced. Returns the published gross margin by department.
    """
    target = Store.at(spark, target).path
    ensure_loaded(spark, source, target)
    metadata = Store(spark, target).notes
    report_store = Store.at(spark, report)
    is_current = report_store.notes.get("source_edition") == metadata["edition"]
    if not (is_current and markers.is_marked(report_store, markers.PUBLISHED)):
        publish(report_store, target, metadata)
    return report_store.read(TABLE_NAMES[indicators.gross_margin_by_department])
