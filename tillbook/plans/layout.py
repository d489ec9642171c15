"""Read-optimized table layouts that use partitioning and sorted files in place of indexes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from tillbook.analytics import facts
from tillbook.functions.dates import month_start
from tillbook.functions.money import EXACT_DECIMAL_TYPE, margin_amount
from tillbook.model import ORDER_STATUSES
from tillbook.operators.joins import skew_safe_join, union_all
from tillbook.session import run_concurrently
from tillbook.sources.arrangement import OTHER_STATUS, SORT_ORDERS, status_group
from tillbook.sources.store import Change, Store
from tillbook.sources.tables import Source, Tables

_PARTITION_COLUMNS = {"sales_orders": ("status_group", "month"), "order_lines": ()}


def _catalog_name(path: str) -> str:
    """Return a separate table name per output path, as only the catalog stores bucket metadata."""
    return "_".join(path.split("/")[-2:])


def write_bucketed(
    change: Change,
    name: str,
    df: DataFrame,
    buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace a stored table with one that is bucketed and sorted by ``order_id``."""
    path = change.reserve(name, df.schema)
    # Write one file per partition and bucket, or several where a skewed order makes a bucket large.
    bucketed_df = df.withColumn("_bucket", pmod(F.hash("order_id"), lit(buckets)))
    rebalanced_df = bucketed_df.hint("rebalance", *partition_by, "_bucket").drop(
        "_bucket"
    )
    writer = rebalanced_df.write.partitionBy(*partition_by).bucketBy(
        buckets, "order_id"
    )
    writer.sortBy("order_id").saveAsTable(
        _catalog_name(path), format="parquet", path=path
    )


def read_bucketed(store: Store, name: str) -> DataFrame:
    """Read bucketed orders or lines, which join each other on ``order_id`` without a shuffle."""
    spark = store.spark
    (path,) = store.paths(name)
    table = _catalog_name(path)
    if not spark.catalog.tableExists(table):
        partition_cols = ", ".join(_PARTITION_COLUMNS[name])
        spark.sql(
            f"""CREATE TABLE {table} ({store.read(name).schema.toDDL()}) USING parquet
                {f"PARTITIONED BY ({partition_cols})" if partition_cols else ""}
                CLUSTERED BY (order_id) SORTED BY (order_id) INTO {store.notes["buckets"]} BUCKETS
                LOCATION :folder""",
            args={"folder": path},
        )
        if partition_cols:
            spark.catalog.recoverPartitions(table)
    return spark.table(table)


def filter_by_status(orders: DataFrame, status: str) -> DataFrame:
    """Filter clustered orders to one status, pruning the other status partitions."""
    partition_value = status if status in ORDER_STATUSES else OTHER_STATUS
    return orders.filter(
        (col("status_group") == partition_value) & (col("status") == status)
    )


def filter_by_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter a month-partitioned table to an inclusive date range."""
    partition_filter = col("month").between(start_date.replace(day=1), end_date)
    return df.filter(partition_filter & col(column).between(start_date, end_date))


def _summarize_layout(store: Store) -> DataFrame:
    """Count rows and distinct orders by table, month and status, pre-aggregating per order."""
    orders = store.read("sales_orders").withColumn("month", month_start("order_date"))
    orders = orders.select("order_id", "month", "status")
    lines = store.read("order_lines").groupBy("order_id").count()
    refund_month = month_start("refund_date").alias("month")
    refunds = store.read("refunds").groupBy("order_id", refund_month).count()
    counts_per_order = {
        "sales_orders": orders.withColumn("count", lit(1)),
        "order_lines": lines.join(orders, "order_id", "left"),
        "refunds": refunds.join(orders.drop("month"), "order_id", "left"),
    }
    return (
        union_all(
            df.withColumn("table_name", lit(name))
            for name, df in counts_per_order.items()
        )
        .groupBy("table_name", "month", "status")
        .agg(F.sum("count").alias("row_count"), count("order_id").alias("order_count"))
    )


def _write_in_buckets(change: Change, name: str, df: DataFrame, buckets: int) -> None:
    change.forget(name)
    if name == "refunds":
        change.replace(
            name, df.withColumn("month", month_start("refund_date")), ["month"]
        )
        return
    if name == "sales_orders":
        df = df.withColumns(
            {"status_group": status_group(), "month": month_start("order_date")}
        )
    write_bucketed(change, name, df, buckets, _PARTITION_COLUMNS[name])


def write_clustered(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write deduplicated, unvalidated orders, lines and refunds, clustered for common lookups.

    By default they get the same layout as a load, which benefits every job that reads ``target``.
    With ``buckets``, orders and refunds are instead partitioned by month, and orders and lines are
    bucketed for :func:`read_bucketed`. That suits line-level joins unless ``order_id`` is heavily
    skewed. Returns a summary of the written tables.
    """
    tables = Tables.of(spark, source)
    store = Store.without_load(spark, target)
    with store.change(buckets=buckets, unique_keys=True) as change:

        def write_table(name: str) -> None:
            if buckets:
                _write_in_buckets(change, name, tables.distinct(name), buckets)
            else:
                change.arrange(name, tables.distinct(name))

        run_concurrently(spark, write_table, SORT_ORDERS)
    return _summarize_layout(store)


def denormalize_sales(tables: Tables) -> DataFrame:
    """Return completed and returned sales lines with dimension attributes and unrounded amounts.

    Attributes are null where a foreign key has no match.
    """
    orders = facts.orders(tables, facts.SOLD_STATUSES)
    stores = tables["stores"].selectExpr("store_id", "name AS store")
    segments = tables["customers"].select("customer_id", "segment")
    orders = skew_safe_join(
        skew_safe_join(orders, stores, "store_id", "left"),
        segments,
        "customer_id",
        "left",
    )
    categories = tables["categories"].withColumnRenamed("name", "category")
    products = tables["products"].withColumnRenamed("name", "product")
    products = skew_safe_join(products, categories, "category_id", "left")
    sales = skew_safe_join(facts.priced_lines(tables), orders, "order_id")
    return skew_safe_join(sales, products, "product_id", "left").select(
        "line_id",
        "order_id",
        "product_id",
        "order_date",
        "status",
        "channel",
        "store",
        "segment",
        "product",
        "category",
        "department",
        "quantity",
        col("net").cast(EXACT_DECIMAL_TYPE),
        margin_amount().cast(EXACT_DECIMAL_TYPE).alias("margin"),
    )


def sales_fact_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the denormalized line-level sales table, partitioned by month, and return its rows."""
    sales = denormalize_sales(Tables.of(spark, source)).withColumn(
        "month", month_start("order_date")
    )
    with Store.at(spark, target).change() as change:
        stored_df = change.replace("sales_facts", sales, partition_by=["month"])
    return stored_df.drop("month")
