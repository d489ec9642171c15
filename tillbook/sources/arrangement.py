"""Partitioning and sort order of the three large tables, tuned for filters and aggregations.

Orders are partitioned by status and sorted by month, then ``order_id``. Lines are also sorted by
``order_id``, so they are partially aggregated before the shuffle, while a very large order still
spans many files and tasks. Refunds are sorted by date. Date and id range filters skip data using
Parquet statistics. The number of files scales with the data size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from tillbook.model import ORDER_STATUSES

SORT_ORDERS = {
    "sales_orders": ("status_group", "trunc(order_date, 'month')", "order_id"),
    "order_lines": ("order_id", "line_id"),
    "refunds": ("refund_date", "refund_id"),
}
# Partition paths conflate null and empty values, and are case-insensitive on some file systems.
# Unknown statuses therefore share this partition, and ``status`` is kept in the data files.
OTHER_STATUS = "other"
# These tables are mostly ids and timestamps, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"


def status_group() -> Column:
    """Return the partition value for an order's status."""
    return when(col("status").isin(*ORDER_STATUSES), col("status")).otherwise(
        OTHER_STATUS
    )


def write_sorted(table_name: str, df: DataFrame, path: str) -> None:
    """Sort rows of a table listed in :data:`SORT_ORDERS` and write them to a new directory."""
    partition_columns = (
        {"status_group": status_group()} if "status" in df.columns else {}
    )
    sorted_df = df.withColumns(partition_columns).orderBy(
        *map(expr, SORT_ORDERS[table_name])
    )
    sorted_df.write.partitionBy(*partition_columns).parquet(
        path, compression=COMPRESSION
    )


def read_by_status(
    spark: SparkSession, schema: StructType, base_path: str, paths: Sequence[str]
) -> DataFrame:
    """Read orders from ``paths`` under ``base_path``. Filters on ``status`` prune partitions."""
    reader = spark.read.schema(StructType(list(schema)).add("status_group", "string"))
    df = reader.option("basePath", base_path).parquet(*paths)
    is_other = col("status_group") == OTHER_STATUS
    known_status_df = df.filter(~is_other).withColumn("status", col("status_group"))
    return known_status_df.union(df.filter(is_other)).select(*schema.names)
