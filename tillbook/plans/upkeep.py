"""Compaction for stores that accumulate files from streaming writes and merges."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.store import Store


def compact_store(spark: SparkSession, source: str, max_folders: int = 20) -> DataFrame:
    """Compact the store's tables that span more than ``max_folders`` directories.

    Rows are sorted, which clusters ids so that later merges can skip most files. Do not run this
    while another job writes to the store. Returns each ``folder`` that is no longer needed.
    """
    store = Store(spark, source)
    if not store.version:
        raise FileNotFoundError(f"{source} holds no store")
    with store.change() as change:
        change.compact(max_folders)
    return spark.createDataFrame(
        pa.table({"folder": pa.array(store.superseded(), pa.string())})
    )
