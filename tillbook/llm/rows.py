"""Shared DataFrame helpers for row keys, bounded sampling and staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from tillbook.workspace import stage

ROW_KEY = ["row_id", "row_tag"]
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> list[Column]:
    """Return the :data:`ROW_KEY` columns, used to join results back to their documents.

    The columns are never null and sort documents by id, with null ids last. ``row_tag``
    distinguishes different texts that have a duplicate or null id.
    """
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("row_id"),
        xxhash64(doc_id, "text").alias("row_tag"),
    ]


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, independently of partitioning.

    Rows are pre-filtered by a hash threshold, so tasks emit about ``max_rows`` rows in total
    rather than that many each.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11)
    fraction = (1.25 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction * 2**53).orderBy(key_hash).limit(max_rows)


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a staging table and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
