"""High-cardinality aggregations with bounded task sizes.

Spark partially aggregates each task's input and sizes tasks by compressed bytes. This works well
when aggregation greatly reduces the row count. Otherwise, each task builds hash tables of millions
of rows for no benefit. This module repartitions by key first, choosing the number of partitions
from the row count.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

Combine = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 500_000
# Above this limit, extra shuffle blocks cost more than letting larger tasks spill.
MAX_TASKS = 50_000
SAMPLE_ONE_IN = 1000


def probe(df: DataFrame) -> DataFrame:
    """Return a small sample that :func:`combine_in_bounded_tasks` uses to plan partitioning."""
    return df.sample(1 / SAMPLE_ONE_IN, seed=0)


def combine_in_bounded_tasks(
    df: DataFrame, keys: Sequence[str], combine: Combine, sample_df: DataFrame
) -> DataFrame:
    """Compute ``combine(df)`` in bounded-size tasks. ``combine`` must treat keys independently.

    ``sample_df`` is a :func:`probe` sample with the same keys and is counted eagerly. It affects
    only partitioning, never the result. Hot keys that would fill a task on their own are not
    repartitioned, so their rows are still partially aggregated before the shuffle.
    """
    key_hash = xxhash64(*keys)
    samples_per_task = ROWS_PER_TASK / SAMPLE_ONE_IN
    counts = sample_df.groupBy(key_hash.alias("hashed")).count()
    hot_hashes_expr = collect_list(when(col("count") > samples_per_task, col("hashed")))
    sample_size, hot_hashes = counts.agg(F.sum("count"), hot_hashes_expr).first()
    required_tasks = min(math.ceil((sample_size or 0) / samples_per_task), MAX_TASKS)
    num_partitions = max(
        required_tasks, df.sparkSession.sparkContext.defaultParallelism
    )
    if not hot_hashes:
        return combine(df.repartition(num_partitions, *keys))
    non_skewed_df = df.filter(~key_hash.isin(hot_hashes)).repartition(
        num_partitions, *keys
    )
    return combine(non_skewed_df).unionByName(
        combine(df.filter(key_hash.isin(hot_hashes)))
    )
