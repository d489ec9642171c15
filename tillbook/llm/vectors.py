"""Shared vector search utilities: vector validation, bounded-size tiling and top-k ranking."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, forall, isnotnull, lit, pmod, sequence

from tillbook.operators.ordering import top_per_group

# Approximate number of indexed vectors and queries compared in each tile.
SHARD_ROWS = 16_384
QUERIES_PER_TILE = 4096


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for rows with an id and only finite values."""
    vector = col("embedding").cast("array<double>").alias("vector")
    df = embeddings.select(col("vec_id").cast("bigint"), vector)
    # Spark orders NaN above infinity, and a null component makes the condition null.
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return df.filter(isnotnull("vec_id") & is_finite)


def deduplicate_queries(vectors: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``query_id``, keeping the greatest when an id is duplicated."""
    by_id = vectors.groupBy(col("vec_id").alias("query_id"))
    return by_id.agg(F.max("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating to ``width`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def get_max_dimension(*tables: pa.Table) -> int:
    """Return the length of the longest ``vector`` in the tables, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )


def lowest(costs: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Return the indices of the ``size`` lowest costs in order, breaking ties by smallest id."""
    candidates = np.arange(len(costs))
    if len(costs) > size:
        candidates = np.flatnonzero(costs <= np.partition(costs, size - 1)[size - 1])
    by_id = candidates[np.argsort(ids[candidates], kind="stable")]
    return by_id[np.argsort(costs[by_id], kind="stable")[:size]]


def build_hit_table(
    hits: Iterable[tuple[int, Iterable, Iterable]], score_type: pa.DataType
) -> pa.Table:
    """Flatten per-query hits into an Arrow table of ``query_id``, ``vec_id`` and ``score``."""
    rows = [
        {"query_id": query_id, "vec_id": vec_id, "score": score}
        for query_id, vec_ids, scores in hits
        for vec_id, score in zip(vec_ids, scores)
    ]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    return pa.Table.from_pylist(rows, schema)


def search_tiles(
    index_df: DataFrame,
    queries_df: DataFrame,
    num_queries: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Apply ``search_fn`` to each index ``shard`` paired with each block of its queries.

    Nothing is broadcast, and work and memory per call stay constant as both inputs grow.
    ``num_queries`` is the number of distinct ``query_id`` values in ``queries_df``.
    """
    num_blocks = max(1, -(-num_queries // QUERIES_PER_TILE))
    replicated = index_df.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    bucketed = queries_df.withColumn("block", pmod(F.hash("query_id"), lit(num_blocks)))
    tiles = replicated.groupBy("shard", "block").cogroup(
        bucketed.groupBy("shard", "block")
    )
    return tiles.applyInArrow(
        search_fn, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def rank_hits(hits: DataFrame, order_by: Column, size: int) -> DataFrame:
    """Return each query's top hits as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``."""
    top_hits = top_per_group(hits, ["query_id"], [order_by, "vec_id"], size)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")
