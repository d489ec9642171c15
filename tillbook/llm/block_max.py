"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Adjacent ids are grouped into blocks. Each block stores its vectors as a forward index, along with
per-term maxima and minima that give an upper bound on its scores. A query scores blocks in
descending order of upper bound and stops once a bound falls below its k-th best score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillbook.llm.vectors import (
    SHARD_ROWS,
    as_matrix,
    get_max_dimension,
    deduplicate_queries,
    filter_finite_vectors,
    build_hit_table,
    lowest,
    rank_hits,
    search_tiles,
)

BLOCK_ROWS = 8
_LONG = np.iinfo(np.int64)


class BlockIndex:
    """Index of one shard's vectors in blocks of consecutive ids, with per-term min/max values."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, block_rows: int):
        order = np.argsort(ids, kind="stable")
        # Pad the last block by repeating its last row, which preserves its minima and maxima.
        slots = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        rows = order[np.minimum(slots, len(ids) - 1)]
        self._is_filled = slots < len(ids)
        self._ids = ids[rows]
        self._forward = matrix[rows]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def top(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, breaking ties by smaller id.

        A block whose bound equals the k-th score is still scored, since it may hold a smaller id.
        Blocks are scored in batches that grow fourfold, which keeps the work vectorised in NumPy.
        """
        upper_bounds = self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(
            query, 0
        )
        pending, batch_size = np.argsort(-upper_bounds), k
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, query.dtype)
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            self.blocks_scored += len(blocks)
            valid_mask = self._is_filled[blocks] & (self._ids[blocks] != excluded_id)
            inner_products = (
                self._forward.take(blocks, axis=0).reshape(-1, len(query)) @ query
            )
            ids = np.concatenate([ids, self._ids[blocks][valid_mask]])
            scores = np.concatenate([scores, inner_products[valid_mask.ravel()]])
            top_indices = lowest(-scores, ids, k)
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component x to floor(``scale`` * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    quantised = transform("vector", lambda component: floor(component * scale))
    return filter_finite_vectors(embeddings).withColumn("vector", quantised)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's exact top ``k`` inner products, breaking ties by smaller ``vec_id``.

    Both inputs use the output schema of :func:`quantise`; shorter vectors are zero-padded. Queries
    are deduplicated and never match their own id. Duplicate vectors produce separate hits. Scores
    are clamped to the int64 range. If either input is empty, the result is empty.
    """
    num_shards = max(1, -(-vectors.count() // shard_rows))
    block_id = expr(f"vec_id DIV {block_rows}")
    shard = pmod(xxhash64(block_id), lit(num_shards)).cast("int").alias("shard")
    unique_queries = deduplicate_queries(queries)
    hits = search_tiles(
        vectors.select("vec_id", "vector", shard),
        unique_queries.withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        ),
        unique_queries.count(),
        lambda rows, query_batch: build_hit_table(
            _search_shard(rows, query_batch, k, block_rows), pa.int64()
        ),
        "bigint",
    )
    return rank_hits(hits, desc("score"), k)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, block_rows: int
) -> Iterator[tuple]:
    if not shard.num_rows or not queries.num_rows:
        return
    dimension = get_max_dimension(shard, queries)
    matrix, query_matrix = (
        as_matrix(table["vector"], dimension) for table in (shard, queries)
    )
    dtype = _select_exact_dtype(matrix, query_matrix)
    index = BlockIndex(shard["vec_id"].to_numpy(), matrix.astype(dtype), block_rows)
    for query_id, query in zip(
        queries["query_id"].to_pylist(), query_matrix.astype(dtype)
    ):
        ids, scores = index.top(query, k, query_id)
        yield query_id, ids, [
            min(max(int(score), _LONG.min), _LONG.max) for score in scores
        ]


def _select_exact_dtype(matrix: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that computes the inner products without rounding or overflow."""
    score_bound = np.abs(matrix, dtype=float).max(axis=0) @ np.abs(
        queries, dtype=float
    ).max(axis=0)
    return (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
