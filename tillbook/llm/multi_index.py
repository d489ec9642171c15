"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and each pair of centroids defines a cell. A
query visits cells in order of summed distance until it reaches the search depth, then reranks the
candidates by exact distance. The search depth is calibrated against brute-force search.

Entries are ordered by cell and partitioned into equal-sized shards. A large cell therefore spans
multiple shards, and a query is routed only to the shards that contain its cells.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc, exists, xxhash64

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges
from tillbook.llm.rows import bounded_sample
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
from tillbook.operators.ordering import top_per_group
from tillbook.workspace import stage

# Minimum number of entries to rerank per requested neighbour, regardless of the sample's recall.
MIN_ENTRIES_PER_NEIGHBOUR = 30
_KMEANS_ITERATIONS = 15
_REQUEST_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "shard": pa.int64(),
        "cells": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. The centroid pair (i, j) maps to cell i * count + j."""

    centroids: np.ndarray

    @property
    def width(self) -> int:
        """Combined dimension of both halves."""
        return 2 * self.centroids.shape[2]

    def cells_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cell id of each row."""
        first_codes, second_codes = (
            _centroid_distances(half, centroids).argmin(axis=1)
            for half, centroids in zip(np.hsplit(matrix, 2), self.centroids)
        )
        return first_codes * self.centroids.shape[1] + second_codes

    def cells_near(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, using the multi-sequence algorithm.

        With each half's centroids sorted by distance, a pair becomes a candidate only after the
        previous pair in its row has been visited. The heap holds only that frontier.
        """
        num_centroids = self.centroids.shape[1]
        distances = np.square(self.centroids - vector.reshape(2, 1, -1)).sum(axis=2)
        rows, columns = distances.argsort(axis=1, kind="stable").tolist()
        row_dists, col_dists = np.sort(distances, axis=1).tolist()
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * num_centroids + columns[column]
            if column == 0 and row + 1 < num_centroids:
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )
            if column + 1 < num_centroids:
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks, cell sizes and one entry (``vec_id``, ``vector``, ``cell``) per valid vector."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors. Shorter vectors are treated as zero-padded."""
    return filter_finite_vectors(embeddings).filter(
        exists("vector", lambda component: component != 0)
    )


def build_index(
    embeddings: DataFrame, centroids: int = 64, sample_size: int = 20_000
) -> MultiIndex:
    """Fit ``centroids`` per half on at most ``sample_size`` vectors, and index every vector.

    Rows with a null id or a null, zero or non-finite vector are excluded.
    """
    vectors = filter_valid_vectors(embeddings)
    sample = bounded_sample(vectors, "vec_id", sample_size).toArrow()
    matrix = as_matrix(sample["vector"], (get_max_dimension(sample) + 1) // 2 * 2)
    codebooks = Codebooks(
        np.stack([_fit_kmeans(half, centroids) for half in np.hsplit(matrix, 2)])
    )

    @arrow_udf("bigint")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(as_matrix(column, codebooks.width)))

    entries = stage(vectors.withColumn("cell", assign_cell("vector")))
    cell_sizes = np.zeros(codebooks.centroids.shape[1] ** 2, np.int64)
    cells, counts = entries.groupBy("cell").count().toArrow().columns
    cell_sizes[cells.to_numpy()] = counts.to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def estimate_search_depth(
    index: MultiIndex, k: int, recall: float, max_probes: int = 200
) -> int:
    """Estimate how many entries to scan to reach the target ``recall`` at ``k``.

    Samples up to ``max_probes`` indexed vectors as probe queries and finds their exact neighbours
    by brute force, then measures the traversal depth at which each neighbour's cell is reached.
    """
    sample = bounded_sample(index.entries, "vec_id", max_probes, seed=1).toArrow()
    ids = sample["vec_id"].to_numpy()
    matrix = as_matrix(sample["vector"], index.codebooks.width)
    cells_by_probe = defaultdict(list)
    for probe, cell in _find_exact_neighbours(index.entries, ids, matrix, k).collect():
        cells_by_probe[probe].append(cell)
    depths = []
    for probe, cells in cells_by_probe.items():
        cell_order = np.fromiter(index.codebooks.cells_near(matrix[probe]), np.int64)
        depths.extend(
            lengths_to_offsets(index.cell_sizes[cell_order])[
                cell_order.argsort()[cells]
            ]
            + 1
        )
    required_depth = (
        sorted(depths)[math.ceil(recall * len(depths)) - 1] if depths else 0
    )
    return max(int(required_depth), MIN_ENTRIES_PER_NEIGHBOUR * k)


def search_index(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    depth: int,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, scanning whole cells to cover ``depth`` entries.

    ``score`` is the Euclidean distance, with ties broken by the smaller ``vec_id``. A query never
    matches its own id. Invalid queries return no rows. Queries are deduplicated, but duplicate
    index entries are returned once per occurrence.
    """
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    cell_offsets = lengths_to_offsets(cell_sizes)

    @arrow_udf("bigint")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            (cell_offsets[cell_ids] + hashes.to_numpy() % cell_sizes[cell_ids])
            // shard_rows
        )

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = cell_offsets.tolist()
        for batch in batches:
            matrix = as_matrix(batch["vector"], codebooks.width)
            for query, vector in zip(batch.to_pylist(), matrix):
                routes = _cells_by_shard(
                    codebooks.cells_near(vector), offsets, depth, shard_rows
                )
                rows = [
                    query | {"shard": shard, "cells": cells}
                    for shard, cells in routes.items()
                ]
                yield pa.RecordBatch.from_pylist(rows, _REQUEST_SCHEMA)

    unique_queries = deduplicate_queries(filter_valid_vectors(queries))
    schema = "query_id bigint, vector array<double>, shard bigint, cells array<int>"
    entries = index.entries.withColumn(
        "shard", assign_shard("cell", xxhash64("vec_id"))
    )
    hits = search_tiles(
        entries,
        unique_queries.mapInArrow(route_queries, schema),
        unique_queries.count(),
        lambda shard, requests: build_hit_table(
            _rerank(shard, requests, k), pa.float64()
        ),
        "double",
    )
    return rank_hits(hits, asc("score"), k)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index the embeddings and find each query's ``k`` nearest neighbours at the target ``recall``.

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. If either has no
    valid rows, the result is empty.
    """
    index = build_index(embeddings)
    return search_index(index, queries, k, estimate_search_depth(index, k, recall))


def _centroid_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to each centroid, minus the row's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * matrix @ centroids.T


def _squared_distances(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    differences = matrix - vector
    return np.einsum("ij,ij->i", differences, differences)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points of an already shuffled sample."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _centroid_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], 1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_exact_neighbours(
    entries: DataFrame, probe_ids: np.ndarray, probe_vectors: np.ndarray, k: int
) -> DataFrame:
    """Return ``probe`` and ``cell`` for each probe's ``k`` nearest entries, in a single scan."""

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            cells = batch["cell"].to_numpy()
            matrix = as_matrix(batch["vector"], probe_vectors.shape[1])
            for probe, costs in enumerate(_centroid_distances(probe_vectors, matrix)):
                candidates = np.flatnonzero(vec_ids != probe_ids[probe])
                top_k = candidates[lowest(costs[candidates], vec_ids[candidates], k)]
                columns = [
                    np.full_like(top_k, probe),
                    costs[top_k],
                    vec_ids[top_k],
                    cells[top_k],
                ]
                yield pa.record_batch(columns, ["probe", "cost", "vec_id", "cell"])

    hits = entries.mapInArrow(
        scan_batches, "probe bigint, cost double, vec_id bigint, cell bigint"
    )
    return top_per_group(hits, ["probe"], ["cost", "vec_id"], k).select("probe", "cell")


def _cells_by_shard(
    cells: Iterable[int], cell_offsets: list[int], depth: int, shard_rows: int
) -> dict[int, list[int]]:
    """Take cells until they cover ``depth`` entries, listing each under every shard it spans."""
    routes = defaultdict(list)
    for cell in cells:
        start = cell_offsets[cell]
        end = cell_offsets[cell + 1]
        if start < end:
            for shard in range(start // shard_rows, (end - 1) // shard_rows + 1):
                routes[shard].append(cell)
            depth -= end - start
            if depth <= 0:
                break
    return routes


def _rerank(shard: pa.Table, requests: pa.Table, k: int) -> Iterator[tuple]:
    """Yield each request's ``k`` nearest entries from the inverted lists of its cells."""
    shard, dim = shard.sort_by("cell"), get_max_dimension(shard, requests)
    cells = shard["cell"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    matrix = as_matrix(shard["vector"], dim)
    for query_id, vector, query_cells in zip(
        requests["query_id"].to_pylist(),
        as_matrix(requests["vector"], dim),
        requests["cells"],
    ):
        starts, ends = (
            cells.searchsorted(query_cells.values, side) for side in ("left", "right")
        )
        rows = concat_ranges(starts, ends - starts)
        rows = rows[ids[rows] != query_id]
        distances = np.sqrt(_squared_distances(matrix.take(rows, axis=0), vector))
        top_k = lowest(distances, ids[rows], k)
        yield query_id, ids[rows[top_k]], distances[top_k]
