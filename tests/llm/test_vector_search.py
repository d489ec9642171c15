"""Tests for multi-index and block-max vector search against a brute-force baseline."""

import math
from itertools import product

import duckdb
import numpy as np
import pytest

from tests.llm.support import embeddings
from tests.support import get_sample_folder, collect_tuples
from tillbook.llm import block_max, duckdb_sql, multi_index, queries, vectors

INVALID_EMBEDDINGS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def brute_force_top_k(rows, query_ids, k, cost_fn):
    """Return the k lowest-cost matches per query as (query_id, rank, vec_id, cost) tuples."""
    return [
        (query_id, rank, vec_id, cost)
        for query_id, query in sorted(dict(rows).items())
        if query_id in query_ids
        for rank, (cost, vec_id) in enumerate(
            sorted(
                (cost_fn(query, vector), row_id)
                for row_id, vector in rows
                if row_id != query_id
            )[:k],
            1,
        )
    ]


def test_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = multi_index.Codebooks(rng.normal(size=(2, 7, 3)))
    query = rng.normal(size=6)
    centroids = map(np.concatenate, product(*codebooks.centroids))
    nearest_first = np.argsort(
        [math.dist(query, centroid) for centroid in centroids]
    ).tolist()
    assert list(codebooks.cells_near(query)) == nearest_first
    assert codebooks.cells_of(query[None]) == nearest_first[:1]


def test_index_meets_recall_threshold_without_full_scan(spark):
    embeddings_df = queries.read_table(spark, get_sample_folder("sf0.1"), "embeddings")
    rows = collect_tuples(embeddings_df.select("vec_id", "embedding"))
    index = multi_index.build_index(embeddings_df)
    depth = multi_index.estimate_search_depth(index, 10, 0.97)
    assert depth < index.cell_sizes.sum() == len(rows)
    actual = collect_tuples(
        multi_index.search_index(
            index, embeddings_df.filter("vec_id % 100 = 0"), 10, depth
        )
    )
    expected = brute_force_top_k(rows, range(0, len(rows), 100), 10, math.dist)
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    vectors_by_id = dict(rows)
    assert all(
        math.isclose(score, math.dist(vectors_by_id[q], vectors_by_id[v]))
        for q, _, v, score in actual
    )


def test_full_traversal_is_exact_with_multiple_tiles_and_skew(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_TILE", 4)
    grid = np.random.default_rng(2).integers(1, 4, (120, 5)).astype(float).tolist()
    rows = [(n, grid[0] if n % 3 == 0 else vector) for n, vector in enumerate(grid)]
    rows += [rows[10], (-10, [2.0, 2.0, 0.0, 0.0, 0.0])]
    input_rows = [
        *rows[:-1],
        (-10, [2.0, 2.0]),
        *INVALID_EMBEDDINGS,
        (910, [0.0] * 5),
        (920, []),
    ]
    embeddings_df = embeddings(spark, input_rows)
    index = multi_index.build_index(embeddings_df, centroids=4)
    result_df = multi_index.search_index(
        index, embeddings_df.filter("vec_id % 10 = 0"), 6, 999, shard_rows=16
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        rows, range(-10, 120, 10), 6, math.dist
    )


@pytest.mark.parametrize(
    ("rows", "nearest", "highest"),
    [
        ([], [], []),
        ([(0, [1.0]), *INVALID_EMBEDDINGS], [], []),
        ([(0, [1.0]), (1, [4.0])], [(0, 1, 1, 3.0)], [(0, 1, 1, 4)]),
    ],
)
def test_search_handles_fewer_than_k_vectors(spark, rows, nearest, highest):
    embeddings_df = embeddings(spark, rows)
    assert (
        collect_tuples(
            multi_index.nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id = 0"), 3
            )
        )
        == nearest
    )
    quantised_df = block_max.quantise(embeddings_df, 1)
    assert (
        collect_tuples(
            block_max.top_inner_products(
                quantised_df, quantised_df.filter("vec_id = 0"), 3
            )
        )
        == highest
    )


def test_sample_inner_products_match_duckdb(spark):
    folder = get_sample_folder("sf0.1")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
        expected = conn.sql(duckdb_sql.HIGHEST_INNER_PRODUCTS).fetchall()
    assert sorted(
        collect_tuples(queries.highest_inner_products(spark, folder))
    ) == sorted(expected)


@pytest.mark.parametrize("largest", [2.0, 2.0**28 + 1, 2.0**40])
def test_pruning_is_exact_with_ties_mixed_signs_and_large_components(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(vectors, "QUERIES_PER_TILE", 4)
    grid = (np.random.default_rng(3).integers(-4, 5, (150, 4)) / 2).tolist()
    rows = [
        (3 * n - 30, grid[1] if n % 3 == 1 else vector) for n, vector in enumerate(grid)
    ]
    rows += [
        rows[10],
        (500, []),
        (510, [0.0]),
        (520, [largest, 1.0]),
        (521, [largest, 3.0]),
    ]
    quantised_df = block_max.quantise(embeddings(spark, rows + INVALID_EMBEDDINGS), 1)
    result_df = block_max.top_inner_products(
        quantised_df, quantised_df.filter("vec_id % 10 = 0"), 5, 4, shard_rows=40
    )

    def negative_inner_product(query, vector):
        return -min(
            sum(math.floor(a) * math.floor(b) for a, b in zip(query, vector)), 2**63 - 1
        )

    expected = [
        (*row[:3], -row[3])
        for row in brute_force_top_k(
            rows, range(-30, 530, 10), 5, negative_inner_product
        )
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(4)
    matrix = np.repeat(100 * np.eye(50), 80, axis=0) + rng.integers(-3, 4, (4000, 50))
    index = block_max.BlockIndex(np.arange(4000), matrix, block_rows=8)
    ids, _ = index.top(matrix[0], 5, excluded_id=0)
    assert (
        ids.tolist()
        == (1 + np.argsort(-matrix[1:] @ matrix[0], kind="stable")[:5]).tolist()
    )
    assert index.blocks_scored <= 10
