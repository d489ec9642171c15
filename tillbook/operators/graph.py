"""Connected components and PageRank over an undirected edge list with columns ``a`` and ``b``.

Neighbours are aggregated or joined, never collected into a list, so high-degree nodes are handled
safely. Reliable checkpoints truncate the lineage between iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack

from tillbook.operators.joins import skew_safe_join
from tillbook.workspace import materialize, stage

ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""
    endpoints = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("a", "b"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    adjacency = symmetrize_edges(edges)
    min_ids = adjacency.groupBy("node").agg(
        F.min(least("node", "neighbour")).alias("lowest")
    )
    higher_neighbours = skew_safe_join(
        adjacency.filter("neighbour > node"), min_ids, "node"
    )
    return higher_neighbours.selectExpr("lowest AS a", "neighbour AS b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node ``b`` and its lower-id neighbours ``a`` to its minimum neighbour."""
    min_ids = edges.groupBy("b").agg(F.min("a").alias("lowest"))
    relinked = skew_safe_join(edges, min_ids, "b").selectExpr(
        "lowest AS a", "if(a = lowest, b, a) AS b"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    by_node = symmetrize_edges(edges).groupBy("node")
    nodes = by_node.agg(F.min("neighbour").alias("lowest"), count("*").alias("links"))
    return nodes.filter("lowest < node AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the minimum node id in its ``component``.

    Alternating star contraction (Kiveris et al., 2014) takes about log(n) iterations on a path of
    length n, whereas label propagation would take n.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    members = edges.selectExpr("b AS node", "a AS component")
    return members.union(edges.selectExpr("a AS node", "a AS component").distinct())


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its degree (``links``) and PageRank ``score``. Scores sum to 1.

    Each iteration distributes a node's score to its neighbours in proportion to edge ``weight``.
    """
    adjacency = materialize(symmetrize_edges(edges))
    nodes = stage(
        adjacency.groupBy("node").agg(
            count("*").alias("links"), F.sum("weight").alias("strength")
        )
    )
    transitions = stage(
        skew_safe_join(adjacency, nodes, "node").selectExpr(
            "node", "neighbour", "weight / strength AS share"
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = F.sum(col("score") * col("share"))
        scores = (
            skew_safe_join(transitions, scores, "node")
            .groupBy(col("neighbour").alias("node"))
            .agg(
                ((1 - damping) * uniform_score + damping * contributions).alias("score")
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select("node", "links", "score")
