"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from starforge.llm.words import large_side
from starforge.session import new_run_dir
from starforge.sources.storage import stored_copy

SMALL_GRAPH = 100_000  # edges of a graph whose nodes joins may broadcast


def stars(edges: np.ndarray) -> np.ndarray:
    """The fewest edges that connect the same nodes: from each node to the smallest one it is connected with."""
    nodes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return np.stack((nodes, nodes[root]))[:, root != np.arange(len(nodes))]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); nodes have the same root if and only if a path joins them.

    In each round every node moves to its first neighbour, or stays if it comes first itself; the
    moved edges form a smaller graph. The order is by number at first and at random afterwards,
    so long paths shrink by a constant factor a round. Only the moves of small graphs are broadcast,
    so the driver's memory does not grow with the graph.
    """
    run = new_run_dir(edges.sparkSession, "components")
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    graph = stored_copy(both.filter("a <> b").distinct(), run, "graph")
    rounds: list[DataFrame] = []
    while edge_count := graph.count():
        turn = len(rounds)
        rank = (lambda c: F.xxhash64(F.lit(turn), c)) if turn else (lambda c: F.col(c))
        nearest = F.min_by("b", rank("b"))
        moves = stored_copy(graph.groupBy("a").agg(nearest.alias("b")).select(
            F.col("a").alias("node"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("root")), run, f"moves{turn}")
        moves = moves if edge_count <= SMALL_GRAPH else large_side(moves)
        rounds.append(moves)
        step = moves.select(F.col("node").alias("from"), F.col("root").alias("to"))
        for end in ("a", "b"):
            graph = graph.join(step, F.col(end) == F.col("from")).drop(end, "from").withColumnRenamed("to", end)
        graph = stored_copy(graph.select("a", "b").filter("a <> b").distinct(), run, f"graph{turn}")
    if not rounds:
        return graph.toDF("node", "root")
    roots = rounds.pop()
    for moves in reversed(rounds):  # each holds fewer nodes than the one before it
        roots = moves.join(roots.toDF("from", "to"), F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root"))
    return stored_copy(roots, run, "roots")
