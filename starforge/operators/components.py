"""Connected components: which values are joined by a chain of pairs, however long."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.session import new_run_dir
from starforge.sources.storage import stored_copy


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every value in ``pairs`` (a, b); values share a root if and only if pairs join them.

    Every round merges each node into the neighbour that comes first in a new random order, if that
    comes before the node itself, so a long chain shrinks by a constant factor a round instead of by one
    link. Neighbours are picked by an aggregate that combines before the shuffle, and the joins are plain
    equi-joins whose skewed side adaptive execution splits, so a value with very many partners is no burden
    to one task.
    """
    run = new_run_dir(pairs.sparkSession, "components")
    graph = stored_copy(pairs.select("a", "b").filter("a <> b").distinct(), run, "graph")
    merges: list[DataFrame] = []
    while not graph.isEmpty():
        turn = F.lit(len(merges))
        both = graph.union(graph.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", turn).alias("at"), F.col("b").alias("node"))).alias("first"))
        own = F.struct(F.xxhash64("a", turn).alias("at"), F.col("a").alias("node"))
        merged = stored_copy(first.select(F.col("a").alias("node"), F.least(own, "first")["node"].alias("root")), run, f"merged{len(merges)}")
        merges.append(merged)
        for end in ("a", "b"):
            graph = graph.join(merged.toDF(end, "root"), end).drop(end).withColumnRenamed("root", end)
        graph = stored_copy(graph.select("a", "b").filter("a <> b").distinct(), run, f"graph{len(merges)}")
    if not merges:
        return graph.toDF("node", "root")
    roots = merges.pop()
    while merges:  # each round held more nodes than the one after it
        roots = merges.pop().join(roots.toDF("root", "end"), "root", "left").select("node", F.coalesce("end", "root").alias("root"))
    return stored_copy(roots, run, "roots")
