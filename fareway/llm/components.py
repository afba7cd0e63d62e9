"""Connected components of a graph whose edges fill a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.workspace import materialize, new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it reaches.

    Each round moves every node to the first of its neighbours and itself in
    some order, and goes on with the edges between the places reached.  The
    order is by node, which resolves stars around small nodes at once, and by
    a new hash in every second round, which shortens chains.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    edges = edges.where("a <> b")
    moves: list[DataFrame] = []
    while True:
        turn = len(moves)
        order = (lambda node: F.xxhash64(node, F.lit(turn))) if turn % 2 else (lambda node: node)
        first = F.min(F.struct(order(F.col("b")).alias("order"), F.col("b").alias("node")))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        own = F.struct(order(F.col("a")).alias("order"), F.col("a").alias("node"))
        move = both.groupBy("a").agg(first.alias("first")).select("a", F.least("first", own)["node"].alias("root"))
        move = materialize(move, f"{folder}/move-{turn}")
        moves.append(move)
        left, right = move.toDF("a", "root_a"), move.toDF("b", "root_b")
        edges = materialize(
            edges.join(left, "a").join(right, "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(),
            f"{folder}/edges-{turn}",
        )
        if edges.isEmpty():
            break
    roots = moves.pop().toDF("node", "root")
    for move in reversed(moves):
        later = roots.toDF("root", "later")
        roots = move.join(later, "root", "left").select(
            F.col("a").alias("node"), F.coalesce("later", "root").alias("root")
        )
    smallest = roots.groupBy("root").agg(F.min(F.least("node", "root")).alias("component"))
    return roots.join(smallest, "root").select("node", "component")
