"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.totals import join_by_hot_key
from opsflow.session import materialize


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the least of u and all its v: columns u, v, least."""
    least = pairs.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("least"))
    return join_by_hot_key(pairs, least, "u", "w").select("u", "v", F.least("u", "least").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    down = _to_least(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    moved = down.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v")))).alias("e"))
    return moved.select("e.u", "e.v").where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its least node.

    Edges may repeat, run in either direction or join a node to itself. A step changes only edges, so a
    node with very many neighbours is spread over tasks like any other skewed join.
    """
    state = materialize(edges.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u != v").distinct())
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        state = materialize(_small_star(_large_star(state)))
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
