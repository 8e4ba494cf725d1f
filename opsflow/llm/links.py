"""Exact links inside groups of candidates, counted in blocks.

Hashing finds which items may be alike and components turn that into groups. Here every pair of a group
is compared exactly. A large group is cut into blocks and each pair of blocks is one piece of work, so no
task holds a whole group, and only counts leave a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.components import components
from opsflow.llm.totals import join_by_hot_key
from opsflow.session import materialize, ship_by_value

ship_by_value(__name__)

# Given the items of a piece of work, tells which pairs are linked.
Linked = Callable[[pa.Array], np.ndarray]


def candidate_groups(buckets: DataFrame) -> DataFrame:
    """(node, component) of the nodes that share a bucket with another node, directly or through others.

    ``buckets`` has a row (bucket, node, is_home) for each bucket in which a node lies or looks. Nodes that only look
    into a bucket meet the nodes that lie in it, not each other. Every node is tied to the least node lying in the bucket.
    """
    least = buckets.groupBy("bucket").agg(F.min(F.when(F.col("is_home"), F.col("node"))).alias("least"), F.min("node").alias("a"), F.max("node").alias("b"))
    shared = least.where("least is not null and a != b").select(F.col("bucket").alias("shared"), "least")
    edges = join_by_hot_key(buckets, shared, "bucket", "shared").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return components(edges)


def _compare(table: pa.Table, linked: Linked) -> pa.Table:
    """Links and least linked node of each node of one piece of work."""
    node = table["node"].to_numpy()
    _, first = np.unique(node, return_index=True)
    table, node = table.take(pa.array(first)), node[first]
    side, weight = table["block"].to_numpy(), table["weight"].to_numpy()
    hit = linked(table["item"].combine_chunks())
    if table["i"][0].as_py() != table["j"][0].as_py():
        hit = hit & (side[:, None] != side[None, :])
    np.fill_diagonal(hit, False)
    root = node.copy()
    while True:
        around = np.where(hit, root[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        nearer = np.minimum(root, around)
        if (nearer == root).all():
            break
        root = nearer
    return pa.table({"node": node, "links": hit.astype(np.int64) @ weight, "root": root})


def split_groups(groups: DataFrame, block_size: int) -> DataFrame:
    """The groups (node, component) as pieces of work (component, i, j): blocks i and j of a group meet there.

    A node lies in one ``block`` and has a row for each block that its own one meets. Items are joined to these
    narrow rows afterwards, so that a large group is spread out before anything heavy is moved.
    """
    sizes = groups.groupBy(F.col("component").alias("whole")).agg(F.ceil(F.count("*") / block_size).cast("long").alias("blocks"))
    placed = join_by_hot_key(groups, sizes, "component", "whole").withColumn("block", F.pmod(F.xxhash64(F.col("node")), F.col("blocks")))
    work = placed.select("component", "node", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return work.select("component", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def count_links(work: DataFrame, linked: Linked) -> DataFrame:
    """(node, links, component) from pieces of work with the node's ``weight`` and ``item`` added.

    ``links`` is the weight of all nodes linked to the node, and ``component`` the least node reachable by
    links. Rows may repeat. Nodes are 64-bit hashes.
    """
    found = materialize(work.groupBy("component", "i", "j").applyInArrow(lambda t: _compare(t, linked), "node long, links long, root long"))
    reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = links.join(reached.withColumnRenamed("node", "reached"), F.col("node") == F.col("reached"), "left")
    return joined.select("node", "links", F.coalesce("component", "node").alias("component"))


def name_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows (id, node) with their number of links, their group's ``component`` and its least id.

    Rows of the same node are copies and linked to each other. A row with a null node has no links and is
    a group of its own.
    """
    copies = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    linked = links.select(F.col("node").alias("linked"), "links", "component")
    nodes = copies.join(linked, F.col("node") == F.col("linked"), "left").select(
        "node", "least_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    names = nodes.groupBy(F.col("component").alias("group")).agg(F.min("least_id").alias("group_id"))
    named = join_by_hot_key(nodes, names, "component", "group").select(F.col("node").alias("named"), "n_links", "component", "group_id")
    return rows.join(named, F.col("node") == F.col("named"), "left").select(
        "id", "node", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("group_id")).alias("group_id"), "component"
    )
