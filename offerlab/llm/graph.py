"""Connected components of link tables, within one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.llm.store import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by links (a[i], b[i]): the smallest node of each node's component."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def components(links: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``links`` (columns a and b, long).

    Returns (node, component), component being the smallest node reachable. Each round
    moves every node to the neighbour of lowest hash, itself included, and keeps the
    links between the nodes that remain. The node of highest hash always disappears and
    in practice most nodes do, so few rounds are needed whatever the shape; all copies
    of a hub leave in the first. Links from a node to itself or with a null are ignored.
    """
    links = stored(links.where("a <> b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct(), "links")
    rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    moves = []
    while not links.isEmpty():
        ends = links.unionByName(links.selectExpr("b a", "a b"))
        move = stored(ends.groupBy(F.col("a").alias("node"))
                      .agg(F.least(F.min(rank("b")), F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id")))
                           .getField("id").alias("to")), "moves")
        moves.append(move)
        links = stored(links.join(move.selectExpr("node a", "to a2"), "a").join(move.selectExpr("node b", "to b2"), "b")
                       .where("a2 <> b2").selectExpr("least(a2, b2) a", "greatest(a2, b2) b").distinct(), "links")
    if not moves:
        return links.selectExpr("a node", "b component")
    found = moves.pop().withColumnRenamed("to", "root")
    while moves:  # nodes of an earlier round follow the node they moved to, if that moved on
        found = stored(moves.pop().join(found.selectExpr("node to", "root"), "to", "left")
                       .selectExpr("node", "coalesce(root, to) root"), "roots")
    smallest = stored(found.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return found.join(smallest, "root").select("node", "component")
