"""Connected components: inside one task with numpy, and over a whole edge table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_root


def local_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups that the links ``left[k] - right[k]`` connect.

    ``root[i]`` is the smallest member of i's group; the result has the same meaning.
    """
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Re-attach the neighbours of each node to the smallest node among them and itself.

    ``upward``: only its larger neighbours move, else its smaller neighbours and itself.
    """
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    lowest = sides.groupBy("a").agg(F.min("b").alias("low"))
    moved = (sides.join(lowest, "a")
             .select(F.col("b").alias("a"), F.least("a", "low").alias("b"), (F.col("b") > F.col("a")).alias("up")))
    if upward:
        out = moved.where("up").select("a", "b")
    else:
        out = moved.select("a", "b").unionByName(lowest.select("a", F.col("low").alias("b")))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that an edge ``(a, b)`` of long ids touches.

    The component is its smallest node.  Neighbours are alternately re-attached to their smallest
    common neighbour until every component is a star; the number of passes grows with the logarithm
    of the longest path.  Each pass is checkpointed, and no task needs all edges of a node at once.
    Self-links, repeated edges and null ends are ignored; no edges give no rows.
    """
    work_root(edges.sparkSession)
    links = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _to_smallest(_to_smallest(links, upward=True), upward=False).checkpoint()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
