"""Connected components of an edge table, shared by the near-duplicate operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import materialize


def star_edges(left: np.ndarray, right: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links ``left[k] - right[k]`` among ``nodes`` positions by stars.

    Every position that has a link is tied to the smallest position it can reach, so
    at most one edge per position remains however many links a dense group has.
    Returns the tied positions and their centres.
    """
    root = np.arange(nodes)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(before, root):
            break
    tied = np.flatnonzero(root != np.arange(nodes))
    return tied, root[tied]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an undirected edge table with the smallest node it can reach.

    Alternates two star-forming steps until nothing changes: first every larger
    neighbour of a node is tied to the node's smallest neighbour, then every smaller
    one is.  The edge table never grows, the number of rounds is logarithmic in the
    size of the largest component in practice, and each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.  Only a row count
    and a checksum of each round reach the driver.

    Loops and null ends are ignored.  Returns ``node`` and ``component`` for every node
    that has an edge to another one; an empty edge table gives an empty result.
    """
    current = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where("u <> v")
        .distinct()
    )
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.low").alias("v"))
        )
        current = materialize(small.where("u <> v").distinct())
