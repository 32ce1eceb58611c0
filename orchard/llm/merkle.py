"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Rows are the leaves of one tree for each source; the roots of these trees are the leaves of
a last tree, whose root stands for the whole dataset.  Each node is the SHA-256 of the joined
hex digests of up to three consecutive nodes below it.

Leaves are kept in partitions of ``SPAN`` neighbours, each below one node.  Proofs are made
for a whole partition at once: the nodes that its leaves need but cannot give are listed
once, fetched in one join, and shared; all other nodes are derived from the leaves at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.ordering import numbered, saved

FAN = 3
HEIGHT = 8
SPAN = FAN**HEIGHT

PROOF = "array<struct<before:string,after:string>>"
NODES = "tree string, level int, at long, width long, digest string"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def grow(row: list[str], width: int) -> list[list[str]]:
    """``row`` and the levels above it, at most ``HEIGHT``, ending where the tree has one node.

    ``width`` is the number of nodes that the whole tree has on the level of ``row``.
    """
    levels = [row]
    while width > 1 and len(levels) <= HEIGHT:
        row = [sha256("".join(row[i : i + FAN]).encode()).hexdigest() for i in range(0, len(row), FAN)]
        levels.append(row)
        width = -(-width // FAN)
    return levels


def missing(at: int, width: int) -> list[tuple[int, int]]:
    """What is needed besides node ``at`` to reach the root: (levels up, place) of each node."""
    wanted, up = [], 0
    while width > 1:
        first = at // FAN * FAN
        wanted += [(up, i) for i in range(first, min(first + FAN, width)) if i != at]
        at, width, up = at // FAN, -(-width // FAN), up + 1
    return wanted


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes above each partition of a level, or only the topmost if it is made of leaves."""
    for batch in batches:
        rows = []
        for part in batch.to_pylist():
            levels = grow(part["digests"], part["width"])
            for up, row in enumerate(levels):
                if up == len(levels) - 1 or (up and part["level"]):
                    width = -(-part["width"] // FAN**up)
                    first = part["part"] * SPAN // FAN**up
                    rows += [(part["tree"], part["level"] + up, first + i, width, d) for i, d in enumerate(row)]
        columns = list(zip(*rows)) or [()] * 5
        types = pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "level", "at", "width", "digest"])


def _needed(at: pa.Array, width: pa.Array, level: pa.Array) -> pa.Array:
    lists = [
        [{"level": lv + up, "at": i} for up, i in missing(a, w)]
        for a, w, lv in zip(at.to_pylist(), width.to_pylist(), level.to_pylist())
    ]
    return pa.array(lists, pa.list_(pa.struct([("level", pa.int32()), ("at", pa.int64())])))


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One proof for each leaf of a partition, from its own leaves and the fetched nodes."""

    def run(row, i: int, width: int) -> tuple[str, str]:
        first = i // FAN * FAN
        return "".join(row[j] for j in range(first, i)), "".join(row[j] for j in range(i + 1, min(first + FAN, width)))

    for batch in batches:
        for k in range(batch.num_rows):
            part = {name: batch.column(name)[k].as_py() for name in ("tree", "part", "width", "fetched", "tail", "subroot", "root")}
            members = batch.column("members")[k].values
            leaves = members.field("leaf").to_pylist()
            levels = grow(leaves, part["width"])
            runs = [[run(row, i, len(row)) for i in range(len(row))] for row in levels[:-1]]
            others: dict[int, dict[int, str]] = {}
            for node in part["fetched"] or ():
                others.setdefault(node["level"], {})[node["at"]] = node["digest"]
            shared = [
                run(row, part["part"] // FAN ** (level - HEIGHT), -(-part["width"] // FAN**level))
                for level, row in _levels_above(others, part["width"])
            ] + [(step["before"], step["after"]) for step in part["tail"] or ()]
            size = len(runs) + len(shared)
            steps = [step for i in range(len(leaves)) for step in (*(row[i // FAN**up] for up, row in enumerate(runs)), *shared)]
            pairs = pa.StructArray.from_arrays(
                [pa.array([s[side] for s in steps], pa.string()) for side in (0, 1)], ["before", "after"]
            )
            ends = pa.array(range(0, len(steps) + 1, size) if size else [0] * (len(leaves) + 1), pa.int32())
            same = [pa.array([part[c]] * len(leaves), pa.string()) for c in ("tree", "subroot", "root")]
            yield pa.RecordBatch.from_arrays(
                [same[0], members.field("id"), members.field("leaf"), members.field("claim"), *same[1:], pa.ListArray.from_arrays(ends, pairs)],
                ["tree", "id", "leaf", "claim", "subroot", "root", "proof"],
            )


def _levels_above(nodes: dict[int, dict[int, str]], width: int) -> Iterator[tuple[int, dict[int, str]]]:
    """Every level above a partition that has more than one node, with the fetched nodes on it."""
    level = HEIGHT
    while -(-width // FAN**level) > 1:
        yield level, nodes.get(level, {})
        level += 1


def _forest(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partitions of the leaves of all trees in order, and the nodes on top of them."""
    placed = numbered(leaves, ["tree"], ["id", "leaf"], "merkle")
    part = F.floor(F.col("position") / SPAN).alias("part")
    parts = saved(
        placed.groupBy("tree", "width", part).agg(F.sort_array(F.collect_list(F.struct("position", "id", "leaf", "claim"))).alias("members")),
        "merkle",
    )
    level = parts.select("tree", "width", "part", F.lit(0).alias("level"), F.col("members.leaf").alias("digests"))
    widest = parts.agg(F.max("width")).first()[0] or 0
    nodes = None
    while True:
        fresh = saved(level.mapInArrow(_climb, NODES), "merkle")
        nodes = fresh if nodes is None else nodes.union(fresh)
        widest = -(-widest // SPAN)
        if widest <= 1:
            return parts, nodes
        top = fresh.where((F.col("width") > 1) & (F.col("level") % HEIGHT == 0))
        level = top.groupBy("tree", "width", "level", F.floor(F.col("at") / SPAN).alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"].alias("digests")
        ).select("tree", "width", "part", "level", "digests")


def _prove(parts: DataFrame, nodes: DataFrame, tails: DataFrame, id_type: str) -> DataFrame:
    """Proofs of all leaves; ``tails`` holds for each tree what follows its own root."""
    needed = F.arrow_udf(_needed, "array<struct<level:int,at:long>>")
    tops = parts.where(F.col("width") > SPAN).select("tree", "part", F.ceil(F.col("width") / SPAN).alias("above"))
    wanted = tops.select("tree", "part", F.explode(needed("part", "above", F.lit(HEIGHT))).alias("node")).select("tree", "part", "node.*")
    fetched = (
        wanted.join(nodes, ["tree", "level", "at"])
        .groupBy("tree", "part")
        .agg(F.collect_list(F.struct("level", "at", "digest")).alias("fetched"))
    )
    routes = saved(parts.select("tree", "part").join(fetched, ["tree", "part"], "left").join(tails, "tree"), "merkle")
    return parts.join(routes, ["tree", "part"]).mapInArrow(
        _expand, f"tree string, id {id_type}, leaf string, claim string, subroot string, root string, proof {PROOF}"
    )


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest over ``leaves`` and prove every leaf.

    ``leaves`` has the columns ``tree`` (string: the source), ``id`` (orders the leaves of a
    tree, ties by digest), ``leaf`` (hex digest) and ``claim`` (a digest to be checked in its
    place, such as that of a copy at hand, or null).  Returns these columns with ``subroot``
    (root of the source), ``root`` (of the dataset) and ``proof``: the siblings before and after
    the node on each level up to the root, see :func:`fold`.  Null sources form a tree of their
    own, which comes first; null ids come first in a tree.  Repeated rows are leaves of their own.
    No leaves give no rows.
    """
    # a mark before each name keeps null apart from the empty name, and first in order
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "id", "leaf", "claim")
    parts, nodes = _forest(saved(named, "merkle"))
    roots = nodes.where(F.col("width") == 1).select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("digest").alias("leaf"), F.lit(None).cast("string").alias("claim")
    )
    top_parts, top_nodes = _forest(roots)
    whole = top_nodes.where(F.col("width") == 1).select(
        "tree", F.lit(None).cast(PROOF).alias("tail"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    )
    tails = _prove(top_parts, top_nodes, whole, "string").select(
        F.col("id").alias("tree"), F.col("proof").alias("tail"), F.col("leaf").alias("subroot"), "root"
    )
    proofs = _prove(parts, nodes, saved(tails, "merkle"), leaves.schema["id"].dataType.simpleString())
    return proofs.withColumn("tree", F.when(F.col("tree") != "", F.expr("substring(tree, 2)")))
