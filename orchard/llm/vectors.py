"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by pseudo-random rotations (sign flips and fast Hadamard transforms).
The nearest corner of the cross-polytope, that is the largest coordinate and its sign, is
one part of a hash; a table joins several parts.  Every vector is filed under its nearest
and second-nearest corners, so close vectors meet even when they fall on two sides of a
border.  Vectors that meet are compared exactly by cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.graphs import connected_components, star_edges
from orchard.session import materialize


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, width)
        step *= 2
    return rows


def corner_count(width: int) -> int:
    """Corners of the cross-polytope that vectors of this width are turned in: two for each padded coordinate."""
    return 2 << max(1, (width - 1).bit_length())


def hash_parts(width: int, rows: int, bucket_rows: int) -> int:
    """Parts that leave about ``bucket_rows`` evenly spread vectors to a bucket: two to four, as each doubles the filings."""
    return min(4, max(2, math.ceil(math.log(max(rows, 1) / bucket_rows, corner_count(width)))))


def buckets(rows: np.ndarray, tables: int, parts: int, seed: int = 7) -> np.ndarray:
    """The buckets of each vector: for each table, every mix of its two best corners in each part."""
    count, width = rows.shape
    full = corner_count(width) // 2
    padded = np.zeros((count, full))
    padded[:, :width] = rows
    draw = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        corners = []
        for _ in range(parts):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * draw.choice((-1.0, 1.0), full)) / np.sqrt(full)
            best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            corners.append(2 * best + (np.take_along_axis(turned, best, axis=1) > 0))
        for picks in product(range(2), repeat=parts):
            code = np.full(count, table, np.int64)
            for part, pick in zip(corners, picks):
                code = code * 2 * full + part[:, pick]
            out.append(code)
    return np.stack(out, axis=1)


def _file(tables: int, rows: int, bucket_rows: int):
    """Buckets of arrays of numbers; the number of parts follows from their length and the number of rows."""

    def run(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        flat, starts = vectors.values.to_numpy(zero_copy_only=False).astype(float), vectors.offsets.to_numpy()[:-1]
        parts = {size: hash_parts(int(size), rows, bucket_rows) for size in np.unique(sizes)}
        offsets = np.concatenate(([0], np.cumsum([tables * 2 ** parts[size] for size in sizes]))).astype(np.int32)
        out = np.zeros(offsets[-1], np.int64)
        for size in parts:
            at = np.flatnonzero(sizes == size)
            given = flat[starts[at][:, None] + np.arange(size)]
            codes = buckets(given / np.abs(given).max(axis=1, keepdims=True), tables, parts[size])
            out[offsets[at][:, None] + np.arange(codes.shape[1])] = codes
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out))

    return F.arrow_udf(run, "array<long>")


def _ends(codes: Column, tables: int) -> Column:
    """The first and last bucket of each table: between them they name both corners of every part."""
    each = (F.size(codes) / tables).cast("int")
    return F.filter(codes, lambda _, i: (i % each == 0) | (i % each == each - 1))


def _met_first(a: np.ndarray, b: np.ndarray, bucket: np.ndarray, table: int) -> np.ndarray:
    """Whether pairs that meet in a bucket are its to report: each pair belongs to its first shared table and lowest shared corners.

    ``a`` and ``b`` hold corners by pair, table, choice and part; ``bucket`` holds one corner for each part.
    """
    one, two = (((x == b[:, :, 0]) | (x == b[:, :, 1])) for x in (a[:, :, 0], a[:, :, 1]))
    first = (one | two).all(axis=2).argmax(axis=1)
    one, two, (x, y) = one[:, table], two[:, table], (a[:, table, 0], a[:, table, 1])
    lowest = np.where(one & (~two | (x < y)), x, y)
    return (first == table) & (lowest == bucket).all(axis=1)


def _usable(vector: Column) -> Column:
    """Neither null nor empty nor zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(least: float, rows_in_all: int, bucket_rows: int):
    """Links found first in the given bucket: copies linked to each vector, and stars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list] = [], [], []
            for k in range(batch.num_rows):
                bucket, low, high = (batch.column(c)[k].as_py() for c in range(3))
                group = batch.column(3)[k].values
                node, copies, part = (group.field(f).to_numpy() for f in ("node", "copies", "part"))
                ends = group.field("ends").flatten().to_numpy().reshape(len(node), -1, 2)
                rows = group.field("vector").flatten().to_numpy().astype(float).reshape(len(node), -1)
                rows /= np.abs(rows).max(axis=1, keepdims=True)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                corners, parts = corner_count(rows.shape[1]), hash_parts(rows.shape[1], rows_in_all, bucket_rows)
                places, own_corners = corners ** np.arange(parts), None
                left = np.flatnonzero(part == low)
                right = np.flatnonzero(part == high)
                links = np.zeros(len(node), np.int64)
                for at in range(0, len(left), 256):
                    own = left[at : at + 256]
                    i, j = np.nonzero(rows[own] @ rows[right].T >= least)
                    i, j = own[i], right[j]
                    i, j = (x[i < j] for x in (i, j)) if low == high else (i, j)
                    if not len(i):
                        continue
                    if own_corners is None:
                        own_corners = (ends[..., None] // places % corners).astype(np.int32)
                    fresh = np.zeros(len(i), bool)
                    for s in range(0, len(i), 20_000):
                        a, b = (own_corners[x[s : s + 20_000]] for x in (i, j))
                        fresh[s : s + 20_000] = _met_first(a, b, bucket // places % corners, bucket // corners**parts)
                    i, j = i[fresh], j[fresh]
                    if len(i):
                        np.add.at(links, i, copies[j])
                        np.add.at(links, j, copies[i])
                        tied, centre = star_edges(i, j, len(node))
                        out[0].append(node[tied])
                        out[1].append(node[centre])
                        out[2].append(np.zeros(len(tied), np.int64))
                some = np.flatnonzero(links)
                out[0].append(node[some])
                out[1].append(node[some])
                out[2].append(links[some])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["a", "b", "links"])

    return run


def near_vectors(
    vectors: DataFrame, least: float = 0.95, tables: int = 6, bucket_rows: int = 512, tile_rows: int = 2048,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group what the links connect.

    Equal vectors are compared once, however many copies there are.  Returns one row per
    input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id in reach) and ``kept`` (the row with that id).  Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, nor do rows without an id;
    vectors of different lengths do not link.

    Hashes get more parts as the table grows, so that a bucket keeps about ``bucket_rows``
    evenly spread vectors.  A pair within ``least`` can be missed only if it meets in none of
    the ``tables``: of random pairs at a cosine of exactly 0.95, six tables miss at most 0.1%
    with two parts, 0.6% with three and 2% with four, in 64 to 768 dimensions.
    """
    given = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = given.where(_usable(F.col("vector")) & F.col("vec_id").isNotNull())
    rows = vectors.count()
    distinct = materialize(
        usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("codes", _file(tables, rows, bucket_rows)(F.col("vector")))
    )
    filed = distinct.select(
        "node", "copies", "vector", _ends(F.col("codes"), tables).alias("ends"), F.explode("codes").alias("bucket"),
        F.size("vector").alias("width"),
    )
    sizes = filed.groupBy("width", "bucket").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    part = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    meetings = (
        filed.join(sizes, ["width", "bucket"])
        .withColumn("part", part)
        .select("*", other.alias("other"))
        .groupBy("width", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "copies", "part", "ends", "vector")).alias("members"))
        .where(F.size("members") > 1)
        .select("bucket", "low", "high", "members")
    )
    found = materialize(meetings.mapInArrow(_compare(least, rows, bucket_rows), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found).withColumnRenamed("node", "of")
    summary = (
        distinct.join(links, "node", "left")
        .join(components, F.col("node") == F.col("of"), "left")
        .select(
            F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = usable.join(summary, F.col("vector") == F.col("same")).select("vec_id", "n_links", "component_id")
    alone = given.where(~_usable(F.col("vector")) | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
