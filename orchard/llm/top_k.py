"""Exact search for the vectors with the largest inner products.

Every vector is filed in a small approximation: for each component, the number of the cell
that holds it.  Scanning these cells gives for each query and vector a lower and an upper
bound of the inner product.  Vectors whose upper bound falls short of the k-th best lower
bound are out; of the rest, whole vectors are read in the order of their upper bounds, until
the k-th best product found is above all bounds that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.ordering import saved

#: queries that meet a block of cells at once, and parts into which the blocks are dealt
QUERY_ROWS = 2048
STRIPS = 64

CELLS = "dims int, rows array<long>, codes binary, low array<double>, high array<double>"


def _matrix(lists: pa.Array) -> np.ndarray:
    """Arrays of one length as rows."""
    return lists.flatten().to_numpy().astype(float).reshape(len(lists), -1)


def fit_borders(sample: np.ndarray, cells: int) -> np.ndarray:
    """Lower borders of the second to last cell of each component, which share the sample evenly."""
    return np.quantile(sample, np.arange(1, cells) / cells, axis=0, method="higher").T


def bounds(codes: np.ndarray, borders: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest whole number that each component can be."""
    lowest = np.concatenate([low[:, None], borders], axis=1)
    highest = np.concatenate([borders - 1, high[:, None]], axis=1)
    at = np.arange(len(low)), codes
    return np.maximum(lowest[at], low), np.minimum(highest[at], high)


def _file(borders: dict[int, np.ndarray]):
    """Put each block of vectors into cells; lengths that the sample lacks have one cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == dims))
                x = _matrix(rows.column("vector"))
                edges = borders.get(dims, np.zeros((dims, 0)))
                codes = np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)], axis=1).astype(np.uint8)
                columns = [dims], [rows.column("row").to_pylist()], [codes.tobytes()], [x.min(axis=0)], [x.max(axis=0)]
                types = pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["dims", "rows", "codes", "low", "high"])

    return run


def _scan(k: int, borders: dict[int, np.ndarray]):
    """Bounds of the vectors that may be among the k best of each query within a strip of blocks.

    The rows of a strip follow each other, queries first.
    """

    def best(found: list[np.ndarray], floor: np.ndarray) -> np.ndarray:
        rows = np.concatenate(found, axis=1)
        return rows[:, rows[3] >= floor[rows[0].astype(np.int64)]]

    def out(ids: np.ndarray, found: list[np.ndarray], floor: np.ndarray) -> pa.RecordBatch:
        rows = best(found, floor) if found else np.zeros((4, 0))
        columns = ids[rows[0].astype(np.int64)], rows[1].astype(np.int64), rows[2], rows[3]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "row", "lower", "upper"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, floor = np.zeros(0, np.int64), [], np.zeros(0)
        for batch in batches:
            for i in range(batch.num_rows):
                dims, rows = batch.column("dims")[i].as_py(), batch.column("rows")[i].values.to_numpy()
                if batch.column("queries")[i].is_valid:
                    yield out(ids, found, floor)
                    ids, found = rows, []
                    q = _matrix(batch.column("queries")[i].values)
                    signs = np.maximum(q, 0), np.minimum(q, 0)
                    top = np.full((len(ids), k), -np.inf)
                    floor = top[:, 0]
                    continue
                codes = np.frombuffer(batch.column("codes")[i].as_py(), np.uint8).reshape(-1, dims)
                ends = (batch.column(c)[i].values.to_numpy() for c in ("low", "high"))
                low, high = bounds(codes, borders.get(dims, np.zeros((dims, 0))), *ends)
                lower = signs[0] @ low.T + signs[1] @ high.T
                upper = signs[0] @ high.T + signs[1] @ low.T
                _, own, same = np.intersect1d(ids, rows, return_indices=True)
                lower[own, same] = upper[own, same] = -np.inf
                top = np.partition(np.concatenate([top, lower], axis=1), -k, axis=1)[:, -k:]
                floor = top.min(axis=1)
                a, b = np.nonzero((upper >= floor[:, None]) & np.isfinite(upper))
                found.append(np.stack([a, rows[b], lower[a, b], upper[a, b]]))
                if sum(f.shape[1] for f in found) > 2_000_000:
                    found = [best(found, floor)]
        yield out(ids, found, floor)

    return run


def _products(pairs: DataFrame, rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Read the whole vectors of the given pairs and multiply them."""
    product = F.aggregate(F.zip_with("asked", "vector", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.join(rows, "row").join(queries, "query").select("query", "query_id", "vec_id", product.alias("score"))


def top_k(
    vectors: DataFrame, asks: Column, k: int = 20, cells: int = 64, sample_rows: int = 4000,
    id_col: str = "vec_id", vector_col: str = "vector",
) -> DataFrame:
    """The ``k`` rows with the largest inner products for every row where ``asks`` is true.

    ``vectors`` holds arrays of whole numbers; products are exact while they stay below
    2**53.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, null ids last.  A row never finds itself, but finds its copies.  Null and empty
    arrays and arrays with a null take no part; arrays of different lengths do not meet.  The
    borders of the cells are fitted to at most ``sample_rows`` vectors; they change the speed
    only.  ``cells`` is at most 256.
    """
    vector = F.col(vector_col)
    usable = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()), F.lit(False))
    given = saved(
        vectors.where(usable)
        .select(F.col(id_col).alias("vec_id"), vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
        .withColumn("row", F.monotonically_increasing_id()),
        "top-k",
    )
    # of equal vectors, no more than k and the query itself can be in a result
    copies = Window.partitionBy("vector").orderBy(F.col("vec_id").asc_nulls_last(), "row")
    rows = saved(
        given.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("row", "vec_id", "vector"), "top-k"
    )
    sample = rows.select("vector").orderBy(F.xxhash64("row")).limit(sample_rows).toPandas()["vector"]
    by_size: dict[int, list] = {}
    for x in sample:
        by_size.setdefault(len(x), []).append(x)
    borders = {size: fit_borders(np.array(xs, float), cells) for size, xs in by_size.items()}
    blocks = saved(rows.mapInArrow(_file(borders), CELLS).withColumn("block", F.monotonically_increasing_id()), "top-k")

    queries = given.where("asks").select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    dims = F.size("asked").alias("dims")
    groups = queries.groupBy(dims).agg(F.ceil(F.count("*") / QUERY_ROWS).alias("groups"))
    asked = (
        queries.withColumn("dims", F.size("asked")).join(groups, "dims")
        .groupBy("dims", F.pmod(F.xxhash64("query"), "groups").alias("group"))
        .agg(F.collect_list(F.struct("query", "asked")).alias("q"))
        .select("dims", "group", F.explode(F.sequence(F.lit(0), F.lit(STRIPS - 1))).alias("strip"), F.lit(-1).cast("long").alias("block"),
                F.col("q.query").alias("rows"), F.col("q.asked").alias("queries"))
    )
    filed = blocks.join(groups, "dims").select(
        "dims", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"),
        F.pmod(F.xxhash64("block"), F.lit(STRIPS)).cast("int").alias("strip"), "block", "rows", "codes", "low", "high",
    )
    strips = asked.unionByName(filed, allowMissingColumns=True).repartition("dims", "group", "strip").sortWithinPartitions("dims", "group", "strip", "block")
    bounded = strips.select("dims", "rows", "queries", "codes", "low", "high").mapInArrow(
        _scan(k, borders), "query long, row long, lower double, upper double"
    )
    of_query = Window.partitionBy("query")
    ranked = bounded.withColumn("nth", F.row_number().over(of_query.orderBy(F.col("lower").desc()))).withColumn(
        "least", F.max(F.when(F.col("nth") == k, F.col("lower"))).over(of_query)
    )
    near = saved(
        ranked.where(F.col("least").isNull() | (F.col("upper") >= F.col("least")))
        .select("query", "row", "upper", F.row_number().over(of_query.orderBy(F.col("upper").desc())).alias("place")),
        "top-k",
    )
    first = saved(_products(near.where(F.col("place") <= 2 * k), rows, queries), "top-k")
    kth = first.withColumn("nth", F.row_number().over(of_query.orderBy(F.col("score").desc()))).where(F.col("nth") == k).select("query", F.col("score").alias("least"))
    open_pairs = near.where(F.col("place") > 2 * k).join(kth, "query").where(F.col("upper") >= F.col("least")).select("query", "row")
    best = of_query.orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last())
    return (
        first.union(_products(open_pairs, rows, queries))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
