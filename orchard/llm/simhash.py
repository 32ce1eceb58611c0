"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint sums up the hashed word shingles of a whole text in 64 bits.  Distinct
fingerprints are compared exactly, tile against tile, with numpy exclusive-or and bit
counts.  Tiles whose population counts differ by more than the radius are skipped, since
their fingerprints differ in more bits than that.  Only fingerprints that agree in one of
``radius + 1`` bands of bits meet at all, which loses no link either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.graphs import connected_components, star_edges
from orchard.session import materialize

#: shingles whose bits are counted at a time, so long texts need no more memory
BLOCK = 1 << 16


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, split at ASCII white space, shingles of ``words`` words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    stops = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    width = min(words, len(tokens))
    spans = list(zip(starts[: len(tokens) - width + 1].tolist(), stops[width - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], seed) for i, j in spans[at : at + BLOCK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row.

    Null and empty texts have fingerprint zero; a text of fewer words than a shingle is
    hashed whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(t or b"", words) for t in batch.column(1).cast(pa.large_binary()).to_pylist())
            bits = np.fromiter(found, "<u8", batch.num_rows).view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def _compare(radius: int):
    """Links between the fingerprints of two parts of a group, as stars.

    Both parts are in order of their population counts.  A tile of the left part skips all of
    the right part whose counts differ by more than the radius, for such pairs cannot link.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for low, high, members in zip(*(batch.column(c) for c in range(3))):
                part, both = (members.values.field(f).to_numpy() for f in ("part", "fingerprint"))
                counts = np.bitwise_count(both.view(np.uint64)).astype(np.int64)
                order = np.argsort(counts, kind="stable")
                part, both, counts = part[order], both[order], counts[order]
                left, right = (np.flatnonzero(part == side.as_py()) for side in (low, high))
                for at in range(0, len(left), 256):
                    tile = left[at : at + 256]
                    near = right[slice(*np.searchsorted(counts[right], (counts[tile[0]] - radius, counts[tile[-1]] + radius + 1)))]
                    i, j = np.nonzero(np.bitwise_count((both[tile, None] ^ both[near]).view(np.uint64)) <= radius)
                    if len(i):
                        tied, centre = star_edges(tile[i], near[j], len(both))
                        out[0].append(both[tied])
                        out[1].append(both[centre])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["a", "b"])

    return run


def fingerprint_links(distinct: DataFrame, radius: int, tile_rows: int = 4096) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has each fingerprint once.  The 64 bits are cut into ``radius + 1`` bands; two
    fingerprints that differ in at most ``radius`` bits agree in one of them, so only those with
    an equal band are compared.  Dense groups give a few edges for each fingerprint and not all
    pairs.  Groups of more than ``tile_rows`` fingerprints are split, so no task holds an
    unbounded group.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = F.array(*(
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start).alias("bits"))
        for i, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ))
    cells = distinct.select("fingerprint", F.inline(bands))
    crowded = cells.groupBy("band", "bits").agg(F.count("*").alias("size")).where("size > 1").select(
        "band", "bits", F.ceil(F.col("size") / tile_rows).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    groups = (
        cells.join(crowded, ["band", "bits"]).withColumn("part", part).select("*", other.alias("other"))
        .groupBy("band", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("part", "fingerprint")).alias("members"))
    )
    return groups.select("low", "high", "members").mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group.  Null and empty texts share
    fingerprint zero and so are one group.  Rows without an id are grouped too and have a
    null ``component_id`` only if no row of their group has an id.  An empty table gives
    no rows.
    """
    marked = materialize(fingerprints(docs, words, id_col, text_col))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    grouped = (
        distinct.join(roots, distinct.fingerprint == roots.node, "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id of each group of :func:`near_duplicates`.

    All columns are returned unchanged.  Rows without an id stay, and so do all rows of an
    id that stands for any group.
    """
    found = near_duplicates(docs, words, radius, id_col, text_col)
    dropped = (
        found.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
        .where("not stays")
        .select(F.col("doc_id").alias("dropped_id"))
    )
    return docs.join(dropped, docs[id_col] == dropped.dropped_id, "left_anti")
