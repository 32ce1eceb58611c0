"""Draw the documents that look most like a target collection.

Words (and runs of words) are hashed into buckets.  A bucket that is commoner in the target
than in the corpus has a positive gain; the weight of a document is the mean gain of its
words.  Gumbel noise, fixed by a seed and the document's id, is added to the weight, and the
highest scores are drawn, which is sampling without replacement by importance.

The score that separates the drawn from the rest is found without sorting the corpus: chunks
of keys report their medians, the median of these weighted by chunk sizes splits what
remains, and the side that cannot hold the cutoff is discarded.  Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.ordering import numbered, saved

#: every byte as it counts in words: small ASCII letters, digits and all bytes above ASCII; others part words
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: keys whose median is taken at once
CHUNK = 1_000_000


class _Buckets(dict):
    """The bucket of each word, worked out at its first use; at most half a million words are kept."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, word: bytes) -> int:
        bucket = crc32(word) % self.count
        if len(word) <= 64:
            if len(self) >= 500_000:
                self.clear()
            self[word] = bucket
        return bucket


def _features(text: bytes | None, buckets: _Buckets, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of a whole text and the buckets of all runs of up to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    found = [np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))]
    for size in range(2, longest + 1):
        runs = max(0, len(words) - size + 1)
        found.append(np.fromiter((crc32(b" ".join(words[i : i + size])) % buckets.count for i in range(runs)), np.int64, runs))
    return len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, buckets: int = 10_000, longest: int = 1, text_col: str = "text") -> np.ndarray:
    """How many words and runs of words of all whole texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(_features(text.as_py(), cache, longest)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "count"])

    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, count long")
    out = np.zeros(buckets, np.int64)
    for bucket, count in counted.groupBy("bucket").agg(F.sum("count")).collect():  # one row a bucket
        out[bucket] = count
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in the corpus."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)))) for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def weigh(text: Column, gain: np.ndarray, longest: int = 1) -> Column:
    """``n_words``, ``n_features`` and ``weight``, the floored mean gain, of a whole text; null is empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _Buckets(len(gain))
        for texts in batches:
            rows = []
            for text in texts:
                n_words, found = _features(text.as_py(), cache, longest)
                rows.append((n_words, len(found), int(gain[found].sum()) // len(found) if len(found) else 0))
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((),) * 3)], ["n_words", "n_features", "weight"])

    return F.arrow_udf(run, "struct<n_words:long,n_features:long,weight:long>")(text.cast("binary"))


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _chunk_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each side, the size and the median key of every chunk of rows."""

    def median(side: int, parts: list[np.ndarray]) -> tuple[int, int, int, int]:
        keys = np.concatenate(parts, axis=1)
        middle = np.lexsort(keys[::-1])[(keys.shape[1] - 1) // 2]
        return side, keys.shape[1], int(keys[0, middle]), int(keys[1, middle])

    held: dict[int, list[np.ndarray]] = {}
    out = []
    for batch in batches:
        side, keys = batch.column(0).to_numpy(), np.stack([batch.column(c).to_numpy() for c in (1, 2)])
        for s in np.unique(side).tolist():
            held.setdefault(s, []).append(keys[:, side == s])
            if sum(part.shape[1] for part in held[s]) >= CHUNK:
                out.append(median(s, held.pop(s)))
    out += [median(s, parts) for s, parts in held.items()]
    columns = list(zip(*out)) or [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["side", "size", "a", "b"])


def cutoff(keys: DataFrame, rank: int) -> tuple[int, int]:
    """The key with the given rank (from 1) among the rows ``a``, ``b`` (longs, in this order).

    The weighted median of the chunk medians has at least a quarter of the remaining keys on
    either side, so each step discards at least a quarter.  What remains is written anew once
    it is an eighth of what is read.
    """
    key = F.struct("a", "b")
    pivot, read = None, None
    while True:
        if pivot is None:
            side = F.lit(-1)
        else:
            at = F.struct(F.lit(pivot[0]).cast("long").alias("a"), F.lit(pivot[1]).cast("long").alias("b"))
            side = F.when(key < at, -1).when(key > at, 1).otherwise(0)
        medians = keys.select(side.cast("long").alias("side"), "a", "b").mapInArrow(_chunk_medians, "side long, size long, a long, b long")
        found = sorted(tuple(r) for r in medians.collect())  # a row for each chunk and side
        below, equal, above = (sum(r[1] for r in found if r[0] == s) for s in (-1, 0, 1))
        read = read or below + equal + above
        if below < rank <= below + equal:
            return pivot
        chosen = -1 if rank <= below else 1
        if pivot is not None:
            keys = keys.where(key < at if chosen < 0 else key > at)
        rank -= 0 if chosen < 0 else below + equal
        rest = sorted((r[2], r[3], r[1]) for r in found if r[0] == chosen)
        remaining = sum(r[2] for r in rest)
        if remaining * 8 < read:
            keys, read = saved(keys, "resampling"), remaining
        half = np.searchsorted(np.cumsum([r[2] for r in rest]), remaining / 2)
        pivot = rest[half][:2]


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
    buckets: int = 10_000, longest: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    Returns one row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (from 1, highest score first, ties to the smaller id; null if not drawn).  Null texts are
    empty; an empty text has weight 0.  Rows without an id share their noise and come last in
    ties; rows that tie in score and id are ranked by their number of features.  An empty
    table gives no rows; an empty target gives every bucket an equal share.
    """
    gain = gains(bucket_counts(docs, buckets, longest, text_col), bucket_counts(target, buckets, longest, text_col))
    weighed = docs.select(F.col(id_col).alias("doc_id"), weigh(F.col(text_col), gain, longest).alias("w"))
    scored = saved(
        weighed.select("doc_id", "w.*").withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "resampling"
    )
    eligible = F.col("n_words") >= least_words
    a, b = -F.col("score"), F.coalesce("doc_id", F.lit(2**63 - 1))
    wanted = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = cutoff(scored.where(eligible).select(a.alias("a"), b.alias("b")), wanted)
    wins = eligible & ((a < last[0]) | ((a == last[0]) & (b <= last[1])))
    winners = numbered(scored.where(wins).withColumns({"a": a, "b": b}), [], ["a", "b", "n_features"], "resampling")
    # rows that tie with the last winner may follow it
    rank = F.when(F.col("position") < wanted, F.col("position") + 1)
    return scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")).union(winners.select(*columns, rank.alias("rank")))
