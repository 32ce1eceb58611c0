"""Byte-level BPE encoding of whole texts, however long, and decoding back to bytes.

Long texts are cut into overlapping chunks that tasks encode in parallel.  Each chunk is
split into pre-tokens from its own start, so its first boundaries may be off; where they
agree with a boundary of the chunk before, both splits are the same from there on, and the
token ids are stitched together at that place.  The overlap always reaches past a visible
character followed by white space, which no pre-token spans, so neighbours must agree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: how the byte-level vocabulary splits text into pre-tokens
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: characters of a chunk before its overlap, and the least overlap
CHUNK, OVERLAP = 16_384, 256
#: a visible character before white space; some control characters are white space to Python only
CERTAIN = re.compile(r"\S(?=[\t-\r ])")


def read_ranks(path: str) -> bytes:
    """The vocabulary file as it is; it travels to the tasks with the functions that use it."""
    with open(path, "rb") as file:
        return file.read()


def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def _encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_vocabulary(ranks), special_tokens={})


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32, copy=False)))


def cut(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[tuple[int, str]]:
    """Overlapping chunks of a text with their starts.

    Every chunk but the last ends between a visible character and white space, where any
    way to split the text has a boundary.
    """
    out, start = [], 0
    while certain := CERTAIN.search(text, start + chunk + overlap):
        out.append((start, text[start : certain.end()]))
        start = max(start + chunk, certain.end() - overlap)
    return [*out, (start, text[start:])]


def encode_chunk(encoder: tiktoken.Encoding, splitter, start: int, text: str, overlap: int = OVERLAP) -> tuple[list[int], list[int], np.ndarray]:
    """Pre-token boundaries of a chunk within its overlaps, the number of ids before each, and the ids.

    Boundaries are positions in the whole text.  What lies between the overlaps is encoded
    at once; it ends in a visible character, as a run of white space at its end would split
    differently without the text that follows.
    """
    bounds = [0, *(m.end() for m in splitter.finditer(text))]
    tail = max(b for b in bounds if b <= max(0, len(text) - overlap) and not text[b - 1 : b].isspace())
    marks = [b for b in bounds if b <= overlap or b >= tail]
    ids, before = [], [0]
    for a, b in pairwise(marks):
        ids += encoder.encode_ordinary(text[a:b])
        before.append(len(ids))
    return [start + m for m in marks], before, np.array(ids, np.int32)


def stitch(chunks: list[tuple[list[int], list[int], np.ndarray]]) -> np.ndarray:
    """Join the ids of neighbouring chunks where their pre-token boundaries first agree."""
    out, begin = [], 0
    for (marks, before, ids), (following, skipped, _) in pairwise(chunks):
        ahead = dict(zip(following, skipped))
        end, resume = next((n, ahead[m]) for m, n in zip(marks, before) if m in ahead)
        out.append(ids[begin:end])
        begin = resume
    return np.concatenate([*out, chunks[-1][2][begin:]])


def _encode_whole(ranks: bytes):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for texts in batches:
            yield _lists([np.array(encoder.encode_ordinary(t or ""), np.int32) for t in texts.to_pylist()])

    return F.arrow_udf(run, "array<int>")


def _cut_up(text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string())]))
        return pa.array([[{"start": s, "text": t} for s, t in cut(text)] for text in texts.to_pylist()], kind)

    return F.arrow_udf(run, "array<struct<start:int,text:string>>")(text)


def _encode_chunks(ranks: bytes):
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder, splitter = _encoder(ranks), regex.compile(PATTERN)
        for starts, texts in batches:
            done = [encode_chunk(encoder, splitter, s, t) for s, t in zip(starts.to_pylist(), texts.to_pylist())]
            columns = [_lists([np.array(d[k], np.int32) for d in done]) for k in range(3)]
            yield pa.StructArray.from_arrays(columns, ["marks", "before", "ids"])

    return F.arrow_udf(run, "marks array<int>, before array<int>, ids array<int>")


def _stitched(chunks: Column) -> Column:
    def run(documents: pa.Array) -> pa.Array:
        out = []
        for chunks in documents:
            parts = {c["start"].as_py(): c["encoded"] for c in chunks}  # a row listed twice has each chunk twice
            out.append(stitch([
                (e["marks"].as_py(), e["before"].as_py(), e["ids"].values.to_numpy()) for _, e in sorted(parts.items())
            ]))
        return _lists(out)

    return F.arrow_udf(run, "array<int>")(chunks)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text) for every row.

    ``ranks`` is the content of a vocabulary file (see :func:`read_ranks`).  No special
    tokens are added or recognised.  Null and empty texts have no ids.  Texts longer than a
    chunk and its overlap are encoded by several tasks; rows listed twice stay two rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK + OVERLAP
    short = texts.where(~is_long).select("doc_id", _encode_whole(ranks)("text").alias("ids"))
    chunks = (
        texts.where(is_long)
        .select("doc_id", F.sha2("text", 256).alias("digest"), F.explode(_cut_up(F.col("text"))).alias("chunk"))
        .select("doc_id", "digest", "chunk.start", "chunk.text")
        .repartition("doc_id", "digest", "start")
    )
    long = (
        chunks.select("doc_id", "digest", "start", _encode_chunks(ranks)("start", "text").alias("encoded"))
        .groupBy("doc_id", "digest")
        .agg(F.collect_list(F.struct("start", "encoded")).alias("chunks"))
        .select("doc_id", F.size(F.filter("chunks", lambda c: c["start"] == 0)).alias("times"), _stitched(F.col("chunks")).alias("ids"))
        .select("doc_id", F.explode(F.array_repeat("ids", F.col("times"))).alias("ids"))
    )
    return short.union(long)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for, joined; they need not be valid text on their own."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in _vocabulary(ranks).items()}
        for lists in batches:
            flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in pairwise(bounds)], pa.binary())

    return F.arrow_udf(run, "binary")(ids)
