"""Exact deduplication of documents by content.

Texts count as equal when they are identical after deleting blanks, tabs and line
breaks (the characters U+0020 and U+0009 to U+000D).  Documents are grouped by the
128-bit hash of that normalised text together with its bytes, so two texts that only
share a hash stay apart.  Copies are combined before the shuffle: a text that makes up
a third of all rows reaches the shuffle as one row per input task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = b" \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """UTF-8 bytes of the text without blanks, tabs and line breaks; null becomes the empty text.

    One pass over the raw bytes; the built-in pattern and translate functions need several
    times the time on whole corpora.
    """

    def strip(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).to_pylist()
        return pa.array([t.translate(None, BLANKS) if t else b"" for t in raw], pa.binary())

    # never null: a join on its hash then infers no null filter, which would run the pass twice
    return F.coalesce(F.arrow_udf(strip, "binary")(text), F.lit(b""))


def _preference(text: Column, doc_id: Column) -> Column:
    """Smallest for the copy to keep: longest original text, then smallest id, null ids last."""
    return F.struct(
        (-F.length(F.coalesce(text, F.lit("")))).alias("shortness"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the copy that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  Null texts are
    empty texts, and all empty texts are copies of each other.  Exactly one row of each
    group has ``kept``, also when a row is listed twice under one id.  Rows without an
    id are kept only if their whole group has none.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bare = normalised(F.col("text"))
    groups = (
        texts.select(F.md5(bare).alias("hash"), bare.alias("bytes"), _preference(F.col("text"), F.col("doc_id")).alias("rank"))
        .groupBy("hash", "bytes")
        .agg(F.count("*").alias("group_size"), F.min("rank").alias("best"))
        .select("hash", F.sha2("bytes", 256).alias("text_sha256"), "group_size", "best")
    )
    members = (
        texts.select(F.md5(bare).alias("hash"), F.sha2(bare, 256).alias("text_sha256"),
                     _preference(F.col("text"), F.col("doc_id")).alias("rank"))
        .groupBy("hash", "text_sha256", "rank")
        .agg(F.count("*").alias("times"))
    )
    return (
        members.join(groups, ["hash", "text_sha256"])
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("nth"))
        .select(
            F.col("rank.doc_id").alias("doc_id"),
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            ((F.col("rank") == F.col("best")) & (F.col("nth") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one whole row of each group of equal texts, by the rule of :func:`copy_groups`.

    All columns of ``docs`` are returned unchanged, whatever their names.
    """
    rows = docs.select(F.struct("*").alias("row"))
    text, doc_id = F.col("row")[text_col], F.col("row")[id_col]
    bare = normalised(text)
    return (
        rows.select(F.md5(bare).alias("hash"), bare.alias("bytes"), "row",
                    F.struct(_preference(text, doc_id), F.xxhash64(text)).alias("rank"))
        .groupBy("hash", "bytes")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )
