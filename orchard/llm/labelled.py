"""A bounded sample of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept for testing; rows without an id are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, max_rows: int
) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents that are not held out.

    The documents with the smallest hashed ids are taken, so the same tables always give
    the same sample.  Labels other than 0 and 1 are skipped.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("chosen_id"), F.col(label).alias("label"))
        .where(~held_out(F.col("chosen_id"), folds, fold) & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("chosen_id"), "chosen_id", "label")
        .limit(max_rows)
    )
    # at most max_rows pairs of numbers
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    )
