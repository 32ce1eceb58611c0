"""Turn raw documents into token ids for training, in five steps.

Documents of poor quality go, then exact copies, then near copies; the rest is mixed to even
out its sources and encoded.  Each step reads what the one before wrote.

Null texts count as empty: they are scored like any text, and one empty text at most outlives the
removal of copies.  Rows without an id take part; repeated rows are copies.  A null source is a
source of its own.  An empty table stays empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orchard.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from orchard.session import checkpoint_root
from orchard.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    forest = quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.keep_good(docs, forest)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar fingerprints."""
    return simhash.drop_near_duplicates(docs, words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out sources until their token shares are the target weights."""
    return mixing.mix(docs, mixing.plan_mix(docs)).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents table; every step's result is written as Parquet first."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (_, step) in enumerate(STAGES):
        path = f"{folder}/{number}"
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
