"""Ready-made queries over a folder of tables: each applies one operator to a whole table.

Every function takes a session and the folder.  Vocabulary files are looked for in the folder
that the environment variable ``TOKENIZER_DIR`` names, unless another one is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (
    byte_bpe, exact_dedup, licenses, merkle, mixing, quality, resampling, simhash, token_files, top_k, toxicity, vectors,
)
from orchard.llm.labelled import held_out
from orchard.session import checkpoint_root
from orchard.sources.tables import table_path

#: score from which a document is predicted to have label 1
THRESHOLD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _scored(docs: DataFrame, score: Column, folds: int, fold: int) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is never learnt from."""
    docs = _table(spark, data_dir, "documents")
    forest = quality.train(docs, _table(spark, data_dir, "labels"), folds=5, fold=0)
    return _scored(docs, quality.score(F.col("text"), forest), 5, 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is never learnt from."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"), folds=4, fold=2)
    return _scored(docs, toxicity.score(F.col("text"), model), 4, 2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of an evened-out mix as large as the corpus, with their places in it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs)
    narrow = mixing.mix(docs, plan)
    return narrow.select("row.doc_id", "row.source", "pass", "block", "position")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every text stays."""
    return exact_dedup.copy_groups(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document and digests of its ids and of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.encode(_table(spark, data_dir, "documents"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), least=0.95)


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read every document's place and checksum back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    target = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    manifest = token_files.write_tokens(_table(spark, data_dir, "documents"), definition, target, end_id=2)
    return token_files.read_tokens(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints over three-word shingles and groups linked at two or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, radius=2)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line or paragraph that matches a licence notice."""
    return licenses.scan(_table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest of all documents.

    Half of the documents are checked as a copy that lost its line breaks; such a copy is
    verified only if the text had none.
    """
    docs = _table(spark, data_dir, "documents")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    proofs = merkle.prove(docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), merkle.leaf_digest(*about, F.col("text")).alias("leaf"),
        F.when(damaged, merkle.leaf_digest(*about, F.replace("text", F.lit("\n"), F.lit("")))).alias("claim"),
    ))
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return proofs.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("claim", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents of some length, by likeness to the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth embedding.

    Components are taken in whole 64ths, rounded down.  Embeddings that hold a null or a
    number that is not finite take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))))
    table = _table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return top_k.top_k(table, F.col("vec_id") % 20 == 0)
