"""The corpus pipeline on made-up documents, and a whole mix against a plain reading of its plan."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from orchard.llm import mixing

WORDS = ["river", "stone", "quiet", "morning", "harbour", "letter", "garden", "window", "winter", "market", "journey", "silver"]


def made_up_documents():
    """Good prose, junk, copies that differ in blanks or one word, and rows with nulls."""
    draw = random.Random(9)
    prose = [" ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(draw.randrange(150, 300))) + "." for _ in range(160)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(prose)]
    rows += [(1000 + i, "$$$ ### " * 60 + str(i), "en", "s0", 500) for i in range(80)]
    rows += [(2000 + i, prose[i].replace(" ", "  "), "en", "s1", 1) for i in range(30)]
    # two fingerprints of long texts that share nearly all shingles differ in few bits
    long_text = " ".join(f"w{draw.randrange(10**6)}" for _ in range(20_000))
    rows += [(3000, long_text, "en", "s2", 1), (3001, long_text + " end", "en", "s2", 1)]
    return rows + [(4000, None, None, None, None), (4001, "", "en", None, 0), (4002, "", "en", None, 0), (None, prose[50], "en", "s1", 1)]


def test_every_step_takes_effect(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(r[0], int(r[0] < 1000), 0) for r in rows if r[0] is not None and r[0] < 2000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for name, step in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        step(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    good, exact, near, mixed, coded = map(set, kept)
    prose = set(range(160))
    assert prose | {3000, 3001} <= good and not good & set(range(1000, 1080))
    # of equal texts the longest stays; here the copies with doubled blanks
    assert exact & set(range(30)) == set() and set(range(2000, 2030)) <= exact and set(range(51, 160)) <= exact
    assert len(kept[1]) == len(exact)
    assert {3000, 3001} <= exact and near & {3000, 3001} == {3000}
    assert mixed <= near and coded == mixed and len(kept[4]) == len(kept[3])
    assert {r.doc_id for r in docs.where("size(ids) = 0").collect()} <= {4000, 4001, 4002}


def test_whole_mix_follows_its_plan(spark):
    """Every source is read in the order of its visits until its quota is used up."""
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(1, 30), draw.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs)
    got = {r.doc_id: r.times for r in mixing.mix(docs, plan).groupBy("row.doc_id").agg(F.count("*").alias("times")).collect()}
    want = {}
    for target in plan.collect():
        hashed = F.xxhash64("doc_id", "text")
        own = docs.where(F.col("source").eqNullSafe(F.lit(target.source))).select(
            "doc_id", F.size(F.split(F.trim("text"), " ")).alias("size"), hashed.alias("hash"),
            mixing._visit(F.pmod(hashed, F.lit(mixing.BLOCKS)), F.lit(target.source), F.lit(target.passes)).alias("visit"))
        left = target.quota - target.passes * target.tokens
        for doc in sorted(own.collect(), key=lambda d: (d.visit, d.hash)):
            left -= doc.size
            want[doc.doc_id] = target.passes + (left >= 0)
    assert got == {i: n for i, n in want.items() if n}
