"""Trees on made-up features, and held-out accuracy on labelled documents."""

import os

import numpy as np
import pytest

from orchard.llm import boosted_trees, quality, toxicity
from orchard.llm.labelled import held_out, training_sample


def test_trees_learn_an_interaction_and_calibration_rises():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    forest = boosted_trees.fit(x[:3000], y[:3000])
    assert ((forest.probability(x[3000:]) > 0.5) == (y[3000:] == 1)).mean() > 0.95
    curve = boosted_trees.fit_isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert np.allclose(np.interp([0.1, 0.25, 0.4], *curve), [0, 0.5, 1])


def test_flat_arrays_score_like_walking_the_tree():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(500, 2))
    forest = boosted_trees.fit(x, (x.sum(axis=1) > 0).astype(float), trees=5, depth=3)
    for row, score in zip(x[:50], forest.probability(x[:50])):
        total = forest.base
        for t in range(5):
            node = 0
            while node < 7:
                node = 2 * node + 1 + (not row[forest.feature[t, node]] <= forest.threshold[t, node])
            total += forest.value[t, node - 7]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


@pytest.mark.parametrize("module, label, fold, least", [(quality, "quality", (5, 0), 0.97), (toxicity, "toxic", (4, 2), 0.93)])
def test_held_out_accuracy(spark, data_root, module, label, fold, least):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = module.train(docs, labels)
    scored = docs.select("doc_id", module.score(docs.text, model).alias("score"), held_out(docs.doc_id, *fold).alias("tested"))
    rows = scored.join(labels, "doc_id").where("tested").toPandas()
    assert ((rows["score"] >= 0.3) == (rows[label] == 1)).mean() > least


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows_and_missing_labels(spark, module, label):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " "), (3, " "), (None, "x" * 200_000)], "doc_id long, text string").selectExpr("*", "1 as score")
    labels = spark.createDataFrame([(1, None), (9, 1), (None, 1)], f"doc_id long, {label} int")
    for given in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(module.score(docs.text, module.train(docs, given))).collect()]
        assert scores == [0.5] * 5
    assert docs.limit(0).select(module.score(docs.text, module.train(docs.limit(0), labels))).count() == 0


def test_sample_is_bounded_and_leaves_held_out_documents(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "cast(id as string) as text")
    labels = spark.range(500).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    held = {str(r.doc_id) for r in docs.where(held_out(docs.doc_id, 5, 0)).collect()}
    sample = {r.text for r in training_sample(docs, labels, "quality", 5, 0, 100).collect()}
    assert len(sample) == 100 and not sample & held and 60 < len(held) < 140


def test_lexicon_words_hidden_by_lookalikes_count():
    codes = toxicity._Codes(frozenset({"stupid", "idio*"}))
    assert codes["Stupid,"] == toxicity.HIT
    assert codes["1d10tic"] & toxicity.HIDDEN and codes["stup1d!"] & toxicity.HIDDEN
    assert codes["you"] == toxicity.PERSON and codes["12"] == 0
