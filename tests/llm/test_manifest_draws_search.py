"""Merkle proofs, importance resampling and exact top-k search against plain reimplementations."""

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm import merkle, queries, resampling, top_k

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def naive_tree(leaves, fan=3):
    """All levels of a tree, leaves first."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + fan]) for i in range(0, len(levels[-1]), fan)])
    return levels


def naive_siblings(levels, i, fan=3):
    out = []
    for row in levels[:-1]:
        first = i // fan * fan
        out.append((row[first:i], row[i + 1 : first + fan]))
        i //= fan
    return out


def naive_leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def naive_manifest(rows):
    """(doc_id, leaf, subroot, root, proof digest, folded root) of every row."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for members in trees.values():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, naive_leaf(r)))
    built = {s: naive_tree([naive_leaf(r) for r in trees[s]]) for s in sources}
    top = naive_tree([built[s][-1][0] for s in sources])
    out = []
    for at, s in enumerate(sources):
        for i, row in enumerate(trees[s]):
            steps = naive_siblings(built[s], i) + naive_siblings(top, at)
            node = naive_leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                node = naive_leaf((*row[:4], None if row[4] is None else row[4].replace("\n", "")))
            for before, after in steps:
                node = h(*before, node, *after)
            proof = h(*(x for before, after in steps for x in before + after))
            out.append((row[0], naive_leaf(row), built[s][-1][0], top[-1][0], proof, node))
    return out


ODD_ROWS = [
    (1, "b", "en", 3, "a\nb"), (2, "b", None, None, None), (2, "b", "en", 1, "x"), (2, "b", "en", 1, "x"), (None, "b", "en", 1, "y\n"),
    (3, None, "de", 0, ""), (4, "", "de", 9, "é\n" * 50_000), (5, "ä", "fr", 2, "ü"), (6, "z", "fr", 2, "\n"),
]


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_against_plain_trees(spark, tmp_path, monkeypatch, height):
    """Low partitions make several levels of nodes lie above them."""
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "SPAN", 3**height)
    rows = ODD_ROWS + [(100 + i, f"s{i % 7 * (i % 3)}", "en", i, f"text\n{i}" if i % 2 else f"text {i}") for i in range(200)]
    spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 as tree", "2 as leaf").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.manifest_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, naive_manifest(rows)))
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_one_and_of_no_row(spark):
    one = spark.createDataFrame([(None, 1, "ab", None)], "tree string, id long, leaf string, claim string")
    (row,) = merkle.prove(one).collect()
    assert (row.tree, row.subroot, row.root, row.proof) == (None, "ab", "ab", [])
    assert merkle.prove(one.limit(0)).count() == 0


def naive_draw(docs, target, percent=10, size=10_000, longest=1):
    def grams(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g) % size for g in runs]

    found = [(i, *grams(t)) for i, t in docs]
    s = Counter(b for _, _, g in found for b in g)
    t = Counter(b for text in target for b in grams(text)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    out = []
    for i, words, g in found:
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + size) / ((s[b] + 1) * (t_all + size)))) for b in g]
        noise = int(h(f"2024:{'' if i is None else i}")[:8], 16)
        weight = sum(gain) // len(g) if g else 0
        out.append((i, words, len(g), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    ranked = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0, r[2]))
    drawn = [(*r[:1], *r[2:], n + 1) for n, r in enumerate(ranked[: len(ranked) * percent // 100])]
    rest = ranked[len(drawn) :] + [r for r in out if r[1] < 20]
    return drawn + [(*r[:1], *r[2:], None) for r in rest]


@pytest.mark.parametrize(("longest", "chunk"), [(1, 1_000_000), (2, 7)])
def test_draws_against_a_full_sort(spark, monkeypatch, longest, chunk):
    monkeypatch.setattr(resampling, "CHUNK", chunk)
    draw = np.random.default_rng(5)
    words = np.array(["Apple", "pear", "ÉTÉ", "x1", "don't", "a-b", "\x85odd", "straße", "42"])
    docs = [(int(i), " ".join(draw.choice(words, draw.integers(0, 60)))) for i in range(400)]
    docs += [(7, docs[7][1])] * 40 + [(None, docs[8][1]), (None, None), (900, ""), (901, "apple " * 60_000)]
    target = ["apple pear apple", None, "", "42"]
    got = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as rank", "3 as w"),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest,
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, naive_draw(docs, target, 30, longest=longest)))


def test_draws_from_no_and_few_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    few = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert sorted(map(tuple, resampling.resample(few, none).collect())) == naive_draw([(1, "one two")], [])


@pytest.mark.parametrize("rank", [1, 2, 333, 999, 1000])
def test_cutoff_is_exact(spark, monkeypatch, rank):
    monkeypatch.setattr(resampling, "CHUNK", 50)
    draw = np.random.default_rng(rank)
    keys = [(int(a), int(b)) for a, b in zip(draw.integers(-5, 5, 1000), draw.integers(0, 90, 1000))]
    assert resampling.cutoff(spark.createDataFrame(keys, "a long, b long"), rank) == sorted(keys)[rank - 1]


def naive_top(rows, k):
    """Every tenth row's best others by inner product."""
    use = [(n, i, v) for n, (i, v) in enumerate(rows) if v and all(x is not None for x in v)]
    out = []
    for n, i, v in use:
        if i is not None and i % 10 == 0:
            found = [(-int(np.dot(v, w)), j is None, j or 0, j) for m, j, w in use if m != n and len(w) == len(v)]
            out += [(i, r + 1, f[3], -f[0]) for r, f in enumerate(sorted(found, key=lambda f: f[:3])[:k])]
    return out


@pytest.mark.parametrize("cells", [2, 16, 256])
def test_top_k_against_all_products(spark, cells):
    draw = np.random.default_rng(3)
    common = draw.integers(-40, 40, 12).tolist()
    rows = [(i, draw.integers(-40, 40, 12).tolist()) for i in range(600)]
    rows += [(1000 + i, common) for i in range(300)] + [(10, common), (10, common), (None, common), (30, [10**6] + common[1:])]
    rows += [(2000, None), (2010, []), (2020, [None, 3]), (2030, [4, 5]), (2040, [-4, 5]), (2050, [7]), (2060, [0] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 as row", "2 as score")
    got = top_k.top_k(df, F.col("vec_id") % 10 == 0, k=5, cells=cells, sample_rows=200)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, naive_top(rows, 5)))


def test_top_k_of_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.top_k(none, F.col("vec_id") % 10 == 0).count() == 0


def test_best_matches_of_real_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [
        (r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ]
    want = [r for r in naive_top(rows, 20) if r[0] % 20 == 0]
    assert sorted(map(tuple, queries.best_matches(spark, folder).collect())) == sorted(want)
