"""Source mixing, embeddings, tool calls and licence notices against plain versions on small made-up rows."""

import json
import math
import random
import re
import textwrap

import numpy as np
from pyspark.sql import functions as F

from orchard.llm import licenses, mixing, tool_calls, vectors


def corpus(spark, sizes, words=7):
    rows = [(s * 10_000 + i if i % 50 else None, " ".join(["w"] * (1 + i % words)), f"s{s}" if s else None) for s, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as pass", "2 as tokens", "3 as position")


def test_mix_meets_entropy_quota_and_order(spark):
    docs = corpus(spark, [3000, 400, 300, 200])
    plan = mixing.plan_mix(docs, entropy_share=0.9, max_passes=5)
    rows = {r.source: r for r in plan.collect()}
    weights = [r.weight for r in rows.values()]
    assert math.isclose(sum(weights), 1) and math.isclose(-sum(w * math.log(w) for w in weights), 0.9 * math.log(4), rel_tol=1e-3)
    out = mixing.mix(docs, plan).selectExpr("row.source", "size(split(row.text, ' ')) as n", "position", "pass", "row.doc_id").toPandas()
    budget = sum(r.tokens for r in rows.values())
    for source, row in rows.items():
        own = out[out["source"].isna() if source is None else out["source"] == source]
        assert row.quota - 60 <= own["n"].sum() <= row.quota  # documents that hash alike stay or go together
        early = own.loc[own["position"] < 0.5, "n"].sum()
        assert abs(early / budget - row.weight / 2) < 0.05
        assert own["pass"].max() + 1 == math.ceil(row.quota / row.tokens)


def test_partial_pass_ends_at_the_last_document_that_fits(spark, monkeypatch):
    docs = corpus(spark, [9000, 3000, 500])
    for bits in (1, 12):
        monkeypatch.setattr(mixing, "SLICE_BITS", bits)
        plan = mixing.plan_mix(docs, entropy_share=0.9).collect()
        for row in plan:
            own = docs.where(F.col("source").eqNullSafe(F.lit(row.source))).select(
                mixing.count_tokens(F.col("text")).alias("size"), mixing._dealt(F.col("doc_id"), F.col("text")).alias("hash"),
            ).withColumn("visit", mixing._visit(F.pmod("hash", F.lit(mixing.BLOCKS)), F.lit(row.source), F.lit(row.passes))).toPandas()
            room = row.quota - row.passes * row.tokens - own.loc[own["visit"] < row.last_visit, "size"].sum()
            used = own[own["visit"] == row.last_visit].groupby("hash")["size"].sum().sort_index().cumsum()
            assert 0 <= room < used.iloc[-1]
            fitting = used[used <= room]
            assert row.last_hash == (fitting.index[-1] if len(fitting) else None)


def test_repetition_limit_wins_and_uneven_tables_work(spark):
    plan = mixing.plan_mix(corpus(spark, [3000, 10]), entropy_share=1.0, max_passes=2).collect()
    assert max(r.quota / r.tokens for r in plan) <= 2.001
    one = corpus(spark, [20])
    assert mixing.mix(one, mixing.plan_mix(one)).count() == 20
    none = one.limit(0)
    assert mixing.mix(none, mixing.plan_mix(none)).count() == 0


def test_vectors_against_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(1, None), (2, [0.0] * 24), (3, [float("nan")] * 24), (4, [None] * 24), (5, []), (6, [1.0, 2.0]), (7, [2.0, 4.0])]
    for k in range(25):
        base = draw.normal(size=24)
        rows += [(100 + 10 * k + c, (base + 0.12 * c * draw.normal(size=24)).astype("float32").tolist()) for c in range(5)]
    rows += [(900 + i, rows[10][1]) for i in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as node", "2 as links")
    # buckets meant for less than one row stand in for a large table: its hashes have more parts
    assert [vectors.hash_parts(24, len(rows), n) for n in (512, 0.01, 0.0001)] == [2, 3, 4]
    for tile_rows, bucket_rows in ((5, 512), (2048, 512), (2048, 0.01), (5, 0.0001)):
        got = {r.vec_id: r for r in vectors.near_vectors(df, tile_rows=tile_rows, bucket_rows=bucket_rows).collect()}
        assert len(got) == len(rows)
        usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
        near = lambda a, b: a != b and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.95
        for i, _ in rows:
            assert got[i].n_links == (sum(near(i, j) for j in usable) if i in usable else 0), i
            assert got[i].kept == (got[i].component_id == i)
    assert got[900].component_id == min(rows[10][0], 900) or got[900].component_id < 900
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_vectors_right_at_the_threshold_meet(spark):
    draw = np.random.default_rng(11)
    a, b = draw.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9501 * a + math.sqrt(1 - 0.9501**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(2 * i + k, v.tolist()) for i, pair in enumerate(zip(a, b)) for k, v in enumerate(pair)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("n_links = 0").count() == 0


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # all calls here are made up for the test
    ref = lambda c: {"$ref": c}
    calls = [
        (1, 5, "c", "add", {"x": ref("b"), "y": 1}), (1, 3, "b", "add", {"y": 2, "x": ref("a")}), (1, 1, "a", "add", {"x": 1, "y": 2.0}),
        (1, 9, "a", "add", {"x": 7, "y": 7}), (2, 1, "p", "add", {"x": ref("q"), "y": 1}), (2, 2, "q", "add", {"x": ref("p"), "y": 1}),
        (2, 3, "r", "add", {"x": True}), (2, 4, "s", "gone", {}), (None, 1, "a", "add", {}), (3, 1, None, "add", {}),
    ]
    calls = [(*c[:4], json.dumps(c[4])) for c in calls] + [(3, 2, "t", "add", "{broken"), (3, 3, "u", None, None)]
    results = [(1, 2, "a", "3"), (1, 2, "a", "3"), (1, 4, "b", "é"), (1, 6, "c", None), (9, 1, "z", "lost"), (9, 2, None, "stray")]
    schema = {"type": "object", "required": ["x", "y"], "properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}}
    got = tool_calls.link(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", json.dumps(schema))], "name string, schema string"),
    ).collect()
    apart = [r for r in got if r.status in ("repeated_id", "no_id")]
    assert sorted((r.status, r.conv_id or 0, r.turn, r.call_id or "", r.level, r.record) for r in apart) == [
        ("no_id", 0, 1, "a", None, '{"arguments":{},"id":"a","name":"add","result":null}'),
        ("no_id", 3, 1, "", None, '{"arguments":{},"id":null,"name":"add","result":null}'),
        ("no_id", 9, 2, "", None, '{"arguments":{},"id":null,"name":null,"result":"stray"}'),
        ("repeated_id", 1, 2, "a", None, '{"arguments":{},"id":"a","name":null,"result":"3"}'),
        ("repeated_id", 1, 9, "a", None, '{"arguments":{"x":7,"y":7},"id":"a","name":"add","result":null}'),
    ]
    got = [r for r in got if r not in apart]
    status = {(r.conv_id, r.call_id): (r.status, r.level) for r in got}
    assert len(got) == len(status) == 10
    assert status == {
        (1, "a"): ("ok", 0), (1, "b"): ("ok", 1), (1, "c"): ("ok", 2), (2, "p"): ("circular", None), (2, "q"): ("circular", None),
        (2, "r"): ("invalid", 0), (2, "s"): ("invalid", 0), (3, "t"): ("invalid", 0), (3, "u"): ("invalid", 0), (9, "z"): ("no_call", None),
    }
    record = next(r.record for r in got if r.call_id == "b")
    assert record == '{"arguments":{"x":{"$ref":"a"},"y":2},"id":"b","name":"add","result":"é"}'
    assert next(r.errors for r in got if r.call_id == "r") == ["$.y: missing", "$.x: not of type integer"]


def plain_dice(a, b):
    pairs = [{p for p in zip(w, w[1:])} for w in (re.findall(r"[^\W_]+", t.lower()) for t in (a, b))]
    return 2 * len(pairs[0] & pairs[1]) / max(1, len(pairs[0]) + len(pairs[1]))


def test_license_scan_against_plain_dice(spark):
    draw = random.Random(6)
    notices = licenses.templates()
    lines = [n for _, n in notices]
    for _, notice in notices:
        words = notice.split()
        for _ in range(3):
            changed = list(words)
            changed[draw.randrange(len(words))] = draw.choice(["other", "", "License"])
            lines.append(" ".join(changed))
    words = notices[5][1].split()
    wrapped = "\n".join(" ".join(words[k : k + 8]) for k in range(0, len(words), 8))
    rows = [(i, f"Some text before.\n{line}\r\nand after") for i, line in enumerate(lines)] + [(900, None), (901, ""), (902, f"Title\n\n{wrapped}\n\nEnd")]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as passage", "2 as pairs")).collect()
    found = {(r.doc_id, r.passage): (r.license, round(r.dice, 9)) for r in got}
    for i, line in enumerate(lines):
        best = min((-plain_dice(line, n), name) for name, n in notices)
        want = (best[1], round(-best[0], 9)) if best[0] <= -0.8 else None
        assert found.get((i, line.strip())) == want, line
    assert [r.license for r in got if r.doc_id == 902] == [notices[5][0]]
    assert not [r for r in got if r.doc_id in (900, 901)]


def test_license_notices_amid_other_text(spark):
    notices = licenses.templates()
    gpl = next(n for name, n in notices if name == "GPL-3.0" and n.startswith("This program"))
    grant = next(n for name, n in notices if name == "MIT" and n.startswith("Permission"))
    header = lambda mark, width, *parts: "\n".join(f"{mark} {line}".rstrip() for part in parts for line in [*textwrap.wrap(part, width), ""])
    hope = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."
    )
    # made-up texts; the name in them is invented
    rows = [(1, "Copyright 2020 Jane Doe. Released under the MIT License. See the file LICENSE for details.")]
    rows += [(w, header("#", w, "tool.py - does things", "Copyright 2020 Jane Doe", gpl, hope) + "\nimport os") for w in (60, 80, 100)]
    rows += [(1000 + w, header(" *", w, "Copyright 2020 Jane Doe", grant, hope)) for w in (60, 80)]
    story = " ".join(f"word{i}" for i in range(60))
    middle = grant.replace("without limitation", "without any limitation of whatever kind that one might think of")
    rows += [(2, f"{story} {middle} {story}"), (3, "Released in May under the trees. The license of the software is free to use.")]
    rows += [(4, "Released under the MIT License.\nThe tool is Released under the MIT license, the data is licensed under CC BY 4.0, mostly.")]
    got = {}
    for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append((r.license, round(r.dice, 9), r.passage))
    assert got.pop(1) == [("MIT", 1.0, "Released under the MIT License")]
    assert sorted(got.pop(4)) == [("CC-BY-4.0", 1.0, "licensed under CC BY 4.0"), ("MIT", 1.0, "Released under the MIT License.")]
    (found,) = got.pop(2)
    assert found == ("MIT", round(plain_dice(middle, grant), 9), middle.rstrip(":"))
    assert set(got) == {60, 80, 100, 1060, 1080}
    for doc, found in got.items():
        assert [f[:2] for f in found] == [("MIT" if doc > 1000 else "GPL-3.0", 1.0)], doc


def test_license_notice_in_a_wide_comment_box(spark):
    grant = next(n for name, n in licenses.templates() if name == "MIT" and n.startswith("Permission"))
    box = "\n".join(["/*" + "*" * 98, *(f" *{line:^97}*" for line in textwrap.wrap(grant, 60)), " " + "*" * 98 + "/"])
    assert len(box) > 2 * len(grant)
    (found,) = licenses.scan(spark.createDataFrame([(1, f"Title\n\n{box}\n\nint main")], "doc_id long, text string")).collect()
    assert (found.license, found.dice, found.passage) == ("MIT", 1.0, box)


def test_license_files_are_known_as_a_whole(spark):
    texts = dict(licenses.whole_texts())
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"} <= set(texts)
    # the holder and the changed and cut texts are made up
    holder = "Copyright (c) 2020 Jane Doe\nAll rights reserved.\n\n"
    rows = [(i, name, holder + text) for i, (name, text) in enumerate(sorted(texts.items()))]
    rows += [(100 + i, name, " ".join(text.upper().split())) for i, name, text in rows]
    rows += [(200, None, texts["Apache-2.0"][:5000]), (201, None, texts["MIT"] + " ".join(f"word{i}" for i in range(200))), (202, None, None)]
    got = licenses.scan(spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string")).collect()
    for i, name, text in rows:
        found = [(r.license, round(r.dice, 9)) for r in got if text and r.doc_id == i and r.passage.strip() == text.strip()]
        assert found == ([(name, round(plain_dice(text, texts[name]), 9))] if name else []), (i, name)
    assert "MIT" in {r.license for r in got if r.doc_id == 201}
