"""Exact and near-duplicate documents against brute force on small made-up rows."""

import hashlib
import random

import pytest
import xxhash

from orchard.llm import exact_dedup, graphs, simhash

ROWS = [
    (1, "one two  three"), (2, "one two three"), (3, "onetwothree"), (4, "One two three"), (5, None), (6, ""),
    (7, " \t\n"), (7, " \t\n"), (None, "one two  three"), (8, " "), (9, "é " * 5000), (10, "é" * 5000),
]


def frame(spark, rows, more=True):
    """Documents with extra columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", "'x' as hash", "1 as kept", "2 as component_id", "3 as fingerprint", "cast(null as string) as row") if more else df


def bare(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def test_copy_groups_against_brute_force(spark):
    got = exact_dedup.copy_groups(frame(spark, ROWS)).collect()
    assert len(got) == len(ROWS)
    groups = {}
    for i, t in ROWS:
        groups.setdefault(bare(t), []).append((-len(t or ""), i is None, i or 0))
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows = [r for r in got if r.text_sha256 == digest]
        assert len(rows) == len(members) == rows[0].group_size
        assert {r.keep_id for r in rows} == {min(members)[2]}
        assert sum(r.kept for r in rows) == 1


def test_drop_copies_keeps_whole_rows(spark):
    docs = frame(spark, ROWS)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.hash, r.kept) for r in kept.collect()) == [(i, "x", 1) for i in (1, 4, 7, 8, 9)]


def naive_fingerprint(text, words=3):
    """Bit by bit, from the definition."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    grams = [tokens[i : i + words] for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64(b" ".join(g), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_against_brute_force(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, "Two words"), (4, "two WORDS"), (5, "a a a a a")]
    for i in range(12):
        text = draw.choices(words, k=300)
        for copy in range(4):
            text[draw.randrange(300)] = draw.choice(words)
            rows.append((10 * (i + 1) + copy, " ".join(text)))
    marks = {i: naive_fingerprint(t) for i, t in rows}
    want = naive_components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (marks[i], want[i]) for i in marks}
    assert len(set(want.values())) < len(rows) - 2


@pytest.mark.parametrize("tile_rows", [3, 4096])
def test_links_do_not_hang_on_tile_size(spark, tile_rows):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(20)]
    marks = sorted({b ^ sum(1 << draw.randrange(64) for _ in range(k)) % 2**64 for b in base for k in (0, 1, 2, 3, 5) for _ in range(4)})
    signed = [m - 2**64 if m >= 2**63 else m for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2, tile_rows)
    got = {r.node: r.component for r in graphs.connected_components(links).collect()}
    want = naive_components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {s: got.get(s, s) for s in signed} == want


def test_drop_near_duplicates_keeps_columns_and_rows_without_id(spark):
    docs = frame(spark, [(1, "same text here"), (2, "same text here"), (None, "same text here"), (3, "another text altogether")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.copy_groups(none).count() == exact_dedup.drop_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in graphs.connected_components(edges).collect()} == {(i, 0) for i in range(1, 61)}
