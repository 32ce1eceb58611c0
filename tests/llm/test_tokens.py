"""Encoding against the tokenizer libraries on whole texts, and exact round trips."""

import os
import random

import numpy as np
import pytest

from orchard.llm import byte_bpe, token_files

END = 2


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = ["the", "don't", "we're", " ", "  ", "\n", "\t ", "é", "日本語", "½", "12", "!!", "'", "'r", " ", " ", "🎉", "<|endoftext|>", "\x1c", "_"]
    mixed = ["".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(200)]
    broken = ["".join(draw.choices(["word", ".", " ", "\n", "\n\n"], k=60)) for _ in range(60)]
    long = ["".join(draw.choices(parts, k=30_000)), "x" * 40_000 + " " + "y" * 20_000, " " * 40_000 + "z", "a b\n" * 12_000]
    return [None, "", "a\0 b", *broken, *mixed, *long, long[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i else None, t) for i, t in enumerate(texts)] + [(len(texts) - 1, texts[-1])]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "'x' as start", "0 as digest")


def test_encode_equals_the_library_and_decodes_back(spark, docs, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = byte_bpe._encoder(ranks)
    coded = byte_bpe.encode(docs, ranks)
    got = coded.select("doc_id", "ids", byte_bpe.decode(coded.ids, ranks).alias("raw")).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = texts[row.doc_id or 0] or ""
        assert row.ids == encoder.encode_ordinary(text)
        assert bytes(row.raw) == text.encode()


@pytest.mark.parametrize("chunk, overlap", [(8, 2), (20, 5), (100, 16)])
def test_stitching_small_chunks(texts, chunk, overlap):
    encoder = byte_bpe._encoder(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    splitter = byte_bpe.regex.compile(byte_bpe.PATTERN)
    for text in texts[1:200]:
        pieces = [byte_bpe.encode_chunk(encoder, splitter, s, t, overlap) for s, t in byte_bpe.cut(text, chunk, overlap)]
        assert byte_bpe.stitch(pieces).tolist() == encoder.encode_ordinary(text)


def test_token_files_hold_all_ids_in_order(spark, docs, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = token_files.load_tokenizer(definition)
    manifest = token_files.write_tokens(docs, definition, str(tmp_path), END)
    got = token_files.read_tokens(manifest).collect()
    order = [*range(len(texts)), len(texts) - 1]
    assert [r.doc_id for r in sorted(got, key=lambda r: r.start)] == [i or None for i in order]
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        want = [*tokenizer.encode(texts[row.doc_id or 0] or "", add_special_tokens=False).ids, END]
        assert row.start == at and np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)
    files = manifest.orderBy("part").collect()
    assert files[-1].base + files[-1].tokens == at
    assert np.fromfile(files[-1].offsets, "<u8")[-1] == at


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert byte_bpe.encode(none, ranks).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        manifest = token_files.write_tokens(none, file.read(), str(tmp_path), END)
    assert manifest.count() == token_files.read_tokens(manifest).count() == 0
