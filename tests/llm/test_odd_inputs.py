"""Empty tables, very long values, repeated rows, missing ids and clashing columns."""

import json

import numpy as np
from pyarrow import fs

from orchard.llm import licenses, token_files, tool_calls, vectors

CALLS = "conv_id long, turn long, call_id string, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"
TOOLS = "name string, schema string"


def test_remote_files_are_sliced_like_arrays(tmp_path):
    values = np.arange(1000, dtype="<u4")
    values.tofile(tmp_path / "ids")
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "ids")) as file:
        ranges = token_files._Ranges(file, "<u4")
        assert len(ranges) == 1000
        for part in (slice(None), slice(0, 0), slice(10, 20), slice(990, 1200), slice(5, 3)):
            assert ranges[part].tolist() == values[part].tolist()


def test_tool_calls_of_empty_tables_and_long_arguments(spark):
    """The calls are made up for the test."""
    none = [spark.createDataFrame([], schema) for schema in (CALLS, RESULTS, TOOLS)]
    assert tool_calls.link(*none).count() == 0
    text = "é" * 1_000_000
    calls = spark.createDataFrame([(1, 1, "a", "say", json.dumps({"text": text}))], CALLS).selectExpr("*", "7 as level", "8 as status", "9 as row")
    (row,) = tool_calls.link(calls, none[1], none[2]).collect()
    assert json.loads(row.record)["arguments"] == {"text": text} and row.call_id == "a"
    (lone,) = tool_calls.link(none[0], spark.createDataFrame([(1, 2, "a", "x")], RESULTS), none[2]).collect()
    assert lone.status == "no_call"


def test_licence_scan_of_long_and_repeated_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan(docs).count() == 0
    notice = "Released under the MIT License."
    text = "word " * 60_000 + "\n" + notice + "\n" + "other " * 60_000
    rows = [(1, text), (2, notice), (2, notice), (None, notice)]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.license, r.passage) for r in got) == [(i, "MIT", notice) for i in (0, 1, 2, 2)]


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(None, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0])]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in got) == [(0, 0, None, False), (1, 1, 1, True), (2, 1, 1, False)]
