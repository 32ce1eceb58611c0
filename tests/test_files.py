"""Round trips through the CSV reader and the table writer."""

import os
import tempfile

import pytest

from orchard import jobs
from orchard.sources import files


def test_csv_round_trip_keeps_rows_and_types(spark, sf0001):
    cases = jobs.cases_ingest(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="files-", dir=spark.conf.get("spark.checkpoint.dir")), "cases")
    files.export_table(cases, out, "csv", partition_by=("or_suite",))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cases.schema.fields
                    if f.name != "or_suite")
    back = files.read_csv(spark, out, ddl)
    want = cases.select(*back.columns)
    back = back.select(*want.columns)
    assert back.count() == cases.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_csv_reader_keeps_bad_fields_as_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    # made-up export rows: a quoted comma, an embedded newline and a non-number
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('id,name,amount\n1,"Smith, J",2.5\n2,"two\nlines",x\n3,,\n')
    rows = files.read_csv(spark, folder, "id int, name string, amount double", multiline=True).orderBy("id").collect()
    assert [(r.id, r.name, r.amount) for r in rows] == [
        (1, "Smith, J", 2.5), (2, "two\nlines", None), (3, None, None)]


def test_export_refuses_to_replace_and_unknown_formats(spark, sf0001):
    df = jobs.table_shape(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="files-", dir=spark.conf.get("spark.checkpoint.dir")), "t")
    files.export_table(df, out, "json")
    with pytest.raises(Exception):
        files.export_table(df, out, "json")
    with pytest.raises(ValueError):
        files.export_table(df, out + "2", "xlsx")


# made-up text that CSV files often garble
AWKWARD = ["", " ", "  x ", '"', '""', '"q"', 'a"b', "a,b", "\\", 'a\\"b', "two\nlines", "c\rd", "e\r\nf", "\n", "\\N", "null", "#", None]


def test_awkward_text_survives_a_csv_round_trip(spark):
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(AWKWARD, reversed(AWKWARD)))]
    schema = "id bigint, a string, b string"
    out = os.path.join(tempfile.mkdtemp(prefix="files-", dir=spark.conf.get("spark.checkpoint.dir")), "t")
    files.export_table(spark.createDataFrame(rows, schema), out, "csv")
    assert sorted(map(tuple, files.read_csv(spark, out, schema, multiline=True).collect())) == rows


def test_malformed_records_keep_their_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    # made-up records: one is fine, the others have a bad number, too few and too many fields
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('id,name\n"1","a ""b"""\n"x","two\nlines"\n"2"\n"3","c","d"\n,""\n')
    rows = files.read_csv(spark, folder, "id bigint, name string", multiline=True, malformed="text").collect()
    assert list(map(tuple, rows)) == [
        (1, 'a "b"', None), (None, None, '"x","two\nlines"'), (None, None, '"2"'), (None, None, '"3","c","d"'), (None, "", None)]


def test_case_exports_are_split_into_cases_and_malformed_records(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("header\n" + ",".join(str(i) for i in range(1, 13)) + "\n1,2,3\n")
    out = os.path.join(folder, "out")
    rows = jobs.load_case_exports(spark, os.path.join(folder, "a.csv"), out).collect()
    assert [(r.encounter_id, r.wheels_out, r.malformed_record) for r in rows] == [(1, "12", None), (None, None, "1,2,3")]
    assert [r[0] for r in spark.read.parquet(f"{out}/malformed").collect()] == ["1,2,3"]
