"""Incremental jobs: the final tables equal the batch jobs over the same rows,
whatever the batch boundaries, restarts, arrival order and re-deliveries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orchard import jobs
from orchard.plans.orders import daily_order_volume
from orchard.sources.tables import read_table
from orchard.streaming import ingest


def _runs(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    return os.path.join(run, "landing"), os.path.join(run, "out"), os.path.join(run, "checkpoint")


def _land(df, landing, key, part, parts=3):
    df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).write.mode("append").parquet(landing)


def test_case_ingest_survives_restarts_and_late_copies(spark, sf0001):
    landing, out, checkpoint = _runs(spark)
    rows = read_table(spark, sf0001, "surgical_cases")
    _land(rows, landing, "encounter_id", 2)
    _land(rows, landing, "encounter_id", 0)
    ingest.start_case_ingest(spark, landing, out, checkpoint, max_files_per_batch=1).awaitTermination()
    first = ingest.read_cases(spark, out).count()
    # a restart with nothing new changes nothing
    ingest.start_case_ingest(spark, landing, out, checkpoint).awaitTermination()
    assert ingest.read_cases(spark, out).count() == first
    _land(rows, landing, "encounter_id", 1)
    _land(rows, landing, "encounter_id", 2)  # copies of rows already loaded
    ingest.start_case_ingest(spark, landing, out, checkpoint).awaitTermination()

    got = ingest.read_cases(spark, out)
    want = jobs.cases_ingest(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    want_rejects = jobs.cases_ingest_rejects(spark, sf0001)
    got_rejects = ingest.read_case_rejects(spark, out)
    assert got_rejects.exceptAll(want_rejects).count() == 0
    assert want_rejects.exceptAll(got_rejects).count() == 0


def test_case_ingest_quarantines_bad_text(spark):
    landing, out, checkpoint = _runs(spark)
    # made-up case rows: one clean, one with an impossible time, one repeated
    cols = ("encounter_id bigint, encounter_date string, or_suite bigint, service string, "
            "cpt_code bigint, cpt_description string, booked_time_min bigint, or_schedule string, "
            "wheels_in string, start_time string, end_time string, wheels_out string")
    good = (1, "1/3/22", 1, "Podiatry", 28110, "Bunionectomy", 60, "1/3/22 7:00 AM",
            "1/3/22 7:05 AM", "1/3/22 7:20 AM", "1/3/22 8:00 AM", "1/3/22 8:10 AM")
    bad = (2, "1/3/22", 1, "Podiatry", 28110, "Bunionectomy", 60, "1/3/22 25:00 PM",
           "1/3/22 9:05 AM", "1/3/22 9:20 AM", "1/3/22 10:00 AM", "1/3/22 10:10 AM")
    spark.createDataFrame([good, bad], cols).write.parquet(os.path.join(landing, "a"))
    spark.createDataFrame([good], cols).write.mode("append").parquet(os.path.join(landing, "a"))
    ingest.start_case_ingest(spark, os.path.join(landing, "a"), out, checkpoint).awaitTermination()
    cases = ingest.read_cases(spark, out).collect()
    rejects = ingest.read_case_rejects(spark, out).collect()
    assert [r.encounter_id for r in cases] == [1]
    assert [(r.encounter_id, r.reason) for r in rejects] == [(2, "unparseable or_schedule")]


@pytest.mark.parametrize("full_every", [2, 50])
def test_daily_order_counts_match_batch(spark, sf0001, monkeypatch, full_every):
    monkeypatch.setattr(ingest, "FULL_EVERY", full_every)
    landing, out, checkpoint = _runs(spark)
    rows = read_table(spark, sf0001, "shop_orders")
    _land(rows, landing, "order_id", 1)
    ingest.start_daily_order_counts(spark, landing, out, checkpoint,
                                    max_files_per_batch=1).awaitTermination()
    _land(rows, landing, "order_id", 0)
    _land(rows, landing, "order_id", 2)
    _land(rows, landing, "order_id", 1)  # re-delivered orders count once
    ingest.start_daily_order_counts(spark, landing, out, checkpoint,
                                    max_files_per_batch=1).awaitTermination()
    got = ingest.read_daily_order_counts(spark, out)
    want = jobs.daily_order_volume(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_order_counts_without_a_whole_table_are_read_from_the_first_batch(spark, sf0001, monkeypatch):
    """A stream that saved no table of all dates at its earlier batches loses no dates later."""
    landing, out, checkpoint = _runs(spark)
    rows = read_table(spark, sf0001, "shop_orders")
    for part, every in ((0, 1000), (1, 1000), (2, 2)):
        monkeypatch.setattr(ingest, "FULL_EVERY", every)
        _land(rows, landing, "order_id", part)
        ingest.start_daily_order_counts(spark, landing, out, checkpoint, max_files_per_batch=1).awaitTermination()
        want = daily_order_volume(spark.read.parquet(landing))
        got = ingest.read_daily_order_counts(spark, out)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_case_ingest_replays_a_batch_that_failed_halfway(spark, sf0001, monkeypatch):
    from orchard.plans import schedule

    landing, out, checkpoint = _runs(spark)
    rows = read_table(spark, sf0001, "surgical_cases")
    for part in range(3):
        _land(rows, landing, "encounter_id", part)

    real = schedule.rejected_cases
    calls = {"n": 0}

    def fail_on_second_batch(batch):
        calls["n"] += 1
        if calls["n"] == 2:
            # the cases of this batch are written, its rejects are not: a crash halfway
            raise RuntimeError("simulated crash")
        return real(batch)

    monkeypatch.setattr(schedule, "rejected_cases", fail_on_second_batch)
    query = ingest.start_case_ingest(spark, landing, out, checkpoint, max_files_per_batch=1)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert calls["n"] == 2
    monkeypatch.setattr(schedule, "rejected_cases", real)
    ingest.start_case_ingest(spark, landing, out, checkpoint).awaitTermination()

    got, want = ingest.read_cases(spark, out), jobs.cases_ingest(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got_rejects = ingest.read_case_rejects(spark, out)
    want_rejects = jobs.cases_ingest_rejects(spark, sf0001)
    assert got_rejects.exceptAll(want_rejects).count() == 0
    assert want_rejects.exceptAll(got_rejects).count() == 0
