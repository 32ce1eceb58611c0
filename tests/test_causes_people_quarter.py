"""Causes of lateness, people and the latest quarter against DuckDB, and the laws between jobs."""

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard import jobs
from orchard.plans import people_reference_sql as people_sql
from orchard.plans import sales_reference_sql as sales_sql
from orchard.plans import schedule_causes, schedule_causes_reference_sql as causes_sql
from orchard.plans import schedule_reference_sql as schedule_sql
from orchard.plans import people, sales
from orchard.sources.tables import read_table
from reference import assert_same_rows

PAIRS = {
    "overrun_predictors": causes_sql.OVERRUN_PREDICTORS_SQL,
    "delay_causes_by_service": causes_sql.DELAY_CAUSES_BY_SERVICE_SQL,
    "rebooking_impact": causes_sql.REBOOKING_IMPACT_SQL,
    "staffing_by_hour": causes_sql.STAFFING_BY_HOUR_SQL,
    "schedule_report_job": schedule_sql.BOOKED_VS_ACTUAL_BY_CODE_SQL,
    "latest_quarter_review": sales_sql.LATEST_QUARTER_REVIEW_SQL,
    "customer_history": people_sql.CUSTOMER_HISTORY_SQL,
    "customer_address_history": people_sql.CUSTOMER_ADDRESS_HISTORY_SQL,
    "purchase_cohorts": people_sql.PURCHASE_COHORTS_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert assert_same_rows(getattr(jobs, name)(spark, path), path, PAIRS[name]) > 0


def test_laws_between_schedule_jobs(spark, sf001):
    booked, suggested = sorted(jobs.rebooking_impact(spark, sf001).collect())
    (as_is,) = jobs.buffer_what_if(spark, sf001).where("buffer_minutes = 0").collect()
    assert booked.double_booked == jobs.overlap_cases(spark, sf001).count()
    assert booked.avg_end_of_day_diff == pytest.approx(as_is.avg_end_of_day_diff)
    assert booked.ended_late == as_is.ended_late != suggested.ended_late
    parts = jobs.delay_causes_by_service(spark, sf001).where(
        "room_busy_min + start_wait_min + over_booking_min != over_schedule_min")
    assert parts.count() == 0


def test_report_job_runs_again_without_doubling(spark, sf0001):
    first, second = (jobs.schedule_report_job(spark, sf0001) for _ in range(2))
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
    assert first.agg(F.sum("case_count")).first()[0] == jobs.cases_ingest(spark, sf0001).count()


def test_shares_do_not_suffer_from_a_distant_mean(spark):
    draw = np.random.default_rng(4)
    groups = draw.integers(0, 5, 3000)
    y = groups * 0.3 + draw.normal(size=3000)
    within = sum(((y[groups == g] - y[groups == g].mean()) ** 2).sum() for g in range(5))
    total = ((y - y.mean()) ** 2).sum()
    want = 1 - within / total, 1 - (within / 2995) / (total / 2999)
    rows = [("f", str(g), float(v) + 1e9) for g, v in zip(groups, y)] + [("same", "a", 1e9 + 0.1)] * 3 + [("lone", str(i), float(i)) for i in range(4)]
    got = {r.factor: r for r in schedule_causes.group_shares(
        spark.createDataFrame(rows, "factor string, group_value string, y double"), "y").collect()}
    assert (got["f"].explained_share, got["f"].adjusted_share) == pytest.approx(want, abs=2e-6)
    assert got["same"].explained_share is got["same"].adjusted_share is None
    assert (got["lone"].explained_share, got["lone"].adjusted_share) == (1.0, None)


def test_overrun_predictors_read_the_cases_once(spark):
    """Made-up cases: a service known only from a case without times, blanks, nulls and a repeated row."""
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    day = date(2024, 1, 2)
    rows = [(1, day, 1, 1, 10, "Eyes", 4), (1, day, 2, 0, 11, " eyes\t", 8), (1, day, 2, 0, 11, " eyes\t", 8),
            (2, day, 1, 0, 10, "Eyes", -2), (2, day, 2, 0, None, None, 0), (2, day, 3, 0, 11, "Feet", None),
            (None, day, 1, 1, 12, "", 30), (3, None, 1, 0, 12, "Feet", 6)]
    cases = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(counted),
        "or_suite bigint, encounter_date date, surgery_order_by_day int, started_late int, cpt_code bigint, service string, minutes_over_schedule bigint")
    got = {r.factor: tuple(r)[1:] for r in schedule_causes.overrun_predictors(cases).collect()}
    assert read.value == len(rows)
    assert {factor: row[:2] for factor, row in got.items()} == {
        "service": (6, 3), "or_suite": (6, 3), "cpt_code": (6, 3), "first_case_started_late": (7, 2), "suite_shared": (6, 2)}
    for factor, groups in {"or_suite": [[4, 8, 8], [-2, 0], [6]], "first_case_started_late": [[4, 8, 8, 30], [-2, 0, 6]],
                           "suite_shared": [[4, 8, 8, 6], [-2, 0]]}.items():
        every = np.concatenate(groups)
        within, total = sum(np.var(g) * len(g) for g in groups), np.var(every) * len(every)
        spare = len(every) - len(groups)
        assert got[factor][2:] == pytest.approx((1 - within / total, 1 - within / spare / (total / (len(every) - 1))), abs=1e-6)


def test_moving_back_begins_a_new_stay(spark):
    """Made-up shop rows: one person orders from two places in turn, another never orders."""
    customers = spark.createDataFrame(
        [(c, p, z, "town", "ST") for c, p, z in [("a", "P", "01"), ("b", "P", "02"), ("c", "P", "01"), ("d", "Q", "03"), ("a", "P", "01")]],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    orders = spark.createDataFrame(
        [("1", "a", "2024-01-31 10:00:00"), ("2", "b", "2024-02-01 10:00:00"), ("3", "c", "2024-04-01 10:00:00"), ("4", "c", "bad"), ("5", "x", "2024-01-01 00:00:00")],
        "order_id string, customer_id string, order_purchase_timestamp string")
    items = spark.createDataFrame([("1", 2.5), ("1", 2.5), ("4", 1.0)], "order_id string, price double")
    stays = people.customer_address_history(orders, customers).orderBy("stay_number").collect()
    assert [(s.stay_number, s.customer_zip_code_prefix, s.order_count) for s in stays] == [(1, "01", 1), (2, "02", 1), (3, "01", 1)]
    assert [s.valid_to for s in stays] == [stays[1].valid_from, stays[2].valid_from, None]
    history = {r.customer_unique_id: r for r in people.customer_history(customers, orders, items).collect()}
    assert tuple(history["P"])[1:5] + (history["P"].items_total,) == (4, 2, 4, 3, 6.0)
    assert tuple(history["Q"])[1:] == (1, 1, 0, 0, None, None, 0.0)
    cohorts = people.purchase_cohorts(orders, customers).orderBy("months_since").collect()
    assert [(c.months_since, c.cohort_size, c.active_people) for c in cohorts] == [(0, 1, 1), (1, 1, 1), (2, 1, 0), (3, 1, 1)]


def test_empty_inputs(spark, sf0001):
    cases = jobs.cases_enrich(spark, sf0001).limit(0)
    assert [(r.n, r.explained_share) for r in schedule_causes.overrun_predictors(cases).collect()] == [(0, None)] * 5
    gaps = cases.withColumn("next_or_schedule", F.col("or_schedule"))
    assert [tuple(r)[1:] for r in schedule_causes.rebooking_impact(gaps).collect()] == [(None, 0, 0, None)] * 2
    fact = sales.sales_fact(*(read_table(spark, sf0001, t) for t in ("wholesale_orders", "order_channels", "customer_types")))
    assert sales.latest_quarter_review(fact.where("cleaned_date is null")).count() == 0
