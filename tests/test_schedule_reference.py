"""Every schedule job against its DuckDB reference, on the table copy with odd rows."""

import os

import pytest

from orchard import jobs
from orchard.plans import schedule_reference_sql as ref
from reference import assert_same_rows

PAIRS = {
    "cases_ingest": ref.CASES_INGEST_SQL,
    "cases_enrich": ref.CASES_ENRICH_SQL,
    "case_gaps": ref.CASE_GAPS_SQL,
    "case_booking_variance": ref.CASE_BOOKING_VARIANCE_SQL,
    "room_time_by_service": ref.ROOM_TIME_BY_SERVICE_SQL,
    "room_time_by_procedure": ref.ROOM_TIME_BY_PROCEDURE_SQL,
    "late_totals": ref.LATE_TOTALS_SQL,
    "late_by_service": ref.LATE_BY_SERVICE_SQL,
    "overrun_by_suite": ref.OVERRUN_BY_SUITE_SQL,
    "first_case_lateness": ref.FIRST_CASE_LATENESS_SQL,
    "lateness_with_successor": ref.LATENESS_WITH_SUCCESSOR_SQL,
    "knock_on_lateness": ref.KNOCK_ON_LATENESS_SQL,
    "late_by_sequence": ref.LATE_BY_SEQUENCE_SQL,
    "end_of_day_by_suite": ref.END_OF_DAY_BY_SUITE_SQL,
    "end_of_day_overall": ref.END_OF_DAY_OVERALL_SQL,
    "end_of_day_procedure_end": ref.END_OF_DAY_PROCEDURE_END_SQL,
    "booking_variance_bins": ref.BOOKING_VARIANCE_BINS_SQL,
    "booking_variance_what_if": ref.BOOKING_VARIANCE_WHAT_IF_SQL,
    "turnaround_overall": ref.TURNAROUND_OVERALL_SQL,
    "turnaround_by_service": ref.TURNAROUND_BY_SERVICE_SQL,
    "turnaround_by_prior_late": ref.TURNAROUND_BY_PRIOR_LATE_SQL,
    "cases_per_day": ref.CASES_PER_DAY_SQL,
    "utilization_by_weekday": ref.UTILIZATION_BY_WEEKDAY_SQL,
    "utilization_by_suite": ref.UTILIZATION_BY_SUITE_SQL,
    "utilization_by_service": ref.UTILIZATION_BY_SERVICE_SQL,
    "utilization_by_service_suite": ref.UTILIZATION_BY_SERVICE_SUITE_SQL,
    "planned_gap_histogram": ref.PLANNED_GAP_HISTOGRAM_SQL,
    "planned_gap_by_service": ref.PLANNED_GAP_BY_SERVICE_SQL,
    "overlap_summary": ref.OVERLAP_SUMMARY_SQL,
    "overlap_cases": ref.OVERLAP_CASES_SQL,
    "required_gap": ref.REQUIRED_GAP_SQL,
    "booked_times_per_code": ref.BOOKED_TIMES_PER_CODE_SQL,
    "code_booking_detail": ref.CODE_BOOKING_DETAIL_SQL,
    "booked_vs_actual_by_code": ref.BOOKED_VS_ACTUAL_BY_CODE_SQL,
    "booked_vs_actual_by_service": ref.BOOKED_VS_ACTUAL_BY_SERVICE_SQL,
    "lateness_cooccurrence": ref.LATENESS_COOCCURRENCE_SQL,
    "lateness_successor_totals": ref.LATENESS_SUCCESSOR_TOTALS_SQL,
    "lateness_funnel": ref.LATENESS_FUNNEL_SQL,
    "late_counts_by_service": ref.LATE_COUNTS_BY_SERVICE_SQL,
    "late_counts_by_service_code": ref.LATE_COUNTS_BY_SERVICE_CODE_SQL,
    "case_box_stats": ref.CASE_BOX_STATS_SQL,
    "early_start_counts": ref.EARLY_START_COUNTS_SQL,
    "services_per_suite": ref.SERVICES_PER_SUITE_SQL,
    "suites_per_service": ref.SUITES_PER_SERVICE_SQL,
    "missing_workdays": ref.MISSING_WORKDAYS_SQL,
    "late_start_effect": ref.LATE_START_EFFECT_SQL,
    "buffer_what_if": ref.BUFFER_WHAT_IF_SQL,
    "rebook_from_history": ref.REBOOK_FROM_HISTORY_SQL,
    "turnaround_after_late": ref.TURNAROUND_AFTER_LATE_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_schedule_job_matches_reference(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, PAIRS[name])


def test_gaps_shuffle_no_fields_that_a_report_leaves_out(spark, sf0001):
    plan = jobs.turnaround_overall(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "turnaround_time_min" in plan and "_late" not in plan
