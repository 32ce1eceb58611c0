"""Reference SQL (DuckDB dialect) for the schedule jobs, used by the test-suite.

Each constant states what one job returns, written independently of the Spark
plan: neighbours come from a self-join on the neighbour id instead of `lead`,
quantiles from DuckDB's `quantile_cont`.  The input is the raw export registered
as a view named ``surgical_cases``.
"""

# Typed cases (accepted rows), enriched, with successor gaps, as common table expressions.
CASES_WITH_GAPS_CTE = r"""
WITH raw AS (
  SELECT DISTINCT encounter_id, encounter_date, or_suite, service, cpt_code, cpt_description,
         booked_time_min, or_schedule, wheels_in, start_time, end_time, wheels_out
  FROM surgical_cases
), txt AS (
  SELECT *,
    CASE WHEN regexp_matches(encounter_date, '^\s*$') THEN NULL ELSE encounter_date END AS t_date,
    CASE WHEN regexp_matches(or_schedule, '^\s*$') THEN NULL ELSE or_schedule END AS t_sched,
    CASE WHEN regexp_matches(wheels_in, '^\s*$') THEN NULL ELSE wheels_in END AS t_in,
    CASE WHEN regexp_matches(start_time, '^\s*$') THEN NULL ELSE start_time END AS t_start,
    CASE WHEN regexp_matches(end_time, '^\s*$') THEN NULL ELSE end_time END AS t_end,
    CASE WHEN regexp_matches(wheels_out, '^\s*$') THEN NULL ELSE wheels_out END AS t_out
  FROM raw
), parsed AS (
  SELECT *,
    CAST(try_strptime(t_date, '%m/%d/%y') AS DATE) AS p_date,
    try_strptime(t_sched, '%m/%d/%y %I:%M %p') AS p_sched,
    try_strptime(t_in, '%m/%d/%y %I:%M %p') AS p_in,
    try_strptime(t_start, '%m/%d/%y %I:%M %p') AS p_start,
    try_strptime(t_end, '%m/%d/%y %I:%M %p') AS p_end,
    try_strptime(t_out, '%m/%d/%y %I:%M %p') AS p_out
  FROM txt
), cases AS (
  SELECT encounter_id, p_date AS encounter_date, or_suite, service, cpt_code, cpt_description,
         booked_time_min, p_sched AS or_schedule, p_in AS wheels_in, p_start AS start_time,
         p_end AS end_time, p_out AS wheels_out
  FROM parsed
  WHERE NOT ((t_date IS NOT NULL AND p_date IS NULL) OR (t_sched IS NOT NULL AND p_sched IS NULL)
          OR (t_in IS NOT NULL AND p_in IS NULL) OR (t_start IS NOT NULL AND p_start IS NULL)
          OR (t_end IS NOT NULL AND p_end IS NULL) OR (t_out IS NOT NULL AND p_out IS NULL))
), e0 AS (
  SELECT *,
    CAST(dayofweek(encounter_date) AS INTEGER) AS day_of_week,
    or_schedule + to_minutes(booked_time_min) AS scheduled_end_time,
    date_sub('minute', or_schedule, wheels_in) AS scheduled_to_wheels_in_min,
    date_sub('minute', or_schedule, start_time) AS or_schedule_to_start_min,
    date_sub('minute', wheels_in, start_time) AS wheels_in_to_start_min,
    date_sub('minute', start_time, end_time) AS start_to_end_min,
    date_sub('minute', end_time, wheels_out) AS end_to_wheels_out_min,
    date_sub('minute', wheels_in, wheels_out) AS wheels_in_to_wheels_out_min,
    date_sub('minute', or_schedule, wheels_out) AS scheduled_to_wheels_out_min
  FROM cases
), e1 AS (
  SELECT *, date_sub('minute', scheduled_end_time, wheels_out) AS minutes_over_schedule FROM e0
), enriched AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS surgery_order_by_day,
    lead(encounter_id) OVER w AS next_encounter_id,
    lag(encounter_id) OVER w AS prior_encounter_id,
    CASE WHEN scheduled_to_wheels_in_min > 5 THEN 1 ELSE 0 END AS started_late,
    CASE WHEN minutes_over_schedule > 5 THEN 1 ELSE 0 END AS ended_late
  FROM e1
  WINDOW w AS (PARTITION BY or_suite, encounter_date ORDER BY start_time ASC NULLS FIRST, encounter_id)
), g AS (
  SELECT c.*,
    COALESCE(n.started_late, 0) AS next_started_late,
    COALESCE(n.ended_late, 0) AS next_ended_late,
    date_sub('minute', c.wheels_out, n.wheels_in) AS turnaround_time_min,
    date_sub('minute', c.wheels_out, n.or_schedule) AS time_to_next_scheduled_case_min,
    date_sub('minute', c.scheduled_end_time, n.or_schedule) AS scheduled_min_to_next_encounter,
    n.or_schedule AS next_or_schedule,
    p.ended_late AS prior_ended_late,
    CASE WHEN p.service <> 'Ophthalmology' THEN p.ended_late END AS prior_kept_ended_late
  FROM enriched c
  LEFT JOIN enriched n ON n.encounter_id = c.next_encounter_id
  LEFT JOIN enriched p ON p.encounter_id = c.prior_encounter_id
)
"""

CASES_INGEST_SQL = CASES_WITH_GAPS_CTE + """
SELECT encounter_id, encounter_date, or_suite, service, cpt_code, cpt_description, booked_time_min,
       or_schedule, wheels_in, start_time, end_time, wheels_out
FROM cases
"""

CASES_ENRICH_SQL = CASES_WITH_GAPS_CTE + """
SELECT encounter_id, encounter_date, or_suite, service, cpt_code, cpt_description, booked_time_min,
       or_schedule, wheels_in, start_time, end_time, wheels_out, day_of_week, scheduled_end_time,
       scheduled_to_wheels_in_min, or_schedule_to_start_min, wheels_in_to_start_min,
       start_to_end_min, end_to_wheels_out_min, wheels_in_to_wheels_out_min,
       scheduled_to_wheels_out_min, minutes_over_schedule, surgery_order_by_day,
       next_encounter_id, prior_encounter_id, started_late, ended_late
FROM enriched
"""

CASE_GAPS_SQL = CASES_WITH_GAPS_CTE + """
SELECT encounter_id, next_started_late, next_ended_late, turnaround_time_min,
       time_to_next_scheduled_case_min, scheduled_min_to_next_encounter
FROM g
"""

CASE_BOOKING_VARIANCE_SQL = CASES_WITH_GAPS_CTE + """
SELECT encounter_id,
  booked_time_min - start_to_end_min AS surgical_time_vs_booked,
  CASE WHEN booked_time_min - start_to_end_min < 0 THEN 1 ELSE 0 END AS has_surgery_over_booked_time,
  booked_time_min - wheels_in_to_wheels_out_min AS in_room_time_vs_booked,
  CASE WHEN booked_time_min - wheels_in_to_wheels_out_min < 0 THEN 1 ELSE 0 END
    AS has_in_room_time_over_booked_time
FROM enriched
"""

ROOM_TIME_BY_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, avg(wheels_in_to_wheels_out_min) AS avg_surgery_time FROM g GROUP BY service
"""

ROOM_TIME_BY_PROCEDURE_SQL = CASES_WITH_GAPS_CTE + """
SELECT cpt_description, avg(wheels_in_to_wheels_out_min) AS avg_surgery_time
FROM g WHERE service = 'Ophthalmology' GROUP BY cpt_description
"""

LATE_TOTALS_SQL = CASES_WITH_GAPS_CTE + """
SELECT count(*) AS case_count, count_if(started_late = 1) AS started_late,
       count_if(ended_late = 1) AS ended_late,
       count_if(started_late = 1 AND ended_late = 1) AS both_late
FROM g
"""

LATE_BY_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, count_if(ended_late = 1) AS ended_late, count(*) AS total_surgeries,
       avg(minutes_over_schedule) AS avg_late_time
FROM g GROUP BY service
"""

OVERRUN_BY_SUITE_SQL = CASES_WITH_GAPS_CTE + """
SELECT or_suite, avg(minutes_over_schedule) AS avg_min_over_schedule, count(*) AS num_encounters
FROM g GROUP BY or_suite
"""

FIRST_CASE_LATENESS_SQL = CASES_WITH_GAPS_CTE + """
SELECT ended_late, count(*) AS case_count FROM g WHERE surgery_order_by_day = 1 GROUP BY ended_late
"""

LATENESS_WITH_SUCCESSOR_SQL = CASES_WITH_GAPS_CTE + """
SELECT ended_late, count(*) AS case_count FROM g WHERE next_encounter_id IS NOT NULL GROUP BY ended_late
"""

KNOCK_ON_LATENESS_SQL = CASES_WITH_GAPS_CTE + """
SELECT count_if(next_started_late = 1) AS next_started_late,
       count_if(next_ended_late = 1) AS next_ended_late,
       count_if(next_started_late = 1 AND next_ended_late = 1) AS next_both_late
FROM g WHERE ended_late = 1 AND next_encounter_id IS NOT NULL
"""

LATE_BY_SEQUENCE_SQL = CASES_WITH_GAPS_CTE + """
SELECT surgery_order_by_day, count_if(started_late = 1) AS started_late,
       count_if(ended_late = 1) AS ended_late,
       count_if(started_late = 1 AND ended_late = 1) AS both_late, count(*) AS num_encounters
FROM g WHERE service <> 'Ophthalmology' GROUP BY surgery_order_by_day
"""

END_OF_DAY_BY_SUITE_SQL = CASES_WITH_GAPS_CTE + """
SELECT or_suite, avg(d) AS avg_end_of_day_diff FROM (
  SELECT or_suite, date_sub('minute', max(scheduled_end_time), max(wheels_out)) AS d
  FROM g WHERE service <> 'Ophthalmology' GROUP BY encounter_date, or_suite
) GROUP BY or_suite
"""

END_OF_DAY_OVERALL_SQL = CASES_WITH_GAPS_CTE + """
SELECT avg(d) AS avg_end_of_day_diff FROM (
  SELECT date_sub('minute', max(scheduled_end_time), max(wheels_out)) AS d
  FROM g WHERE service <> 'Ophthalmology' GROUP BY encounter_date, or_suite
)
"""

END_OF_DAY_PROCEDURE_END_SQL = CASES_WITH_GAPS_CTE + """
SELECT avg(d) AS avg_end_of_day_diff FROM (
  SELECT date_sub('minute', max(scheduled_end_time), max(end_time)) AS d
  FROM g GROUP BY encounter_date, or_suite
)
"""

_BINS = """
  CASE WHEN d < -10 THEN 'Over 10 min late' WHEN d < -5 THEN '5-10 min late'
       WHEN d < 0 THEN '0-5 min late' WHEN d = 0 THEN 'On time' WHEN d < 5 THEN '0-5 min early'
       WHEN d <= 10 THEN '5-10 min early' WHEN d > 10 THEN 'Over 10 min early' END
"""

BOOKING_VARIANCE_BINS_SQL = CASES_WITH_GAPS_CTE + f"""
SELECT {_BINS} AS actual_vs_booked, count(*) AS num_surgeries FROM (
  SELECT booked_time_min - wheels_in_to_wheels_out_min AS d FROM g WHERE service <> 'Ophthalmology'
) GROUP BY 1
"""

BOOKING_VARIANCE_WHAT_IF_SQL = CASES_WITH_GAPS_CTE + f"""
SELECT {_BINS} AS actual_vs_booked, count(*) AS num_surgeries FROM (
  SELECT CASE WHEN cpt_code IN (28110, 27445, 27130) THEN 150
              WHEN cpt_code IN (28055, 28285) THEN 90 ELSE booked_time_min END
         - wheels_in_to_wheels_out_min AS d
  FROM g WHERE service <> 'Ophthalmology'
) GROUP BY 1
"""

TURNAROUND_OVERALL_SQL = CASES_WITH_GAPS_CTE + """
SELECT avg(turnaround_time_min) AS avg_turnaround_min FROM g WHERE service <> 'Ophthalmology'
"""

TURNAROUND_BY_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, avg(turnaround_time_min) AS avg_turnaround_min FROM g GROUP BY service
"""

TURNAROUND_BY_PRIOR_LATE_SQL = CASES_WITH_GAPS_CTE + """
SELECT CAST(prior_kept_ended_late AS INTEGER) AS prior_ended_late,
       avg(turnaround_time_min) AS avg_turnaround_min
FROM g GROUP BY 1
"""

CASES_PER_DAY_SQL = CASES_WITH_GAPS_CTE + """
SELECT encounter_date, day_of_week, count(*) AS surgeries FROM g GROUP BY encounter_date, day_of_week
"""


def _utilization_sql(keys: str) -> str:
    return CASES_WITH_GAPS_CTE + f"""
SELECT {keys}, count(*) AS total_surgeries,
  CAST(count(*) // count(DISTINCT encounter_date) AS BIGINT) AS avg_surgeries_per_day,
  avg(booked_time_min) AS avg_booked_time_min, avg(start_to_end_min) AS avg_surgical_time_min,
  avg(wheels_in_to_wheels_out_min) AS avg_in_room_time_min,
  avg(wheels_in_to_wheels_out_min) - avg(booked_time_min) AS avg_time_over_booked_min,
  CAST(sum(booked_time_min) AS BIGINT) AS total_booked_time_min,
  min(or_schedule) AS first_case, max(or_schedule) AS last_case
FROM g GROUP BY {keys}
"""


UTILIZATION_BY_WEEKDAY_SQL = _utilization_sql("day_of_week")
UTILIZATION_BY_SUITE_SQL = _utilization_sql("or_suite")
UTILIZATION_BY_SERVICE_SQL = _utilization_sql("service")

UTILIZATION_BY_SERVICE_SUITE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, or_suite, count(*) AS total_surgeries,
  CAST(count(*) // count(DISTINCT encounter_date) AS BIGINT) AS avg_surgeries_per_day,
  avg(booked_time_min) AS avg_booked_time_min,
  avg(wheels_in_to_wheels_out_min) AS avg_in_room_time_min,
  avg(wheels_in_to_wheels_out_min) - avg(booked_time_min) AS avg_time_over_booked_min,
  CAST(sum(booked_time_min) AS BIGINT) AS total_booked_time_min,
  CAST(sum(wheels_in_to_wheels_out_min) AS BIGINT) AS total_in_room_time_min
FROM g GROUP BY service, or_suite
"""

PLANNED_GAP_HISTOGRAM_SQL = CASES_WITH_GAPS_CTE + """
SELECT scheduled_min_to_next_encounter, count(*) AS case_count FROM g GROUP BY 1
"""

PLANNED_GAP_BY_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, scheduled_min_to_next_encounter, count(*) AS case_count FROM g GROUP BY 1, 2
"""

OVERLAP_SUMMARY_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, cpt_code, scheduled_min_to_next_encounter, count(*) AS case_count
FROM g WHERE scheduled_min_to_next_encounter < 0 GROUP BY 1, 2, 3
"""

OVERLAP_CASES_SQL = CASES_WITH_GAPS_CTE + """
SELECT encounter_id, or_schedule, booked_time_min, scheduled_end_time, service, or_suite,
       next_or_schedule, scheduled_min_to_next_encounter
FROM g WHERE scheduled_min_to_next_encounter < 0
"""

REQUIRED_GAP_SQL = CASES_WITH_GAPS_CTE + """
SELECT avg(turnaround_time_min) AS avg_required_time_between, count(*) AS case_count
FROM g WHERE next_or_schedule IS NOT NULL
"""

BOOKED_TIMES_PER_CODE_SQL = CASES_WITH_GAPS_CTE + """
SELECT cpt_code, count(DISTINCT booked_time_min) AS distinct_booked_times FROM g GROUP BY cpt_code
"""

CODE_BOOKING_DETAIL_SQL = CASES_WITH_GAPS_CTE + """
SELECT cpt_code, cpt_description, service, booked_time_min, count(*) AS case_count
FROM g WHERE cpt_code = 66982 GROUP BY 1, 2, 3, 4
"""

BOOKED_VS_ACTUAL_BY_CODE_SQL = CASES_WITH_GAPS_CTE + """
SELECT cpt_code, cpt_description, service, booked_time_min, count(*) AS case_count,
       avg(wheels_in_to_wheels_out_min) AS avg_in_room_time_min
FROM g GROUP BY 1, 2, 3, 4
"""

BOOKED_VS_ACTUAL_BY_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, booked_time_min, count(*) AS case_count,
       avg(wheels_in_to_wheels_out_min) AS avg_in_room_time_min
FROM g GROUP BY 1, 2
"""

LATENESS_COOCCURRENCE_SQL = CASES_WITH_GAPS_CTE + """
SELECT count_if(started_late = 1) AS started_late, count_if(ended_late = 1) AS ended_late,
  count_if(next_ended_late = 1) AS next_ended_late, count_if(next_started_late = 1) AS next_started_late,
  count_if(started_late = 1 AND next_ended_late = 1) AS started_late_and_next_ended_late,
  count_if(ended_late = 1 AND next_ended_late = 0) AS ended_late_and_next_not_ended_late,
  count_if(started_late = 1 AND ended_late = 1) AS started_and_ended_late,
  count_if(ended_late = 1 AND next_started_late = 1) AS ended_late_and_next_started_late,
  count_if(started_late = 1 AND ended_late = 1 AND next_started_late = 1)
    AS started_ended_and_next_started_late,
  count_if(started_late = 1 AND ended_late = 1 AND next_started_late = 1 AND next_ended_late = 1)
    AS all_four_late
FROM g
"""

LATENESS_SUCCESSOR_TOTALS_SQL = CASES_WITH_GAPS_CTE + """
SELECT count_if(started_late = 1) AS started_late, count_if(ended_late = 1) AS ended_late,
  count_if(ended_late = 1 AND next_encounter_id IS NOT NULL) AS ended_late_with_next_case,
  count_if(next_started_late = 1) AS next_started_late, count_if(next_ended_late = 1) AS next_ended_late,
  count_if(next_started_late = 1 AND next_ended_late = 1) AS next_start_end_both_late
FROM g
"""

LATENESS_FUNNEL_SQL = CASES_WITH_GAPS_CTE + """
SELECT count_if(started_late = 1) AS started_late,
  count_if(started_late = 1 AND ended_late = 1) AS started_and_ended_late,
  count_if(started_late = 1 AND ended_late = 1 AND next_started_late = 1)
    AS started_ended_and_next_started_late
FROM g WHERE next_encounter_id IS NOT NULL
"""

LATE_COUNTS_BY_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, count_if(started_late = 1) AS started_late, count_if(ended_late = 1) AS ended_late,
       count(*) AS total_surgeries
FROM g GROUP BY service
"""

LATE_COUNTS_BY_SERVICE_CODE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, cpt_code, count_if(started_late = 1) AS started_late,
       count_if(ended_late = 1) AS ended_late, count(*) AS total_surgeries
FROM g GROUP BY service, cpt_code
"""

CASE_BOX_STATS_SQL = CASES_WITH_GAPS_CTE + """
, long AS (
  SELECT 'by_suite' AS view, CAST(or_suite AS VARCHAR) AS group_value,
         CAST(minutes_over_schedule AS DOUBLE) AS v FROM g
  UNION ALL SELECT 'by_service', service, minutes_over_schedule FROM g
  UNION ALL SELECT 'by_code', CAST(cpt_code AS VARCHAR), minutes_over_schedule FROM g
  UNION ALL SELECT 'by_booked', CAST(booked_time_min AS VARCHAR), minutes_over_schedule FROM g
  UNION ALL SELECT 'by_started_late', CAST(started_late AS VARCHAR), minutes_over_schedule FROM g
  UNION ALL SELECT 'by_prior_ended_late', CAST(prior_ended_late AS VARCHAR), minutes_over_schedule FROM g
  UNION ALL SELECT 'room_by_booked', CAST(booked_time_min AS VARCHAR), wheels_in_to_wheels_out_min FROM g
), kept AS (
  SELECT * FROM long WHERE group_value IS NOT NULL AND v IS NOT NULL
), q AS (
  SELECT view, group_value, count(*) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM kept GROUP BY view, group_value
)
SELECT q.view, q.group_value, q.n, q.q1, q.median, q.q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM q JOIN kept USING (view, group_value)
GROUP BY q.view, q.group_value, q.n, q.q1, q.median, q.q3
"""

EARLY_START_COUNTS_SQL = CASES_WITH_GAPS_CTE + """
SELECT count_if(scheduled_to_wheels_in_min < 0) AS early_wheels_in,
       count_if(or_schedule_to_start_min < 0) AS early_start, count(*) AS case_count
FROM g
"""

SERVICES_PER_SUITE_SQL = CASES_WITH_GAPS_CTE + """
SELECT or_suite, count(DISTINCT service) AS service_count, count(*) AS case_count FROM g GROUP BY or_suite
"""

SUITES_PER_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
SELECT service, count(DISTINCT or_suite) AS suite_count, count(*) AS case_count FROM g GROUP BY service
"""

MISSING_WORKDAYS_SQL = CASES_WITH_GAPS_CTE + """
, span AS (SELECT min(encounter_date) AS lo, max(encounter_date) AS hi FROM g),
days AS (
  SELECT CAST(d AS DATE) AS missing_date
  FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE lo IS NOT NULL
)
SELECT missing_date, CAST(dayofweek(missing_date) AS INTEGER) AS day_of_week
FROM days
WHERE dayofweek(missing_date) BETWEEN 1 AND 5
  AND missing_date NOT IN (SELECT encounter_date FROM g WHERE encounter_date IS NOT NULL)
"""

LATE_START_EFFECT_SQL = CASES_WITH_GAPS_CTE + """
SELECT count_if(started_late = 1 AND next_encounter_id IS NOT NULL) AS late_start_cases,
  count_if(started_late = 1 AND next_encounter_id IS NOT NULL AND next_ended_late = 1)
    / nullif(count_if(started_late = 1 AND next_encounter_id IS NOT NULL), 0)::DOUBLE
    AS p_next_ended_late_given_started_late,
  CASE WHEN stddev_samp(x) * stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS delay_overrun_corr
FROM (
  SELECT *, CASE WHEN minutes_over_schedule IS NOT NULL THEN scheduled_to_wheels_in_min END AS x,
            CASE WHEN scheduled_to_wheels_in_min IS NOT NULL THEN minutes_over_schedule END AS y
  FROM g
)
"""

BUFFER_WHAT_IF_SQL = CASES_WITH_GAPS_CTE + """
, s AS (
  SELECT b.buffer_minutes, encounter_date, or_suite, wheels_in, wheels_out,
    or_schedule + to_minutes((surgery_order_by_day - 1) * b.buffer_minutes) AS sched,
    scheduled_end_time + to_minutes((surgery_order_by_day - 1) * b.buffer_minutes) AS send
  FROM g CROSS JOIN (VALUES (0), (15)) b(buffer_minutes)
), counts AS (
  SELECT buffer_minutes,
    count_if(date_sub('minute', sched, wheels_in) > 5) AS started_late,
    count_if(date_sub('minute', send, wheels_out) > 5) AS ended_late
  FROM s GROUP BY buffer_minutes
), eod AS (
  SELECT buffer_minutes, avg(d) AS avg_end_of_day_diff FROM (
    SELECT buffer_minutes, date_sub('minute', max(send), max(wheels_out)) AS d
    FROM s GROUP BY buffer_minutes, encounter_date, or_suite
  ) GROUP BY buffer_minutes
)
SELECT CAST(buffer_minutes AS INTEGER) AS buffer_minutes, started_late, ended_late, avg_end_of_day_diff
FROM counts JOIN eod USING (buffer_minutes)
"""

REBOOK_FROM_HISTORY_SQL = CASES_WITH_GAPS_CTE + """
SELECT cpt_code, count(*) AS case_count, count(wheels_in_to_wheels_out_min) AS room_cases,
  avg(wheels_in_to_wheels_out_min) AS avg_in_room_time_min,
  CAST(ceil(avg(wheels_in_to_wheels_out_min) / 15) * 15 AS BIGINT) AS suggested_booked_min
FROM g GROUP BY cpt_code
"""

TURNAROUND_AFTER_LATE_SQL = CASES_WITH_GAPS_CTE + """
, pops AS (
  SELECT ended_late, true AS breaks_included, turnaround_time_min AS t
  FROM g WHERE turnaround_time_min IS NOT NULL
  UNION ALL
  SELECT ended_late, false, turnaround_time_min
  FROM g WHERE turnaround_time_min IS NOT NULL AND scheduled_min_to_next_encounter < 75
)
SELECT ended_late, breaks_included, count(*) AS case_count, avg(t) AS avg_turnaround_min,
  quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) AS q3
FROM pops GROUP BY ended_late, breaks_included
"""
