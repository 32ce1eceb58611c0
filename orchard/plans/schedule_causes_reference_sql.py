"""Reference SQL (DuckDB dialect) for the causes of lateness, rebooking and staffing."""

from orchard.plans.schedule_reference_sql import CASES_WITH_GAPS_CTE

OVERRUN_PREDICTORS_SQL = CASES_WITH_GAPS_CTE + r"""
, named AS (
  SELECT *, lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS svc FROM enriched
), firsts AS (
  SELECT or_suite, encounter_date, started_late FROM enriched WHERE surgery_order_by_day = 1
), suites AS (
  SELECT or_suite, count(DISTINCT svc) > 1 AS shared FROM named GROUP BY 1
), placed AS (
  SELECT n.*, f.started_late AS first_late, s.shared FROM named n
  LEFT JOIN firsts f USING (or_suite, encounter_date) LEFT JOIN suites s USING (or_suite)
  WHERE minutes_over_schedule IS NOT NULL
), factors AS (
  SELECT 'service' AS factor, svc AS v, minutes_over_schedule AS y FROM placed
  UNION ALL SELECT 'or_suite', CAST(or_suite AS VARCHAR), minutes_over_schedule FROM placed
  UNION ALL SELECT 'cpt_code', CAST(cpt_code AS VARCHAR), minutes_over_schedule FROM placed
  UNION ALL SELECT 'first_case_started_late', CAST(first_late AS VARCHAR), minutes_over_schedule FROM placed
  UNION ALL SELECT 'suite_shared', CAST(shared AS VARCHAR), minutes_over_schedule FROM placed
), centred AS (
  SELECT factor, v, y - avg(y) OVER (PARTITION BY factor, v) AS dw, y - avg(y) OVER (PARTITION BY factor) AS ds
  FROM factors WHERE v IS NOT NULL
), sums AS (
  SELECT factor, count(*) AS n, count(DISTINCT v) AS group_count, sum(dw * dw) AS w, sum(ds * ds) AS s
  FROM centred GROUP BY 1
)
SELECT factor, n, group_count,
  CASE WHEN s > 0 THEN round(1 - w / s, 6) END AS explained_share,
  CASE WHEN s > 0 AND n > group_count THEN round(1 - (w / (n - group_count)) / (s / (n - 1)), 6) END AS adjusted_share
FROM sums
"""

DELAY_CAUSES_BY_SERVICE_SQL = CASES_WITH_GAPS_CTE + """
, parts AS (
  SELECT c.service, c.ended_late, c.minutes_over_schedule AS over_min,
    greatest(0, coalesce(date_sub('minute', c.or_schedule, p.wheels_out), 0)) AS busy,
    c.scheduled_to_wheels_in_min AS wait, c.wheels_in_to_wheels_out_min - c.booked_time_min AS longer,
    greatest(0, coalesce(date_sub('minute', n.or_schedule, c.wheels_out), 0)) AS passed
  FROM enriched c
  LEFT JOIN enriched p ON p.encounter_id = c.prior_encounter_id
  LEFT JOIN enriched n ON n.encounter_id = c.next_encounter_id
  WHERE c.minutes_over_schedule IS NOT NULL AND c.wheels_in IS NOT NULL
)
SELECT service, ended_late, count(*) AS case_count, CAST(sum(over_min) AS BIGINT) AS over_schedule_min,
  CAST(sum(busy) AS BIGINT) AS room_busy_min, CAST(sum(wait - busy) AS BIGINT) AS start_wait_min,
  CAST(sum(longer) AS BIGINT) AS over_booking_min, CAST(sum(passed) AS BIGINT) AS passed_on_min
FROM parts GROUP BY 1, 2
"""

REBOOKING_IMPACT_SQL = CASES_WITH_GAPS_CTE + """
, history AS (
  SELECT cpt_code, CAST(ceil(avg(wheels_in_to_wheels_out_min) / 15) * 15 AS BIGINT) AS suggested FROM g GROUP BY 1
), planned AS (
  SELECT 'booked' AS scenario, g.*, booked_time_min AS b FROM g
  UNION ALL
  SELECT 'suggested', g.*, coalesce(suggested, booked_time_min)
  FROM g LEFT JOIN history h ON h.cpt_code IS NOT DISTINCT FROM g.cpt_code
), ends AS (
  SELECT *, or_schedule + to_minutes(b) AS planned_end FROM planned
), days AS (
  SELECT scenario, date_sub('minute', max(planned_end), max(wheels_out)) AS diff
  FROM ends GROUP BY scenario, or_suite, encounter_date
)
SELECT e.scenario, CAST(sum(b) AS BIGINT) AS booked_min,
  count(*) FILTER (date_sub('minute', planned_end, wheels_out) > 5) AS ended_late,
  count(*) FILTER (date_sub('minute', planned_end, next_or_schedule) < 0) AS double_booked,
  (SELECT avg(diff) FROM days d WHERE d.scenario = e.scenario) AS avg_end_of_day_diff
FROM ends e GROUP BY 1
"""

# Counts the cases under way at every start within an hour, and at its beginning.
STAFFING_BY_HOUR_SQL = CASES_WITH_GAPS_CTE + """
, spans AS (
  SELECT 'planned' AS kind, or_schedule AS a, scheduled_end_time AS b FROM enriched
  UNION ALL SELECT 'actual', wheels_in, wheels_out FROM enriched
), inside AS (
  SELECT kind, h AS hour_start, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM spans WHERE a < b)
  WHERE h < b
), loads AS (
  SELECT x.hour_start, x.kind, x.a AS moment, count(*) AS under_way
  FROM (SELECT DISTINCT hour_start, kind, a FROM inside) x
  JOIN inside y ON y.hour_start = x.hour_start AND y.kind = x.kind AND y.a <= x.a AND x.a < y.b
  GROUP BY ALL
), peaks AS (
  SELECT hour_start, kind, max(under_way) AS peak FROM loads GROUP BY ALL
), totals AS (
  SELECT hour_start, kind, sum(date_sub('minute', a, b)) AS minutes FROM inside GROUP BY ALL
)
SELECT hour_start,
  CAST(coalesce(sum(minutes) FILTER (kind = 'planned'), 0) AS BIGINT) AS planned_min,
  CAST(coalesce(sum(minutes) FILTER (kind = 'actual'), 0) AS BIGINT) AS actual_min,
  coalesce(max(peak) FILTER (kind = 'planned'), 0) AS planned_peak,
  coalesce(max(peak) FILTER (kind = 'actual'), 0) AS actual_peak
FROM totals JOIN peaks USING (hour_start, kind) GROUP BY 1
"""
