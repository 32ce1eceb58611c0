"""DuckDB SQL stating what the grid-level series jobs return for the default
series table (stock_prices), over views named after the input tables.

Tests compare the Spark jobs with these statements; the fitted models have no
SQL form and are checked against direct least squares instead.
"""

_GRID = """
WITH obs AS (
    SELECT DISTINCT ON (watchlist_id, ts)
           watchlist_id AS series_key, CAST(ts AS TIMESTAMP) AS ts,
           CAST(company_a AS DOUBLE) AS o1, CAST(company_b AS DOUBLE) AS o2,
           CAST(company_c AS DOUBLE) AS o3
    FROM stock_prices
),
bounds AS (
    SELECT series_key, min(ts) AS lo, max(ts) AS hi FROM obs GROUP BY series_key
),
periods AS (
    SELECT series_key, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS ts FROM bounds
),
placed AS (
    SELECT p.series_key, p.ts, o.o1, o.o2, o.o3
    FROM periods p LEFT JOIN obs o USING (series_key, ts)
),
grid AS (
    SELECT series_key, ts,
           coalesce(o1, last_value(o1 IGNORE NULLS) OVER upto, first_value(o1 IGNORE NULLS) OVER whole) AS v1,
           coalesce(o2, last_value(o2 IGNORE NULLS) OVER upto, first_value(o2 IGNORE NULLS) OVER whole) AS v2,
           coalesce(o3, last_value(o3 IGNORE NULLS) OVER upto, first_value(o3 IGNORE NULLS) OVER whole) AS v3,
           o1, o2, o3,
           row_number() OVER (PARTITION BY series_key ORDER BY ts) AS rn,
           count(*) OVER (PARTITION BY series_key) AS periods
    FROM placed
    WINDOW upto AS (PARTITION BY series_key ORDER BY ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           whole AS (PARTITION BY series_key ORDER BY ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
"""

SERIES_GRID_SQL = _GRID + """
SELECT series_key, ts, v1, v2, v3,
       CAST((o1 IS NULL AND v1 IS NOT NULL)::INT + (o2 IS NULL AND v2 IS NOT NULL)::INT
            + (o3 IS NULL AND v3 IS NOT NULL)::INT AS INTEGER) AS filled
FROM grid
"""

HOLDOUT_SPLIT_SQL = _GRID + """
SELECT series_key, ts, v1, v2, v3,
       CASE WHEN rn > periods - 7 THEN 'test' ELSE 'train' END AS split
FROM grid
"""

SERIES_CORRELATION_SQL = _GRID + """
, stats AS (
    SELECT series_key, count(*) AS n,
           corr(v1, v2) AS c12, corr(v1, v3) AS c13, corr(v2, v3) AS c23,
           stddev_pop(v1) AS s1, stddev_pop(v2) AS s2, stddev_pop(v3) AS s3
    FROM grid GROUP BY series_key
)
SELECT series_key, 'company_a' AS variable_a, 'company_b' AS variable_b,
       CASE WHEN s1 > 0 AND s2 > 0 THEN c12 END AS corr, n FROM stats
UNION ALL
SELECT series_key, 'company_a', 'company_c', CASE WHEN s1 > 0 AND s3 > 0 THEN c13 END, n FROM stats
UNION ALL
SELECT series_key, 'company_b', 'company_c', CASE WHEN s2 > 0 AND s3 > 0 THEN c23 END, n FROM stats
"""

LAGGED_SERIES_SQL = _GRID + """
, long AS (
    SELECT series_key, ts, 'company_a' AS variable, v1 AS value FROM grid
    UNION ALL SELECT series_key, ts, 'company_b', v2 FROM grid
    UNION ALL SELECT series_key, ts, 'company_c', v3 FROM grid
),
lagged AS (
    SELECT series_key, ts, variable, value,
           list_value(
               lag(value, 1) OVER w, lag(value, 2) OVER w, lag(value, 3) OVER w,
               lag(value, 4) OVER w, lag(value, 5) OVER w, lag(value, 6) OVER w,
               lag(value, 7) OVER w, lag(value, 8) OVER w, lag(value, 9) OVER w,
               lag(value, 10) OVER w, lag(value, 11) OVER w, lag(value, 12) OVER w,
               lag(value, 13) OVER w) AS l
    FROM long
    WINDOW w AS (PARTITION BY series_key, variable ORDER BY ts)
)
SELECT series_key, ts, variable, value,
       value - l[1] AS diff,
       l[1:12] AS lags,
       list_transform(range(1, 13), lambda i: l[i] - l[i + 1]) AS diff_lags
FROM lagged
"""
