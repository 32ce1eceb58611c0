"""Reference SQL (DuckDB dialect) for the people behind the shop's customer rows."""

_BOUGHT = r"""
WITH who AS (
  SELECT customer_id, min(ROW(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)) AS w
  FROM shop_customers GROUP BY 1
), bought AS (
  SELECT order_id, w[1] AS customer_unique_id, w[2] AS prefix, w[3] AS city, w[4] AS state,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM shop_orders JOIN who USING (customer_id) WHERE ts IS NOT NULL
)
"""

CUSTOMER_HISTORY_SQL = r"""
WITH links AS (
  SELECT DISTINCT customer_unique_id, customer_id FROM shop_customers
), owned AS (
  SELECT customer_unique_id, order_id,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM links JOIN shop_orders USING (customer_id)
), orders AS (
  SELECT customer_unique_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM owned GROUP BY 1
), money AS (
  SELECT customer_unique_id, sum(price) AS total
  FROM (SELECT DISTINCT customer_unique_id, order_id FROM owned) JOIN shop_order_items USING (order_id) GROUP BY 1
), places AS (
  SELECT customer_unique_id, max(n) AS most FROM (
    SELECT l.customer_unique_id, l.customer_zip_code_prefix, count(*) AS n
    FROM (SELECT DISTINCT customer_unique_id, customer_zip_code_prefix, customer_id FROM shop_customers) l
    JOIN shop_orders USING (customer_id) GROUP BY 1, 2) GROUP BY 1
), people AS (
  SELECT customer_unique_id, count(*) AS customer_rows, count(DISTINCT customer_zip_code_prefix) AS zip_code_prefixes
  FROM shop_customers GROUP BY 1
)
SELECT p.customer_unique_id, customer_rows, zip_code_prefixes, coalesce(n, 0) AS order_count,
  coalesce(most, 0) AS most_orders_per_prefix, lo AS first_purchase, hi AS last_purchase,
  coalesce(total, 0.0) AS items_total
FROM people p LEFT JOIN orders USING (customer_unique_id) LEFT JOIN money USING (customer_unique_id)
LEFT JOIN places USING (customer_unique_id)
"""

# A stay is found by the gap between the ranks of an order among all and among those of its prefix.
CUSTOMER_ADDRESS_HISTORY_SQL = _BOUGHT + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id)
    - row_number() OVER (PARTITION BY customer_unique_id, prefix ORDER BY ts, order_id) AS island FROM bought
), stays AS (
  SELECT customer_unique_id, prefix, arg_min(ROW(city, state), ROW(ts, order_id)) AS place, min(ts) AS valid_from,
    min(ROW(ts, order_id)) AS first_order, count(*) AS order_count
  FROM ranked GROUP BY customer_unique_id, prefix, island
)
SELECT customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS stay_number, prefix AS customer_zip_code_prefix,
  place[1] AS customer_city, place[2] AS customer_state, valid_from, lead(valid_from) OVER w AS valid_to, order_count
FROM stays WINDOW w AS (PARTITION BY customer_unique_id ORDER BY first_order)
"""

PURCHASE_COHORTS_SQL = _BOUGHT + """
, months AS (
  SELECT customer_unique_id, CAST(date_trunc('month', ts) AS DATE) AS m,
    CAST(date_trunc('month', min(ts) OVER (PARTITION BY customer_unique_id)) AS DATE) AS c FROM bought
), cohorts AS (
  SELECT c, count(DISTINCT customer_unique_id) AS size FROM months GROUP BY 1
), grid AS (
  SELECT c, size, CAST(unnest(generate_series(c, (SELECT max(m) FROM months), INTERVAL 1 MONTH)) AS DATE) AS m FROM cohorts
)
SELECT c AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, any_value(size) AS cohort_size,
  count(DISTINCT customer_unique_id) AS active_people, count(customer_unique_id) AS order_count,
  count(DISTINCT customer_unique_id) / any_value(size) AS active_share
FROM grid LEFT JOIN months USING (c, m) GROUP BY c, m
"""
