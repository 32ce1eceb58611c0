"""Reference SQL (DuckDB dialect) for the sales jobs, used by the test-suite.

The unpivot is written as six UNION ALL branches that keep NULL amounts, an
independent formulation of the Spark `unpivot`.
"""

SALES_FACT_CTE = r"""
WITH o AS (
  SELECT w.*, CAST(try_strptime(regexp_extract(order_date, '^\d{4}-\d{2}-\d{2}'), '%Y-%m-%d') AS DATE)
           AS cleaned_date
  FROM wholesale_orders w
), lab AS (
  SELECT o.order_id, o.order_date, o.cleaned_date,
    CAST(date_trunc('quarter', o.cleaned_date) AS DATE) AS order_quarter,
    CAST(date_trunc('month', o.cleaned_date) AS DATE) AS order_month,
    o.channel_id, c.channel_description, o.customer_type_id, t.customer_type,
    o.fresh, o.milk, o.grocery, o.frozen, o.detergents_paper, o.delicatessen
  FROM o LEFT JOIN order_channels c ON c.channel_id = o.channel_id
         LEFT JOIN customer_types t ON t.customer_type_id = o.customer_type_id
), fact AS (
  SELECT order_id, order_date, cleaned_date, order_quarter, order_month, channel_id,
         channel_description, customer_type_id, customer_type, 'Fresh' AS category, fresh AS sales FROM lab
  UNION ALL SELECT order_id, order_date, cleaned_date, order_quarter, order_month, channel_id,
         channel_description, customer_type_id, customer_type, 'Milk', milk FROM lab
  UNION ALL SELECT order_id, order_date, cleaned_date, order_quarter, order_month, channel_id,
         channel_description, customer_type_id, customer_type, 'Grocery', grocery FROM lab
  UNION ALL SELECT order_id, order_date, cleaned_date, order_quarter, order_month, channel_id,
         channel_description, customer_type_id, customer_type, 'Frozen', frozen FROM lab
  UNION ALL SELECT order_id, order_date, cleaned_date, order_quarter, order_month, channel_id,
         channel_description, customer_type_id, customer_type, 'Detergents_Paper', detergents_paper FROM lab
  UNION ALL SELECT order_id, order_date, cleaned_date, order_quarter, order_month, channel_id,
         channel_description, customer_type_id, customer_type, 'Delicatessen', delicatessen FROM lab
)
"""

SALES_FACT_BUILD_SQL = SALES_FACT_CTE + "SELECT * FROM fact"

SALES_BY_QUARTER_CATEGORY_TYPE_SQL = SALES_FACT_CTE + """
SELECT order_quarter, category, customer_type, sum(sales) AS total_sales, count(*) AS fact_rows
FROM fact GROUP BY order_quarter, category, customer_type
"""

SALES_ROLLUP_SQL = SALES_FACT_CTE + """
SELECT order_quarter, category, channel_description, customer_type,
  CAST(GROUPING(order_quarter, category, channel_description, customer_type) AS INTEGER) AS grouping_id,
  sum(sales) AS total_sales, count(*) AS fact_rows
FROM fact GROUP BY CUBE (order_quarter, category, channel_description, customer_type)
"""

SALES_QUARTER_CHANGE_SQL = SALES_FACT_CTE + """
, q AS (
  SELECT channel_description, category, order_quarter, sum(sales) AS total_sales
  FROM fact WHERE order_quarter IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.channel_description, a.category, a.order_quarter, a.total_sales,
  b.total_sales AS prior_sales, a.total_sales - b.total_sales AS change,
  CASE WHEN b.total_sales <> 0
       THEN CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END
    AS change_ratio
FROM q a LEFT JOIN q b
  ON a.channel_description IS NOT DISTINCT FROM b.channel_description
 AND a.category = b.category
 AND b.order_quarter = CAST(a.order_quarter - INTERVAL 3 MONTH AS DATE)
"""

LATEST_QUARTER_REVIEW_SQL = SALES_FACT_CTE + """
, q AS (
  SELECT date_trunc('quarter', max(cleaned_date)) AS q0, max(cleaned_date) AS last_date FROM fact
), spans AS (
  SELECT q0, CAST(q0 - INTERVAL 3 MONTH AS DATE) AS q1, CAST(q0 - INTERVAL 12 MONTH AS DATE) AS q4,
    date_diff('day', q0, last_date) + 1 AS n FROM q
), amounts AS (
  SELECT category, channel_description, customer_type,
    CASE WHEN order_quarter = q0 THEN coalesce(sales, 0) ELSE 0 END AS a,
    CASE WHEN order_quarter = q1 THEN coalesce(sales, 0) ELSE 0 END AS b,
    CASE WHEN order_quarter = q1 AND cleaned_date < q1 + CAST(n AS INTEGER) THEN coalesce(sales, 0) ELSE 0 END AS c,
    CASE WHEN order_quarter = q4 AND cleaned_date < q4 + CAST(n AS INTEGER) THEN coalesce(sales, 0) ELSE 0 END AS d
  FROM fact, spans WHERE order_quarter IN (q0, q1, q4)
), views AS (
  SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, a, b, c, d FROM amounts
  UNION ALL SELECT 'category', category, a, b, c, d FROM amounts
  UNION ALL SELECT 'channel_description', channel_description, a, b, c, d FROM amounts
  UNION ALL SELECT 'customer_type', customer_type, a, b, c, d FROM amounts
)
SELECT dimension, value, sum(a) AS latest_sales, sum(b) AS prior_sales, sum(c) AS prior_same_days,
  sum(d) AS year_ago_same_days, sum(a) - sum(c) AS change,
  CAST(sum(a) - sum(c) AS DOUBLE) / nullif((SELECT CAST(sum(a) - sum(c) AS DOUBLE) FROM amounts), 0) AS share_of_change
FROM views GROUP BY 1, 2
"""
