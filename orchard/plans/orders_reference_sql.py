"""Reference SQL (DuckDB dialect) for the shop-order jobs, used by the test-suite."""

_PURCHASES = r"""
WITH p AS (
  SELECT order_id,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM shop_orders
)
"""

ORDER_DATE_RANGE_SQL = _PURCHASES + """
SELECT min(ts) AS earliest_purchase, max(ts) AS latest_purchase FROM p
"""

DAILY_ORDER_VOLUME_SQL = _PURCHASES + """
SELECT CAST(ts AS DATE) AS order_date, count(order_id) AS order_count
FROM p WHERE ts IS NOT NULL GROUP BY 1
"""

PEAK_ORDER_DAY_SQL = DAILY_ORDER_VOLUME_SQL + " ORDER BY order_count DESC, order_date LIMIT 1"

WEEKDAY_ORDER_VOLUME_SQL = _PURCHASES + """
SELECT CAST((dayofweek(ts) + 6) % 7 AS INTEGER) AS weekday, dayname(ts) AS weekday_name,
       count(order_id) AS order_count
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
"""

REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM shop_customers
WHERE customer_unique_id IN (
  SELECT customer_unique_id FROM shop_customers GROUP BY 1 HAVING count(*) > 1)
"""


def _ts(c: str) -> str:
    return (rf"CASE WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') "
            rf"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END AS {c}")


SHOP_ORDERS_LOAD_SQL = f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
  {_ts('order_purchase_timestamp')}, {_ts('order_approved_at')},
  {_ts('order_delivered_carrier_date')}, {_ts('order_delivered_customer_date')},
  {_ts('order_estimated_delivery_date')},
  (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.order_id) AS item_count,
  COALESCE((SELECT sum(price) FROM shop_order_items i WHERE i.order_id = o.order_id), 0.0)
    AS items_total
FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
"""

SHOP_REFERENCE_CHECK_SQL = """
SELECT 'order_customer' AS link, count(*) AS row_count,
       count(*) FILTER (WHERE c IS NULL) AS broken_rows, count(DISTINCT CASE WHEN c IS NULL THEN k END) AS broken_ids
FROM (SELECT o.customer_id AS k, c.customer_id AS c FROM shop_orders o
      LEFT JOIN (SELECT DISTINCT customer_id FROM shop_customers) c USING (customer_id))
UNION ALL
SELECT 'customer_order', count(*), count(*) FILTER (WHERE c IS NULL), count(DISTINCT CASE WHEN c IS NULL THEN k END)
FROM (SELECT o.customer_id AS k, c.customer_id AS c FROM shop_customers o
      LEFT JOIN (SELECT DISTINCT customer_id FROM shop_orders) c USING (customer_id))
UNION ALL
SELECT 'item_order', count(*), count(*) FILTER (WHERE c IS NULL), count(DISTINCT CASE WHEN c IS NULL THEN k END)
FROM (SELECT o.order_id AS k, c.order_id AS c FROM shop_order_items o
      LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) c USING (order_id))
UNION ALL
SELECT 'order_item', count(*), count(*) FILTER (WHERE c IS NULL), count(DISTINCT CASE WHEN c IS NULL THEN k END)
FROM (SELECT o.order_id AS k, c.order_id AS c FROM shop_orders o
      LEFT JOIN (SELECT DISTINCT order_id FROM shop_order_items) c USING (order_id))
"""
