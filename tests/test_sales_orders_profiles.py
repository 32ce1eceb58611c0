"""Sales, shop-order and profile jobs against DuckDB reference SQL, plus their laws."""

import os

import pytest
from pyspark.sql import functions as F

from orchard import jobs
from orchard.operators import profiling_reference_sql as pref
from orchard.plans import orders_reference_sql as oref
from orchard.plans import sales_reference_sql as sref
from reference import assert_same_rows, duckdb_rows

PAIRS = {
    "sales_fact_build": sref.SALES_FACT_BUILD_SQL,
    "sales_by_quarter_category_type": sref.SALES_BY_QUARTER_CATEGORY_TYPE_SQL,
    "sales_rollup": sref.SALES_ROLLUP_SQL,
    "sales_quarter_change": sref.SALES_QUARTER_CHANGE_SQL,
    "order_date_range": oref.ORDER_DATE_RANGE_SQL,
    "daily_order_volume": oref.DAILY_ORDER_VOLUME_SQL,
    "peak_order_day": oref.PEAK_ORDER_DAY_SQL,
    "weekday_order_volume": oref.WEEKDAY_ORDER_VOLUME_SQL,
    "orders_without_items": oref.ORDERS_WITHOUT_ITEMS_SQL,
    "repeat_customers": oref.REPEAT_CUSTOMERS_SQL,
    "shop_reference_check": oref.SHOP_REFERENCE_CHECK_SQL,
    "shop_orders_load": oref.SHOP_ORDERS_LOAD_SQL,
    "column_profile": pref.COLUMN_PROFILE_SQL,
    "distinct_profile": pref.DISTINCT_PROFILE_SQL,
    "candidate_keys": pref.CANDIDATE_KEYS_SQL,
    "describe_profile": pref.DESCRIBE_PROFILE_SQL,
    "table_shape": pref.TABLE_SHAPE_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_reference(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, PAIRS[name])


def test_sales_fact_laws(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    fact = jobs.sales_fact_build(spark, data_dir)
    orders = spark.read.parquet(os.path.join(data_dir, "wholesale_orders.parquet"))
    assert fact.count() == 6 * orders.count()
    amount_cols = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicatessen"]
    want = orders.select(*[F.sum(c) for c in amount_cols]).first()
    got = fact.agg(F.sum("sales")).first()[0]
    assert got == sum(v for v in want if v is not None)
    rollup = jobs.sales_rollup(spark, data_dir)
    per_id = rollup.groupBy("grouping_id").agg(F.sum("total_sales").alias("t")).collect()
    assert len(per_id) == 16
    assert {r.t for r in per_id} == {got}


def test_approx_profiles_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    exact = {r.column_name: r.distinct_count
             for r in jobs.distinct_profile(spark, data_dir, "surgical_cases").collect()}
    approx = {r.column_name: r.approx_distinct
              for r in jobs.approx_distinct_profile(spark, data_dir, "surgical_cases").collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.1 * n, (c, n, approx[c])
    # Approximate quartiles must be actual values whose rank is within 1% of the exact rank.
    _, values = duckdb_rows(data_dir, "SELECT price FROM shop_order_items WHERE price IS NOT NULL")
    prices = sorted(v[0] for v in values)
    row = {r.column_name: r for r in jobs.approx_describe_profile(spark, data_dir).collect()}["price"]
    n = len(prices)
    for p, q in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
        assert q in prices
        ranks = [i for i, v in enumerate(prices) if v == q]
        assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_tables_without_numbers_have_nothing_to_describe(spark, sf0001):
    for job in (jobs.describe_profile, jobs.approx_describe_profile):
        empty = job(spark, sf0001, table="shop_customers")
        assert empty.columns == job(spark, sf0001).columns and empty.count() == 0
