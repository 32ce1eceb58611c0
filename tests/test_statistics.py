"""Correlation on constant sides, and jobs that save their tables."""

import os

import pytest
from pyspark.sql import functions as F

from orchard import jobs
from orchard.functions.statistics import pearson
from orchard.plans import series


@pytest.mark.parametrize("partitions", [1, 3])
@pytest.mark.parametrize("rows", [7, 10, 23])
def test_a_constant_side_has_no_correlation(spark, rows, partitions):
    df = spark.range(rows).repartition(partitions).selectExpr("double(id) as x", "3.97d as y", "2 * id as z", "if(id = 0, 1, null) as w")
    got = df.agg(pearson(F.col("x"), F.col("y")), pearson(F.col("x"), F.col("z")), pearson(F.col("x"), F.col("w"))).first()
    assert got[0] is None and abs(got[1] - 1) < 1e-12 and got[2] is None


def test_accuracy_of_a_constant_week(spark):
    pairs = spark.range(7).selectExpr(f"1L as {series.KEY}", "'v' as variable", "double(id) as forecast", "3.97d as actual")
    assert series.forecast_accuracy(pairs).first()["corr"] is None


def test_table_jobs_write_what_they_return(spark, sf0001, tmp_path):
    for job, tables in (
        (jobs.cases_ingest, ["cases", "rejects"]), (jobs.cases_enrich, ["cases"]), (jobs.sales_fact_build, ["sales_fact"]),
        (jobs.shop_orders_load, ["orders", "customers", "items", "orders_without_customer", "items_without_order"]),
        (jobs.shop_reference_check, ["orders_without_customer", "items_without_order"]),
    ):
        folder = str(tmp_path / job.__name__)
        result = job(spark, sf0001, out_dir=folder)
        assert sorted(os.listdir(folder)) == sorted(tables)
        if job is not jobs.shop_reference_check:
            assert spark.read.parquet(f"{folder}/{tables[0]}").count() == result.count() > 0
    assert any(d.startswith("encounter_month=") for d in os.listdir(tmp_path / "cases_enrich" / "cases"))
