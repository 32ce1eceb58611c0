"""Declared schemas of the raw input tables and a reader that enforces them.

Inputs are read with their declared types so that a changed export fails when the
plan is built, not halfway through a job.  Only the named columns are selected, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "surgical_cases": (
        "encounter_id bigint, encounter_date string, or_suite bigint, service string, "
        "cpt_code bigint, cpt_description string, booked_time_min bigint, or_schedule string, "
        "wheels_in string, start_time string, end_time string, wheels_out string"
    ),
    "shop_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "shop_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "shop_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "wholesale_orders": (
        "order_id bigint, order_date string, channel_id int, customer_type_id int, "
        "fresh decimal(18,2), milk decimal(18,2), grocery decimal(18,2), frozen decimal(18,2), "
        "detergents_paper decimal(18,2), delicatessen decimal(18,2)"
    ),
    "order_channels": "channel_id int, channel_description string",
    "customer_types": "customer_type_id int, customer_type string",
    "crawl_pages": "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "stock_prices": "watchlist_id bigint, ts date, company_a double, company_b double, company_c double",
    "city_temperatures": "station_group bigint, ts date, city_x double, city_y double, city_z double",
    "web_traffic": (
        "site_group bigint, ts timestamp_ntz, website_1 bigint, website_2 bigint, website_3 bigint"
    ),
}


def declared_columns(name: str) -> list[tuple[str, str]]:
    """(column, DDL type) pairs of a declared table, without needing a session."""
    parts = re.split(r",\s*(?![^()]*\))", SCHEMAS[name])
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, expected: StructType, what: str) -> None:
    """Fail fast when a required column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet, checked against and cast to its declared schema.

    Timestamps stored with a zone are read back as local (zoneless) values, which
    is what the exports mean.
    """
    schema = schema_of(name)
    df = spark.read.parquet(table_path(data_dir, name))
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if have[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
