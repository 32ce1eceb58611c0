"""Online shop orders: typed loads, reference checks, repeat buyers and order volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.timeparse import parse_iso_timestamp, weekday_monday0

ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]


def typed_orders(orders: DataFrame) -> DataFrame:
    """The five time columns parsed as zoneless 'yyyy-MM-dd HH:mm:ss'; bad text gives NULL."""
    return orders.withColumns({c: parse_iso_timestamp(F.col(c)) for c in ORDER_TIME_COLUMNS})


def typed_items(items: DataFrame) -> DataFrame:
    """Order lines with the shipping limit parsed; bad text gives NULL."""
    return items.withColumn("shipping_limit_date", parse_iso_timestamp(F.col("shipping_limit_date")))


def orders_load(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Typed orders with the buyer's person id and the order's item count and value.

    Items are aggregated per order first (map-side partial aggregation), so the join
    sees one row per order on both sides.
    """
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("price").alias("items_total"))
    out = (typed_orders(orders)
           .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
           .join(per_order, "order_id", "left"))
    return out.select(
        "order_id", "customer_id", "customer_unique_id", "order_status", *ORDER_TIME_COLUMNS,
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("items_total", F.lit(0.0)).alias("items_total"),
    )


def _unlinked(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Rows whose key is on no row of the other table, columns in their order."""
    return rows.join(others.select(key), key, "left_anti").select(rows.columns)


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer_id has no customer row."""
    return _unlinked(orders, customers, "customer_id")


def items_without_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows whose order_id has no order row."""
    return _unlinked(items, orders, "order_id")


def reference_check(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Rows and distinct ids without a partner, for each of the four links between the exports."""
    links = [
        ("order_customer", orders, customers, "customer_id"), ("customer_order", customers, orders, "customer_id"),
        ("item_order", items, orders, "order_id"), ("order_item", orders, items, "order_id"),
    ]
    out = None
    for link, rows, others, key in links:
        known = others.select(F.col(key).alias("known")).where("known is not null").distinct()
        # one row per id first, so an id on many rows is joined once
        ids = rows.groupBy(key).agg(F.count("*").alias("times"))
        broken = F.col("known").isNull()
        counts = ids.join(known, ids[key] == known.known, "left").agg(
            F.coalesce(F.sum("times"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(broken, F.col("times"))), F.lit(0)).alias("broken_rows"),
            F.count(F.when(broken, F.col(key))).alias("broken_ids"),
        ).select(F.lit(link).alias("link"), "*")
        out = counts if out is None else out.union(counts)
    return out


def repeat_customers(customers: DataFrame) -> DataFrame:
    """Every customer row of a person who appears on two or more rows, sorted by person.

    Repeats are found by a grouped count (partially aggregated) and a semi-join, so
    a person with very many rows is never gathered into one window partition.
    """
    repeated = (customers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("customer_unique_id"))
    return (customers.join(repeated, "customer_unique_id", "left_semi")
            .select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                    "customer_city", "customer_state")
            .orderBy("customer_unique_id", "customer_id"))


def _purchases(orders: DataFrame) -> DataFrame:
    ts = parse_iso_timestamp(F.col("order_purchase_timestamp"))
    return orders.select("order_id", ts.alias("purchased_at")).where(
        F.col("purchased_at").isNotNull())


def order_date_range(orders: DataFrame) -> DataFrame:
    ts = parse_iso_timestamp(F.col("order_purchase_timestamp"))
    return orders.agg(F.min(ts).alias("earliest_purchase"), F.max(ts).alias("latest_purchase"))


def daily_order_volume(orders: DataFrame) -> DataFrame:
    return (_purchases(orders)
            .groupBy(F.to_date("purchased_at").alias("order_date"))
            .agg(F.count("order_id").alias("order_count")))


def peak_order_day(orders: DataFrame) -> DataFrame:
    """Busiest date and its count; the earliest date wins a tie (a top-1 report)."""
    return (daily_order_volume(orders)
            .orderBy(F.col("order_count").desc(), F.col("order_date").asc())
            .limit(1))


def weekday_order_volume(orders: DataFrame) -> DataFrame:
    """Total orders per weekday (Monday = 0) over the whole span, with English names."""
    d = F.to_date("purchased_at")
    return (_purchases(orders)
            .groupBy(weekday_monday0(d).alias("weekday"),
                     F.date_format(d, "EEEE").alias("weekday_name"))
            .agg(F.count("order_id").alias("order_count"))
            .orderBy("weekday"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp"))
