"""The people behind the shop's customer rows.

The shop makes a new customer row for every order; rows of one person share
``customer_unique_id``.  Orders and items are summed up per customer row before they are
joined, so no join multiplies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.timeparse import parse_iso_timestamp

PERSON, PREFIX = "customer_unique_id", "customer_zip_code_prefix"


def customer_history(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per person: customer rows, addresses, orders, first and last purchase, money spent.

    People without orders have zeros.  Repeated customer rows count as rows, but their orders
    count once.
    """
    spent = items.groupBy("order_id").agg(F.sum("price").alias("spent"))
    when = parse_iso_timestamp(F.col("order_purchase_timestamp"))
    bought = (orders.groupBy("customer_id", "order_id").agg(
                  F.count("*").alias("orders"), F.min(when).alias("first"), F.max(when).alias("last"))
              .join(spent, "order_id", "left")
              .groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.min("first").alias("first"),
                                          F.max("last").alias("last"), F.sum("spent").alias("spent")))
    links = (customers.groupBy(PERSON, "customer_id")
             .agg(F.count("*").alias("rows"), F.collect_set(PREFIX).alias("prefixes"))
             .join(bought, "customer_id", "left"))
    # orders count under every prefix of their customer row; everything else counts at its first
    places = links.select("*", F.posexplode_outer("prefixes").alias("nth", PREFIX))
    once = F.coalesce(F.col("nth"), F.lit(0)) == 0
    per_place = places.groupBy(PERSON, PREFIX).agg(
        F.sum("orders").alias("here"), F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(F.when(once, F.col(c))).alias(c) for c in ("rows", "orders", "spent")])
    return per_place.groupBy(PERSON).agg(
        F.sum("rows").alias("customer_rows"), F.count(PREFIX).alias("zip_code_prefixes"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
        F.coalesce(F.max("here"), F.lit(0)).alias("most_orders_per_prefix"),
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("items_total"))


def _purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a known time and the customer row that they name; one of them if it is repeated."""
    who = customers.groupBy("customer_id").agg(
        F.min(F.struct(PERSON, PREFIX, "customer_city", "customer_state")).alias("who"))
    timed = orders.select("order_id", "customer_id", parse_iso_timestamp(F.col("order_purchase_timestamp")).alias("bought_at"))
    return timed.where(F.col("bought_at").isNotNull()).join(who, "customer_id").select("order_id", "bought_at", "who.*")


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The addresses of every person in order of time, each valid until the next one begins.

    Consecutive orders with the same zip code prefix are one stay; going back to an earlier
    address begins a new one.  A window holds the orders of one person.
    """
    in_order = Window.partitionBy(PERSON).orderBy("bought_at", "order_id")
    begins = ~F.lag(F.struct(PREFIX)).over(in_order).eqNullSafe(F.struct(PREFIX))
    marked = _purchases(orders, customers).withColumn("begins", begins.cast("int"))
    placed = marked.withColumn("stay_number", F.sum("begins").over(in_order).cast("int"))
    first = F.struct("bought_at", "order_id")
    stays = placed.groupBy(PERSON, "stay_number").agg(
        *[F.min_by(c, first).alias(c) for c in (PREFIX, "customer_city", "customer_state")],
        F.min("bought_at").alias("valid_from"), F.count("*").alias("order_count"))
    until = F.lead("valid_from").over(Window.partitionBy(PERSON).orderBy("stay_number"))
    return stays.select(PERSON, "stay_number", PREFIX, "customer_city", "customer_state", "valid_from",
                        until.alias("valid_to"), "order_count")


def purchase_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People by month of their first purchase, and how many of them order in each later month.

    Months without orders are present, up to the latest month of any purchase.
    """
    month = F.trunc(F.col("bought_at").cast("date"), "month")
    active = _purchases(orders, customers).groupBy(PERSON, month.alias("month")).agg(F.count("*").alias("orders"))
    cohort = F.min("month").over(Window.partitionBy(PERSON))
    seen = active.select("month", "orders", cohort.alias("cohort_month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_people"), F.sum("orders").alias("order_count"))
    # from here on there is a row for each pair of months
    latest = F.max("month").over(Window.partitionBy(F.lit(0)))
    sizes = seen.withColumn("latest", latest).where("month = cohort_month").select(
        "cohort_month", F.col("active_people").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", "latest", F.expr("interval 1 month"))).alias("month"))
    out = sizes.join(seen, ["cohort_month", "month"], "left").fillna(0, ["active_people", "order_count"])
    return out.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        "active_people", "order_count", (F.col("active_people") / F.col("cohort_size")).alias("active_share"))
