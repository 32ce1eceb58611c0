"""Wholesale sales: the wide order table turned into a labelled sales fact, and its cubes.

The two dimension tables are lookups (a handful of channels and customer types); their
joins are left to Catalyst and adaptive execution. The fact is joined *before* the six-fold unpivot so
the join sees one row per order, and the unpivot itself is an `Expand` with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.timeparse import parse_iso_date_prefix
from orchard.sources.tables import check_columns, schema_of

# Category label and the wide column that holds its amount, in output order.
CATEGORIES = [
    ("Fresh", "fresh"),
    ("Milk", "milk"),
    ("Grocery", "grocery"),
    ("Frozen", "frozen"),
    ("Detergents_Paper", "detergents_paper"),
    ("Delicatessen", "delicatessen"),
]
DIMENSIONS = ["order_quarter", "category", "channel_description", "customer_type"]
FACT_COLUMNS = [
    "order_id", "order_date", "cleaned_date", "order_quarter", "order_month", "channel_id",
    "channel_description", "customer_type_id", "customer_type", "category", "sales",
]


def sales_fact(orders: DataFrame, channels: DataFrame, customer_types: DataFrame) -> DataFrame:
    """One row per order and category with date parts and dimension labels.

    No row is filtered or merged: NULL amounts stay, unknown dimension ids get NULL
    labels, so the output has exactly six rows per input order.
    """
    check_columns(orders, schema_of("wholesale_orders"), "wholesale_orders")
    check_columns(channels, schema_of("order_channels"), "order_channels")
    check_columns(customer_types, schema_of("customer_types"), "customer_types")
    cleaned = parse_iso_date_prefix(F.col("order_date"))
    dated = orders.withColumns({
        "cleaned_date": cleaned,
        "order_quarter": F.trunc(cleaned, "quarter"),
        "order_month": F.trunc(cleaned, "month"),
    })
    labelled = (dated
                .join(channels, "channel_id", "left")
                .join(customer_types, "customer_type_id", "left"))
    ids = [c for c in FACT_COLUMNS if c not in ("category", "sales")]
    wide = labelled.select(*ids, *[F.col(src).alias(label) for label, src in CATEGORIES])
    long = wide.unpivot(ids, [label for label, _ in CATEGORIES], "category", "sales")
    return long.select(*FACT_COLUMNS)


def sales_by_quarter_category_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_quarter", "category", "customer_type").agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("fact_rows"))


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Totals for all 16 subsets of the four dimensions; grouping_id marks rolled-up ones."""
    return fact.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).alias("fact_rows"),
    ).select(*DIMENSIONS, "grouping_id", "total_sales", "fact_rows")


def sales_quarter_change(fact: DataFrame) -> DataFrame:
    """Quarter-on-quarter change per (channel, category) slice.

    The prior quarter is found by calendar (three months earlier), not by row order,
    so a slice with a missing quarter gets a NULL prior rather than an older one.
    """
    keys = ["channel_description", "category"]
    q = (fact.where(F.col("order_quarter").isNotNull())
         .groupBy(*keys, "order_quarter").agg(F.sum("sales").alias("total_sales")))
    prior = q.select(
        *[F.col(k).alias(f"p_{k}") for k in keys],
        F.add_months("order_quarter", 3).alias("p_next_quarter"),
        F.col("total_sales").alias("prior_sales"),
    )
    cond = ([q[k].eqNullSafe(prior[f"p_{k}"]) for k in keys]
            + [q["order_quarter"] == prior["p_next_quarter"]])
    joined = q.join(prior, cond, "left")
    change = F.col("total_sales") - F.col("prior_sales")
    return joined.select(
        *keys, "order_quarter", "total_sales", "prior_sales", change.alias("change"),
        F.when(F.col("prior_sales") != 0,
               change.cast("double") / F.col("prior_sales").cast("double")).alias("change_ratio"),
    )


def latest_quarter_review(fact: DataFrame) -> DataFrame:
    """The latest quarter beside the quarter before and the same quarter a year ago.

    The latest quarter may be unfinished, so both are also summed over as many days as it has.
    One row for the total and one for each category, channel and customer type, with its share
    of the total's change.  The three quarters are summed once per mix of the dimensions.
    """
    latest = F.lit(fact.agg(F.max("cleaned_date")).first()[0]).cast("date")
    start = F.trunc(latest, "quarter")
    prior, year_ago = F.add_months(start, -3), F.add_months(start, -12)
    days = F.datediff(latest, start) + 1

    def sold(quarter: Column, same_days: bool = False) -> Column:
        within = F.col("order_quarter") == quarter
        if same_days:
            within &= F.datediff("cleaned_date", quarter) < days
        return F.coalesce(F.sum(F.when(within, F.col("sales"))), F.lit(0)).cast("decimal(28,2)")

    measures = {"latest_sales": sold(start), "prior_sales": sold(prior), "prior_same_days": sold(prior, True),
                "year_ago_same_days": sold(year_ago, True)}
    dimensions = DIMENSIONS[1:]
    chosen = fact.where(F.col("order_quarter").isin(start, prior, year_ago))
    mixes = chosen.groupBy(*dimensions).agg(*[m.alias(name) for name, m in measures.items()])
    views = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in (
        ("total", F.lit(None).cast("string")), *((d, F.col(d)) for d in dimensions))])
    sums = mixes.select(F.inline(views), *measures).groupBy("dimension", "value").agg(
        *[F.sum(m).cast("decimal(28,2)").alias(m) for m in measures])
    changed = sums.withColumn("change", F.col("latest_sales") - F.col("prior_same_days"))
    # a row for each value of a dimension, so one window can hold them
    total = F.max(F.when(F.col("dimension") == "total", F.col("change"))).over(Window.partitionBy(F.lit(0)))
    return changed.withColumn("_total", total.cast("double")).select(
        "dimension", "value", *measures, "change",
        F.when(F.col("_total") != 0, F.col("change").cast("double") / F.col("_total")).alias("share_of_change"))
