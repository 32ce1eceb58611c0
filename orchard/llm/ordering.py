"""Positions of rows in a sorted order, without ordering any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import new_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and return what was written."""
    folder = new_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def numbered(rows: DataFrame, groups: list[str], order: list[str | Column], job: str) -> DataFrame:
    """Add ``position`` (from 0) of every row within its group and ``width``, the group's size.

    Rows are sorted by ranges over all groups at once, so a large group spreads over many
    ranges; rows that tie in everything are split too.  The positions follow from the sizes
    of each group's ranges.  ``rows`` are read twice and should be a written table; groups
    must not be null.
    """
    keys = [*groups, *order, "line"]
    ranges = saved(
        rows.withColumn("line", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("line", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("line", 33)),
        job,
    )
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*groups, "range").agg(F.min("line").alias("first"), F.count("*").alias("size"))
    starts = saved(
        sizes.select(
            *groups, "range", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("size").over(group).alias("width"),
        ),
        job,
    )
    return ranges.join(starts, [*groups, "range"]).withColumn("position", F.col("line") + F.col("shift")).drop("line", "range", "shift")
