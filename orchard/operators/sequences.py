"""Ordered-sequence operators that stay parallel when one sequence is huge.

A window ``PARTITION BY key ORDER BY t`` sends a whole sequence to one task, so a
key holding a third of all rows would stall the job.  These operators instead
cut every sequence into fixed blocks of ``block`` consecutive positions and run
their windows per (key, block):

* :func:`regular_periods` generates a dense period grid in chunks;
* :func:`fill_gaps` fills nulls from the latest earlier value (or, before the
  first value, from the earliest later one), carrying values across blocks
  through a per-block summary that is ``block`` times smaller than the data;
* :func:`with_lags` copies the rows that the first ``depth`` positions of a
  block look back to into that block as a halo, so lags near a block boundary
  are exact.

Positions must be dense integers from 0 within each key (the period index of a
regular grid).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def regular_periods(bounds: DataFrame, keys: list[str], start: str, unit: str,
                    periods: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per key and period ``0 .. periods-1`` with ``ts = start + period unit``.

    ``bounds`` has one row per key.  Chunks of ``block`` periods are spread over
    tasks before they are expanded, so a very long key is generated in parallel.
    """
    chunks = (bounds
              .select(*keys, start, periods,
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           F.col(periods) - 1,
                                           F.lit(block).cast("long"))).alias("_chunk"))
              .repartition(*keys, "_chunk"))
    rows = chunks.select(
        *keys, start, periods,
        F.explode(F.sequence(F.col("_chunk"),
                             F.least(F.col("_chunk") + block, F.col(periods)) - 1)).alias("period"))
    return rows.select(*keys, "period", periods,
                       F.timestamp_add(unit, F.col("period"), F.col(start)).alias("ts"))


def block_of(position: Column, block: int) -> Column:
    return F.floor(position / F.lit(block)).cast("long")


def fill_gaps(df: DataFrame, keys: list[str], position: str, cols: list[str],
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Fill nulls of ``cols`` along ``position`` within each key.

    A null takes the latest earlier non-null value of its key; where none
    precedes, the key's first non-null value.  Adds ``{c}_first`` (the key's first
    non-null value) and ``{c}_was_null`` for every column.
    """
    blocked = df.withColumn("_block", block_of(F.col(position), block))
    part = [*keys, "_block"]
    upto = (Window.partitionBy(*part).orderBy(position)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = blocked.select(
        "*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_{c}_ff") for c in cols])

    summary = blocked.groupBy(*part).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(position))).alias(f"_{c}_blast")
          for c in cols],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(position))).alias(f"_{c}_bfirst")
          for c in cols])
    before = (Window.partitionBy(*keys).orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = (Window.partitionBy(*keys).orderBy("_block")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    carry = summary.select(
        *part,
        *[F.last(f"_{c}_blast", ignorenulls=True).over(before).alias(f"_{c}_carry") for c in cols],
        *[F.first(f"_{c}_bfirst", ignorenulls=True).over(whole).alias(f"{c}_first") for c in cols])

    joined = within.join(carry, on=part, how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns if c not in cols],
        *[F.coalesce(F.col(c), F.col(f"_{c}_ff"), F.col(f"_{c}_carry"), F.col(f"{c}_first")).alias(c)
          for c in cols],
        *[F.col(c).isNull().alias(f"{c}_was_null") for c in cols],
        *[F.col(f"{c}_first") for c in cols])
    return out


def with_halo(df: DataFrame, position: str, depth: Column | int,
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows tagged with ``_block``, plus copies (``_halo`` true) in every later block
    whose first ``depth`` positions reach back to them."""
    depth_col = depth if isinstance(depth, Column) else F.lit(depth)
    pos = F.col(position)
    blk = block_of(pos, block)
    reach = block_of(pos + depth_col, block)
    return (df.select("*", F.explode(F.sequence(blk, reach)).alias("_block"))
            .withColumn("_halo", F.col("_block") != blk))


def with_lags(df: DataFrame, keys: list[str], position: str, cols: list[str], depth: int,
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``{c}_lags``: an array whose i-th element (1-based) is ``c`` i positions
    earlier in the same key, null where the key has no such position."""
    halo = with_halo(df, position, depth, block)
    w = Window.partitionBy(*keys, "_block").orderBy(position)
    lagged = halo.select(
        "*", *[F.array(*[F.lag(c, i).over(w) for i in range(1, depth + 1)]).alias(f"{c}_lags")
               for c in cols])
    return lagged.where(~F.col("_halo")).drop("_block", "_halo")
