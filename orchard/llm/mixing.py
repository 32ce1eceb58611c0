"""Mix sources of a corpus to temperature-scaled weights within a token budget.

A source's weight is its share of the tokens raised to an exponent between 0 (all sources
alike) and 1 (as they come), scaled to sum to one.  The exponent is bisected until the
mix meets a target entropy and no source has to be repeated more often than allowed.
The weights are then realised with whole documents: each source is dealt into blocks by a
hash, every pass over the source visits the blocks in a new order, and the last pass ends
where the source's part of the budget is used up.

Everything runs as DataFrame expressions.  Only totals over all sources reach the driver,
and a large source is spread over its blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orchard.llm.ordering import saved
from orchard.session import materialize

BLOCKS = 256
#: parts that each source is split into when its documents meet the plan
SPREAD = 32
#: leading bits of the hash that cut a block into slices, so only a millionth of a source is ever put in order
SLICE_BITS = 12


def count_tokens(text: Column) -> Column:
    """White-space separated words of a whole text, one at least, so every document costs something."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def _dealt(doc_id: Column, text: Column) -> Column:
    """A hash that places a document in its source; its high bits order documents within a block.

    Rows with equal ids and texts hash alike, so they stay or go together.
    """
    return F.xxhash64(doc_id, text)


def _visit(block: Column, source: Column, epoch: Column) -> Column:
    """When a pass visits a block: an odd multiplier and an offset make a new permutation each time."""
    key = F.xxhash64(source, epoch)
    return F.pmod(block * (F.pmod(key, F.lit(BLOCKS // 2)) * 2 + 1) + F.pmod(F.shiftright(key, 20), F.lit(BLOCKS)), F.lit(BLOCKS))


def _exponent(sources: DataFrame, total: int, budget: int, entropy_share: float, max_passes: float) -> float:
    """The largest exponent from 0 to 1 that meets the entropy target, moved up if the repetition limit needs it.

    A lower exponent evens the mix out: it raises the entropy and repeats small sources more.
    Each round measures 16 exponents in one aggregation and narrows the interval 17 times.
    """
    share = F.col("tokens") / F.lit(float(total))
    kinds = sources.count()

    def bisect(fits) -> float:
        low, high = 0.0, 1.0
        for _ in range(6):
            tries = [low + (high - low) * k / 17 for k in range(1, 17)]
            sums = sources.agg(*(
                f for k, a in enumerate(tries) for f in (
                    F.sum(F.pow(share, F.lit(a))).alias(f"z{k}"),
                    F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"l{k}"),
                    F.max(F.pow(share, F.lit(a)) / share).alias(f"m{k}"),
                )
            )).first()
            good = [fits(a, sums[f"z{k}"], sums[f"l{k}"], sums[f"m{k}"]) for k, a in enumerate(tries)]
            first = good.index(False) if False in good else len(good)
            low, high = tries[first - 1] if first else low, tries[first] if first < len(good) else high
        return (low + high) / 2

    # entropy of z-scaled weights: log z - a * sum(p^a log p) / z
    even = bisect(lambda a, z, l, m: math.log(z) - a * l / z >= entropy_share * math.log(kinds))
    # passes over the most repeated source; falls as the exponent rises
    least = bisect(lambda a, z, l, m: m / z * budget / total > max_passes)
    return max(even, least)


def plan_mix(
    docs: DataFrame, entropy_share: float = 0.95, max_passes: float = 4.0, budget: int | None = None,
    source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """How much of each source the mix takes.

    ``entropy_share`` is the wanted entropy as a share of the largest possible one,
    ``max_passes`` limits how often a source is repeated, and ``budget`` is the number of
    tokens of the mix (default: as many as the corpus has).  If both targets cannot be met,
    the repetition limit wins.

    Returns one row per source: ``source``, ``documents``, ``tokens``, ``weight``, ``quota``
    (tokens), ``passes`` (whole passes), and ``last_visit`` and ``last_hash``, where the
    partial pass ends.  A null source is a source of its own; no documents give no rows.
    """
    blocks = materialize(
        docs.select(
            F.col(source_col).alias("source"), count_tokens(F.col(text_col)).alias("size"),
            _dealt(F.col(id_col), F.col(text_col)).alias("hash"),
        )
    )
    block = F.pmod("hash", F.lit(BLOCKS))
    totals = materialize(blocks.groupBy("source", block.alias("block")).agg(F.count("*").alias("documents"), F.sum("size").alias("tokens")))
    sources = totals.groupBy("source").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    power = _exponent(sources, total, budget, entropy_share, max_passes) if total else 1.0
    raised = F.pow(F.col("tokens") / F.lit(float(max(total, 1))), F.lit(power))
    scale = sources.agg(F.sum(raised)).first()[0] or 1.0
    shares = (
        sources.withColumn("weight", raised / F.lit(scale))
        .withColumn("quota", F.round(F.least(F.col("weight") * budget, F.col("tokens") * F.lit(float(max_passes)))).cast("long"))
        .withColumn("passes", F.floor(F.col("quota") / F.col("tokens")).cast("int"))
        .withColumn("rest", F.col("quota") - F.col("passes") * F.col("tokens"))
    )
    # the block in which the partial pass ends: at most BLOCKS rows per source are ordered here
    in_order = W.partitionBy("source").orderBy("visit")
    ends = (
        totals.select("source", "block", F.col("tokens").alias("size"))
        .join(shares.select(F.col("source").alias("of"), "passes", "rest"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("visit", _visit(F.col("block"), F.col("source"), F.col("passes")))
        .withColumn("before", F.sum("size").over(in_order) - F.col("size"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
        .select("of", "block", F.col("visit").alias("last_visit"), (F.col("rest") - F.col("before")).alias("room"))
    )
    # within that block, the first documents by hash that still fit: whole slices first, then one slice in order
    inside = (
        blocks.withColumn("block", block)
        .join(ends.withColumnRenamed("block", "end"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("end")))
        .select("of", "last_visit", "room", "size", "hash", F.shiftright("hash", 64 - SLICE_BITS).alias("slice"))
    )
    by_slice = W.partitionBy("of").orderBy("slice")
    slices = (
        inside.groupBy("of", "last_visit", "room", "slice").agg(F.sum("size").alias("size"), F.max("hash").alias("top"))
        .withColumn("before", F.sum("size").over(by_slice) - F.col("size"))
        .where(F.col("before") <= F.col("room"))
    )
    fits = F.col("before") + F.col("size") <= F.col("room")
    cut = slices.where(~fits).select(F.col("of").alias("cut_of"), F.col("slice").alias("cut_slice"), "before")
    by_hash = W.partitionBy("of").orderBy("hash").rangeBetween(W.unboundedPreceding, 0)
    in_cut = (
        inside.join(cut, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("slice") == F.col("cut_slice")))
        .withColumn("used", F.col("before") + F.sum("size").over(by_hash))
        .select("of", "last_visit", F.when(F.col("used") <= F.col("room"), F.col("hash")).alias("top"))
    )
    last = (
        slices.select("of", "last_visit", F.when(fits, F.col("top")).alias("top")).union(in_cut)
        .groupBy("of", "last_visit").agg(F.max("top").alias("last_hash"))
    )
    plan = shares.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    # a written table has a known size, so documents need not be shuffled to meet a small plan
    return saved(plan.select("source", "documents", "tokens", "weight", "quota", "passes", "last_visit", "last_hash"), "mixing")


def mix(
    docs: DataFrame, plan: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Realise a plan: each document as often as the mix uses it, with all its columns.

    Returns ``row`` (a struct of the document's columns), ``pass`` (from 0), ``block`` and
    ``position``.  Sorting by ``position`` (0 to 1) interleaves the sources so that any
    leading part of the mix has the planned weights.
    """
    rows = docs.select(F.struct("*").alias("row"))
    source, doc_id, text = (F.col("row")[c] for c in (source_col, id_col, text_col))
    used = F.col("passes") + F.when(
        (F.col("visit") < F.col("last_visit")) | ((F.col("visit") == F.col("last_visit")) & (F.col("hash") <= F.col("last_hash"))), 1
    ).otherwise(0)
    # the plan has one row per source; a copy for each part keeps a large source out of a single task
    targets = plan.select(
        F.col("source").alias("of"), "tokens", "quota", "passes", "last_visit", "last_hash",
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
    )
    placed = (
        rows.withColumn("hash", _dealt(doc_id, text))
        .withColumn("block", F.pmod("hash", F.lit(BLOCKS)))
        .join(targets, source.eqNullSafe(F.col("of")) & (F.pmod("block", F.lit(SPREAD)) == F.col("part")))
        .withColumn("visit", _visit(F.col("block"), F.col("of"), F.col("passes")))
        .withColumn("times", used)
        .where("times > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    )
    within = (_visit(F.col("block"), F.col("of"), F.col("pass")) + F.col("hash") / F.lit(2.0**64) + 0.5) / BLOCKS
    return placed.select(
        "row", "pass", F.col("block").cast("int").alias("block"),
        F.least((F.col("pass") + within) * F.col("tokens") / F.col("quota"), F.lit(1.0)).alias("position"),
    )
