"""Find licence notices in documents.

Each line and each paragraph of a text is normalised to lower-case words and compared with
licence templates by the Dice coefficient over sets of word bigrams.  So are runs of words
anywhere in the text, which finds notices in commented headers and between other sentences.
A text as a whole is compared with whole licences, which finds licence files.
A template can only reach the threshold where enough of its bigrams occur, so their number
prunes the documents first.  Everything runs as DataFrame expressions within a row: nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def templates() -> list[tuple[str, str]]:
    """Licence names and notice texts of the packaged template file."""
    lines = files(__package__).joinpath("license_notices.tsv").read_text("utf-8").splitlines()
    return [tuple(line.split("\t")) for line in lines if line]


def whole_texts() -> list[tuple[str, str]]:
    """Names and full texts of the packaged licences."""
    found = (f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found)


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(tokens: Column) -> Column:
    """64-bit hashes of the pairs of neighbouring words, in order; fewer than two words have none."""
    return F.zip_with(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.size(tokens)),
        lambda a, b: F.xxhash64(a, b),
    )


def bigrams(tokens: Column) -> Column:
    """The distinct pairs of neighbouring words, in the order of their first occurrence."""
    return F.array_distinct(_pairs(tokens))


def _once(value: Column) -> Column:
    """Compute a value in a step of its own, so that later uses read it and do not repeat the work."""
    return F.explode(F.array(value))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, for values within a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(pairs: Column, wanted: Column) -> Column:
    """Where, from 0, an array has one of the wanted pairs."""
    return F.array_compact(F.transform(pairs, lambda p, i: F.when(F.array_contains(wanted, p), i)))


def _whole(passage: Column, near: Column, threshold: float) -> Column:
    """A passage with its best template; null if none reaches the threshold."""
    def best(tokens: Column) -> Column:
        return _with(bigrams(tokens), lambda pairs: _with(
            F.array_min(F.transform(near, lambda t: F.struct(
                (-2 * F.size(F.array_intersect(t["pairs"], pairs)) / (F.size(t["pairs"]) + F.size(pairs))).alias("distance"),
                t["license"].alias("license"),
            ))),
            lambda b: F.when(b["distance"] <= -threshold, F.struct(
                b["license"].alias("license"), (-b["distance"]).alias("dice"), F.trim(passage).alias("passage"),
                F.array_join(tokens, " ").alias("said"),
            )),
        ))

    return _with(words(passage), best)


def _runs(pairs: Column, t: Column, threshold: float) -> Column:
    """For each pair of a template in a text, the run of words from there that is most like the template."""
    def best(start: Column) -> Column:
        # distinct pairs keep their order, so the k-th shared one at place p ends a run with k of p pairs shared
        return _with(F.slice(pairs, start + 1, t["span"]), lambda run: _with(F.array_distinct(run), lambda seen: _with(
            F.array_max(F.transform(_places(seen, t["pairs"]), lambda p, k: F.struct(
                (2 * (k + 1) / (p + 1 + F.size(t["pairs"]))).alias("dice"), (k + 1).alias("shared"), p.alias("last"),
            ))),
            lambda b: F.struct(
                (-b["shared"]).alias("shared"), (-b["dice"]).alias("distance"), t["license"].alias("license"),
                start.alias("start"), (start + F.array_position(run, F.get(seen, b["last"])).cast("int")).alias("end"),
            ),
        )))

    starts = _with(_places(pairs, t["pairs"]), lambda at: F.filter(at, lambda i, k: F.get(at, k + t["least"] - 1) - i < t["span"]))
    return F.filter(F.transform(starts, best), lambda r: r["distance"] <= -threshold)


def _apart(runs: Column) -> Column:
    """Of runs that overlap, the one that shares most with its template, then the most alike."""
    def add(kept: Column, r: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["start"] <= r["end"]) & (r["start"] <= k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(r)))

    return F.aggregate(F.array_sort(runs), F.slice(runs, 1, 0), add)


def _quote(text: Column, said: Column) -> Column:
    """The first place of a text that has the given words, as it is written there."""
    between = F.replace(said, F.lit(" "), F.lit(r"[^\p{L}\p{N}]+"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), between, F.lit(r"(?![\p{L}\p{N}])"))
    return F.coalesce(F.regexp_substr(text, pattern), said)


def _known(spark: SparkSession, given: list[tuple[str, str]], ratio: float) -> list[Row]:
    """Templates with their distinct pairs, the fewest of them that a match shares, and the most pairs it spans."""
    tokens = words(F.col("said"))
    return (
        spark.createDataFrame(given, "license string, said string")
        .select("license", bigrams(tokens).alias("pairs"), F.size(tokens).alias("n")).where("size(pairs) > 0")
        .select(
            "license", "pairs", F.ceil(F.size("pairs") * F.lit(ratio)).cast("int").alias("least"),
            F.floor((F.col("n") - 1) / F.lit(ratio)).cast("int").alias("span"),
        )
        .collect()
    )


def _constant(known: list[Row]) -> Column:
    """Templates as one constant array; they do not grow with the corpus."""
    return F.from_json(
        F.lit(json.dumps([k.asDict() for k in known])), "array<struct<license string, pairs array<long>, least int, span int>>"
    )


def _sharing(known: list[Row], held: Column) -> Column:
    """The templates that share enough pairs with a text to be in it."""
    return F.filter(_constant(known), lambda t: F.size(F.array_intersect(t["pairs"], held)) >= t["least"])


def scan(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, licenses: list[tuple[str, str]] | None = None,
    threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every passage that matches a licence notice, and every text that is a licence.

    Returns ``doc_id``, ``license``, ``dice`` and ``passage``: for each matching line or
    paragraph the template with the highest coefficient (then the first name), and for notices
    amid other text the run of words that matches.  Runs have up to ``(2 - threshold) / threshold``
    times the words of their template; they do not overlap each other and are left out where a
    matching line or paragraph of the document has the same words.  A passage that
    occurs twice in a document is reported once.  ``licenses`` are full texts: a document that as
    a whole is like one of them is reported with its whole text as the passage, beside the notices in it.  Null and empty texts match nothing.
    """
    # dice = 2 common / (a + b) >= t needs min(a, b) / max(a, b) >= t / (2 - t), and common / a as well
    ratio = threshold / (2 - threshold) - 1e-9  # sizes right on the bound stay in
    short = _known(docs.sparkSession, notices or templates(), ratio)
    full = _known(docs.sparkSession, licenses or whole_texts(), ratio)

    # few documents have enough pairs of any one template; only those are looked at closely
    held = lambda pairs, known: F.filter(pairs, lambda p: p.isin(sorted({p for k in known for p in k.pairs})))
    enough = lambda pairs, known: F.size(pairs) >= min(k.least for k in known)
    none = F.slice(_constant(short), 1, 0)
    likely = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("*", _once(words(F.col("text"))).alias("tokens"))
        .select("*", _once(_pairs(F.col("tokens"))).alias("pairs"))
        .select("*", _once(held("pairs", short + full)).alias("legal"))
        .select("*", _once(held("legal", short)).alias("held"))
        .where(enough("held", short) | enough("legal", full))
        .select(
            "*", _once(F.struct(
                F.when(enough("held", short), _sharing(short, F.col("held"))).otherwise(none).alias("near"),
                F.when(enough("legal", full), _sharing(full, F.col("legal"))).otherwise(none).alias("like"),
            )).alias("t"),
        )
        .select("doc_id", "text", "tokens", "pairs", "t.near", "t.like")
        .where((F.size("near") > 0) | (F.size("like") > 0))
    )
    passages = F.array_distinct(F.concat(F.split("text", r"\R"), F.split("text", r"\R\s*\R")))
    whole = F.array_compact(F.concat(
        F.array(_whole(F.col("text"), F.col("like"), threshold)),
        F.transform(passages, lambda p: _whole(p, F.col("near"), threshold)),
    ))
    runs = F.flatten(F.transform("near", lambda t: _runs(F.col("pairs"), t, threshold)))
    amid = F.transform("runs", lambda r: F.struct(
        r["license"].alias("license"), (-r["distance"]).alias("dice"),
        F.array_join(F.slice("tokens", r["start"] + 1, r["end"] - r["start"] + 1), " ").alias("said"),
    ))
    fresh = F.filter(amid, lambda r: ~F.exists(
        "whole", lambda w: F.contains(F.concat(F.lit(" "), w["said"], F.lit(" ")), F.concat(F.lit(" "), r["said"], F.lit(" "))),
    ))
    quoted = F.transform(F.array_distinct(fresh), lambda r: F.struct(
        r["license"].alias("license"), r["dice"].alias("dice"), _quote(F.col("text"), r["said"]).alias("passage"), r["said"].alias("said"),
    ))
    return (
        likely.select("*", _once(whole).alias("whole"))
        .select("*", _once(runs).alias("runs"))
        .withColumn("runs", _once(_apart(F.col("runs"))))
        .select("doc_id", F.explode(F.concat("whole", quoted)).alias("found"))
        .select("doc_id", "found.license", "found.dice", "found.passage")
    )
