"""Toxicity scores from boosted trees over dense features with isotonic calibration.

The features are rates over the whole text: words of a lexicon of insults, such words
close to a second-person pronoun, capitals, punctuation and obfuscated spellings.  The
lexicon is learnt from the labelled sample as words and word stems that occur mostly in
toxic documents, so it covers every language that has labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.boosted_trees import Forest, fit, fit_isotonic
from orchard.llm.labelled import training_sample
from orchard.llm.quality import byte_groups
from orchard.session import materialize

#: pronouns that address the reader, in English, French, German and Spanish
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos "
    "du dich dir dein deine ihr euch euer tú ti tus usted ustedes vosotros".split()
)
#: characters that stand for letters in obfuscated words
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”‘’…¡¿–—"
STEMS = (4, 5, 6)
FOLDS = 3
#: words within this distance count as close
NEAR = 4
WIDTH = 12
HIT, HIDDEN, PERSON, ODD = 1, 2, 4, 8


def plain(word: str) -> tuple[str, bool]:
    """The word in small letters without edge marks, and whether it was spelt with lookalikes."""
    bare = word.lower().strip(EDGES)
    if bare.isalpha() or not any(c.isalpha() for c in bare):
        return bare, False
    return "".join(c for c in bare.translate(LOOKALIKES) if c.isalpha()), True


def terms(word: str) -> set[str]:
    """What the lexicon may know a plain word by: the word itself and its stems (ending in ``*``)."""
    return {word} | {word[:n] + "*" for n in STEMS if len(word) >= n} if word else set()


class _Codes(dict):
    """Flags of each word, worked out at its first use; at most a million words are kept."""

    def __init__(self, lexicon: frozenset[str]):
        self.words = frozenset(x for x in lexicon if x[-1] != "*")
        self.stems = frozenset(x[:-1] for x in lexicon if x[-1] == "*")

    def __missing__(self, word: str) -> int:
        bare, odd = plain(word)
        hit = bare in self.words or any(bare[:n] in self.stems for n in STEMS)
        code = HIT * hit + HIDDEN * (hit and odd) + PERSON * (bare in SECOND_PERSON) + ODD * odd
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = code
        return code


def features(text: str, codes: dict[str, int]) -> list[float]:
    """The dense features of one whole text; an empty text has zeros."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * WIDTH
    flags = np.fromiter(map(codes.__getitem__, words), np.uint8, n)
    hits, persons = np.flatnonzero(flags & HIT), np.flatnonzero(flags & PERSON)
    near = 0
    if len(hits) and len(persons):
        after = np.searchsorted(persons, hits)
        gap = np.minimum(
            np.abs(persons[np.minimum(after, len(persons) - 1)] - hits), np.abs(hits - persons[np.maximum(after - 1, 0)])
        )
        near = int((gap <= NEAR).sum())
    groups = byte_groups(text.encode())
    size = groups.sum()
    return [
        np.log1p(n), len(hits) / n, float(np.log1p(len(hits))), len({words[i] for i in hits}), near / n, len(persons) / n,
        (flags & HIDDEN > 0).sum() / n, (flags & ODD > 0).sum() / n,
        groups[2] / size, groups[5] / size, groups[6] / size, text.count("!") / n,
    ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    forest: Forest
    curve: tuple[np.ndarray, np.ndarray] | None

    def calibrated(self, rows: np.ndarray) -> np.ndarray:
        raw = self.forest.probability(rows)
        return raw if self.curve is None else np.interp(raw, *self.curve)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each label and fold each term occurs, summed up per batch."""
    for batch in batches:
        counts: Counter = Counter()
        for text, label, fold in zip(*(c.to_pylist() for c in batch.columns)):
            for term in set().union(*(terms(plain(w)[0]) for w in set(text.split()))):
                counts[term, fold, label] += 1
        keys = list(zip(*counts)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.int32()),
             pa.array(list(counts.values()), pa.int64())],
            ["term", "fold", "label", "documents"],
        )


def _telling(toxic: Column, clean: Column, share: float) -> Column:
    """Terms found mostly in toxic documents, more often than chance explains (log-likelihood ratio)."""
    both, least = toxic + clean, F.lit(1e-9)
    ratio = toxic * F.log(F.greatest(toxic, least) / (both * share + least)) + clean * F.log(
        F.greatest(clean, least) / (both * (1 - share) + least)
    )
    return (toxic > 0.5 * both) & (ratio >= 9)


def train(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, max_rows: int = 20_000) -> ToxicityModel:
    """Learn lexicon, trees and calibration from at most ``max_rows`` labelled documents (``labels.toxic``).

    Documents whose hashed id falls into ``fold`` of ``folds`` are never learnt from.  The
    trees and the calibration see features made with a lexicon that was learnt without
    the document at hand.  Without usable labels every document scores 0.5.
    """
    sample = materialize(
        training_sample(docs, labels, "toxic", folds, fold, max_rows)
        .select("text", "label", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("part"))
    )
    counts = (
        sample.mapInArrow(_count_terms, "term string, fold int, label int, documents long")
        .groupBy("term")
        .agg(*(
            F.sum(F.when((F.col("fold") == k) & (F.col("label") == y), F.col("documents")).otherwise(0)).alias(f"{y}_{k}")
            for y in (0, 1) for k in range(FOLDS)
        ))
    )
    def documents(label: int, parts: list[int]) -> Column:
        return sum(F.col(f"{label}_{k}") for k in parts)

    total = sample.groupBy("part", "label").count().toPandas()
    every = list(range(FOLDS))
    uses = [[k for k in every if k != left_out] for left_out in every] + [every]
    telling = []
    for used in uses:
        rows = total[total["part"].isin(used)]
        share = rows.loc[rows["label"] == 1, "count"].sum() / max(1, rows["count"].sum())
        telling.append(_telling(documents(1, used), documents(0, used), float(share)))
    common = (documents(1, every) >= 3) & (documents(1, every) > documents(0, every))
    # only terms of a lexicon reach the driver
    found = counts.where(common).select("term", F.array(*telling).alias("known")).where(F.exists("known", lambda x: x)).collect()
    lexicons = [frozenset(term for term, known in found if known[i]) for i in range(len(uses))]

    def run(texts: pa.Array, parts: pa.Array) -> pa.Array:
        codes = [_Codes(x) for x in lexicons]
        return pa.array(
            [features(t, codes[k]) for t, k in zip(texts.to_pylist(), parts.to_pylist())], pa.list_(pa.float64())
        )

    rows = sample.select("label", "part", F.arrow_udf(run, "array<double>")("text", "part").alias("features")).toPandas()
    x = np.array(rows["features"].tolist()).reshape(-1, WIDTH)
    order = np.lexsort(x.T)  # the order of arrival must not change the sums
    x, y, part = x[order], rows["label"].to_numpy(float)[order], rows["part"].to_numpy()[order]
    curve = None
    if 0 < y.sum() < len(y):
        raw = np.empty(len(y))
        for k in range(FOLDS):
            raw[part == k] = fit(x[part != k], y[part != k]).probability(x[part == k])
        curve = fit_isotonic(raw, y)
    return ToxicityModel(lexicons[-1], fit(x, y), curve)


def score(text: Column, model: ToxicityModel) -> Column:
    """Calibrated probability that a whole text is toxic; null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = _Codes(model.lexicon)
        for texts in batches:
            rows = np.array([features(t or "", codes) for t in texts.to_pylist()]).reshape(-1, WIDTH)
            yield pa.array(model.calibrated(rows))

    return F.arrow_udf(run, "double")(text)
