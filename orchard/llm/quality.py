"""Document quality scores from boosted trees over document statistics.

The statistics describe layout and repetition: shares of letters, capitals, digits and
symbols, lengths of words and lines, and how often words and lines repeat.  No word of
any language is looked up, so scores carry over to languages without labels.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.boosted_trees import Forest, fit
from orchard.llm.labelled import training_sample

#: groups of byte values in UTF-8 text: white space, line breaks, capitals, small letters,
#: digits, sentence marks, other ASCII symbols, bytes of other characters
_BYTE_GROUPS = np.zeros((256, 8))
for _group, _bytes in enumerate((
    b" \t\r", b"\n", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b".,;:'\"-?()",
    bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:'\"-?()"), bytes(range(128, 256)),
)):
    _BYTE_GROUPS[list(_bytes), _group] = 1


def byte_groups(text: bytes) -> np.ndarray:
    """Number of bytes of the text in each group."""
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_GROUPS


def statistics(text: bytes) -> list[float]:
    """The features of one whole text; an empty text has zeros."""
    size = len(text)
    if not size:
        return [0.0] * 18
    groups = byte_groups(text)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen = Counter(words)
    n = max(1, len(words))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    marked = groups[5] + groups[6]
    return [
        np.log1p(size), *(groups / size).tolist(),
        groups[6] / n, marked / n, (size - groups[0] - groups[1]) / n,
        len(seen) / n, max(seen.values(), default=0) / n, repeats / n,
        len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
        groups[2] / max(1.0, groups[2] + groups[3]),
    ]


def _features(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()]).reshape(-1, 18)


def _statistics_column(text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(list(_features(texts)), pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, max_rows: int = 20_000) -> Forest:
    """Fit the classifier on at most ``max_rows`` labelled documents (``labels.quality``).

    Documents whose hashed id falls into ``fold`` of ``folds`` are never learnt from.
    Without usable labels every document scores 0.5.
    """
    sample = training_sample(docs, labels, "quality", folds, fold, max_rows)
    rows = sample.select("label", _statistics_column(F.col("text")).alias("features")).toPandas()
    rows = rows.sort_values("label", kind="stable")
    features = np.array(rows["features"].tolist()).reshape(-1, 18)
    order = np.lexsort(features.T)  # the order of arrival must not change the sums
    return fit(features[order], rows["label"].to_numpy(float)[order])


def score(text: Column, forest: Forest) -> Column:
    """Probability that a whole text is of good quality; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probability(_features(texts)))

    return F.arrow_udf(run, "double")(text)


def keep_good(docs: DataFrame, forest: Forest, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return docs.where(score(docs["text"], forest) >= threshold)
