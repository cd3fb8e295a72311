"""A quality classifier: gradient-boosted trees over document statistics.

Spark fits the trees on histograms of the binned statistics, on all labelled rows.
For scoring, the trees are flattened into arrays that numpy traverses for a whole
batch of documents at once, so a score needs no Spark ML transformer per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import as_bytes, limit_batches

FEATURES = (
    "words", "bytes_per_word", "lines", "repeated_lines", "distinct_words", "most_common_word",
    "capitals", "digits", "symbols", "bars", "stops", "exclamations", "other_punctuation", "non_ascii", "longest_word",
)
TREES, DEPTH, BINS = 20, 4, 64

_SYMBOLS = np.frombuffer(b"#$%&*<>=@\\^_`{}~+", np.uint8)
_PUNCTUATION = np.frombuffer(b"\"'(),-/:;?[]", np.uint8)


def statistics(text: bytes) -> list[float]:
    """The statistics of ``FEATURES`` over the whole text; zeros for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    each = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    distinct: dict[bytes, int] = {}
    for word in words:
        distinct[word] = distinct.get(word, 0) + 1
    lines = text.split(b"\n")
    n, size = len(words), len(text)
    return [
        float(n), size / n, len(lines) / n, 1 - len(set(lines)) / len(lines), len(distinct) / n, max(distinct.values()) / n,
        each[65:91].sum() / size, each[48:58].sum() / size, each[_SYMBOLS].sum() / n, each[124] / n, each[46] / n, each[33] / n,
        each[_PUNCTUATION].sum() / n, each[128:].sum() / size, float(max(map(len, words))),
    ]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``statistics``, an array of the values of ``FEATURES``; null texts count as empty."""

    limit_batches(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return docs.withColumn("statistics", measured(as_bytes(text_col)))


@dataclass(frozen=True)
class FlatTrees:
    """Trees as arrays over all nodes; a leaf is its own child on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-2 * total))


_TEST = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")
_LEAF = re.compile(r"Predict: (\S+)")


def flatten(descriptions: list[str], weights: list[float], depth: int) -> FlatTrees:
    """Arrays from the trees' printed form, the leaf values times the tree's weight."""
    nodes: list[list[float]] = []  # feature, threshold, left, right, value

    def node(lines: list[str], weight: float) -> int:
        line = lines.pop(0)
        at = len(nodes)
        nodes.append([0, np.inf, at, at, 0.0])
        if leaf := _LEAF.search(line):
            nodes[at][4] = weight * float(leaf[1])
            return at
        feature, _, threshold = _TEST.search(line).groups()
        left = node(lines, weight)
        lines.pop(0)  # the matching "Else"
        right = node(lines, weight)
        nodes[at][:4] = [int(feature), float(threshold), left, right]
        return at

    roots = [node([x for x in text.splitlines() if "Predict" in x or "(feature" in x], w) for text, w in zip(descriptions, weights)]
    feature, threshold, left, right, value = np.array(nodes, float).T
    return FlatTrees(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth)


def fit_quality(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = 7) -> FlatTrees | float:
    """Fit on all rows of ``statistics, label`` whose label is 0 or 1, not null.

    With labels of one class only, or none, no trees can be fitted; the result is
    then that class's share, or 0.5.
    """
    rows = labelled.filter("label is not null").select(array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label"))
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return 0.5 if share is None else share
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=BINS, stepSize=0.3, seed=seed).fit(rows)
    return flatten([t.toDebugString for t in model.trees], model.treeWeights, depth)


def with_score(measured: DataFrame, model: FlatTrees | float) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows with ``statistics``."""
    if isinstance(model, float):
        return measured.withColumn("score", F.lit(model))

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return measured.withColumn("score", score("statistics"))
