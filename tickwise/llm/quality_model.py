"""Score text quality with gradient-boosted trees over document statistics.

The statistics are ratios of the measurements in the rule ledger, so they need
no Python.  Trees are grown on histograms: every feature is cut into at most
BINS bins at quantiles of the training rows, a node's gradients are summed per
bin, and the best cut is read from running sums.  A fitted model is five flat
arrays; scoring walks all rows of a batch down one tree at a time with array
indexing.

The model is fitted on at most MAX_ROWS labelled rows (those with the smallest
hash of their key), a few numbers each; all documents are scored.  Rows without
a label are not trained on.  Without any training rows every score is 0.5.
Missing and empty texts are scored by their statistics, which are all zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.quality_rules import ledger
from tickwise.llm.tables import stored

MAX_ROWS = 50_000
BINS = 64
TREES = 80
DEPTH = 4
RATE = 0.2
SHRINK = 1.0
HELD_OUT = 5
THRESHOLD = 0.3

FEATURES = {
    "length": "log(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass
class Trees:
    """Nodes of all trees side by side; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(DEPTH):
                right = x[rows, self.feature[node]] > self.cut[node]
                # The right child follows the left one; a leaf has an infinite cut.
                node = self.left[node] + right
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost TREES trees on the logistic loss of labels ``y``."""
    n, k = x.shape
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3) if n else 0.5
    start = float(np.log(rate / (1 - rate)))
    feature, cut, left, value, roots = [], [], [], [], []

    def leaf(v: float) -> int:
        feature.append(0)
        cut.append(np.inf)
        left.append(len(left))
        value.append(v)
        return len(left) - 1

    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(k)] if n else []
    binned = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)], 1) if n else x
    score = np.full(n, start)
    for _ in range(TREES if n and 0 < y.sum() < n else 0):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        weight = lambda rows: RATE * grad[rows].sum() / (hess[rows].sum() + SHRINK)
        roots.append(leaf(weight(slice(None))))
        level = [(roots[-1], np.arange(n))]
        for _ in range(DEPTH):
            below = []
            for node, rows in level:
                cells = (binned[rows] + np.arange(k) * BINS).ravel()
                g = np.bincount(cells, np.repeat(grad[rows], k), k * BINS).reshape(k, BINS).cumsum(1)
                h = np.bincount(cells, np.repeat(hess[rows], k), k * BINS).reshape(k, BINS).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
                j, b = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[j, b] <= 1e-6 or b >= len(edges[j]):
                    continue
                goes = binned[rows, j] > b
                feature[node], cut[node] = j, edges[j][b]
                sides = [(leaf(weight(r)), r) for r in (rows[~goes], rows[goes])]
                left[node] = sides[0][0]
                below += sides
            level = below
        ends = _ends(x, roots[-1], np.array(feature), np.array(cut), np.array(left))
        score += np.array(value)[ends]
    return Trees(*(np.array(a) for a in (roots, feature, cut, left, value)), start)


def _ends(x, root, feature, cut, left):
    node, rows = np.full(len(x), root), np.arange(len(x))
    for _ in range(DEPTH):
        node = left[node] + (x[rows, feature[node]] > cut[node])
    return node


def statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: its key and the array ``x`` of FEATURES."""
    values = [F.expr(e).cast("double") for e in FEATURES.values()]
    return ledger(docs, key).select(key, F.array(*values).alias("x"))


def train(stats: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", max_rows: int = MAX_ROWS) -> Trees:
    """Fit on at most ``max_rows`` labelled rows; labels may be a subset of the documents."""
    known = labels.select(key, F.col(label).cast("double").alias("y")).where("y is not null")
    rows = stats.join(known, key).orderBy(F.xxhash64(key), key).limit(max_rows).select("x", "y").toArrow().combine_chunks()
    x = np.concatenate([c.flatten().to_numpy() for c in rows["x"].chunks] or [np.zeros(0)])
    return fit(x.reshape(-1, len(FEATURES)), rows["y"].to_numpy())


def score(trees: Trees) -> Column:
    """The quality score of the column ``x``."""

    def run(x: pa.Array) -> pa.Array:
        return pa.array(trees.score(x.flatten().to_numpy().reshape(len(x), len(FEATURES))))

    return F.arrow_udf(run, "double")("x")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth of the labels."""
    stats = stored(statistics(spark.read.parquet(f"{folder}/documents.parquet")), "statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    trees = train(stats, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = stats.select("doc_id", held_out.alias("held_out"), score(trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
