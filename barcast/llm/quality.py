"""Text quality by histogram gradient-boosted trees over document statistics.

Every text becomes a short row of statistics (``STATISTICS``).  Trees of a fixed depth
are fitted on a bounded sample of labelled documents: each statistic is put into quantile
bins, and every split is chosen from histograms of gradients.  The fitted trees are flat
arrays, so a batch of documents walks down all trees at once with numpy.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.folds import held_out, sample_per_class
from barcast.llm.tables import documents, read_table
from barcast.runtime import join_small

SAMPLE_PER_CLASS = 10_000
ACCEPT_SCORE = 0.3

TREES = 60
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.2
MIN_CHILD_WEIGHT = 2.0
L2 = 1.0

STATISTICS = (
    "log_words", "mean_word", "longest_word", "distinct_words", "top_word_share", "lines_per_word",
    "repeated_lines", "ended_lines", "upper_share", "digit_share", "letter_share", "stop_share",
    "exclamation_share", "symbol_share", "byte_entropy",
)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | _LOWER | (_BYTES >= 128)
_STOP = np.isin(_BYTES, np.frombuffer(b".,;:?'\"()-", np.uint8))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP & (_BYTES != 33)


def statistics(text: bytes) -> list[float]:
    """``STATISTICS`` of a whole UTF-8 text; shares of nothing are 0."""
    words = text.split()
    lines = [line.strip() for line in text.split(b"\n")]
    lines = [line for line in lines if line]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    counts[[9, 10, 11, 12, 13, 32]] = 0
    total = max(1, int(counts.sum()))
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    seen = Counter(words)
    share = counts[counts > 0] / total
    return [
        float(np.log1p(len(words))),
        total / n_words,
        float(max(map(len, seen), default=0)),
        len(seen) / n_words,
        max(seen.values(), default=0) / n_words,
        len(lines) / n_words,
        1 - len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?")) for line in lines) / n_lines,
        counts[_UPPER].sum() / total,
        counts[_DIGIT].sum() / total,
        counts[_LETTER].sum() / total,
        counts[_STOP].sum() / total,
        counts[33] / total,
        counts[_SYMBOL].sum() / total,
        float(-(share * np.log2(share)).sum()),
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` of the inner nodes and ``value`` of the leaves, one
    row per tree in heap order: the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        inner = self.feature.shape[1] if len(trees) else 0
        while inner and node[0:1].size and node.flat[0] < inner:
            x = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (x > self.threshold[trees, node])
        total = self.value[trees, node - inner].sum(axis=1) if inner else np.zeros(len(rows))
        return 1 / (1 + np.exp(-(self.base + total)))


def _grow(bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, n_bins: int):
    """One tree as (feature, split bin) of the inner nodes and the value of the leaves."""
    n, width = bins.shape
    inner = 2**DEPTH - 1
    feature, split = np.zeros(inner, np.int64), np.full(inner, n_bins, np.int64)
    node = np.zeros(n, np.int64)
    columns = np.arange(width)
    for depth in range(DEPTH):
        first, nodes = 2**depth - 1, 2**depth
        cell = ((node - first)[:, None] * width + columns) * n_bins + bins
        shape = (nodes, width, n_bins)
        g = np.bincount(cell.ravel(), np.repeat(gradient, width), nodes * width * n_bins).reshape(shape).cumsum(2)
        h = np.bincount(cell.ravel(), np.repeat(hessian, width), nodes * width * n_bins).reshape(shape).cumsum(2)
        g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
        gain = g**2 / (h + L2) + (g_all - g) ** 2 / (h_all - h + L2) - g_all**2 / (h_all + L2)
        gain[(h < MIN_CHILD_WEIGHT) | (h_all - h < MIN_CHILD_WEIGHT)] = 0
        best = gain.reshape(nodes, -1).argmax(1)
        useful = gain.reshape(nodes, -1).max(1) > 0
        feature[first : first + nodes] = np.where(useful, best // n_bins, 0)
        split[first : first + nodes] = np.where(useful, best % n_bins, n_bins)  # else all go left
        node = 2 * node + 1 + (bins[np.arange(n), feature[node]] > split[node])
    leaf = node - inner
    value = -np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, hessian, inner + 1) + L2)
    return feature, split, LEARNING_RATE * value, leaf


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boosted trees of the logistic loss.  Without labels, or with one label only, the
    score is the share of label 1, kept off 0 and 1 (one half if there are no rows)."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(rows[:, c], np.linspace(0, 1, BINS)[1:-1])) for c in range(rows.shape[1])]
    bins = np.stack([np.searchsorted(e, rows[:, c]) for c, e in enumerate(edges)], axis=1)
    thresholds = np.full((rows.shape[1], BINS + 1), np.inf)
    for c, e in enumerate(edges):
        thresholds[c, : len(e)] = e
    margin, trees = np.full(len(labels), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        feature, split, value, leaf = _grow(bins, p - labels, p * (1 - p), BINS)
        margin += value[leaf]
        trees.append((feature, thresholds[feature, split], value))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*trees)))


def _statistics_of(texts: pa.Array) -> np.ndarray:
    rows = [statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    return np.array(rows, dtype=float).reshape(-1, len(STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> BoostedTrees:
    """Fit on about ``sample`` labelled documents of each class outside the held-out fold.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1; others are
    passed over).  Only the statistics of the sample reach the driver.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
    labels = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    labels = sample_per_class(labels, "quality", sample)
    texts = join_small(docs.select("doc_id", "text"), labels, "doc_id")

    def batches(parts):
        for part in parts:
            rows = _statistics_of(part["text"])
            yield pa.record_batch([part["quality"], *map(pa.array, rows.T)], ["quality", *STATISTICS])

    schema = ", ".join(["quality int", *(f"{s} double" for s in STATISTICS)])
    # In a fixed order, so that the same data give the same trees.
    table = texts.select("text", "quality").mapInArrow(batches, schema).toPandas()
    table = table.sort_values(list(table.columns), ignore_index=True)
    return fit_trees(table[list(STATISTICS)].to_numpy(float), table["quality"].to_numpy(float))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """The score of a whole text from 0 to 1, higher for better text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_statistics_of(texts)), pa.float64())

    return score(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT_SCORE) -> DataFrame:
    """``docs`` without those that score below ``accept``; all columns are kept."""
    return docs.where(quality_score(fit_quality(docs, labels), docs["text"]) >= accept)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document of the table, learned from its ``labels``."""
    docs = documents(spark, root)
    model = fit_quality(docs, read_table(spark, root, "labels"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return rows.select("*", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
