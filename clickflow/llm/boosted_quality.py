"""A quality score from gradient-boosted trees over statistics of each text.

Labelled documents are reduced to a few numbers each (letters, signs, repeated
words and lines) and a bounded sample of them is fitted on the driver. Every
statistic is first sorted into at most ``BINS`` bins; a tree then needs only sums
per bin to find its best cuts. Finished trees are complete binary trees in flat
arrays, so a whole batch of texts goes down all trees at once, one level a step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.quality import repeated_window_words
from clickflow.session import ship_package

BINS = 64
# Shares of these bytes in a text are statistics of their own.
BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:", b"!?", b"#*$%&|<>", b"()[]{}\"'-_/=+@",
               bytes(range(128, 256)))
GROUP_OF = np.zeros((256, len(BYTE_GROUPS)))
for number, group in enumerate(BYTE_GROUPS):
    GROUP_OF[list(group), number] = 1


def text_statistics(text: bytes) -> list[float]:
    """Size, shares of byte groups, word lengths, and how much is repeated within one whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ GROUP_OF / max(1, len(text))
    n = max(1, len(words))
    return [np.log1p(len(words)), *shares,
            sum(map(len, words)) / n,
            len(set(words)) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            repeated_window_words(words) / n,
            len(set(lines)) / max(1, len(lines)),
            n / max(1, len(lines))]


class Trees(NamedTuple):
    """Complete binary trees: node i of a tree has children 2i + 1 and 2i + 2, leaves come after all nodes."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row of statistics."""
        tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(tree)), dtype=np.int64)
        inner = self.feature.shape[1]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.cut[tree, node])
        return self.start + self.leaf[tree, node - inner].sum(axis=1)


def chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fitted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
                 ridge: float = 1.0) -> Trees:
    """Boost logistic trees on binned statistics.

    Without rows of both labels there are no trees, only the share of label 1
    (a half without any rows).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner = 2 ** depth - 1
    made = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), dtype=np.int64),
                 np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(np.unique(labels)) < 2:
        return made
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) for column in rows.T]
    binned = [np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)]
    margins = np.full(len(rows), made.start)
    for tree in range(trees):
        p = chance(margins)
        pull, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, many = 2 ** level - 1, 2 ** level
            best = np.full(many, 1e-6)
            for f, (bins, edge) in enumerate(zip(binned, edges, strict=True)):
                place = (node - first) * BINS + bins
                left, left_weight = (np.bincount(place, w, many * BINS).reshape(many, BINS).cumsum(axis=1)
                                     for w in (pull, weight))
                whole, whole_weight = left[:, -1:], left_weight[:, -1:]
                gain = (left ** 2 / (left_weight + ridge) + (whole - left) ** 2 / (whole_weight - left_weight + ridge)
                        - whole ** 2 / (whole_weight + ridge))[:, :len(edge)]
                top = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(many), top] > best)
                best[better] = gain[better, top[better]]
                made.feature[tree, first + better], made.cut[tree, first + better] = f, edge[top[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), made.feature[tree, node]] > made.cut[tree, node])
        leaf = node - inner
        pulls, weights = (np.bincount(leaf, w, inner + 1) for w in (pull, weight))
        made.leaf[tree] = rate * pulls / (weights + ridge)
        margins += made.leaf[tree, leaf]
    return made


def statistics(text: Column) -> Column:
    """The statistics of each whole text as an array; NULL counts as empty."""

    @F.pandas_udf("array<double>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t or b"") for t in texts], dtype=object)

    return counted(text.cast("binary"))


def learned_trees(docs: DataFrame, labels: DataFrame, folds: int, per_label: int) -> Trees:
    """Fit trees on at most ``per_label`` documents of each label outside the held-out fold."""
    known = (labels.where(fold(folds) != 0).where("quality IN (0, 1)")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    order = F.xxhash64("doc_id")
    # At most 2 * per_label ids, so they can go to every task.
    picked = known.where("quality = 1").orderBy(order).limit(per_label).union(
        known.where("quality = 0").orderBy(order).limit(per_label))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    measured = sample.select("doc_id", "quality", statistics(F.col("text")).alias("row"))
    found = measured.groupBy("doc_id", "quality").agg(F.min("row").alias("row")).orderBy("doc_id").collect()
    return fitted_trees(np.array([r.row for r in found]), np.array([r.quality for r in found], dtype=float))


def fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, per_label: int = 10_000,
                   keep_from: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    Documents whose crc32(doc_id as text) leaves no remainder by ``folds`` are
    held out: their labels are never read. Only statistics of the text enter
    the score, so NULL and empty texts share one. If a document has different
    labels, the lower counts. Without labels every score is a half. Repeated
    rows come out repeated; NULL ids are not held out. Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    trees = learned_trees(docs, labels, folds, per_label)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t or b"") for t in texts])
        return pd.Series(np.concatenate([chance(trees.margins(rows[i:i + 1000])) for i in range(0, len(rows), 1000)]))

    return (docs.select("doc_id", F.coalesce(fold(folds) == 0, F.lit(False)).alias("held_out"),
                        scored(F.col("text").cast("binary")).alias("score"))
            .withColumn("predicted", (F.col("score") >= keep_from).cast("int")))
