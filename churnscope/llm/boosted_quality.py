"""Quality of texts from gradient-boosted trees over document statistics.

Training sorts every statistic into at most ``BINS`` intervals and grows each tree on
histograms of gradients, one level at a time.  All trees have the same depth and no pointers:
node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``, so the whole ensemble is two arrays
of split features and thresholds and one of leaf values, and a batch of documents walks down
all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm.samples import labelled_sample
from churnscope.llm.storage import workers_ready
from churnscope.llm.text_measures import MEASURES, measure_texts

STATISTICS = (*MEASURES, "n_words", "n_symbols", "n_dup_lines", "n_repeat_words")
BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # values above it go to the second child
    leaf: np.ndarray  # trees x leaves, in log-odds
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.leaf))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range((self.feature.shape[1] + 1).bit_length() - 1):
            value = np.take_along_axis(rows, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.start + self.leaf[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _bins(rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Cut points of each statistic, halfway between neighbouring values, and each row's intervals."""
    cuts = []
    for column in rows.T:
        values = np.unique(column)
        middle = (values[1:] + values[:-1]) / 2
        if len(middle) >= BINS:
            at = np.searchsorted(values, np.quantile(column, np.arange(1, BINS) / BINS))
            middle = np.unique(middle[np.minimum(at, len(middle) - 1)])
        cuts.append(middle)
    return cuts, np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], 1)


def _best_splits(
    binned: np.ndarray, node: np.ndarray, slope: np.ndarray, curve: np.ndarray, nodes: int, ridge: float, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level: the statistic and interval whose split gains most; interval ``BINS`` splits nothing."""
    gain, cut, feature = np.full(nodes, 1e-6), np.full(nodes, BINS), np.zeros(nodes, np.int64)
    for f in range(binned.shape[1]):
        cell = node * BINS + binned[:, f]
        g, h = (np.bincount(cell, x, nodes * BINS).reshape(nodes, BINS).cumsum(1) for x in (slope, curve))
        all_g, all_h = g[:, -1:], h[:, -1:]
        worth = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
        worth[(h < least) | (all_h - h < least)] = 0
        best = worth.argmax(1)
        better = worth[np.arange(nodes), best] > gain
        gain[better], cut[better], feature[better] = worth[better, best[better]], best[better], f
    return feature, cut


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    ridge: float = 1.0,
    least: float = 2.0,
) -> BoostedTrees:
    """Fit on statistics, labels (0 or 1) and the weight of each row.

    ``ridge`` shrinks leaf values; ``least`` is the smallest sum of second derivatives on either
    side of a split.  With one label only, every text gets a score near that label.
    """
    cuts, binned = _bins(rows)
    inner = 2**depth - 1
    share = (weights @ labels + 0.5) / (weights.sum() + 1)
    start = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(rows), start)
    for t in range(trees):
        odds = 1 / (1 + np.exp(-total))
        slope, curve = weights * (labels - odds), weights * odds * (1 - odds)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first = 2**level - 1
            best, cut = _best_splits(binned, node, slope, curve, first + 1, ridge, least)
            feature[t, first : 2 * first + 1] = best
            threshold[t, first : 2 * first + 1] = [cuts[f][c] if c < BINS else np.inf for f, c in zip(best, cut)]
            node = 2 * node + (binned[np.arange(len(rows)), best[node]] > cut[node])
        g, h = (np.bincount(node, x, inner + 1) for x in (slope, curve))
        leaf[t] = rate * g / (h + ridge)
        total += leaf[t, node]
    return BoostedTrees(feature, threshold, leaf, start)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 20_000) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``per_label`` documents of each value.

    Each value weighs as much as it does among all labels, so scores don't depend on the size of
    the sample.  Without labels every text scores 0.5.
    """
    labels = labels.where("quality in (0, 1)")
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    sample = measure_texts(labelled_sample(docs, labels, "quality", per_label, 2), id_col="label")
    found = np.array(sorted(map(tuple, sample.select("doc_id", *STATISTICS).collect())), float)
    if not len(found):
        found = np.array([[0.0] * (1 + len(STATISTICS)), [1.0] + [0.0] * len(STATISTICS)])
    label = found[:, 0]
    weight = np.ones(len(label))
    for value, size in sizes.items():
        weight[label == value] = size / max((label == value).sum(), 1)
    return train(found[:, 1:], label, weight * len(label) / weight.sum())


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``quality_score`` (0 to 1) of every document, from its whole text.

    Null texts count as empty; repeated rows are scored one by one, and other columns are ignored.
    """
    shared = workers_ready(docs.sparkSession).sparkContext.broadcast(model)
    measured = measure_texts(docs, text_col, id_col).select("doc_id", *STATISTICS)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]], 1)
            score = pa.array(shared.value.score(rows), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), score], ["doc_id", "quality_score"])

    return measured.mapInArrow(each, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, quality_score double")
