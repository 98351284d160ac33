"""Boosted trees whose cost follows the raw features, not the indicators that categories become.

Every tree may split on any slot of a :class:`~churnscope.operators.features.FeatureSpec`.  A row
holds one category per categorical feature, so one count per category describes all its
indicators: a split on an indicator puts that category on the right and everything else on the
left.  Training rows are packed into blocks of small integers (the interval of a number, the place
of a category), which stay cached.  Each level of a tree is one pass over the blocks that returns
counts and sums per node and interval; the driver picks the splits from these sums.  Below the
root only the smaller side of each split is counted: what is left of its parent's sums belongs to
the other side.

Trees are those of MLlib's boosting with log-loss: the first is fitted to labels -1 and 1, each
later one to the loss gradient, and a leaf's value is the mean of its rows.  Gradients are
rounded so that their sums are exact; the order of the rows then doesn't matter.  The result is
an MLlib model.
"""

from __future__ import annotations

import json
import math
import pickle
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.features import FeatureSpec, numeric_slot, with_categories
from churnscope.session import new_job_dir, ship_package

INTERVALS = 32  # of a numeric feature, at most
POINTS = 20_000  # values that describe the distribution of a feature
BLOCK = 1 << 16  # rows
CELLS = 1 << 12  # of the features that are counted together, at most
REFRESH = 5  # trees after which the cached margins are brought up to date

Counts = tuple[np.ndarray, np.ndarray]  # ascending values, rows of each


@dataclass
class Block:
    sign: np.ndarray  # -1 or 1
    columns: list[np.ndarray]  # one for each raw feature
    margin: np.ndarray

    def taken(self, rows: np.ndarray) -> Block:
        return Block(self.sign[rows], [c[rows] for c in self.columns], self.margin[rows])


@dataclass
class Tree:
    """A complete tree: node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``.

    Below a node without a split (feature -1) all rows go left.
    """

    feature: np.ndarray
    cut: np.ndarray  # the last interval on the left, or the category on the right
    stats: np.ndarray  # rows, sum and sum of squares of each node
    gain: np.ndarray

    def values(self, depth: int) -> np.ndarray:
        leaves = self.stats[2**depth - 1 :]
        return np.divide(leaves[:, 1], leaves[:, 0], out=np.zeros(len(leaves)), where=leaves[:, 0] > 0)

    def smaller_sides(self, level: int) -> np.ndarray:
        """For each pair of siblings of a level, 1 if fewer rows are on the right, else 0."""
        rows = self.stats[2**level - 1 : 2 ** (level + 1) - 1, 0]
        return (rows[1::2] < rows[::2]).astype(np.int64)


def merged(parts: Iterable[Counts]) -> Counts:
    """Joint distribution; beyond ``POINTS`` values, neighbours are counted at the greatest of them."""
    values, rows = (np.concatenate(x) for x in zip(*parts))
    values, at = np.unique(values, return_inverse=True)
    rows = np.bincount(at, rows, len(values)).astype(np.int64)
    if len(values) > POINTS:
        upto = rows.cumsum()
        last = np.unique(np.searchsorted(upto, np.arange(1, POINTS + 1) * upto[-1] / POINTS))
        last = np.minimum(last, len(values) - 1)
        values, rows = values[last], np.diff(upto[last], prepend=0)
    return values, rows


def cut_points(counts: Counts, intervals: int = INTERVALS) -> np.ndarray:
    """Cuts halfway between neighbouring values, for intervals of about as many rows each."""
    values, rows = counts
    middle = (values[1:] + values[:-1]) / 2
    if len(middle) < intervals:
        return middle
    upto = rows.cumsum()
    stride, cuts = upto[-1] / intervals, []
    for i, (before, after) in enumerate(zip(upto[:-1], upto[1:])):
        target = stride * (len(cuts) + 1)
        if abs(before - target) < abs(after - target):
            cuts.append(middle[i])
    return np.array(cuts)


def _goes_right(tree: Tree, node: int, columns: list[np.ndarray], numbers: int) -> np.ndarray:
    # a plain number leaves the column as small as it is
    f, cut = tree.feature[node], int(tree.cut[node])
    return columns[f] > cut if f < numbers else columns[f] == cut


def place(tree: Tree, columns: list[np.ndarray], size: int, level: int, numbers: int) -> np.ndarray:
    """Each row's node within ``level``."""
    at = np.zeros(size, np.min_scalar_type(2**level))
    for above in range(level):
        right = np.zeros(size, bool)
        for i in range(2**above):
            if tree.feature[2**above - 1 + i] >= 0:
                right |= (at == i) & _goes_right(tree, 2**above - 1 + i, columns, numbers)
        at = 2 * at + right
    return at


def _advanced(block: Block, trees: list[tuple[Tree, float]], depth: int, numbers: int) -> np.ndarray:
    margin = block.margin.copy()
    for tree, weight in trees:
        margin += (weight * tree.values(depth))[place(tree, block.columns, len(margin), depth, numbers)]
    return margin


def counted_together(widths: list[int]) -> list[list[int]]:
    """Groups of features with at most ``CELLS`` combinations of intervals, so that one count serves them all."""
    groups: list[list[int]] = []
    for f in sorted(range(len(widths)), key=widths.__getitem__):
        if groups and math.prod(widths[g] for g in groups[-1]) * widths[f] <= CELLS:
            groups[-1].append(f)
        else:
            groups.append([f])
    return groups


def level_sums(
    blocks: Iterable[Block], done: list[tuple[Tree, float]], tree: Tree, level: int, depth: int, sizes: list[int], first: bool, unit: float
) -> list[np.ndarray]:
    """Per raw feature: rows, sum and sum of squares of the gradient, for each interval of the root or of each smaller side."""
    numbers = sum(1 for f in sizes if f <= 0)
    widths = [abs(s) for s in sizes]
    groups, nodes = counted_together(widths), 2 ** max(level - 1, 0)
    total = [np.zeros((3, nodes * math.prod(widths[f] for f in group))) for group in groups]
    if level:
        smaller = np.zeros(2**level, bool)
        smaller[2 * np.arange(nodes) + tree.smaller_sides(level)] = True
    for block in blocks:
        node = np.zeros(len(block.sign), np.int64)
        if level:
            node = place(tree, block.columns, len(node), level, numbers)
            rows = np.flatnonzero(smaller[node])
            node, block = node[rows].astype(np.int64) // 2, block.taken(rows)
        target = block.sign.astype(np.float64)
        if not first:
            target = 4 * target / (1 + np.exp(2 * target * _advanced(block, done, depth, numbers)))
        target = np.round(target / unit) * unit
        square = target * target
        for group, sums in zip(groups, total):
            cell = node
            for f in group:
                cell = cell * widths[f] + block.columns[f]
            for row, weight in zip(sums, (None, target, square)):
                row += np.bincount(cell, weight, len(row))
    found = [np.empty(0)] * len(widths)
    for group, sums in zip(groups, total):
        joint = sums.reshape(3, nodes, *[widths[f] for f in group])
        for i, f in enumerate(group):
            found[f] = joint.sum(tuple(2 + k for k in range(len(group)) if k != i))
    return found


def both_sides(smaller: np.ndarray, parent: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level, from those of its smaller sides and of the level above."""
    other = parent - smaller
    right = (side == 1)[:, None]
    pairs = np.stack([np.where(right, other, smaller), np.where(right, smaller, other)], 2)
    return pairs.reshape(3, 2 * len(side), -1)


def _best_splits(sums: list[np.ndarray], nodes: int, numbers: int) -> Iterator[tuple[float, int, int, np.ndarray, np.ndarray]]:
    """For each node of a level the gain, feature, cut and both sides of its best split; feature -1 if none gains."""
    for node in range(nodes):
        best = (0.0, -1, 0, np.zeros(3), np.zeros(3))
        for f, found in enumerate(sums):
            cells = found[:, node]
            whole = cells.sum(1, keepdims=True)
            left = cells.cumsum(1) if f < numbers else whole - cells
            right = whole - left
            valid = (left[0] > 0) & (right[0] > 0)
            if not valid.any():
                continue
            n, s, q = whole[:, 0]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = (left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - s * s / n) / n
            gain[~valid] = -1
            k = int(gain.argmax())
            # less is what rounding leaves of no gain at all
            if gain[k] > max(best[0], 1e-13 * q / n):
                best = (float(gain[k]), f, k, left[:, k], right[:, k])
        yield best


def packed(encoded: DataFrame, numbers: int) -> RDD:
    """Blocks of rows: signs, then the raw value of each feature."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out() -> pa.RecordBatch:
            sign, *columns = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
            held.clear()
            data = (np.where(sign > 0, 1, -1).astype(np.int8), columns[:numbers], [c.astype(np.int32) for c in columns[numbers:]])
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(data)], pa.binary())], ["block"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                yield out()
        if held:
            yield out()

    return encoded.mapInArrow(each, "block binary").rdd.map(lambda row: pickle.loads(row.block))


def distributions(blocks: RDD, numbers: int) -> list[Counts]:
    def each(found: Iterator[tuple]) -> Iterator[list[Counts]]:
        held: list[list[Counts]] = []
        for _, columns, _ in found:
            held.append([np.unique(c, return_counts=True) for c in columns])
            if len(held) == 16:
                held = [[merged(parts) for parts in zip(*held)]]
        if held:
            yield [merged(parts) for parts in zip(*held)]

    none = [(np.empty(0), np.empty(0, np.int64))] * numbers
    return blocks.mapPartitions(each).treeAggregate(none, lambda a, b: [merged(p) for p in zip(a, b)], lambda a, b: [merged(p) for p in zip(a, b)])


def grow_trees(train: DataFrame, spec: FeatureSpec, label: str, trees: int, depth: int, step: float) -> tuple[list[Tree], list[np.ndarray]]:
    """The fitted trees over raw features (numbers first) and the cut points of the numbers."""
    ship_package(train.sparkSession)
    seen, numbers = [c for c in spec.categorical if spec.sizes.get(c)], len(spec.numeric)
    encoded = with_categories(train, spec).select(
        F.col(label).cast("double").alias("label"),
        *[F.coalesce(numeric_slot(spec, c), F.lit(float("nan"))).alias(f"n{i}") for i, c in enumerate(spec.numeric)],
        *[F.col(f"_category_{c}").cast("int").alias(f"c{i}") for i, c in enumerate(seen)],
    )
    raw = packed(encoded, numbers)
    cuts = [cut_points(c) for c in distributions(raw, numbers)]
    # a size below 0 marks a number
    sizes = [-len(c) - 1 for c in cuts] + [spec.sizes[c] + 1 for c in seen]

    def small(found: tuple) -> Block:
        sign, values, places = found
        columns = [np.searchsorted(c, v) for c, v in zip(cuts, values)] + places
        columns = [c.astype(np.min_scalar_type(abs(size))) for c, size in zip(columns, sizes)]
        return Block(sign, columns, np.zeros(len(sign)))

    # every level of every tree is a job, so a task should hold more than one file's share of rows
    blocks = raw.map(small)
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, blocks.getNumPartitions() // 8)
    blocks = blocks.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    current, grown, recent = blocks, [], []
    rows = blocks.map(lambda b: len(b.sign)).sum()
    if not rows:
        raise ValueError("boosted trees need training rows")
    unit = 2.0 ** (int(4 * rows).bit_length() - 51)
    try:
        for t in range(trees):
            tree = Tree(np.full(2 ** (depth + 1) - 1, -1), np.zeros(2 ** (depth + 1) - 1, np.int64),
                        np.zeros((2 ** (depth + 1) - 1, 3)), np.zeros(2 ** (depth + 1) - 1))
            for level in range(depth):
                if level and not (tree.feature[2 ** (level - 1) - 1 : 2**level - 1] >= 0).any():
                    tree.stats[2 ** (level + 1) - 1 : 2 ** (level + 2) - 1 : 2] = tree.stats[2**level - 1 : 2 ** (level + 1) - 1]
                    continue

                def sums(part, done=tuple(recent), tree=tree, level=level, first=not t):
                    return [level_sums(part, list(done), tree, level, depth, sizes, first, unit)]

                part = [sum(f) for f in zip(*current.mapPartitions(sums).collect())]
                found = [both_sides(p, f, tree.smaller_sides(level)) for p, f in zip(part, found)] if level else part
                start = 2**level - 1
                if not level:
                    tree.stats[0] = found[0][:, 0].sum(1)
                for i, (gain, f, cut, left, right) in enumerate(_best_splits(found, 2**level, numbers)):
                    node = start + i
                    if f >= 0:
                        tree.feature[node], tree.cut[node], tree.gain[node] = f, cut, gain
                        tree.stats[2 * node + 1], tree.stats[2 * node + 2] = left, right
                    else:
                        tree.stats[2 * node + 1] = tree.stats[node]
            grown.append(tree)
            recent.append((tree, step if t else 1.0))
            if len(recent) == REFRESH and t + 1 < trees:
                # always from the first blocks, so that a lost one needs no earlier margins
                weighted = [(x, step if i else 1.0) for i, x in enumerate(grown)]
                newer = blocks.map(lambda b, done=weighted: Block(b.sign, b.columns, _advanced(b, done, depth, numbers)))
                if current is not blocks:
                    current.unpersist()
                current, recent = newer.persist(StorageLevel.MEMORY_AND_DISK), []
    finally:
        blocks.unpersist()
        current.unpersist()
    return grown, cuts


NODES = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
rawCount: long, gain: double, leftChild: int, rightChild: int,
split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def _nodes(tree: Tree, slot, threshold) -> list[tuple]:
    """MLlib's rows of a tree: nodes numbered from the root, each left side before the right one."""
    rows: list[tuple] = []

    def add(node: int) -> int:
        own = len(rows)
        rows.append(())
        n, s, q = (float(x) for x in tree.stats[node])
        known = (own, s / n if n else 0.0, max(q - s * s / n, 0.0) / n if n else 0.0, [n, s, q], int(n))
        f, cut = int(tree.feature[node]), int(tree.cut[node])
        if f < 0:
            rows[own] = (*known, -1.0, -1, -1, (-1, [], -1))
        else:
            left, right = add(2 * node + 1), add(2 * node + 2)
            rows[own] = (*known, float(tree.gain[node]), left, right, (slot(f, cut), [threshold(f, cut)], -1))
        return own

    add(0)
    return rows


def _saved_params(spark: SparkSession, kind: str, params: dict, **more) -> str:
    return json.dumps({
        "class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
        "uid": f"boosting_{uuid.uuid4().hex[:12]}", "paramMap": params, "defaultParamMap": {}, **more,
    })


def fit(train: DataFrame, spec: FeatureSpec, label: str, features: str, trees: int, depth: int, step: float, seed: int) -> GBTClassificationModel:
    """Grow the trees, write them in MLlib's format to the shared folder and load them as an MLlib model."""
    spark = train.sparkSession
    grown, cuts = grow_trees(train, spec, label, trees, depth, step)
    numbers = len(spec.numeric)
    starts = [start for _, start, size in spec.blocks() if size]

    def slot(f: int, cut: int) -> int:
        return f if f < numbers else starts[f] + cut

    def threshold(f: int, cut: int) -> float:
        return float(cuts[f][cut]) if f < numbers else 0.5

    path = new_job_dir(spark, "boosted-trees")
    shared = {"impurity": "variance", "maxDepth": depth, "maxBins": INTERVALS, "minInfoGain": 0.0, "minInstancesPerNode": 1, "seed": seed}
    params = {**shared, "maxIter": trees, "stepSize": step, "lossType": "logistic", "subsamplingRate": 1.0,
              "featureSubsetStrategy": "all", "featuresCol": features, "labelCol": label}
    own = _saved_params(spark, "classification.GBTClassificationModel", params, numFeatures=spec.width(), numTrees=trees)
    spark.createDataFrame([(own,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    each = _saved_params(spark, "regression.DecisionTreeRegressionModel", shared)
    weights = [(i, each, step if i else 1.0) for i in range(trees)]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [(i, row) for i, tree in enumerate(grown) for row in _nodes(tree, slot, threshold)]
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)
