"""Random forests whose deep trees are grown, kept and read in parts.

Trees that grow to pure leaves have about as many nodes as there are training rows, each of them.
So a forest is a table of subtrees, and no task or driver ever holds all of it.

* Rows are packed into blocks of small integers: the interval of a number, the place of a category.
* Each tree sees a row as often as a Poisson draw says, which follows from the row's hash.
* Nodes with more than ``LARGE`` rows are split by sums over all blocks (the *top* of a tree).
* The rows of every smaller node are brought together, and one task grows the subtree below it.
* To score, rows walk down the tops, meet their subtrees in the same way, and their leaves'
  shares of positives are averaged.

At each node the square root of the number of slots is drawn, and the split among them with the
greatest drop in Gini impurity is taken; a node without any drop stays a leaf.  Draws depend on
seed, tree and node alone, so neither the order of rows nor their partitions matter.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.boosting import cut_points, distributions, packed
from churnscope.operators.features import FeatureSpec, numeric_slot, with_categories
from churnscope.session import new_job_dir, ship_package

LARGE = 1 << 21  # rows of a node that all blocks split together
BLOCK = 1 << 15  # rows

# a split sends a row right if its interval is beyond the cut, or if its category is the cut;
# a leaf (feature -1) has its share of positives as cut; the right child follows the left one
NODE = np.dtype([("feature", "<i4"), ("cut", "<f4"), ("left", "<i4")])

# how often a tree sees a row, for each value of 16 random bits; at most 7 times
_UPTO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(7)])
DRAWS = np.searchsorted(_UPTO, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

# a mark holds both the draw and the label of a row
ROWS = np.arange(16) >> 1
POSITIVES = ROWS * (np.arange(16) & 1)


@dataclass
class Encoding:
    """How raw features become small integers and which slots trees may split on."""

    cuts: list[list[float]]
    sizes: list[int]  # categories of each categorical feature

    @property
    def numbers(self) -> int:
        return len(self.cuts)

    @property
    def bits(self) -> int:
        return max([len(c) for c in self.cuts] + self.sizes + [1]).bit_length()

    @property
    def width(self) -> int:
        return self.numbers + sum(self.sizes)

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The raw feature of each slot, and the category it stands for (-1 for a number)."""
        feature = np.repeat(np.arange(self.numbers + len(self.sizes)), [1] * self.numbers + self.sizes)
        place = np.concatenate([np.full(self.numbers, -1), *[np.arange(s) for s in self.sizes]])
        return feature, place

    def matrix(self, columns: list[np.ndarray]) -> np.ndarray:
        kind = np.min_scalar_type(2**self.bits - 1)
        found = [np.searchsorted(c, v) for c, v in zip(self.cuts, columns)] + columns[self.numbers :]
        return np.stack([c.astype(kind) for c in found], 1)

    def read(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.min_scalar_type(2**self.bits - 1)).reshape(-1, self.numbers + len(self.sizes))


def draws(hashes: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often ``tree`` sees each row."""
    x = hashes ^ np.uint64((seed * 0x9E3779B97F4A7C15 + tree * 0xD1342543DE82EF95 + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return DRAWS[x >> np.uint64(48)]


def picked(rng: np.random.Generator, nodes: int, slots: int) -> np.ndarray:
    """For each node, different slots: the square root of their number, rounded up."""
    size = math.ceil(math.sqrt(slots))
    found = np.empty((nodes, size), np.int64)
    for i, last in enumerate(range(slots - size, slots)):
        drawn = rng.integers(0, last + 1, nodes)
        found[:, i] = np.where((found[:, :i] == drawn[:, None]).any(1), last, drawn)
    return found


def counted(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys below ``size``, ascending, and how often each occurs."""
    if size <= 4 * len(keys):
        times = np.bincount(keys, minlength=size)
        found = np.flatnonzero(times)
        return found, times[found]
    keys = np.sort(keys)
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
    return keys[ends].astype(np.int64), np.diff(ends, prepend=-1)


@dataclass
class Splits:
    """The best split found so far for each node of a level."""

    cost: np.ndarray  # rows times Gini impurity of both sides, halved
    feature: np.ndarray
    cut: np.ndarray
    rows: np.ndarray  # on the left
    positives: np.ndarray

    @classmethod
    def none(cls, rows: np.ndarray, positives: np.ndarray) -> Splits:
        # a drop must be more than rounding
        cost = positives * (rows - positives) / rows * (1 - 1e-12)
        return cls(cost, np.full(len(rows), -1), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64))

    def improve(self, feature: int, number: bool, wanted: np.ndarray, cell: np.ndarray, rows: np.ndarray, positives: np.ndarray,
                bits: int, whole: tuple[np.ndarray, np.ndarray]) -> None:
        """Try one raw feature.

        ``cell`` is node and value, ascending, and ``wanted`` holds those that :func:`drawn_slots` names.
        """
        last = np.append(np.flatnonzero(cell[1:] != cell[:-1]), len(cell) - 1)
        cell, upto, upto_positive = cell[last], np.append(0, rows.cumsum()[last]), np.append(0, positives.cumsum()[last])
        if number:
            node = cell >> bits
            first = np.zeros(len(whole[0]), np.int64)
            starts = np.flatnonzero(np.diff(node, prepend=-1))
            first[node[starts]] = starts
            asked = np.zeros(len(first), bool)
            asked[wanted >> bits] = True
            use = np.flatnonzero(asked[node])
            before = first[node[use]]
        else:
            use = np.searchsorted(cell, wanted[wanted <= cell[-1]])
            before = use = use[cell[use] == wanted[: len(use)]]
        if not len(use):
            return
        node, value = cell[use] >> bits, cell[use] & ((1 << bits) - 1)
        n, p = whole[0][node], whole[1][node]
        left, left_positive = upto[use + 1] - upto[before], upto_positive[use + 1] - upto_positive[before]
        if not number:
            # a category goes right
            left, left_positive = n - left, p - left_positive
        right, right_positive = n - left, p - left_positive
        cost = left_positive * (left - left_positive) / np.maximum(left, 1) + right_positive * (right - right_positive) / np.maximum(right, 1)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        least = np.minimum.reduceat(cost, starts)
        better = least < self.cost[node[starts]]
        at = np.flatnonzero(cost == np.repeat(np.where(better, least, -1.0), np.diff(starts, append=len(node))))[::-1]
        # the first of equally good cuts is written last
        to = node[at]
        self.cost[to], self.feature[to], self.cut[to] = cost[at], feature, value[at]
        self.rows[to], self.positives[to] = left[at], left_positive[at]


def drawn_slots(slots: np.ndarray, encoding: Encoding) -> dict[int, np.ndarray]:
    """For each raw feature that a node may split on: node and category (0 for a number), ascending."""
    slot_feature, slot_place = encoding.slots()
    feature = slot_feature[slots]
    cell = np.arange(len(slots))[:, None] << encoding.bits | np.maximum(slot_place, 0)[slots]
    return {f: np.sort(cell[feature == f]) for f in np.unique(feature).tolist()}


def counts_by_cell(
    columns: np.ndarray, row: np.ndarray, high: np.ndarray, at: np.ndarray, nodes: int, wanted: dict[int, np.ndarray], bits: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per raw feature: node and value, ascending, with rows and positives; one count serves all its categories.

    ``high`` holds each row's node and mark, with room for the value between them.
    """
    for f, cells in wanted.items():
        asked = np.zeros(nodes, bool)
        asked[cells >> bits] = True
        own, own_high = row, high
        if 2 * asked.sum() < nodes:
            some = np.flatnonzero(asked[at])
            own, own_high = row[some], high[some]
        if len(own):
            key, times = counted(own_high | columns[f].take(own).astype(high.dtype) << 4, nodes << (bits + 4))
            yield f, key >> 4, times * ROWS[key & 15], times * POSITIVES[key & 15]


def _high(at: np.ndarray, marks: np.ndarray, nodes: int, bits: int) -> np.ndarray:
    high = at << (bits + 4) | marks
    return high.astype(np.uint32) if nodes << (bits + 4) < 1 << 32 else high


def grown(data: np.ndarray, marks: np.ndarray, encoding: Encoding, depth: int, rng: np.random.Generator) -> np.ndarray:
    """The subtree of these rows, level by level."""
    bits, numbers, slots = encoding.bits, encoding.numbers, encoding.width
    columns, flat = np.ascontiguousarray(data.T), data.ravel()
    row, at = np.arange(len(data)), np.zeros(len(data), np.int64)
    rows, positives = np.array([ROWS[marks].sum()]), np.array([POSITIVES[marks].sum()])
    levels, size = [], 1
    while True:
        nodes = np.zeros(len(rows), NODE)
        nodes["feature"], nodes["cut"] = -1, positives / np.maximum(rows, 1)
        levels.append(nodes)
        impure = (positives > 0) & (positives < rows)
        if len(levels) > depth or not impure.any():
            return np.concatenate(levels)
        if not impure.all():
            keep = np.flatnonzero(impure[at])
            row, marks, at = row[keep], marks[keep], (impure.cumsum() - 1)[at[keep]]
        whole = rows[impure], positives[impure]
        found, wanted = Splits.none(*whole), drawn_slots(picked(rng, len(whole[0]), slots), encoding)
        for f, *sums in counts_by_cell(columns, row, _high(at, marks, len(whole[0]), bits), at, len(whole[0]), wanted, bits):
            found.improve(f, f < numbers, wanted[f], *sums, bits, whole)
        split = found.feature >= 0
        if not split.any():
            return np.concatenate(levels)
        inner = np.flatnonzero(impure)[split]
        nodes["feature"][inner], nodes["cut"][inner] = found.feature[split], found.cut[split]
        nodes["left"][inner] = size + 2 * np.arange(len(inner))
        if not split.all():
            keep = np.flatnonzero(split[at])
            row, marks, at = row[keep], marks[keep], at[keep]
        feature, cut = found.feature[at], found.cut[at]
        value = flat.take(row * data.shape[1] + feature)
        right = np.where(feature < numbers, value > cut, value == cut)
        at = 2 * (split.cumsum() - 1)[at] + right
        rows, positives = (
            np.stack([left[split], both[split] - left[split]], 1).ravel()
            for left, both in ((found.rows, whole[0]), (found.positives, whole[1]))
        )
        size += len(rows)


def walked(nodes: np.ndarray, data: np.ndarray, numbers: int) -> np.ndarray:
    """The leaf that each row reaches."""
    leaf, flat = np.zeros(len(data), np.int64), data.ravel()
    rows, at = np.arange(len(data)), np.zeros(len(data), np.int64)
    feature, cut, left = (np.ascontiguousarray(nodes[f]) for f in NODE.names)
    while len(rows):
        f = feature[at]
        inner = f >= 0
        if not inner.all():
            leaf[rows[~inner]] = at[~inner]
            rows, at, f = rows[inner], at[inner], f[inner]
        value, c = flat.take(rows * data.shape[1] + f), cut[at]
        at = left[at] + np.where(f < numbers, value > c, value == c)
    return leaf


ROWS_OF_BLOCK = {"keys": pa.binary(), "labels": pa.binary(), "data": pa.binary()}
SUMS = {"tree": pa.int32(), "feature": pa.int32(), "cells": pa.binary(), "rows": pa.binary(), "positives": pa.binary()}
PART = {"tree": pa.int32(), "root": pa.int32(), "marks": pa.binary(), "data": pa.binary()}
SUBTREE = {"tree": pa.int32(), "root": pa.int32(), "nodes": pa.binary()}


def _blocks(encoded: DataFrame, encoding: Encoding) -> DataFrame:
    """Rows (a 64-bit key, a label, then the raw features) as blocks, spread over all cores."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            held.clear()
            for start in range(0, table.num_rows, BLOCK):
                key, label, *columns = (c.to_numpy() for c in table.slice(start, BLOCK).columns)
                yield _arrow(ROWS_OF_BLOCK, [(key.tobytes(), (label > 0).astype(np.uint8).tobytes(), encoding.matrix(columns).tobytes())])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                yield from out()
        if held:
            yield from out()

    found = encoded.mapInArrow(each, "keys binary, labels binary, data binary")
    return found.repartition(4 * encoded.sparkSession.sparkContext.defaultParallelism)


def _encoded(df: DataFrame, spec: FeatureSpec, key: str, label) -> DataFrame:
    seen = [c for c in spec.categorical if spec.sizes.get(c)]
    return with_categories(df, spec).select(
        F.col(key), label.cast("double").alias("label"),
        *[F.coalesce(numeric_slot(spec, c), F.lit(float("nan"))).alias(f"n{i}") for i, c in enumerate(spec.numeric)],
        *[F.col(f"_category_{c}").cast("int").alias(f"c{i}") for i, c in enumerate(seen)],
    )


def _arrow(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


@dataclass
class Top:
    """The upper nodes of one tree; its leaves are the roots of subtrees."""

    nodes: np.ndarray
    rows: np.ndarray
    depth: np.ndarray
    open: np.ndarray  # leaves that are too large for one task
    slots: np.ndarray  # those that each open leaf may split on


def _split_large(blocks: DataFrame, encoding: Encoding, tops: list[Top], seed: int) -> None:
    """Split the open leaves of all trees once."""
    bits, numbers = encoding.bits, encoding.numbers
    asked = {t: (top.nodes, top.open, top.slots) for t, top in enumerate(tops) if len(top.open)}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, labels, data in zip(*(c.to_pylist() for c in batch.columns)):
                keys, labels, data = np.frombuffer(keys, np.uint64), np.frombuffer(labels, np.uint8), encoding.read(data)
                columns = np.ascontiguousarray(data.T)
                for t, (nodes, leaves, slots) in asked.items():
                    number = np.full(len(nodes), -1)
                    number[leaves] = np.arange(len(leaves))
                    times = draws(keys, t, seed)
                    rows = np.flatnonzero(times)
                    at = number[walked(nodes, data, numbers)[rows]]
                    rows, at = rows[at >= 0], at[at >= 0]
                    high = _high(at, 2 * times[rows] + labels[rows], len(leaves), bits)
                    found = counts_by_cell(columns, rows, high, at, len(leaves), drawn_slots(slots, encoding), bits)
                    yield _arrow(SUMS, [(t, f, *(x.tobytes() for x in sums)) for f, *sums in found])

    def best(key: tuple, parts: pa.Table) -> pa.Table:
        t = key[0].as_py()
        _, leaves, slots = asked[t]
        sums = {}
        for f in parts["feature"].unique().to_pylist():
            own = parts.filter(pc.equal(parts["feature"], f))
            cell, *amounts = (np.frombuffer(b"".join(own[c].to_pylist()), np.int64) for c in ("cells", "rows", "positives"))
            order = np.argsort(cell, kind="stable")
            sums[f] = [x[order] for x in (cell, *amounts)]
        whole = tuple(np.zeros(len(leaves), np.int64) for _ in range(2))
        for cell, *amounts in sums.values():
            # a feature that a leaf may not split on can lack its rows
            for total, x in zip(whole, amounts):
                np.maximum(total, np.bincount(cell >> bits, x, len(leaves)).astype(np.int64), out=total)
        found = Splits.none(np.maximum(whole[0], 1), whole[1])
        for f, wanted in drawn_slots(slots, encoding).items():
            if f in sums:
                found.improve(f, f < numbers, wanted, *sums[f], bits, whole)
        columns = [np.full(len(leaves), t), leaves, found.feature, found.cut, found.rows, found.positives, *whole]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["tree", "leaf", "feature", "cut", "left_rows", "left_positives", "all_rows", "all_positives"]
    counts = blocks.mapInArrow(sums, "tree int, feature int, cells binary, rows binary, positives binary")
    for t, found in _by_tree(counts.groupBy("tree").applyInArrow(best, ", ".join(f"{n} bigint" for n in names)).toArrow()):
        top = tops[t]
        split = found[found[:, 2] >= 0]
        leaf, left, left_positive, n, p = split[:, 1], *split[:, 4:].T
        first = len(top.nodes) + 2 * np.arange(len(leaf))
        top.nodes["feature"][leaf], top.nodes["cut"][leaf], top.nodes["left"][leaf] = split[:, 2], split[:, 3], first
        rows, positives = np.stack([left, n - left], 1).ravel(), np.stack([left_positive, p - left_positive], 1).ravel()
        added = np.zeros(len(rows), NODE)
        added["feature"], added["cut"] = -1, positives / rows
        top.depth = np.append(top.depth, np.repeat(top.depth[leaf] + 1, 2))
        top.open = len(top.nodes) + np.flatnonzero((rows > LARGE) & (positives > 0) & (positives < rows))
        top.nodes, top.rows = np.concatenate([top.nodes, added]), np.append(top.rows, rows)


def _by_tree(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    rows = np.stack([c.to_numpy() for c in table.columns], 1)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    for part in np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1):
        if len(part):
            yield int(part[0, 0]), part


def _by_root(root: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each root and the places of its rows."""
    order = np.argsort(root, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
        if len(part):
            yield int(root[part[0]]), part


def _spread(groups: int) -> int:
    return min(2 * groups, 4000)


@dataclass
class Forest:
    """A fitted forest: a folder with the table of subtrees, and the tops of its trees."""

    path: str
    encoding: Encoding
    tops: list[np.ndarray]

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        spark.read.parquet(f"{self.path}/subtrees").write.parquet(f"{path}/subtrees")
        tops = [(i, bytearray(t.tobytes())) for i, t in enumerate(self.tops)]
        spark.createDataFrame(tops, "tree int, nodes binary").coalesce(1).write.parquet(f"{path}/tops")
        spark.createDataFrame([(json.dumps(asdict(self.encoding)),)], "value string").coalesce(1).write.text(f"{path}/encoding")

    @classmethod
    def load(cls, path: str) -> Forest:
        spark = SparkSession.active()
        tops = spark.read.parquet(f"{path}/tops").orderBy("tree").collect()
        encoding = Encoding(**json.loads(spark.read.text(f"{path}/encoding").first().value))
        return cls(path, encoding, [np.frombuffer(r.nodes, NODE) for r in tops])

    def scored(self, df: DataFrame, spec: FeatureSpec, out: str) -> DataFrame:
        """Append the mean share of positives of a row's leaves; rows and scores are written to the shared folder."""
        spark, encoding, tops = df.sparkSession, self.encoding, self.tops
        ship_package(spark)
        path = new_job_dir(spark, "forest-scores")
        # written once, so that the numbers of rows and blocks stay the same
        df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
        rows = spark.read.parquet(f"{path}/rows")
        blocks = _blocks(_encoded(rows, spec, "_row", F.lit(0)), encoding)
        blocks.drop("labels").withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")
        blocks = spark.read.parquet(f"{path}/blocks")
        roots = sum(int((t["feature"] < 0).sum()) for t in tops)
        # more rows than the subtrees were grown from meet them in several groups
        groups = math.ceil(blocks.count() * BLOCK * len(tops) / (8 * LARGE * roots))

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, data in zip(*(c.to_pylist() for c in batch.columns)):
                    data = encoding.read(data)
                    for t, nodes in enumerate(tops):
                        found = [(t, root, block % groups, block, at.astype(np.uint16).tobytes(), data[at].tobytes())
                                 for root, at in _by_root(walked(nodes, data, encoding.numbers))]
                        yield _arrow({"tree": pa.int32(), "root": pa.int32(), "part": pa.int32(), "block": pa.int64(),
                                      "places": pa.binary(), "data": pa.binary()}, found)

        def met(asked: pa.Table, subtree: pa.Table) -> pa.Table:
            found = []
            if asked.num_rows:
                t, root = asked["tree"][0].as_py(), asked["root"][0].as_py()
                # a tree that drew no row at all has no subtree
                nodes = np.frombuffer(subtree["nodes"][0].as_py(), NODE) if subtree.num_rows else tops[t][root : root + 1]
                for block, places, data in zip(*(asked[c].to_pylist() for c in ("block", "places", "data"))):
                    found.append((block, places, nodes["cut"][walked(nodes, encoding.read(data), encoding.numbers)].tobytes()))
            return pa.Table.from_batches([_arrow({"block": pa.int64(), "places": pa.binary(), "shares": pa.binary()}, found)])

        def averaged(shares: pa.Table, block: pa.Table) -> pa.Table:
            keys = np.frombuffer(block["keys"][0].as_py(), np.int64)
            total = np.zeros(len(keys))
            for places, share in zip(shares["places"].to_pylist(), shares["shares"].to_pylist()):
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(share, np.float32)
            return pa.table({"_row": keys, out: total / len(tops)})

        asked = blocks.select("block", "data").mapInArrow(routed, "tree int, root int, part int, block long, places binary, data binary")
        subtrees = spark.read.parquet(f"{self.path}/subtrees").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        by, n = ["tree", "root", "part"], _spread(roots * groups)
        shares = asked.repartition(n, *by).groupBy(*by).cogroup(subtrees.repartition(n, *by).groupBy(*by)).applyInArrow(
            met, "block long, places binary, shares binary")
        scores = shares.groupBy("block").cogroup(blocks.select("block", "keys").groupBy("block")).applyInArrow(averaged, f"_row long, {out} double")
        scores.write.parquet(f"{path}/scores")
        return rows.join(spark.read.parquet(f"{path}/scores"), "_row").drop("_row")


def fit(train: DataFrame, spec: FeatureSpec, label: str, trees: int, depth: int, seed: int) -> Forest:
    spark = train.sparkSession
    ship_package(spark)
    encoded = _encoded(train.withColumn("_key", F.xxhash64(*train.columns)), spec, "_key", F.col(label))
    numbers = len(spec.numeric)
    cuts = [cut_points(c).tolist() for c in distributions(packed(encoded.drop("_key"), numbers), numbers)]
    encoding = Encoding(cuts, [spec.sizes[c] for c in spec.categorical if spec.sizes.get(c)])
    blocks = _blocks(encoded, encoding).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, share = train.agg(F.count(label), F.avg(F.col(label).cast("double"))).first()
        if not rows:
            raise ValueError("a forest needs training rows")
        return _fitted(blocks, encoding, rows, share, trees, depth, seed)
    finally:
        blocks.unpersist()


def _fitted(blocks: DataFrame, encoding: Encoding, rows: int, share: float, trees: int, depth: int, seed: int) -> Forest:
    spark = blocks.sparkSession
    root = np.array([(-1, share, 0)], NODE)
    tops = [Top(root.copy(), np.array([rows]), np.zeros(1, np.int64), np.flatnonzero([rows > LARGE]), np.empty(0)) for _ in range(trees)]
    for level in range(depth):
        if not any(len(top.open) for top in tops):
            break
        for t, top in enumerate(tops):
            top.slots = picked(np.random.default_rng([seed, t, level, 1]), len(top.open), encoding.width)
        _split_large(blocks, encoding, tops, seed)
    shapes = [(top.nodes, top.depth) for top in tops]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, labels, data in zip(*(c.to_pylist() for c in batch.columns)):
                keys, labels, data = np.frombuffer(keys, np.uint64), np.frombuffer(labels, np.uint8), encoding.read(data)
                for t, (nodes, _) in enumerate(shapes):
                    times = draws(keys, t, seed)
                    seen = np.flatnonzero(times)
                    own, marks = data[seen], 2 * times[seen] + labels[seen]
                    yield _arrow(PART, [(t, leaf, marks[at].tobytes(), own[at].tobytes()) for leaf, at in _by_root(walked(nodes, own, encoding.numbers))])

    def subtree(key: tuple, found: pa.Table) -> pa.Table:
        t, leaf = (k.as_py() for k in key)
        marks = np.frombuffer(b"".join(found["marks"].to_pylist()), np.uint8)
        data = encoding.read(b"".join(found["data"].to_pylist()))
        nodes = grown(data, marks, encoding, depth - int(shapes[t][1][leaf]), np.random.default_rng([seed, t, leaf]))
        return pa.Table.from_batches([_arrow(SUBTREE, [(t, leaf, nodes.tobytes())])])

    path = new_job_dir(spark, "forest")
    roots = sum(int((nodes["feature"] < 0).sum()) for nodes, _ in shapes)
    found = blocks.mapInArrow(parts, "tree int, root int, marks binary, data binary").repartition(_spread(roots), "tree", "root")
    found.groupBy("tree", "root").applyInArrow(subtree, "tree int, root int, nodes binary").write.parquet(f"{path}/subtrees")
    return Forest(path, encoding, [nodes for nodes, _ in shapes])
