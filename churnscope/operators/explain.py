"""Model explanations: path-dependent Tree SHAP and permutation importance.

Tree SHAP
---------
The boosted model is read from its saved Parquet node table (split feature,
threshold, children, training cover per node); that table is small (trees x
nodes) and is shipped to the tasks with the function.  Each task explains its
rows with NumPy, leaf by leaf (Lundberg, Erion and Lee, 2018): for a leaf with
value ``v`` whose path uses the distinct features ``D`` (``d = |D|``), let
``z_j`` be the product of child-to-parent cover ratios over the splits on ``j``
and ``o_j`` whether the row satisfies all those splits.  The leaf adds to feature
``i`` in ``D``::

    v * (o_i - z_i) * sum over S subset of D - {i} of
        |S|! (d - |S| - 1)! / d!  *  prod(o_j, j in S)  *  prod(z_j, j in D - S - {i})

which is exact for path-dependent Tree SHAP and cheap for shallow trees (a depth-3
tree has at most 8 leaves and 4 subsets per feature).  A row's part in it is only which
way it goes at each split, so the sums are worked out once for every combination of
ways (128 in a depth-3 tree) and looked up for the rows.  MLlib's boosted
log-odds is twice its margin, so contributions and the base value are doubled.

Permutation importance
----------------------
For each repeat a seeded hash ranks the rows; the row at id-rank ``k`` receives
the raw value of the row at hash-rank ``k`` -- a permutation built from two
distributed ranks and equi-joins.  Only the leaves whose path asks for the shuffled
feature can change a row's score, so each task takes the unshuffled sum and adds what
these leaves gain or lose.  One pass over the paired rows scores every feature, and one
grouped average precision reduces all (feature, repeat) variants together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators import metrics as M
from churnscope.operators.features import FeatureSpec, read_vocabulary, with_slots
from churnscope.operators.ordering import running_totals
from churnscope.session import ship_package


@dataclass
class Leaf:
    value: float
    features: list[int]          # distinct features on the path
    z: list[float]               # cover-ratio product per feature
    conditions: list[list[tuple[float, bool]]]  # per feature: (threshold, goes_left)
    tree: int = 0                # place of its tree in the ensemble


SPLITS = 8  # that leaves looked up together may have; a leaf with a longer path stands alone


@dataclass
class LeafGroup:
    """Leaves that few splits tell apart.  A row's code has a bit for each split, set where it goes left."""

    leaves: list[Leaf]
    splits: list[tuple[int, float]]  # (feature, threshold)

    def codes(self, x: np.ndarray) -> np.ndarray:
        code = np.zeros(len(x), np.min_scalar_type(2 ** len(self.splits) - 1))
        for bit, (feature, threshold) in enumerate(self.splits):
            code |= (x[:, feature] <= threshold).astype(code.dtype) << bit
        return code

    def satisfied(self, leaf: Leaf) -> list[np.ndarray]:
        """For each feature of a leaf, the codes that meet its conditions."""
        codes, found = np.arange(2 ** len(self.splits)), []
        for feature, conditions in zip(leaf.features, leaf.conditions):
            ok = np.ones(len(codes), bool)
            for threshold, left in conditions:
                ok &= (codes >> self.splits.index((feature, threshold)) & 1) == left
            found.append(ok)
        return found

    @cached_property
    def contributions(self) -> dict[int, np.ndarray]:
        """Tree SHAP value of each feature by code."""
        phi: dict[int, np.ndarray] = {}
        for leaf in self.leaves:
            o, w = [met.astype(np.float64) for met in self.satisfied(leaf)], _subset_weights(len(leaf.features))
            for a, feature in enumerate(leaf.features):
                others = [b for b in range(len(o)) if b != a]
                total = np.zeros(len(o[a]))
                for size in range(len(others) + 1):
                    for subset in combinations(others, size):
                        term = np.full(len(total), w[size])
                        for b in others:
                            term = term * (o[b] if b in subset else leaf.z[b])
                        total += term
                phi[feature] = phi.get(feature, 0.0) + leaf.value * (o[a] - leaf.z[a]) * total
        return phi

    @cached_property
    def values(self) -> np.ndarray:
        """Summed values of the leaves that each code reaches, as multiples of 1 / UNIT."""
        total = np.zeros(2 ** len(self.splits), np.int64)
        for leaf in self.leaves:
            total += round(leaf.value * UNIT) * np.logical_and.reduce([np.ones(len(total), bool), *self.satisfied(leaf)])
        return total


@dataclass
class TreeTable:
    """Leaves of every tree with their path conditions, weighted by the tree weight (and 2 for log-odds)."""

    leaves: list[Leaf]
    base_value: float
    n_features: int

    @cached_property
    def groups(self) -> list[LeafGroup]:
        """All leaves, neighbours together as long as they have at most ``SPLITS`` splits."""
        found: list[LeafGroup] = []
        for leaf in self.leaves:
            own = {(f, threshold) for f, conditions in zip(leaf.features, leaf.conditions) for threshold, _ in conditions}
            if found and len(own | set(found[-1].splits)) <= SPLITS:
                found[-1].leaves.append(leaf)
                found[-1].splits = sorted(own | set(found[-1].splits))
            else:
                found.append(LeafGroup([leaf], sorted(own)))
        return found

    def used(self) -> list[int]:
        """Slots that some tree splits on, in ascending order."""
        return sorted({f for leaf in self.leaves for f in leaf.features})

    def narrowed(self) -> "TreeTable":
        """The same trees over the used slots alone."""
        place = {slot: i for i, slot in enumerate(self.used())}
        leaves = [replace(leaf, features=[place[f] for f in leaf.features]) for leaf in self.leaves]
        return TreeTable(leaves, self.base_value, len(place))


def read_trees(spark: SparkSession, model_path: str, tree_weights: Sequence[float], n_features: int,
               scale: float = 2.0) -> TreeTable:
    """Build the leaf table from a saved tree-ensemble model (bounded by trees x nodes)."""
    rows = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
        "nodeData.split.numCategories",
    ).collect()
    trees: dict[int, dict[int, object]] = {}
    for r in rows:
        trees.setdefault(r.treeID, {})[r.id] = r
    leaves: list[Leaf] = []
    base = 0.0
    for tid in sorted(trees):
        nodes = trees[tid]
        weight = float(tree_weights[tid]) * scale
        root = nodes[0]
        root_cover = float(root.impurityStats[0])

        def walk(node_id: int, path: list[tuple[int, float, bool, float]]):
            nonlocal base
            node = nodes[node_id]
            if node.leftChild < 0:
                per: dict[int, tuple[float, list[tuple[float, bool]]]] = {}
                for feat, thr, left, ratio in path:
                    z, conds = per.get(feat, (1.0, []))
                    per[feat] = (z * ratio, conds + [(thr, left)])
                feats = sorted(per)
                v = weight * float(node.prediction)
                leaves.append(Leaf(v, feats, [per[f][0] for f in feats], [per[f][1] for f in feats], tid))
                base += v * float(node.impurityStats[0]) / root_cover
                return
            if node.numCategories is not None and node.numCategories > 0:
                raise ValueError("categorical splits are not supported; encode categories as indicators")
            cover = float(node.impurityStats[0])
            thr = float(node.leftCategoriesOrThreshold[0])
            for child, left in ((node.leftChild, True), (node.rightChild, False)):
                ratio = float(nodes[child].impurityStats[0]) / cover if cover > 0 else 0.0
                walk(child, path + [(node.featureIndex, thr, left, ratio)])

        walk(0, [])
    return TreeTable(leaves=leaves, base_value=base, n_features=n_features)


def _subset_weights(d: int) -> dict[int, float]:
    return {s: math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)}


def _satisfied(x: np.ndarray, feature: int, conditions: list[tuple[float, bool]]) -> np.ndarray:
    ok = np.ones(len(x), dtype=bool)
    for threshold, left in conditions:
        ok &= (x[:, feature] <= threshold) if left else (x[:, feature] > threshold)
    return ok


def shap_matrix(table: TreeTable, x: np.ndarray) -> np.ndarray:
    """Tree SHAP values (rows x features) for a dense batch ``x``."""
    x, phi = np.asfortranarray(x), np.zeros((len(x), table.n_features), order="F")
    for group in table.groups:
        code = group.codes(x)
        for feature, values in group.contributions.items():
            phi[:, feature] += values[code]
    return phi


def shap_arrays(
    rows: DataFrame,
    spec: FeatureSpec,
    table: TreeTable,
    features: Sequence[str],
    id_col: str = "employee_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per row: ``_phi`` (one value for each used slot) and ``_rolled`` (one per original feature).

    Both are computed in the same task: rolling slots up to their source feature is
    a row-local sum, so no shuffle is needed.  ``keep`` columns are carried through.
    """
    index = {f: i for i, f in enumerate(features)}
    unknown = sorted({c for c, _, _ in spec.blocks()} - set(index))
    if unknown:
        raise ValueError(f"slots map to unknown features: {unknown}")
    used, narrow = table.used(), table.narrowed()
    owner = np.array([index[spec.owner(slot)] for slot in used], dtype=np.int64)
    n_feat = len(features)
    keep = list(keep)
    ship_package(rows.sparkSession)
    encoded = with_slots(rows, spec, "_x", used).select(F.col(id_col).alias("_id"), *keep, "_x")
    out_schema = ", ".join(
        ["_id string"] + [f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema.fields if f.name in keep]
        + ["_phi array<double>", "_rolled array<double>"]
    )

    def explain(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["_x"].to_numpy()).astype(np.float64)
            phi = shap_matrix(narrow, x)
            rolled = np.zeros((phi.shape[0], n_feat))
            np.add.at(rolled, (slice(None), owner), phi)
            out = pdf.drop(columns=["_x"])
            out["_phi"] = list(phi)
            out["_rolled"] = list(rolled)
            yield out

    return encoded.mapInPandas(explain, out_schema)


def tree_shap(arrays: DataFrame, table: TreeTable, id_col: str = "employee_id") -> DataFrame:
    """``(id, position, shap_value, base_value)`` for every row and encoded slot."""
    used = table.used()
    unused = sorted(set(range(table.n_features)) - set(used))
    positions = F.array(*[F.lit(p) for p in used + unused]).cast("array<bigint>")
    zeros = F.array(*[F.lit(0.0) for _ in unused]).cast("array<double>")
    cells = F.arrays_zip(positions.alias("position"), F.concat("_phi", zeros).alias("shap_value"))
    return arrays.select(F.col("_id").alias(id_col), F.inline(cells)).withColumn("base_value", F.lit(table.base_value))


def rollup(arrays: DataFrame, features: Sequence[str], id_col: str = "employee_id") -> DataFrame:
    """``(id, feature, shap_value)``: signed slot contributions summed per original feature."""
    names = F.array(*[F.lit(f) for f in features])
    return arrays.select(
        F.col("_id").alias(id_col),
        F.inline(F.arrays_zip(names.alias("feature"), F.col("_rolled").alias("shap_value"))),
    )


def shap_summary(rolled: DataFrame) -> DataFrame:
    per = rolled.groupBy("feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"), F.avg("shap_value").alias("mean_signed_shap")
    )
    # one row per feature: windows over this table are small
    total = F.sum("mean_abs_shap").over(Window.partitionBy(F.lit(1)))
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("mean_abs_shap"), "feature")
    return per.select(
        F.row_number().over(w).cast("long").alias("rank"), "feature", "mean_abs_shap", "mean_signed_shap",
        F.when(total > 0, F.col("mean_abs_shap") / total).otherwise(0.0).alias("importance_share"),
    )


def local_explanations(examples: DataFrame, rolled: DataFrame, top_n: int = 5) -> DataFrame:
    """Top contributions by magnitude for each chosen example row."""
    j = examples.join(rolled, "employee_id", "inner")
    w = Window.partitionBy("example_type", "example_rank").orderBy(F.desc(F.abs("shap_value")), "feature")
    v = F.col("shap_value")
    return (
        j.withColumn("local_rank", F.row_number().over(w).cast("long"))
        .filter(F.col("local_rank") <= top_n)
        .select(
            "example_type", "example_rank", "local_rank", "employee_id", "feature", "shap_value",
            F.abs(v).alias("absolute_shap_value"),
            F.when(v > 0, "increases_risk").when(v < 0, "decreases_risk").otherwise("neutral").alias("direction"),
            "actual_target", "predicted_probability",
        )
    )


def scores_by_size(table: TreeTable, spec: FeatureSpec, rows: DataFrame, sizes: Sequence[int], label: str = "label") -> DataFrame:
    """Score every row with the first trees of an ensemble only, for each number of trees in ``sizes``.

    Boosting without subsampling adds trees one by one, so these are the scores of the smaller models.
    """
    ship_package(rows.sparkSession)
    slots, narrow = table.used(), table.narrowed()

    def each(batches):
        for pdf in batches:
            if len(pdf):
                x = np.vstack(pdf["_x"].to_numpy()).astype(np.float64)
                sums = np.zeros((len(x), len(sizes)), np.int64)
                for leaf in narrow.leaves:
                    met = [_satisfied(x, f, c) for f, c in zip(leaf.features, leaf.conditions)]
                    reached = np.logical_and.reduce([np.ones(len(x), bool), *met])
                    sums += np.outer(reached * round(leaf.value * UNIT), [leaf.tree < size for size in sizes])
                yield pd.DataFrame({"label": pdf["label"], "scores": list(1 / (1 + np.exp(-sums / UNIT)))})

    encoded = with_slots(rows, spec, "_x", slots).select(F.col(label).cast("long").alias("label"), "_x")
    scored = encoded.mapInPandas(each, "label long, scores array<double>")
    counts = F.array(*[F.lit(s) for s in sizes])
    return scored.select("label", F.inline(F.arrays_zip(counts.alias("tree_count"), F.col("scores").alias("score"))))


UNIT = 2.0**40  # leaf values are summed as whole multiples of 1 / UNIT, so equal leaves give equal scores


def shuffled_margins(table: TreeTable, owner: Sequence[int], x: np.ndarray, donor: np.ndarray) -> np.ndarray:
    """Log-odds of each row as it is (first column), then with one feature after the other from ``donor``.

    ``owner`` numbers the raw feature of each column.
    """
    x, donor = np.asfortranarray(x), np.asfortranarray(donor)
    out = np.zeros((len(x), 1 + max(owner, default=-1) + 1), np.int64, order="F")
    for group in table.groups:
        own, given = group.codes(x), group.codes(donor)
        reached = group.values[own]
        out[:, 0] += reached
        bits: dict[int, int] = {}
        for bit, (slot, _) in enumerate(group.splits):
            bits[owner[slot]] = bits.get(owner[slot], 0) | 1 << bit
        for g, mask in bits.items():
            # the ways of the given row at this feature's splits, the row's own ways elsewhere
            out[:, 1 + g] += group.values[own ^ ((own ^ given) & mask)] - reached
    out[:, 1:] += out[:, :1]
    return out


def permutation_importance(
    table: TreeTable,
    spec: FeatureSpec,
    rows: DataFrame,
    features: Sequence[str],
    repeats: int = 20,
    seed: int = 42,
    id_col: str = "employee_id",
    label: str = "label",
    buckets: int | None = None,
) -> DataFrame:
    """Mean and population deviation of the drop in average precision per shuffled raw feature.

    Shuffling a feature that no tree splits on can't change a score, so its importance is 0.
    """
    spark = rows.sparkSession
    slots, narrow = table.used(), table.narrowed()
    used = [f for f in features if f in {spec.owner(s) for s in slots}]
    owner = [used.index(spec.owner(s)) for s in slots]
    encoded = with_slots(rows, spec, "_x", slots).select(id_col, label, "_x")

    # in each repeat, the row at position k of the id order takes values of the row at position k of a hash order
    reps = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")
    takers = running_totals(encoded, [], [(id_col, True)], position="_k", buckets=buckets)
    hashed = rows.select(id_col, reps).withColumn("_h", F.xxhash64(F.col(id_col), F.col("repeat") + F.lit(seed)))
    order = running_totals(hashed, ["repeat"], [("_h", True), (id_col, True)], position="_k", buckets=buckets)
    donors = order.join(encoded.select(id_col, F.col("_x").alias("_donor")), id_col).select("_k", "repeat", "_donor")
    paired = takers.join(donors, "_k").select("repeat", F.col(label).cast("long").alias("label"), "_x", "_donor")
    ship_package(spark)

    def variants(batches):
        for pdf in batches:
            if len(pdf):
                x, donor = (np.vstack(pdf[c].to_numpy()).astype(np.float64) for c in ("_x", "_donor"))
                out = pdf[["repeat", "label"]].copy()
                out["_scores"] = list(shuffled_margins(narrow, owner, x, donor) / UNIT)
                yield out

    scored = paired.mapInPandas(variants, "repeat int, label long, _scores array<double>")
    scored = scored.select("repeat", "label", F.posexplode("_scores").alias("_variant", "score"))
    ap = M.ranking_metrics(scored, ["_variant", "repeat"], buckets).select("_variant", "repeat", "pr_auc")
    # a row for each feature and repeat: windows over this table are small
    whole = F.max(F.when(F.col("_variant") == 0, F.col("pr_auc"))).over(Window.partitionBy("repeat"))
    # rounding removes summation-order noise, so a feature without effect drops by exactly 0
    drops = ap.withColumn("drop", F.round(whole - F.col("pr_auc"), 12))
    per = drops.groupBy("_variant").agg(F.avg("drop").alias("mean"), F.stddev_pop("drop").alias("std"))
    names = spark.createDataFrame([(f, 1 + used.index(f) if f in used else None) for f in features], "feature string, _variant int")
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("importance_mean"), "feature")
    found = names.join(per, "_variant", "left").select(
        "feature", F.coalesce("mean", F.lit(0.0)).alias("importance_mean"), F.coalesce("std", F.lit(0.0)).alias("importance_std")
    )
    return found.select(F.row_number().over(w).cast("long").alias("rank"), "feature", "importance_mean", "importance_std")


def trial_scores(
    table: TreeTable, x: np.ndarray, columns: dict[str, list[int]], trials: list[tuple[str, dict[int, float]]]
) -> list[float]:
    """Summed probabilities of all rows: as they are, then with one feature set to each trial's values.

    ``columns`` names each feature's columns in ``x``; a trial gives its feature and the columns that aren't 0.
    """
    met = [[_satisfied(x, f, c) for f, c in zip(leaf.features, leaf.conditions)] for leaf in table.leaves]
    whole = sum((leaf.value * np.logical_and.reduce([np.ones(len(x), bool), *m]) for leaf, m in zip(table.leaves, met)), np.zeros(len(x)))
    sums = [float((1 / (1 + np.exp(-whole))).sum())]
    for name in dict.fromkeys(name for name, _ in trials):
        own = set(columns[name])
        touched = [(leaf, m) for leaf, m in zip(table.leaves, met) if own & set(leaf.features)]
        rest, others = whole.copy(), []
        for leaf, m in touched:
            rest -= leaf.value * np.logical_and.reduce(m)
            outside = [ok for f, ok in zip(leaf.features, m) if f not in own]
            others.append(leaf.value * np.logical_and.reduce([np.ones(len(x), bool), *outside]))
        for trial, values in trials:
            if trial == name:
                margin = rest.copy()
                for (leaf, _), value in zip(touched, others):
                    asked = [(values.get(f, 0.0), c) for f, c in zip(leaf.features, leaf.conditions) if f in own]
                    if all((v <= t) if left else (v > t) for v, c in asked for t, left in c):
                        margin += value
                sums.append(float((1 / (1 + np.exp(-margin))).sum()))
    return sums


def partial_dependence(table: TreeTable, spec: FeatureSpec, rows: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Mean probability over all rows when one feature has the same value in each of them.

    Numbers are tried at ``cuts``, texts at every training category.  Categories that no tree asks
    for give the same scores, so they are scored once.
    """
    spark, slots, narrow = rows.sparkSession, table.used(), table.narrowed()
    starts = {c: start for c, start, _ in spec.blocks()}
    columns: dict[str, list[int]] = {}
    for i, slot in enumerate(slots):
        columns.setdefault(spec.owner(slot), []).append(i)
    trials: list[tuple[str, dict[int, float]]] = []
    numbers, seen, unseen = [], [], []
    for c, own in sorted(columns.items()):
        if c in spec.numeric:
            center, scale = (spec.means.get(c) or 0.0, spec.scales.get(c) or 1.0) if spec.standardize else (0.0, 1.0)
            trials += [(c, {own[0]: (v - center) / scale}) for v in cuts.get(c, [])]
        else:
            unseen.append((c, len(trials) + 1))
            seen += [(c, slots[i] - starts[c], len(trials) + 2 + k) for k, i in enumerate(own)]
            trials += [(c, {}), *((c, {i: 1.0}) for i in own)]
    for c in spec.numeric:
        first = next((i for i, (name, _) in enumerate(trials, 1) if name == c), None)
        numbers += [(c, k + 1, float(v), 0 if first is None else first + k) for k, v in enumerate(cuts.get(c, []))]
    ship_package(spark)

    def each(batches):
        for pdf in batches:
            if len(pdf):
                sums = trial_scores(narrow, np.vstack(pdf["_x"].to_numpy()).astype(np.float64), columns, trials)
                yield pd.DataFrame({"trial": range(len(sums)), "total": sums, "size": len(pdf)})

    scored = with_slots(rows, spec, "_x", slots).select("_x").mapInPandas(each, "trial int, total double, size long")
    scored = scored.groupBy("trial").agg((F.sum("total") / F.sum("size")).alias("average_score"))
    # one row for each trial: a window over this table is small
    unchanged = F.max(F.when(F.col("trial") == 0, F.col("average_score"))).over(Window.partitionBy(F.lit(1)))
    scored = scored.withColumn("_unchanged", unchanged)
    tried = spark.createDataFrame(numbers, "feature string, position bigint, numeric_value double, trial int")
    tried = tried.withColumn("category", F.lit(None).cast("string"))
    if any(spec.sizes.values()):
        words = read_vocabulary(spark, spec.vocabulary)
        asked = spark.createDataFrame(seen, "feature string, category_index bigint, own int")
        words = words.join(asked, ["feature", "category_index"], "left")
        words = words.join(spark.createDataFrame(unseen, "feature string, other int"), "feature", "left")
        tried = tried.unionByName(words.select(
            "feature", (F.col("category_index") + 1).alias("position"), F.lit(None).cast("double").alias("numeric_value"),
            F.coalesce("own", "other", F.lit(0)).alias("trial"), "category",
        ))
    return tried.join(scored, "trial").select(
        "feature", "position", "numeric_value", "category", "average_score",
        (F.col("average_score") - F.col("_unchanged")).alias("score_change"),
    )
