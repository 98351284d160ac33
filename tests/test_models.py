"""Models, Tree SHAP and permutation importance on rows the test builds."""

from __future__ import annotations

import itertools
import math
import os
import random
import time
from multiprocessing.pool import ThreadPool
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from churnscope import session
from churnscope.operators import boosting
from churnscope.operators import explain as X
from churnscope.operators import features as FT
from churnscope.operators import forest
from churnscope.operators import models as MD


@pytest.fixture(scope="module")
def train(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        x1 = rnd.gauss(0, 1)
        x2 = rnd.gauss(0, 1)
        c = rnd.choice(["north", "south", "east"])
        logit = 1.8 * x1 + (0.7 if c == "north" else 0.0) - 0.5
        y = 1 if rnd.random() < 1 / (1 + math.exp(-logit)) else 0
        rows.append((f"E{i:04d}", x1 if i % 37 else None, x2, c if i % 41 else None, y, 3.0))
    return spark.createDataFrame(rows, "employee_id string, x1 double, x2 double, c string, label long, k double")


@pytest.fixture(scope="module")
def spec(train):
    return FT.fit_features(train, ["x1", "x2", "k"], ["c"], buckets=12)


def test_fitted_statistics(train, spec):
    pdf = train.toPandas()
    assert spec.medians["x1"] == pytest.approx(float(np.median(pdf["x1"].dropna())))
    assert spec.scales["k"] == 1.0  # constant column
    slots = FT.lineage(train.sparkSession, spec).orderBy("position").collect()
    assert [s.encoded_name for s in slots] == ["x1", "x2", "k", "c_east", "c_north", "c_south"]
    assert [s.position for s in slots] == list(range(spec.width())) and slots[4].source_feature == spec.owner(4) == "c"


def _design(train, spec):
    enc = FT.with_slots(train, spec, "f").orderBy("employee_id").select("f", "label").collect()
    x = np.array([r.f for r in enc])
    y = np.array([r.label for r in enc], dtype=float)
    return x, y


def test_logistic_matches_newton_solution(train, spec):
    model = MD.fit_logistic(train, spec)
    x, y = _design(train, spec)
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    penalty = np.ones(xa.shape[1])
    penalty[-1] = 0.0  # intercept is not penalised
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + penalty * w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag(penalty)
        w -= np.linalg.solve(hess, grad)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, w, rtol=1e-3, atol=1e-5)


def _brute_shap(table: X.TreeTable, x: np.ndarray, tree_leaves) -> np.ndarray:
    """Exact Shapley values of the path-dependent expectation, by enumerating subsets."""
    n_feat = table.n_features

    def expectation(subset):
        total = 0.0
        for leaf in tree_leaves:
            w = leaf.value
            for f, z, conds in zip(leaf.features, leaf.z, leaf.conditions):
                if f in subset:
                    ok = all((x[f] <= t) if left else (x[f] > t) for t, left in conds)
                    w *= 1.0 if ok else 0.0
                else:
                    w *= z
            total += w
        return total

    phi = np.zeros(n_feat)
    for i in range(n_feat):
        others = [j for j in range(n_feat) if j != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                weight = math.factorial(size) * math.factorial(n_feat - size - 1) / math.factorial(n_feat)
                phi[i] += weight * (expectation(set(s) | {i}) - expectation(set(s)))
    return phi


def test_tree_shap_is_exact_and_additive(spark, train, spec, tmp_path):
    raw = spec.unscaled()
    model = MD.fit_boosting(train, raw, trees=5, max_depth=3)
    saved = MD.save_model(spark, model, raw, MD.BOOSTING, str(tmp_path / "gbt"))
    table = X.read_trees(spark, f"{saved.path}/model", model.treeWeights, raw.width())
    x, _ = _design(train, raw)
    phi = X.shap_matrix(table, x[:25])
    brute = np.array([_brute_shap(table, row, table.leaves) for row in x[:25]])
    assert np.allclose(phi, brute, atol=1e-10)
    lo = MD.log_odds(model, train, raw).orderBy("employee_id").select("log_odds").collect()[:25]
    assert np.allclose(phi.sum(axis=1) + table.base_value, [r.log_odds for r in lo], atol=1e-6)
    unused = [i for i in range(raw.width()) if not any(i in leaf.features for leaf in table.leaves)]
    assert all(np.all(phi[:, i] == 0.0) for i in unused)


def test_saved_model_round_trip_and_tamper_check(spark, train, spec, tmp_path):
    model = MD.fit_logistic(train, spec, max_iter=50)
    saved = MD.save_model(spark, model, spec, MD.LOGISTIC, str(tmp_path / "lr"))
    assert len(saved.sha256) == 64
    loaded, loaded_spec = MD.load_model(spark, saved)
    a = [r.score for r in MD.score(model, train, spec).orderBy("employee_id").collect()]
    b = [r.score for r in MD.score(loaded, train, loaded_spec).orderBy("employee_id").collect()]
    assert a == b
    # a file slipped into the saved folder changes its digest
    with open(os.path.join(saved.path, "encoding", "extra.json"), "w") as fh:
        fh.write("{}\n")
    with pytest.raises(MD.ChecksumError):
        MD.load_model(spark, saved)


def _average_precision(label: np.ndarray, score: np.ndarray) -> float:
    total = 0.0
    for s in np.unique(score):
        total += label[score == s].sum() * label[score >= s].mean()
    return total / label.sum()


def test_permutation_importance_equals_scoring_again(spark, train, spec, tmp_path):
    raw = spec.unscaled()
    model = MD.fit_boosting(train, raw, trees=10, max_depth=3)
    saved = MD.save_model(spark, model, raw, MD.BOOSTING, str(tmp_path / "gbt"))
    table = X.read_trees(spark, f"{saved.path}/model", model.treeWeights, raw.width())
    names = ["x1", "x2", "c", "k"]
    got = {r.feature: r for r in X.permutation_importance(table, raw, train, names, repeats=3, buckets=8).collect()}
    assert got["x1"].rank == 1 and (got["k"].importance_mean, got["k"].importance_std) == (0.0, 0.0)

    rows = train.orderBy("employee_id").toPandas()
    drops = {n: [] for n in names}
    for repeat in range(3):
        hashed = train.select("employee_id", F.xxhash64("employee_id", F.lit(repeat + 42)).alias("h"))
        order = [r.employee_id for r in hashed.orderBy("h", "employee_id").collect()]
        donors = rows.set_index("employee_id").loc[order]
        for name in names:
            changed = rows.assign(**{name: donors[name].to_numpy()})
            both = []
            for frame in (rows, changed):
                table_rows = spark.createDataFrame(frame.astype(object).where(frame.notna(), None).values.tolist(), train.schema)
                scored = MD.score(model, table_rows, raw).orderBy("employee_id").select("label", "score").toPandas()
                both.append(_average_precision(scored["label"].to_numpy(), scored["score"].round(12).to_numpy()))
            drops[name].append(both[0] - both[1])
    for name in names:
        assert got[name].importance_mean == pytest.approx(np.mean(drops[name]), abs=1e-9)
        assert got[name].importance_std == pytest.approx(np.std(drops[name]), abs=1e-9)


def test_partial_dependence_equals_setting_the_value(spark, train, spec, tmp_path):
    raw = spec.unscaled()
    model = MD.fit_boosting(train, raw, trees=8, max_depth=3)
    saved = MD.save_model(spark, model, raw, MD.BOOSTING, str(tmp_path / "gbt"))
    table = X.read_trees(spark, f"{saved.path}/model", model.treeWeights, raw.width())
    got = X.partial_dependence(table, raw, train, {"x1": [-1.0, 0.5], "x2": [0.0], "k": [3.0]}).collect()
    assert len(got) == 7
    mean = lambda df: MD.score(model, df, raw).agg(F.avg("score")).first()[0]
    for r in got:
        value = r.category if r.feature == "c" else r.numeric_value
        assert r.average_score == pytest.approx(mean(train.withColumn(r.feature, F.lit(value))), abs=1e-9)
        assert r.average_score - r.score_change == pytest.approx(mean(train), abs=1e-9)


def test_first_trees_score_like_a_smaller_model(spark, train, spec, tmp_path):
    raw = spec.unscaled()
    model = MD.fit_boosting(train, raw, trees=6, max_depth=3)
    saved = MD.save_model(spark, model, raw, MD.BOOSTING, str(tmp_path / "gbt"))
    table = X.read_trees(spark, f"{saved.path}/model", model.treeWeights, raw.width())
    got = X.scores_by_size(table, raw, train, [2, 6])
    for size in (2, 6):
        smaller = MD.score(MD.fit_boosting(train, raw, trees=size, max_depth=3), train, raw)
        wanted = sorted(r.score for r in smaller.collect())
        assert sorted(r.score for r in got.filter(F.col("tree_count") == size).collect()) == pytest.approx(wanted, abs=1e-9)


def test_a_feature_with_very_many_values(spark):
    rows = spark.range(100_000).select(
        F.col("id").cast("string").alias("employee_id"), F.concat(F.lit("v"), "id").alias("c"), (F.col("id") % 7).alias("x"),
        (F.col("id") % 2).alias("label"),
    )
    spec = FT.fit_features(rows, ["x"], ["c"])
    assert spec.width() == 100_001
    vectors = MD.with_vector(rows, spec).select(MD.FEATURES)
    assert vectors.count() == 100_000 and vectors.first()[0].numNonzeros() <= 2
    assert FT.with_slots(rows, spec, "f", [0, 5, 100_000]).select(F.sum(F.col("f")[2])).first()[0] == 1.0


def test_boosted_trees_are_those_of_mllib(train, spec):
    raw = spec.unscaled()
    rows = MD.with_vector(train, raw).withColumn("label", F.col("label").cast("double"))
    mllib = GBTClassifier(featuresCol=MD.FEATURES, maxIter=12, maxDepth=3, stepSize=0.1, seed=42).fit(rows)
    got, wanted = (
        [r.score for r in MD.score(m, train, raw).orderBy("employee_id").collect()]
        for m in (MD.fit_boosting(train, raw, trees=12), mllib)
    )
    assert got == pytest.approx(wanted, abs=1e-9)


def test_boosting_with_very_many_categories(spark):
    # made up: one number per row for each of 50,001 indicators would take 20 GB
    rows = spark.range(100_000).select(
        F.col("id").cast("string").alias("employee_id"), F.concat(F.lit("v"), F.greatest(F.col("id") - 50_000, F.lit(0))).alias("c"),
        (F.col("id") % 7).cast("double").alias("x"), (F.col("id") <= 50_000).cast("long").alias("label"),
    )
    spec = FT.fit_features(rows, ["x"], ["c"]).unscaled()
    model = MD.fit_boosting(rows, spec, trees=2, max_depth=2)
    scores = MD.score(model, rows, spec).groupBy("label").agg(F.min("score").alias("low"), F.max("score").alias("high"))
    low, high = (scores.filter(F.col("label") == y).first() for y in (0, 1))
    assert low.high < 0.2 and high.low > 0.8


def test_deep_forest_separates_what_a_shallow_one_cannot(spark):
    # made up: labels that alternate along one number need many cuts
    rows = spark.createDataFrame([(f"E{i:03d}", float(i), i // 16 % 2) for i in range(256)], "employee_id string, x double, label long")
    spec = FT.fit_features(rows, ["x"], [])

    def share(depth: int) -> float:
        scored = MD.score(MD.fit_forest(rows, spec, trees=20, max_depth=depth), rows, spec)
        return scored.select(F.avg(((F.col("score") > 0.5).cast("long") == F.col("label")).cast("double"))).first()[0]

    assert share(20) > share(2)


def test_forest_is_the_same_however_rows_are_spread(spark, train, spec, monkeypatch, tmp_path):
    raw = spec.unscaled()

    def scores(rows, spec, model=None) -> list[float]:
        model = model or MD.fit_forest(rows, spec, trees=5, max_depth=8)
        return [r.score for r in MD.score(model, rows, spec).orderBy("employee_id").collect()]

    model = MD.fit_forest(train, raw, trees=5, max_depth=8)
    wanted = scores(train, raw, model)
    assert scores(train.repartition(5), raw) == wanted
    saved = MD.save_model(spark, model, raw, MD.FOREST, str(tmp_path / "forest"))
    loaded, loaded_spec = MD.load_model(spark, saved)
    assert scores(train, loaded_spec, loaded) == wanted
    # with a single slot nothing is left to chance, so nodes that all blocks split together give the same trees
    single = FT.fit_features(train, ["x1"], []).unscaled()
    wanted = scores(train, single)
    monkeypatch.setattr(forest, "LARGE", 40)
    assert scores(train, single) == wanted
    # with several slots the large nodes draw others, but the trees fit their rows as well
    labels = [r.label for r in train.orderBy("employee_id").collect()]
    assert np.mean((np.array(scores(train, raw)) > 0.5) == labels) > 0.8


def test_forest_splits_where_impurity_drops_most():
    rng = np.random.default_rng(2)
    encoding = forest.Encoding([[0.5, 1.5, 2.5]], [3])
    data = np.stack([rng.integers(0, 4, 300), rng.integers(0, 4, 300)], 1).astype(np.uint8)
    times, label = rng.integers(1, 4, 300), ((data[:, 1] == 2) ^ (rng.random(300) < 0.1)).astype(int)

    def cost(right: np.ndarray) -> float:
        sides = [(times[s].sum(), (times * label)[s].sum()) for s in (right, ~right)]
        return sum(p * (n - p) / n for n, p in sides)

    ways = {(0, c): cost(data[:, 0] > c) for c in range(3)} | {(1, c): cost(data[:, 1] == c) for c in range(3)}
    for seed in range(8):
        slots = forest.picked(np.random.default_rng(seed), 1, 4)[0]
        drawn = {w: c for w, c in ways.items() if (0 if w[0] == 0 else 1 + w[1]) in slots}
        root = forest.grown(data, (2 * times + label).astype(np.uint8), encoding, 1, np.random.default_rng(seed))[0]
        assert len(set(slots)) == 2 and (root["feature"], root["cut"]) == min(drawn, key=drawn.get)


def test_unseen_category_encodes_to_zeros(spark, spec):
    df = spark.createDataFrame([("E9", 0.1, 0.2, "west", 0, 3.0)],
                               "employee_id string, x1 double, x2 double, c string, label long, k double")
    vec = FT.with_slots(df, spec, "f").first().f
    assert vec[3:] == [0.0, 0.0, 0.0]


def test_medians_ignore_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (4.0,), (3.0,), (2.0,)], "v double")
    got = FT.exact_medians(df, ["v"], buckets=5).first()
    assert got.median == 2.5


def _leaves(splits: int) -> X.TreeTable:
    """A made-up ensemble of depth-2 trees over four slots."""
    leaves = []
    for t in range(splits):
        a, b = t % 4, (t + 1) % 4
        for i, (left, then) in enumerate([(True, True), (True, False), (False, True), (False, False)]):
            leaves.append(X.Leaf(0.1 * (t + i - 3), [a, b], [0.3 if left else 0.7, 0.6 if then else 0.4], [[(t % 3, left)], [(1.0, then)]], t))
    return X.TreeTable(leaves, 0.0, 4)


def test_explanations_look_each_split_up_once():
    table = _leaves(30)
    assert len(table.groups) < 30 and all(len(g.splits) <= X.SPLITS for g in table.groups)
    assert [leaf for g in table.groups for leaf in g.leaves] == table.leaves
    x = np.random.default_rng(3).integers(0, 4, (50, 4)).astype(float)
    phi = np.zeros((50, 4))
    for leaf in table.leaves:
        (a, b), (za, zb) = leaf.features, leaf.z
        oa, ob = ((x[:, f] <= c[0][0]) == c[0][1] for f, c in zip(leaf.features, leaf.conditions))
        phi[:, a] += leaf.value * (oa - za) * (ob + zb) / 2
        phi[:, b] += leaf.value * (ob - zb) * (oa + za) / 2
    assert np.allclose(X.shap_matrix(table, x), phi, atol=1e-12)


def test_only_the_smaller_side_of_a_split_is_counted():
    rng = np.random.default_rng(5)
    columns = [rng.integers(0, 4, 1000).astype(np.uint8), rng.integers(0, 3, 1000).astype(np.uint8)]
    block = boosting.Block(np.where(rng.random(1000) < 0.3, 1, -1).astype(np.int8), columns, np.zeros(1000))
    tree = boosting.Tree(np.array([0, -1, -1]), np.array([0, 0, 0]), np.zeros((3, 3)), np.zeros(3))
    root = boosting.level_sums([block], [], tree, 0, 2, [-4, 3], True, 1.0)
    left = columns[0] == 0
    tree.stats[:, 0] = [1000, left.sum(), 1000 - left.sum()]
    part = boosting.level_sums([block], [], tree, 1, 2, [-4, 3], True, 1.0)
    assert [p[0].sum() for p in part] == [left.sum()] * 2
    for f, (p, whole) in enumerate(zip(part, root)):
        both = boosting.both_sides(p, whole, tree.smaller_sides(1))
        for node, rows in enumerate((left, ~left)):
            assert both[0, node].tolist() == np.bincount(columns[f][rows], minlength=both.shape[2]).tolist()
            assert both[1, node].tolist() == np.bincount(columns[f][rows], block.sign[rows], both.shape[2]).tolist()


def test_jobs_side_by_side_ship_the_package_once(monkeypatch):
    added = []

    def add(path: str) -> None:
        time.sleep(0.05)
        added.append(path)

    application = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made-up", addPyFile=add))
    monkeypatch.setattr(session, "_SHIPPED", set())
    with ThreadPool(4) as pool:
        pool.map(session.ship_package, [application] * 4)
    assert len(added) == 1
