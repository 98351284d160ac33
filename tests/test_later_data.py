"""Recalibration, confidence intervals, drift and walk-forward tests, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import models as MD
from churnscope.operators.approx import approx_roc_auc
from churnscope.operators.drift import drift
from churnscope.operators.metrics import ranking_metrics
from churnscope.operators.recalibration import correct, fit_correction, pooled
from churnscope.plans import modeling, scoring
from churnscope.sources.results import Outputs


def _plain_correction(rows: list[tuple[float, int]]) -> dict[float, float]:
    """Least-squares monotone fit: the greatest lowest mean over all stretches around each score."""
    scores = sorted({s for s, _ in rows})
    mean = lambda i, j: np.mean([y for s, y in rows if scores[i] <= s <= scores[j]])
    n = len(scores)
    return {s: max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k, s in enumerate(scores)}


def test_correction_equals_the_plain_fit(spark):
    rng = random.Random(3)
    groups = {g: [(rng.randint(0, 14) / 20, int(rng.random() < 0.4)) for _ in range(n)] for g, n in ((1, 60), (2, 1), (3, 25))}
    rows = spark.createDataFrame([(g, s, y) for g, own in groups.items() for s, y in own], "g long, score double, label long")
    points = fit_correction(rows.repartition(4), ["g"])
    asked = [i / 40 for i in range(41)]
    table = spark.createDataFrame([(g, s) for g in (1, 2, 3, 4) for s in asked], "g long, score double")
    got = {(r["g"], r["score"]): r["value"] for r in correct(table, points, ["g"], "value").collect()}
    assert {g for g, _ in got} == {1, 2, 3}
    for g, own in groups.items():
        fit = _plain_correction(own)
        wanted = np.interp(asked, list(fit), list(fit.values()))
        assert [got[g, s] for s in asked] == pytest.approx(list(wanted), abs=1e-12)
        assert all(got[g, a] <= got[g, b] for a, b in zip(asked, asked[1:]))


def test_pooling_in_parts_changes_nothing():
    rng = random.Random(5)
    blocks = [(i, i, rng.randint(0, 3), 3) for i in range(200)]
    parts = [b for i in range(0, 200, 23) for b in pooled(iter(blocks[i : i + 23]))]
    assert pooled(iter(parts)) == pooled(iter(blocks))


def _metrics(y: np.ndarray, s: np.ndarray, threshold: float) -> list[float]:
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg).mean() + 0.5 * (pos[:, None] == neg).mean()) if len(pos) and len(neg) else math.nan
    ap = np.mean([y[s >= v].mean() for v in pos]) if len(pos) else math.nan
    tp, flagged = (y[s >= threshold] == 1).sum(), (s >= threshold).sum()
    return [auc, ap, ((s - y) ** 2).mean(), tp / max(flagged, 1), tp / max(len(pos), 1), 2 * tp / max(flagged + len(pos), 1)]


def test_drift_of_hand_worked_rows(spark):
    rng = random.Random(8)
    nan = float("nan")
    train = [("t", None if i % 9 == 0 else float(i % 13), rng.choice(["a", "b", " a", None])) for i in range(130)]
    later = [("m1", 40.0, "new"), ("m1", nan, "newer"), ("m1", 3.0, None), ("m1", 3.0, "a"), ("m2", None, "b")]
    table = spark.createDataFrame(train + later, "month string, x double, c string")
    found = {(r.feature, r.month): r for r in drift(table, F.col("month") == "t", "month", ["x"], ["c"]).collect()}
    known = sorted(x for _, x, _ in train if x is not None)
    cuts = sorted({min(v for v in known if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)})
    texts = {c for _, _, c in train if c}

    def bins(rows, column):
        out = defaultdict(float)
        for row in rows:
            v = row[column]
            missing = v is None or v != v
            place = "missing" if missing else sum(v > c for c in cuts) if column == 1 else v if v in texts else "unseen"
            out[place] += 1 / len(rows)
        return out

    for column, feature in ((1, "x"), (2, "c")):
        p = bins(train, column)
        for month in ("m1", "m2"):
            rows = [r for r in later if r[0] == month]
            q = bins(rows, column)
            pairs = [(max(q[b], 1e-4), max(p[b], 1e-4)) for b in {*p, *q}]
            row = found[feature, month]
            assert row.population_stability_index == pytest.approx(sum((b - a) * math.log(b / a) for b, a in pairs))
            assert (row.record_count, row.missing_share) == (len(rows), pytest.approx(q["missing"]))


def test_approximate_auc_of_crowded_scores(spark):
    rng = random.Random(2)
    rows = [(1, rng.choice([2e-6, 0.7]) + rng.randint(0, 300) * 1e-8, 0) for _ in range(1500)]
    rows = [(g, s, int(rng.random() < (s * 1e8 % 1000) / 400)) for g, s, _ in rows] + [(2, i / 50, i % 2) for i in range(50)]
    scored = spark.createDataFrame(rows, "run_id long, score double, label long")
    exact = {r.run_id: r.roc_auc for r in ranking_metrics(scored, ["run_id"]).collect()}
    for r in approx_roc_auc(scored, ["run_id"]).collect():
        assert abs(r.roc_auc - exact[r.run_id]) <= r.max_error + 1e-12 and r.max_error <= 0.001


def test_stale_scores_follow_their_data(spark, sf0001, tmp_path):
    """Made-up deliveries: one employee corrected after scoring, one loaded late, one delivered again unchanged."""
    for name in ["feature_policy", "column_catalog"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    one = spark.read.parquet(f"{sf0001}/employee_snapshots.parquet").filter(
        "snapshot_date = '2025-03-03' and engagement_score between 1 and 99 and attrition_within_90_days = 0").limit(1)
    made = [("a", 1, 30), ("a", 9, 31), ("b", 9, 30), ("c", 1, 30), ("c", 9, 30), ("c", 12, None)]
    table = spark.createDataFrame(made, "id string, day int, years long")
    rows = one.crossJoin(table).withColumn("employee_id", F.col("id")).withColumn("age", F.col("years"))
    rows = rows.withColumn("loaded_at", F.make_timestamp(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    # the last row breaks a rule, so it is no version
    rows = rows.withColumn("engagement_score", F.when(F.col("day") < 12, F.col("engagement_score")))
    rows.select(one.columns).write.parquet(f"{tmp_path}/employee_snapshots.parquet")
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet").limit(1).crossJoin(
        spark.createDataFrame([("a", 1, 4), ("a", 2, 5), ("b", 3, 5), ("c", 4, 5), ("d", 5, 5)], "id string, number long, day int"))
    log = log.withColumn("employee_id", F.col("id")).withColumn("prediction_id", F.col("number")).withColumn(
        "scored_at", F.make_timestamp(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    log.drop("id", "number", "day").write.parquet(f"{tmp_path}/prediction_log.parquet")
    got = {r.employee_id: (r.prediction_id, r.data_status, r.changed_features) for r in scoring.stale_scores(spark, str(tmp_path)).collect()}
    assert got == {"a": (2, "changed", ["age"]), "b": (3, "not_loaded", []), "c": (4, "current", []), "d": (5, "unknown", [])}


def test_tuning_saves_the_best_candidate(spark, sf0001, tmp_path):
    ranked = modeling.tune_boosted_model(spark, sf0001, depths=(1, 2), sizes=(2, 5), out_dir=str(tmp_path)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    assert [r.mean_pr_auc for r in ranked] == sorted((r.mean_pr_auc for r in ranked), reverse=True)
    record = Outputs(spark, str(tmp_path)).read()["run_record"].first()
    assert (record.max_depth, record.tree_count) == (ranked[0].max_depth, ranked[0].tree_count)
    model, _ = MD.load_model(spark, MD.SavedModel(record.model_path, record.model_name, record.model_sha256))
    assert model.getNumTrees == record.tree_count and record.hyperparameter_tuning_performed


def test_walk_forward_ignores_rows_after_its_quarters(spark, sf0001, tmp_path):
    for name in ["feature_policy", "column_catalog"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/employee_snapshots.parquet")
    rows.filter("snapshot_date <= '2025-12-31'").write.parquet(f"{tmp_path}/employee_snapshots.parquet")
    quarter = [dt.date(2025, 10, 1)]
    whole, cut = (modeling.walk_forward_evaluation(spark, d, quarter).orderBy("model_name").collect() for d in (sf0001, str(tmp_path)))
    assert [r.model_name for r in whole] == ["gradient_boosting", "logistic_regression"]
    for a, b in zip(whole, cut):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], abs=1e-6)
