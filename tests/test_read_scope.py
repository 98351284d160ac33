"""Reports read only the columns and runs they need, and follow new deliveries."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from churnscope.plans import modeling, scoring, slices
from churnscope.plans.inputs import Inputs
from churnscope.session import shared_dir


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_brier_score_reads_five_snapshot_columns(spark, sf0001, capsys):
    plan = _plan(scoring.brier_score(spark, sf0001), capsys)
    schemas = [set(re.findall(r"(\w+):", s)) for s in re.findall(r"ReadSchema: struct<(.*)>", plan)]
    snapshots = [s for s in schemas if "loaded_at" in s]
    assert snapshots == [
        {"employee_id", "snapshot_date", "attrition_within_90_days", "engagement_score", "loaded_at"}
    ]


def test_selection_scans_only_its_runs(spark, sf0001, capsys):
    inp = Inputs(spark, sf0001)
    plan = _plan(inp.scored([], inp.runs_where(scope="validation", models=scoring.SELECTION_MODELS)), capsys)
    assert re.search(r"PushedFilters: .*In\(run_id", plan)


@pytest.mark.parametrize("job", [modeling.impute_median, modeling.impute_mode])
def test_fill_values_need_no_copy_of_the_rows(spark, sf0001, tmp_path, job):
    for name in ["employee_snapshots", "feature_policy", "column_catalog"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    shared = shared_dir(spark).removeprefix("file:")
    os.makedirs(shared, exist_ok=True)
    before = set(os.listdir(shared))
    assert job(spark, str(tmp_path)).count() > 0
    assert not [name for name in set(os.listdir(shared)) - before if name.startswith(("labelled-snapshots", "current-snapshots"))]


def test_model_jobs_share_one_copy_of_the_current_rows(spark, sf0001, tmp_path, capsys):
    for name in ["employee_snapshots", "feature_policy", "column_catalog"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (modeling.prevalence_baseline, modeling.assemble_features):
        plan = _plan(job(spark, str(tmp_path)), capsys)
        assert "current-snapshots" in plan and "employee_snapshots" not in plan


def test_statistics_follow_new_deliveries(spark, sf0001, tmp_path):
    for name in ["employee_snapshots", "feature_policy", "column_catalog"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = modeling.Modeling(spark, str(tmp_path)).baseline_rate()
    # made up for the test: everyone is delivered again, as having left
    later = spark.read.parquet(f"{sf0001}/employee_snapshots.parquet").withColumns({
        "loaded_at": F.col("loaded_at") + F.expr("interval 9 years"),
        "attrition_within_90_days": F.lit(1).cast("long"),
    })
    later.write.mode("append").parquet(f"{tmp_path}/employee_snapshots.parquet")
    after = modeling.Modeling(spark, str(tmp_path)).baseline_rate()
    assert before < 0.5 and after == 1.0


def test_diagnostic_tables_share_one_copy_of_the_scored_rows(spark, sf0001, monkeypatch):
    computed = []
    scored = Inputs.scored
    monkeypatch.setattr(Inputs, "scored", lambda self, *rest: computed.append(rest) or scored(self, *rest))
    tables = []
    write = slices.Outputs.write
    monkeypatch.setattr(slices.Outputs, "write", lambda self, name, df, *rest: tables.append(df.inputFiles()) or write(self, name, df, *rest))
    assert slices.diagnostic_chart_data(spark, sf0001).count() > 0
    assert len(computed) == 1 and len(tables) == 4
    assert not [f for files in tables for f in files if "employee_snapshots" in f or "prediction_log" in f]


def test_appending_scores_twice_adds_them_once(spark, tmp_path):
    scores = spark.range(5).select(
        F.col("id").alias("prediction_id"), F.lit(7).cast("long").alias("run_id"),
        F.col("id").cast("string").alias("employee_id"), F.lit("2026-01-01").cast("date").alias("snapshot_date"),
        F.current_timestamp().alias("scored_at"), F.lit(0.5).alias("score"),
    )
    log = f"{tmp_path}/log"
    modeling.append_scores(scores.limit(3), log)
    modeling.append_scores(scores, log)
    modeling.append_scores(scores, log)
    assert spark.read.parquet(log).count() == 5


def test_selection_writes_its_lock(spark, sf0001, tmp_path):
    chosen = scoring.threshold_selection(spark, sf0001, out_dir=str(tmp_path)).first()
    lock = spark.read.json(f"{tmp_path}/lock").first()
    assert lock.status == scoring.LOCK_STATUS and lock.test_used_for_selection is False
    assert (lock.selected_run_id, lock.operating_threshold) == (chosen.run_id, chosen.threshold)
