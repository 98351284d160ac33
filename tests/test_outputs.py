"""Every report leaves its tables behind, and they reload as they were written."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from churnscope.plans import jobs, scoring, slices, snapshots
from churnscope.sources.results import Outputs
from churnscope.sources.tables import CATEGORICAL_COLUMNS

WRITTEN = [
    (scoring.predictions, {"predictions"}),
    (scoring.threshold_analysis, {"sweeps", "sweep_logistic_regression", "sweep_gradient_boosting"}),
    (scoring.calibration_analysis, {"calibration_table"}),
    (scoring.risk_analysis_report, {"risk_bands", "top_risk_groups"}),
    (scoring.recalibrate_scores, {"correction_points", "corrected_scores", "correction_effect"}),
    (slices.error_analysis_report, {"error_table", "error_summary", "representative_errors"}),
    (slices.subgroup_analysis_report, {"subgroups", *(f"subgroups_{c}" for c in CATEGORICAL_COLUMNS)}),
    (slices.diagnostic_chart_data, {"threshold_sweep", "calibration_table", "cumulative_gains", "subgroup_ranking"}),
    (slices.run_manifest, {"run_manifest"}),
    (snapshots.inspect_snapshots, {"data_contract", "profile", "target_counts", "policy_counts"}),
    (snapshots.overview_chart_data,
     {"target_counts", "confusion_matrix", "risk_bands", "roc_curve", "pr_curve", "monthly_split_counts"}),
]


@pytest.mark.parametrize("report, names", WRITTEN, ids=[r.__name__ for r, _ in WRITTEN])
def test_reports_write_their_tables(spark, sf0001, tmp_path, report, names):
    returned = report(spark, sf0001, out_dir=str(tmp_path))
    out = Outputs(spark, str(tmp_path))
    found, counts = out.read(), {r.name: r.row_count for r in out.index().collect()}
    assert set(found) == names
    assert {n: df.count() for n, df in found.items()} == counts
    assert returned.count() in counts.values() or report is scoring.calibration_analysis


def test_loading_accounts_for_every_row(spark, sf0001, tmp_path):
    clean = snapshots.load_snapshots(spark, sf0001, str(tmp_path))
    found = Outputs(spark, str(tmp_path)).read()
    raw = spark.read.parquet(f"{sf0001}/employee_snapshots.parquet")
    counts = found["load_counts"].first()
    bad = found["quarantined_snapshots"]
    assert (counts.rows_read, counts.rows_clean, counts.rows_quarantined) == (raw.count(), clean.count(), bad.count())
    keys = ["employee_id", "loaded_at"]
    assert bad.count() and bad.filter("failed_rule is null").count() == 0
    assert raw.join(clean, keys, "left_anti").join(bad, keys, "left_anti").count() == 0


def test_holdout_reports_refused_runs_and_reloads(spark, sf0001, tmp_path):
    metrics = slices.holdout_evaluation(spark, sf0001, str(tmp_path))
    found = Outputs(spark, str(tmp_path)).read()
    assert [(r.run_id, r.reason) for r in found["refused_runs"].collect()] == [(1006, "status")]
    assert {r.run_id for r in found["predictions"].select("run_id").distinct().collect()} == {1005}
    one = metrics.first()
    cells = {(r.actual, r.predicted): r["count"] for r in found["confusion_matrix"].collect()}
    assert cells == {(0, 0): one.true_negative, (0, 1): one.false_positive, (1, 0): one.false_negative, (1, 1): one.true_positive}
    listed = {r.name: r for r in jobs.read_results(spark, sf0001, str(tmp_path)).collect()}
    assert set(listed) == set(found) and listed["predictions"].row_count == one.row_count
    assert listed["metrics"].format == "json" and listed["predictions"].columns == found["predictions"].columns


def test_outputs_keep_types_nulls_and_blanks(spark, tmp_path):
    df = spark.sql("""
        select ' a ' as s, cast(null as long) as n, date'2026-01-02' as d, true as b, 0.1D as x
        union all select 'b,"', 1, null, null, null
    """)
    out = Outputs(spark, str(tmp_path))
    for fmt in ("csv", "json", "parquet"):
        assert sorted(out.write(fmt, df, fmt).collect(), key=str) == sorted(df.collect(), key=str)
        assert out.write(f"no-{fmt}", df.filter("false"), fmt).collect() == [] and out.rows[f"no-{fmt}"] == 0
    with pytest.raises(AnalysisException):
        out.write("csv", df)
