"""Evaluation reports over the prediction log, compared with reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from churnscope.plans import scoring as Q
from churnscope.plans import scoring_sql as S
from oracle import assert_same
from conftest import data_dir

PAIRS = {
    "predictions": S.PREDICTIONS,
    "confusion_matrix": S.CONFUSION_MATRIX,
    "threshold_metrics": S.THRESHOLD_METRICS,
    "roc_auc": S.ROC_AUC,
    "average_precision": S.AVERAGE_PRECISION,
    "brier_score": S.BRIER_SCORE,
    "evaluate": S.EVALUATE,
    "score_by_class": S.SCORE_BY_CLASS,
    "score_percentiles": S.SCORE_PERCENTILES,
    "threshold_sweep": S.THRESHOLD_SWEEP,
    "select_threshold": S.SELECT_THRESHOLD,
    "equal_count_bins": S.EQUAL_COUNT_BINS,
    "risk_analysis_report": S.RISK_ANALYSIS_REPORT,
    "cumulative_gains": S.CUMULATIVE_GAINS,
    "top_risk_groups": S.TOP_RISK_GROUPS,
    "calibration_table": S.CALIBRATION_TABLE,
    "roc_curve": S.ROC_CURVE,
    "pr_curve": S.PR_CURVE,
    "score_contract": S.SCORE_CONTRACT,
    "score_coverage": S.SCORE_COVERAGE,
    "scoring_latency_report": S.SCORING_LATENCY_REPORT,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_dir(), folder)
    assert_same(getattr(Q, name)(spark, base), base, PAIRS[name])


def test_approximate_reports_stay_within_their_bounds(spark):
    base = os.path.join(data_dir(), "sf0.01")
    exact = {r.run_id: r.roc_auc for r in Q.roc_auc(spark, base).collect()}
    for r in Q.approx_roc_auc(spark, base).collect():
        if exact[r.run_id] is None:
            assert r.roc_auc is None
        else:
            assert abs(r.roc_auc - exact[r.run_id]) <= 0.005 * exact[r.run_id]
    scores: dict[int, list[float]] = {}
    for r in Q.equal_count_bins(spark, base).select("run_id", "score").collect():
        scores.setdefault(r.run_id, []).append(r.score)
    import math

    last: dict[int, float] = {}
    for r in Q.approx_score_percentiles(spark, base).orderBy("run_id", "percentile").collect():
        xs = scores[r.run_id]
        n = len(xs)
        target = math.ceil(r.percentile / 100 * n)
        below = sum(x < r.score_value for x in xs)
        at_or_below = sum(x <= r.score_value for x in xs)
        assert r.score_value in set(xs)
        assert below <= target + 0.001 * n and at_or_below >= target - 0.001 * n
        assert r.score_value >= last.get(r.run_id, -1.0)
        last[r.run_id] = r.score_value
