"""Small hand-checked cases for the metric, threshold, band, calibration and error operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from churnscope.operators import metrics as M
from churnscope.operators import ranking as R
from churnscope.operators import slices as SL


def scored(spark, labels, scores, run=1):
    rows = [(run, f"E{i:04d}", int(y), float(p)) for i, (y, p) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "run_id long, employee_id string, label long, score double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_perfect_classifier(spark):
    r = one(M.evaluate(scored(spark, [0, 0, 1, 1], [.1, .2, .8, .9]), ["run_id"], 0.5))
    assert r.roc_auc == 1.0 and r.pr_auc == 1.0
    assert r.precision == 1.0 and r.recall == 1.0 and r.f1 == 1.0
    assert r.brier_score == pytest.approx(0.025)
    assert (r.true_negative, r.false_positive, r.false_negative, r.true_positive) == (2, 0, 0, 2)


def test_high_threshold_flags_one(spark):
    r = one(M.evaluate(scored(spark, [0, 0, 1, 1], [.1, .2, .8, .9]), ["run_id"], 0.85))
    assert r.predicted_positive_count == 1 and r.precision == 1.0 and r.recall == 0.5


def test_tied_scores(spark):
    r = one(M.ranking_metrics(scored(spark, [1, 0, 1, 0, 0, 1], [.9, .5, .5, .5, .2, .2]), ["run_id"]))
    assert r.roc_auc == pytest.approx(11 / 18)
    assert r.pr_auc == pytest.approx(2 / 3)


def test_constant_score(spark):
    labels = [1, 0, 0, 0, 1, 0, 0, 0, 0, 0]
    r = one(M.ranking_metrics(scored(spark, labels, [0.3] * 10), ["run_id"]))
    assert r.roc_auc == 0.5 and r.pr_auc == pytest.approx(0.2)


def test_one_class_group_has_null_aucs(spark):
    r = one(M.evaluate(scored(spark, [0, 0, 0], [.1, .5, .7]), ["run_id"], 0.5))
    assert r.roc_auc is None and r.pr_auc is None and r.recall == 0.0


def test_score_at_threshold_is_flagged(spark):
    r = one(M.threshold_metrics(scored(spark, [1, 0], [0.5, 0.2]), ["run_id"], 0.5))
    assert r.predicted_positive_count == 1


@pytest.mark.parametrize("n,expected", [
    (507, [51, 51, 51, 50, 51, 51, 50, 51, 51, 50]),
    (496, [50, 50, 49, 50, 49, 50, 50, 49, 50, 49]),
    (3, [1, 1, 1]),
])
def test_equal_count_bins_sizes(spark, n, expected):
    s = scored(spark, [i % 2 for i in range(n)], [((i * 37) % 101) / 101 for i in range(n)])
    banded = R.equal_count_bins(s, ["run_id"], 10, buckets=7)
    sizes = [r["count"] for r in banded.groupBy("risk_band").count().orderBy("risk_band").collect()]
    assert sizes == expected


def test_bands_conserve_rows_and_direction(spark):
    labels = [1, 0, 1, 0, 0, 1, 0, 0, 0, 0]
    scores = [.9, .8, .7, .6, .5, .4, .3, .2, .1, .05]
    bands = R.risk_bands(R.equal_count_bins(scored(spark, labels, scores), ["run_id"], 5), ["run_id"])
    rows = bands.orderBy("risk_band").collect()
    assert sum(r.record_count for r in rows) == 10 and sum(r.attrition_cases for r in rows) == 3
    assert rows[0].average_predicted_probability > rows[-1].average_predicted_probability
    assert rows[-1].cumulative_capture_rate == 1.0 and rows[-1].cumulative_population_rate == 1.0


def test_top_groups_and_float_ceiling(spark):
    s = scored(spark, [1, 1, 0, 0], [.9, .8, .2, .1])
    banded = R.equal_count_bins(s, ["run_id"], 2)
    assert one(R.risk_bands(banded, ["run_id"]).filter("risk_band = 1")).observed_attrition_rate == 1.0
    top = one(R.top_risk_groups(banded, ["run_id"], [0.5]))
    assert top.attrition_capture_rate == 1.0 and top.lift == 2.0
    hundred = scored(spark, [i % 2 for i in range(100)], [i / 100 for i in range(100)])
    k = one(R.top_risk_groups(R.equal_count_bins(hundred, ["run_id"]), ["run_id"], [0.07]))
    assert k.record_count == 8


def test_no_positives_gives_zero_capture(spark):
    banded = R.equal_count_bins(scored(spark, [0] * 6, [.1, .2, .3, .4, .5, .6]), ["run_id"], 3)
    for r in R.risk_bands(banded, ["run_id"]).collect():
        assert r.lift == 0.0 and r.cumulative_capture_rate == 0.0


def test_error_tags_and_examples(spark):
    s = scored(spark, [0, 0, 1, 1], [.1, .8, .2, .9]).withColumn("snapshot_date", F.current_date())
    errors = SL.error_table(s, 0.5, [])
    cats = [r.error_category for r in errors.orderBy("employee_id").collect()]
    assert cats == [SL.TN, SL.FP, SL.FN, SL.TP]
    summary = one(SL.error_summary(errors))
    assert summary.error_count == 2
    reps = {(r.example_type, r.example_rank): r.employee_id for r in SL.representative_errors(errors).collect()}
    assert reps[("high_confidence_false_positives", 1)] == "E0001"
    assert reps[("high_confidence_false_negatives", 1)] == "E0002"


def test_subgroups_minimum_size_and_null_group(spark):
    rows = [(1, f"E{i}", d, lo, y, p) for i, (d, lo, y, p) in enumerate(zip(
        "AAAABBBB", "XXYYXXYY", [0, 0, 1, 1, 0, 1, 0, 1], [.1, .2, .8, .9, .1, .7, .3, .6]))]
    rows += [(1, "E8", None, "X", 0, .2), (1, "E9", None, "Y", 0, .3)]
    s = spark.createDataFrame(rows, "run_id long, employee_id string, department string, location string, "
                                    "label long, score double")
    out = {(r.group_column, r.group_value): r for r in
           SL.subgroup_metrics(s, ["department", "location"], 0.5, minimum_group_size=2).collect()}
    a = out[("department", "A")]
    assert a.record_count == 4 and a.precision == 1.0 and a.recall == 1.0
    nulls = out[("department", None)]
    assert nulls.roc_auc is None and nulls.false_negative_rate is None and nulls.recall == 0.0
    assert SL.subgroup_metrics(s, ["department"], 0.5, minimum_group_size=5).count() == 0


def test_percentiles_interpolate(spark):
    s = scored(spark, [0, 1, 0, 1, 0], [.1, .2, .3, .4, .5])
    got = {r.percentile: r.score_value for r in M.score_percentiles(s, ["run_id"], buckets=5).collect()}
    assert got[0] == pytest.approx(.1) and got[100] == pytest.approx(.5)
    assert got[25] == pytest.approx(.2) and got[90] == pytest.approx(.46)
