"""Operators whose results can be worked out by hand on a few rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnscope.operators import explain as X
from churnscope.operators import features as FT
from churnscope.operators import slices as SL
from churnscope.operators import splits as SP
from churnscope.plans.scoring import _common_rows


def test_fill_values_and_scaling(spark):
    rows = [("b", 1.0, 5.0), ("a", 2.0, 5.0), ("b", None, 5.0), ("a", float("nan"), 5.0), (None, 6.0, 5.0)]
    df = spark.createDataFrame(rows, "c string, x double, k double")
    assert [tuple(r) for r in FT.modes(df, ["c"]).collect()] == [("c", "a", 2)]  # a tie goes to the smaller text
    medians = {r.feature: r.median for r in FT.exact_medians(df, ["x", "k"]).collect()}
    assert medians == {"x": 2.0, "k": 5.0}
    scale = {r.feature: (r["mean"], r["scale"]) for r in FT.scaling(df, ["x", "k"], medians).collect()}
    filled = [1.0, 2.0, 2.0, 2.0, 6.0]
    mean = sum(filled) / 5
    assert scale["x"] == pytest.approx((mean, math.sqrt(sum((v - mean) ** 2 for v in filled) / 5)))
    assert scale["k"] == (5.0, 1.0)
    words = FT.vocabularies(df, ["c"], {"c": "a"}).orderBy("category_index").collect()
    assert [tuple(r) for r in words] == [("c", "a", 0), ("c", "b", 1)]


def test_split_guard_names_the_fault(spark):
    def summary(*dates: str):
        rows = spark.createDataFrame([(dt.date.fromisoformat(d), 0) for d in dates], "snapshot_date date, y long")
        return SP.split_summary(SP.assign_split(rows), "y")

    SP.check_split_summary(summary("2025-12-31", "2026-01-01", "2026-04-01"))
    with pytest.raises(SP.SplitError, match="Validation is empty"):
        SP.check_split_summary(summary("2025-12-31", "2026-04-01"))
    # training that reaches into the validation period
    late = summary("2025-12-31", "2026-01-01", "2026-04-01")
    rows = [r.asDict() | ({"end_date": dt.date(2026, 1, 1)} if r.split == "Train" else {}) for r in late.collect()]
    with pytest.raises(SP.SplitError, match="not before"):
        SP.check_split_summary(spark.createDataFrame(rows, late.schema))


def test_models_are_compared_on_shared_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b"), (2, "c"), (1, "c")], "run_id long, employee_id string")
    assert {r.employee_id for r in _common_rows(rows, 2).collect()} == {"a", "c"}


def test_examples_to_explain(spark):
    scored = [("a", 0, 0.9), ("b", 1, 0.9), ("c", 0, 0.6), ("d", 1, 0.1), ("e", 1, 0.2), ("f", 1, 0.3), ("g", 0, 0.1)]
    df = spark.createDataFrame([(1, i, dt.date(2026, 1, 1), y, s) for i, y, s in scored],
                               "run_id long, employee_id string, snapshot_date date, label long, score double")
    found = SL.explanation_examples(SL.error_table(df, 0.5, [])).orderBy("example_type", "example_rank").collect()
    assert [(r.example_type, r.employee_id) for r in found] == [
        ("HIGHEST_RISK", "a"), ("HIGHEST_RISK", "b"),
        ("HIGH_CONFIDENCE_FALSE_NEGATIVE", "d"), ("HIGH_CONFIDENCE_FALSE_NEGATIVE", "e"),
        ("HIGH_CONFIDENCE_FALSE_POSITIVE", "a"), ("HIGH_CONFIDENCE_FALSE_POSITIVE", "c"),
    ]


def test_extreme_and_ranked_subgroups(spark):
    groups = [("x", 0.5, 0.1), (None, 0.5, None), ("y", 0.9, 0.3), ("z", 0.0, 0.3)]
    df = spark.createDataFrame([(1, "team", v, 60, r, f) for v, r, f in groups],
                               "run_id long, group_column string, group_value string, record_count long, "
                               "recall double, false_positive_rate double")
    found = {(r.extreme_type, r.extreme_rank): r.group_value for r in SL.subgroup_extremes(df).collect()}
    assert [found["highest_recall", k] for k in (1, 2, 3)] == ["y", "x", None]
    assert [found["lowest_recall", k] for k in (1, 2, 3)] == ["z", "x", None]
    assert [found["highest_false_positive_rate", k] for k in (1, 2, 3)] == ["y", "z", "x"]
    ranked = {r.group_label: (r.recall_rank, r.fpr_rank) for r in SL.subgroup_ranking(df).collect()}
    assert ranked == {"team: y": (1, 1), "team: null": (2, 4), "team: x": (3, 3), "team: z": (4, 2)}


def test_summary_and_local_contributions(spark):
    arrays = spark.createDataFrame([("a", [3.0, -1.0, 0.0]), ("b", [-1.0, -1.0, 0.0])], "_id string, _rolled array<double>")
    rolled = X.rollup(arrays, ["p", "q", "r"])
    summary = [tuple(r) for r in X.shap_summary(rolled).orderBy("rank").collect()]
    assert summary == [(1, "p", 2.0, 1.0, pytest.approx(2 / 3)), (2, "q", 1.0, -1.0, pytest.approx(1 / 3)), (3, "r", 0.0, 0.0, 0.0)]
    example = spark.createDataFrame([("HIGHEST_RISK", 1, "b", 1, 0.7)],
                                    "example_type string, example_rank long, employee_id string, "
                                    "actual_target long, predicted_probability double")
    local = X.local_explanations(example, rolled, 2).orderBy("local_rank").collect()
    assert [(r.feature, r.shap_value, r.direction) for r in local] == [("p", -1.0, "decreases_risk"), ("q", -1.0, "decreases_risk")]
