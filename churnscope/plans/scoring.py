"""Evaluation jobs over the prediction log: one function per report, each ``(spark, base_dir)``.

*Scored rows* (see :mod:`churnscope.sources.predictions`) are the latest score of
each employee in each run, joined to the current snapshot table, with a 0/1
target and a score in [0, 1].  Every report below is grouped by ``run_id`` so a
single job evaluates all runs in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import (
    days_since_midnight_utc, is_binary_label, is_valid_score, month_start,
)
from churnscope.operators import approx as A
from churnscope.operators import bootstrap as B
from churnscope.operators import calibration as C
from churnscope.operators import curves as CV
from churnscope.operators import features as FT
from churnscope.operators import metrics as M
from churnscope.operators import ranking as R
from churnscope.operators import recalibration as RC
from churnscope.operators import thresholds as T
from churnscope.operators.profiling import changed_columns
from churnscope.operators.splits import FINAL_TEST, UNASSIGNED, VALIDATION
from churnscope.plans.inputs import Inputs
from churnscope.sources import snapshots as S
from churnscope.sources.predictions import distinct_predictions, latest_scores
from churnscope.sources.results import Outputs
from churnscope.sources.tables import ROLES

RUN = ["run_id"]
LOGISTIC, BOOSTING = "logistic_regression", "gradient_boosting"
SELECTION_MODELS = [LOGISTIC, BOOSTING]
LOCK_STATUS = "LOCKED_BEFORE_FINAL_TEST"


def prediction_rows(scored: DataFrame) -> DataFrame:
    """Scored rows with the class that the run's operating threshold gives them."""
    return scored.select(
        "run_id", "employee_id", "snapshot_date",
        F.col("label").alias("actual_target"),
        F.col("score").alias("predicted_probability"),
        "operating_threshold",
        (F.col("score") >= F.col("operating_threshold")).cast("long").alias("predicted_class"),
    )


def predictions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row-level predictions of every run at the run's frozen operating threshold.

    Written as CSV with a header to ``predictions`` in ``out_dir``.  Here and below, ``out_dir`` is
    by default a fresh folder under the shared folder.
    """
    rows = prediction_rows(Inputs(spark, base_dir).scored_with_threshold([]))
    return Outputs(spark, out_dir, "predictions").write("predictions", rows, "csv")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four confusion cells per run at its operating threshold, zero cells included."""
    s = Inputs(spark, base_dir).scored_with_threshold([])
    return M.confusion_matrix(s, RUN, "operating_threshold")


def threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and flagged share per run at its operating threshold."""
    s = Inputs(spark, base_dir).scored_with_threshold([])
    return M.threshold_metrics(s, RUN, "operating_threshold")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC-AUC per run; tied scores earn half credit."""
    r = M.ranking_metrics(Inputs(spark, base_dir).scored([]), RUN)
    return r.select("run_id", "positive_count", "negative_count", "roc_auc")


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact step-sum average precision per run."""
    r = M.ranking_metrics(Inputs(spark, base_dir).scored([]), RUN)
    return r.select("run_id", "pr_auc")


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.brier_score(Inputs(spark, base_dir).scored([]), RUN)


def evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen-field metric record per run at its operating threshold."""
    s = Inputs(spark, base_dir).scored_with_threshold([])
    return M.evaluate(s, RUN, "operating_threshold").select("run_id", *M.EVALUATE_COLUMNS)


def _common_rows(rows: DataFrame, n_runs: int) -> DataFrame:
    """Scored rows of ``n_runs`` runs, restricted to employees scored in all of them."""
    everywhere = (
        rows.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") == n_runs)
    )
    return rows.join(everywhere.select("employee_id"), "employee_id", "left_semi")


def compare_models(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Validation runs compared on exactly the same rows at one threshold."""
    inp = Inputs(spark, base_dir)
    runs = inp.runs_where(scope="validation").select("run_id", "model_name")
    n_runs = runs.count()
    rows = _common_rows(inp.scored([], runs), n_runs)
    ev = M.evaluate(rows, RUN, threshold)
    return ev.join(runs, "run_id").select(
        "run_id", "model_name", "row_count", "target_prevalence", "roc_auc", "pr_auc", "brier_score",
        "precision", "recall", "f1", "predicted_positive_count",
    )


def score_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact score percentiles 0, 25, 50, 75, 90, 95, 99 and 100 per run."""
    return M.score_percentiles(Inputs(spark, base_dir).scored([]), RUN)


def score_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.score_by_class(Inputs(spark, base_dir).scored([]), RUN)


def threshold_sweep(spark: SparkSession, base_dir: str, grid=T.STANDARD_GRID) -> DataFrame:
    sweep = T.threshold_sweep(Inputs(spark, base_dir).scored([]), RUN, grid)
    return sweep.select("run_id", *T.SWEEP_COLUMNS)


def select_threshold(spark: SparkSession, base_dir: str, grid=T.STANDARD_GRID) -> DataFrame:
    """Per run, the grid threshold with the best F1 (ties: precision, recall, higher threshold)."""
    best = T.select_threshold(threshold_sweep(spark, base_dir, grid), RUN)
    return best.select(
        "run_id", "threshold", "precision", "recall", "f1", "true_positive", "false_positive",
        "true_negative", "false_negative",
    )


def _selection_runs(inp: Inputs) -> DataFrame:
    return inp.runs_where(scope="validation", models=SELECTION_MODELS).select("run_id", "model_name")


def threshold_analysis(
    spark: SparkSession, base_dir: str, grid=T.STANDARD_GRID, out_dir: str | None = None
) -> DataFrame:
    """Standard-grid sweeps of the validation logistic and boosting runs; nothing is chosen.

    ``out_dir`` gets the table ``sweeps`` and a CSV file ``sweep_<model>`` for each model.
    """
    inp = Inputs(spark, base_dir)
    runs = _selection_runs(inp)
    rows = inp.scored([], runs)
    sweep = T.threshold_sweep(rows, RUN, grid)
    out = Outputs(spark, out_dir, "threshold-analysis")
    sweeps = out.write("sweeps", sweep.join(runs, "run_id").select("run_id", "model_name", *T.SWEEP_COLUMNS))
    for model in SELECTION_MODELS:
        out.write(f"sweep_{model}", sweeps.filter(F.col("model_name") == model), "csv")
    return sweeps


def threshold_selection(
    spark: SparkSession, base_dir: str, grid=T.STANDARD_GRID, out_dir: str | None = None
) -> DataFrame:
    """Choose the development model and threshold from validation scores only.

    Boosting is chosen only when its best F1 strictly beats logistic's.  The random
    forest is not a candidate, and no final-test or production score is read.  The lock
    record that later holdout runs rely on is written to ``lock`` in ``out_dir`` (by default
    a fresh folder under the shared folder).
    """
    inp = Inputs(spark, base_dir)
    runs = _selection_runs(inp)
    rows = inp.scored([], runs)
    best = T.select_threshold(T.threshold_sweep(rows, RUN, grid), RUN).join(runs, "run_id").collect()
    if not best:
        raise ValueError("no validation logistic or boosting run has scored rows")
    # at most one row per candidate reaches the driver; boosting must strictly beat logistic
    ordered = sorted(best, key=lambda r: (-r["f1"], r["model_name"] != LOGISTIC, r["run_id"]))
    pick = ordered[0]
    runner = ordered[1]["f1"] if len(ordered) > 1 else None
    selection = spark.createDataFrame(
        [(pick["run_id"], pick["model_name"], pick["threshold"], pick["f1"], pick["precision"], pick["recall"],
          runner)],
        "run_id bigint, model_name string, threshold double, f1 double, precision double, recall double, "
        "runner_up_f1 double",
    )
    Outputs(spark, out_dir, "threshold-selection").write("lock", lock_record(selection, inp.runs), "json")
    return selection


def lock_record(selection: DataFrame, runs: DataFrame) -> DataFrame:
    """The threshold lock issued before any final-test row is used."""
    return selection.join(runs.select("run_id", "model_label"), "run_id", "left").select(
        F.lit(LOCK_STATUS).alias("status"),
        F.lit(False).alias("test_used_for_selection"),
        F.col("threshold").alias("operating_threshold"),
        "model_name",
        "model_label",
        F.lit("validation").alias("threshold_selected_on"),
        F.lit("none").alias("calibration_method"),
        F.lit(False).alias("hyperparameter_tuning_performed"),
        F.col("run_id").alias("selected_run_id"),
        F.current_timestamp().alias("locked_at"),
    )


def calibration_table(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    return C.calibration_table(Inputs(spark, base_dir).scored([]), RUN, bins)


def calibration_analysis(
    spark: SparkSession, base_dir: str, bins: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Calibration summary of the validation logistic and boosting runs; their bins go to ``calibration_table``."""
    inp = Inputs(spark, base_dir)
    runs = _selection_runs(inp)
    rows = inp.scored([], runs)
    table = Outputs(spark, out_dir, "calibration").write("calibration_table", C.calibration_table(rows, RUN, bins))
    return C.calibration_summary(rows, table, RUN).join(runs, "run_id").select(
        "run_id", "model_name", "row_count", "target_prevalence", "average_predicted_probability",
        "brier_score", "weighted_absolute_calibration_error", "bin_count",
    )


def recalibrate_scores(spark: SparkSession, base_dir: str, bins: int = 10, out_dir: str | None = None) -> DataFrame:
    """Scores of later runs, corrected with the outcomes of their model's validation run.

    A final-test or production run is corrected by the latest validation run of the same model;
    without one it is left out.  ``out_dir`` gets the correction as ``correction_points``, the
    ``corrected_scores``, and ``correction_effect``: each run's Brier score and calibration error
    before and after, over rows with a known target.
    """
    inp = Inputs(spark, base_dir)
    out = Outputs(spark, out_dir, "recalibration")
    by_model = inp.runs_where(scope="validation").groupBy("model_name").agg(F.max("run_id").alias("calibration_run_id"))
    later = inp.runs.filter(F.col("scope").isin("final_test", "production")).select("run_id", "model_name")
    pairs = later.join(by_model, "model_name").select("run_id", "calibration_run_id")
    used = pairs.select(F.col("calibration_run_id").alias("run_id")).distinct()
    points = RC.fit_correction(inp.scored([], used), RUN).withColumnRenamed("run_id", "calibration_run_id")
    points = out.write("correction_points", points)
    scores = latest_scores(inp.predictions).filter(is_valid_score("score")).join(pairs, "run_id")
    corrected = RC.correct(scores, points, ["calibration_run_id"], "calibrated_probability").select(
        "run_id", "employee_id", "calibration_run_id", F.col("score").alias("predicted_probability"), "calibrated_probability"
    )
    corrected = out.write("corrected_scores", corrected)
    known = inp.current.select("employee_id", F.col(ROLES.target).alias("label")).filter(is_binary_label("label"))
    known = corrected.join(known, "employee_id")
    effects = []
    for name, score in (("before", "predicted_probability"), ("after", "calibrated_probability")):
        rows = known.withColumn("score", F.col(score))
        summary = C.calibration_summary(rows, C.calibration_table(rows, RUN, bins), RUN)
        effects.append(summary.select(
            "run_id", F.col("brier_score").alias(f"brier_score_{name}"),
            F.col("weighted_absolute_calibration_error").alias(f"calibration_error_{name}"),
        ))
    out.write("correction_effect", effects[0].join(effects[1], "run_id"), "csv")
    return corrected


def metric_confidence_intervals(
    spark: SparkSession, base_dir: str, draws: int = 400, seed: int = 42, level: float = 0.95
) -> DataFrame:
    """Every run's metrics at its operating threshold, with an interval from repeated draws of its rows."""
    scored = Inputs(spark, base_dir).scored_with_threshold([])
    return B.confidence_intervals(scored, "run_id", "operating_threshold", draws, seed, level)


def calibration_summary(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Calibration summary of every scoring run: size-weighted calibration error, Brier score and means."""
    rows = Inputs(spark, base_dir).scored([])
    return C.calibration_summary(rows, C.calibration_table(rows, RUN, bins), RUN)


def equal_count_bins(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    banded = R.equal_count_bins(Inputs(spark, base_dir).scored([]), RUN, bins)
    return banded.select("run_id", "employee_id", "score", "label", "position", "risk_band")


def risk_analysis_report(
    spark: SparkSession, base_dir: str, bins: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Risk-band table per run with cumulative capture and lift.

    ``out_dir`` gets ``risk_bands`` and ``top_risk_groups``.
    """
    out = Outputs(spark, out_dir, "risk-analysis")
    banded = R.equal_count_bins(Inputs(spark, base_dir).scored([]), RUN, bins)
    out.write("top_risk_groups", R.top_risk_groups(banded, RUN), "csv")
    return out.write("risk_bands", R.risk_bands(banded, RUN), "csv")


def top_risk_groups(spark: SparkSession, base_dir: str, fractions=R.DEFAULT_FRACTIONS) -> DataFrame:
    banded = R.equal_count_bins(Inputs(spark, base_dir).scored([]), RUN, 10)
    return R.top_risk_groups(banded, RUN, fractions)


def cumulative_gains(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    banded = R.equal_count_bins(Inputs(spark, base_dir).scored([]), RUN, bins)
    return R.cumulative_gains(R.risk_bands(banded, RUN), RUN)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return CV.roc_curve(Inputs(spark, base_dir).scored([]), RUN)


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return CV.pr_curve(Inputs(spark, base_dir).scored([]), RUN)


class ScoreContractError(ValueError):
    """Some run has score or label problems."""


def score_problems(predictions_log: DataFrame, current: DataFrame) -> DataFrame:
    """Per run: counts of the problems that stop predictions from being evaluated."""
    preds = distinct_predictions(predictions_log).select("prediction_id", "run_id", "employee_id", "score")
    snaps = current.select(
        "employee_id", F.lit(True).alias("_matched"), F.col("attrition_within_90_days").alias("_y")
    )
    j = preds.join(snaps, "employee_id", "left")
    s = F.col("score")
    matched = F.col("_matched").isNotNull()
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(~matched).alias("missing_snapshot"),
        F.count_if(s.isNull()).alias("null_score"),
        F.count_if(F.isnan(s)).alias("nan_score"),
        F.count_if(~F.isnan(s) & ((s < 0.0) | (s > 1.0))).alias("out_of_range_score"),
        F.count_if(matched & ~is_binary_label("_y")).alias("bad_label"),
        F.count_if(matched & is_binary_label("_y") & is_valid_score(s)).alias("valid_count"),
    )


def score_contract(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    inp = Inputs(spark, base_dir)
    out = score_problems(inp.predictions, inp.current)
    if strict:
        problem = (
            F.col("missing_snapshot") + F.col("null_score") + F.col("nan_score")
            + F.col("out_of_range_score") + F.col("bad_label")
        )
        bad = out.filter(problem > 0).select("run_id").limit(1).collect()
        if bad:
            raise ScoreContractError(f"run {bad[0].run_id} has score or label problems")
    return out


def monthly_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discrimination and calibration per run and snapshot month."""
    s = Inputs(spark, base_dir).scored([]).withColumn("snapshot_month", month_start("snapshot_date"))
    keys = ["run_id", "snapshot_month"]
    ev = M.evaluate(s, keys, 0.5)
    return ev.select(
        *keys, "row_count", "positive_count", "average_predicted_probability",
        F.col("target_prevalence").alias("observed_attrition_rate"), "roc_auc", "pr_auc", "brier_score",
    ).withColumnRenamed("row_count", "record_count")


def scoring_latency_report(spark: SparkSession, base_dir: str, late_after_days: float = 14.0) -> DataFrame:
    """How long after the snapshot date each run wrote its scores."""
    preds = distinct_predictions(Inputs(spark, base_dir).predictions)
    lat = days_since_midnight_utc("scored_at", "snapshot_date")
    return preds.withColumn("_lat", lat).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("prediction_count"),
        F.count("_lat").alias("dated_count"),
        F.min("_lat").alias("min_latency_days"),
        F.max("_lat").alias("max_latency_days"),
        F.avg("_lat").alias("mean_latency_days"),
        F.count_if(F.col("_lat") > late_after_days).alias("late_count"),
    )


SCOPE_SPLITS = {
    "validation": [VALIDATION],
    "final_test": [FINAL_TEST],
    "production": [FINAL_TEST, UNASSIGNED],
}


def _in_scope(split_col, scope_col):
    expr = F.lit(False)
    for scope, splits in SCOPE_SPLITS.items():
        expr = F.when(scope_col == scope, split_col.isin(*splits)).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def score_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: snapshots in scope, how many were scored, orphan and out-of-scope predictions."""
    inp = Inputs(spark, base_dir)
    current = inp.current_with_split.select("employee_id", "split")
    split_counts = {r.split: r["count"] for r in current.groupBy("split").count().collect()}
    runs = inp.runs.select("run_id", "scope")
    preds = distinct_predictions(inp.predictions).select("prediction_id", "run_id", "employee_id")
    j = preds.join(current, "employee_id", "left").join(runs, "run_id", "left")
    matched = F.col("split").isNotNull()
    inside = matched & _in_scope(F.col("split"), F.col("scope"))
    per_pred = j.groupBy("run_id").agg(
        F.count_if(~matched).alias("orphan_predictions"),
        F.count_if(matched & ~inside).alias("out_of_scope_predictions"),
    )
    scored_in = (
        j.filter(inside).select("run_id", "employee_id").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("scored_in_scope"))
    )
    scope_rows = F.lit(0).cast("long")
    for scope, splits in SCOPE_SPLITS.items():
        n = sum(int(split_counts.get(s, 0)) for s in splits)
        scope_rows = F.when(F.col("scope") == scope, F.lit(n).cast("long")).otherwise(scope_rows)
    return (
        runs.join(per_pred, "run_id", "left").join(scored_in, "run_id", "left")
        .select(
            "run_id",
            scope_rows.alias("scope_rows"),
            F.coalesce("scored_in_scope", F.lit(0)).cast("long").alias("scored_in_scope"),
            F.coalesce("orphan_predictions", F.lit(0)).cast("long").alias("orphan_predictions"),
            F.coalesce("out_of_scope_predictions", F.lit(0)).cast("long").alias("out_of_scope_predictions"),
        )
    )


def approx_score_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles 1-99 per run from a quantile sketch whose rank error is at most 0.0001 N."""
    return A.approx_percentiles(Inputs(spark, base_dir).scored([]), RUN)


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC-AUC per run from a score histogram, at most 0.001 off."""
    r = A.approx_roc_auc(Inputs(spark, base_dir).scored([]), RUN)
    return r.select("run_id", "positive_count", "negative_count", "roc_auc")


def stale_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's latest scores with the state of the employee data behind them.

    ``data_status`` is ``changed`` if a model feature differs between the version that was loaded
    when the score was written and the current one, ``not_loaded`` if no version was there yet,
    ``unknown`` without any version, else ``current``.  ``out_dir`` gets the list ``to_score_anew``
    of changed and not loaded employees.
    """
    inp = Inputs(spark, base_dir)
    selection = FT.select_features(spark, inp.raw_snapshots, inp.policy).filter("kept").orderBy("position")
    features = [r.column_name for r in selection.collect()]
    latest = inp.predictions.groupBy("run_id", "employee_id").agg(
        F.max(F.struct("scored_at", "prediction_id")).alias("latest")
    ).select("run_id", "employee_id", "latest.*")
    versions = S.clean_rows(inp.raw_snapshots, inp.spec).select(
        ROLES.id, F.col(ROLES.loaded_at).alias("loaded_at"), F.struct(*features).alias("version")
    )
    known = latest.join(versions, "employee_id", "left")
    in_time = F.col("loaded_at") <= F.col("scored_at")
    # Rows of one employee with the same loading time are copies, so each maximum names one version.
    state = known.groupBy("run_id", "employee_id", "prediction_id", "scored_at").agg(
        F.max(F.when(in_time, F.col("loaded_at"))).alias("used_loaded_at"),
        F.max("loaded_at").alias("current_loaded_at"),
        F.max_by("version", F.when(in_time, F.col("loaded_at"))).alias("used"),
        F.max_by("version", "loaded_at").alias("now"),
    )
    differ = F.when(F.col("used_loaded_at").isNotNull(), changed_columns("used", "now", features))
    state = state.withColumn("changed_features", F.coalesce(differ, F.array().cast("array<string>")))
    status = (
        F.when(F.col("current_loaded_at").isNull(), "unknown").when(F.col("used_loaded_at").isNull(), "not_loaded")
        .when(F.size("changed_features") > 0, "changed").otherwise("current")
    )
    found = state.withColumn("data_status", status).select(
        "run_id", "employee_id", "prediction_id", "scored_at", "used_loaded_at", "current_loaded_at", "data_status",
        "changed_features",
    )
    out = Outputs(spark, out_dir, "stale-scores")
    found = out.write("score_states", found)
    out.write("to_score_anew", found.filter(F.col("data_status").isin("changed", "not_loaded")))
    return found
