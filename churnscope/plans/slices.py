"""Error analysis, subgroup analysis and the locked holdout evaluation, per scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import ratio_or_zero
from churnscope.operators import calibration as C
from churnscope.operators import features as FT
from churnscope.operators import metrics as M
from churnscope.operators import ranking as R
from churnscope.operators import slices as SL
from churnscope.operators import thresholds as T
from churnscope.operators.splits import FINAL_TEST, TRAIN, VALIDATION, split_label
from churnscope.plans.inputs import Inputs
from churnscope.plans.scoring import prediction_rows
from churnscope.session import new_job_dir
from churnscope.sources import predictions as P
from churnscope.sources.results import Outputs
from churnscope.sources.tables import CATEGORICAL_COLUMNS, ROLES

THR = "operating_threshold"
LOCK_STATUS = "LOCKED_BEFORE_FINAL_TEST"


def _errors(inp: Inputs) -> DataFrame:
    return SL.error_table(inp.scored_with_threshold(), THR, CATEGORICAL_COLUMNS)


def error_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored row tagged TP / TN / FP / FN at its run's threshold, with context columns."""
    return _errors(Inputs(spark, base_dir))


def error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return SL.error_summary(_errors(Inputs(spark, base_dir)))


def error_analysis_report(spark: SparkSession, base_dir: str, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """Representative errors per run (highest FPs, lowest FNs, nearest the threshold).

    ``out_dir`` (here and below by default a fresh folder under the shared folder) gets the tagged
    rows as ``error_table``, their ``error_summary`` and the ``representative_errors``.
    """
    out = Outputs(spark, out_dir, "error-analysis")
    errors = out.write("error_table", _errors(Inputs(spark, base_dir)))
    out.write("error_summary", SL.error_summary(errors), "csv")
    return out.write("representative_errors", SL.representative_errors(errors, n))


def explanation_examples(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    return SL.explanation_examples(_errors(Inputs(spark, base_dir)), n)


def subgroup_metrics(spark: SparkSession, base_dir: str, minimum_group_size: int = 50) -> DataFrame:
    """Seventeen measures per run and raw department value; small groups hidden."""
    s = Inputs(spark, base_dir).scored_with_threshold(["department"])
    return SL.subgroup_metrics(s, ["department"], THR, minimum_group_size).select("run_id", *SL.SUBGROUP_COLUMNS)


def _subgroups(scored: DataFrame, minimum_group_size: int = 50) -> DataFrame:
    return SL.subgroup_metrics(scored, CATEGORICAL_COLUMNS, THR, minimum_group_size).select("run_id", *SL.SUBGROUP_COLUMNS)


def _all_subgroups(spark: SparkSession, base_dir: str, minimum_group_size: int = 50) -> DataFrame:
    return _subgroups(Inputs(spark, base_dir).scored_with_threshold(), minimum_group_size)


def subgroup_analysis_report(
    spark: SparkSession, base_dir: str, minimum_group_size: int = 50, out_dir: str | None = None
) -> DataFrame:
    """Subgroup measures for the five categorical columns, stacked.

    ``out_dir`` gets the stacked table ``subgroups`` and a CSV file ``subgroups_<column>`` for each column.
    """
    out = Outputs(spark, out_dir, "subgroup-analysis")
    stacked = out.write("subgroups", _all_subgroups(spark, base_dir, minimum_group_size))
    for c in CATEGORICAL_COLUMNS:
        out.write(f"subgroups_{c}", stacked.filter(F.col("group_column") == c), "csv")
    return stacked


def subgroup_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return SL.subgroup_extremes(_all_subgroups(spark, base_dir))


def diagnostic_chart_data(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled subgroups ranked by recall and by false positive rate.

    ``out_dir`` gets this ``subgroup_ranking`` and the other tables behind the diagnostic charts:
    ``threshold_sweep``, ``calibration_table`` and ``cumulative_gains``.
    """
    out = Outputs(spark, out_dir, "diagnostic-charts")
    inp = Inputs(spark, base_dir)
    # every table below reads the scored rows again, some of them more than once
    path = new_job_dir(spark, "scored-rows")
    rows = inp.scored()
    rows.write.parquet(path)
    scored = spark.read.schema(rows.schema).parquet(path)
    out.write("threshold_sweep", T.threshold_sweep(scored, ["run_id"]).select("run_id", *T.SWEEP_COLUMNS), "csv")
    out.write("calibration_table", C.calibration_table(scored, ["run_id"]), "csv")
    bands = R.risk_bands(R.equal_count_bins(scored, ["run_id"]), ["run_id"])
    out.write("cumulative_gains", R.cumulative_gains(bands, ["run_id"]), "csv")
    return out.write("subgroup_ranking", SL.subgroup_ranking(_subgroups(P.with_thresholds(scored, inp.runs))))


def calibration_by_subgroup(spark: SparkSession, base_dir: str, minimum_group_size: int = 50,
                            bins: int = 10) -> DataFrame:
    """Size-weighted calibration error per run and raw department value."""
    s = Inputs(spark, base_dir).scored(["department"])
    keys = ["run_id", "department"]
    sizes = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= minimum_group_size)
    kept = s.join(sizes, [s[k].eqNullSafe(sizes[k]) for k in keys], "left_semi")
    table = C.calibration_table(kept, keys, bins)
    summary = C.calibration_summary(kept, table, keys)
    return summary.select(
        *keys, F.col("row_count").alias("record_count"),
        F.col("target_prevalence").alias("observed_attrition_rate"),
        "average_predicted_probability", "brier_score", "weighted_absolute_calibration_error",
    )


def crossed_subgroup_metrics(spark: SparkSession, base_dir: str, minimum_cell_size: int = 50) -> DataFrame:
    s = Inputs(spark, base_dir).scored_with_threshold(["department", "location"])
    return SL.crossed_cells(s, ["run_id", "department", "location"], THR, minimum_cell_size)


def subgroup_threshold_sweep(spark: SparkSession, base_dir: str, minimum_group_size: int = 50,
                             grid=T.STANDARD_GRID) -> DataFrame:
    s = Inputs(spark, base_dir).scored(["department"])
    keys = ["run_id", "department"]
    sw = T.threshold_sweep(s, keys, grid)
    size = sum((F.col(c) for c in ("true_positive", "false_positive", "false_negative", "true_negative")), F.lit(0))
    return sw.filter(size >= minimum_group_size).select(
        *keys, "threshold", "true_positive", "false_positive", "false_negative", "precision", "recall", "f1"
    )


def top_risk_by_location(spark: SparkSession, base_dir: str, fraction: float = 0.10,
                         minimum_group_size: int = 50) -> DataFrame:
    """Capture and lift of the top tenth of scores within each run and raw location."""
    s = Inputs(spark, base_dir).scored(["location"])
    keys = ["run_id", "location"]
    ranked = R.equal_count_bins(s, keys, 10)
    k = R.top_count(F.col("group_rows"), fraction)
    per = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.max(k).alias("top_count"),
        F.sum("label").alias("attrition_cases"),
        F.sum(F.when(F.col("position") < k, F.col("label")).otherwise(0)).alias("top_cases"),
    ).filter(F.col("record_count") >= minimum_group_size)
    has_pos = F.col("attrition_cases") > 0
    return per.select(
        *keys, "record_count", "top_count", "attrition_cases", "top_cases",
        ratio_or_zero(F.col("top_cases"), F.col("attrition_cases")).alias("capture_rate"),
        F.when(has_pos, (F.col("top_cases") / F.col("top_count"))
               / (F.col("attrition_cases") / F.col("record_count"))).otherwise(0.0).alias("lift"),
    )


def lock_checks(runs: DataFrame) -> DataFrame:
    """Per run: whether its lock allows a final-test evaluation, and the first failed rule."""
    status_ok = F.coalesce(F.col("status") == LOCK_STATUS, F.lit(False))
    test_ok = F.coalesce(F.col("test_used_for_selection") == F.lit(False), F.lit(False))
    t = F.col("operating_threshold")
    thr_ok = F.coalesce(t.isNotNull() & ~F.isnan(t) & (t >= 0.0) & (t <= 1.0), F.lit(False))
    reason = (
        F.when(~status_ok, F.lit("status"))
        .when(~test_ok, F.lit("test_used_for_selection"))
        .when(~thr_ok, F.lit("threshold"))
    )
    return runs.select("run_id", reason.isNull().alias("lock_valid"), reason.alias("reason"))


def holdout_lock_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return lock_checks(Inputs(spark, base_dir).runs)


def holdout_rows(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    checks = lock_checks(inp.runs).filter("lock_valid")
    runs = inp.runs_where(scope="final_test").join(checks, "run_id", "left_semi")
    rows = inp.scored_with_threshold(CATEGORICAL_COLUMNS, runs).filter(
        split_label("snapshot_date", inp.splits) == F.lit(FINAL_TEST)
    )
    return runs, rows


def holdout_evaluation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The metric record of every validly locked final-test run on final-test rows only.

    ``out_dir`` gets the record as JSON (``metrics``), the ``refused_runs`` with the reason why their
    lock doesn't count, the final-test ``predictions``, ``confusion_matrix``, ``risk_bands`` and
    ``top_risk_groups``.
    """
    inp = Inputs(spark, base_dir)
    out = Outputs(spark, out_dir, "holdout")
    checks = lock_checks(inp.runs_where(scope="final_test"))
    out.write("refused_runs", checks.filter(~F.col("lock_valid")).select("run_id", "reason"), "json")
    _, rows = holdout_rows(inp)
    rows = out.write("scored_rows", rows)
    out.write("predictions", prediction_rows(rows), "csv")
    out.write("confusion_matrix", M.confusion_matrix(rows, ["run_id"], THR), "csv")
    banded = R.equal_count_bins(rows, ["run_id"])
    out.write("risk_bands", R.risk_bands(banded, ["run_id"]), "csv")
    out.write("top_risk_groups", R.top_risk_groups(banded, ["run_id"]), "csv")
    return out.write("metrics", M.evaluate(rows, ["run_id"], THR).select("run_id", *M.EVALUATE_COLUMNS), "json")


def _extent(row) -> F.Column:
    return F.struct(
        F.lit(row["start_date"]).cast("date").alias("start_date"),
        F.lit(row["end_date"]).cast("date").alias("end_date"),
        F.lit(row["rows"]).cast("long").alias("rows"),
    )


def run_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per validly locked final-test run: splits, features, parameters, metrics, digest.

    Written to ``run_manifest`` in ``out_dir`` as JSON with nulls kept, all records in one file.
    """
    inp = Inputs(spark, base_dir)
    runs, rows = holdout_rows(inp)
    labelled = inp.current_with_split.filter(F.col(ROLES.target).isin(0, 1))
    # three aggregate rows: collected and frozen as literals
    extents = {
        r.split: r for r in labelled.groupBy("split").agg(
            F.min(ROLES.date).alias("start_date"), F.max(ROLES.date).alias("end_date"),
            F.count(F.lit(1)).alias("rows"),
        ).collect()
    }
    empty = {"start_date": None, "end_date": None, "rows": 0}
    selection = FT.select_features(spark, inp.raw_snapshots, inp.policy)
    excluded = [r.column_name for r in selection.filter(~F.col("kept")).orderBy("position").collect()]
    metrics = M.evaluate(rows, ["run_id"], THR).select(
        "run_id",
        F.struct("roc_auc", "pr_auc", "brier_score", "precision", "recall", "f1").alias("metrics"),
    )
    manifest = runs.join(metrics, "run_id", "left").select(
        "run_id", "model_name", "model_label", "operating_threshold", "threshold_selected_on", "parameters",
        "model_sha256", F.size("feature_list").cast("long").alias("feature_count"), "feature_list",
        F.array(*[F.lit(c) for c in excluded]).cast("array<string>").alias("excluded_features"),
        _extent(extents.get(TRAIN, empty)).alias("train"),
        _extent(extents.get(VALIDATION, empty)).alias("validation"),
        _extent(extents.get(FINAL_TEST, empty)).alias("final_test"),
        "metrics",
        F.current_timestamp().alias("recorded_at"),
    )
    # One record for each run, so one file is small.
    return Outputs(spark, out_dir, "run-manifest").write("run_manifest", manifest.coalesce(1), "json")
