"""End-to-end jobs: development run with lock, final model persistence, digest and reload.

* ``develop`` fits on training rows, scores validation rows, picks the model and
  threshold from validation scores only, writes the validation diagnostics and
  returns the lock record.  It never reads final-test rows.
* ``persist_final_model`` refits the selected model, saves it with its digest and
  returns the run record later scoring jobs need.
* ``evaluation_digest`` reduces evaluation results to an aggregate-only record
  with no employee ids.
* ``read_results`` reloads the written outputs of a run with their schemas.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators import calibration as C
from churnscope.operators import models as MD
from churnscope.operators import ranking as R
from churnscope.operators import slices as SL
from churnscope.operators import splits as SP
from churnscope.operators import thresholds as TH
from churnscope.plans import modeling as MO
from churnscope.plans import slices as PS
from churnscope.sources.results import Outputs
from churnscope.sources.tables import CATEGORICAL_COLUMNS, ROLES

LOCK_STATUS = "LOCKED_BEFORE_FINAL_TEST"
MODEL_PARAMETERS = {
    MD.LOGISTIC: {"max_iter": 1000, "penalty": "l2", "reg_c": 1.0},
    MD.BOOSTING: {"learning_rate": 0.1, "max_depth": 3, "n_trees": 100, "seed": 42, "subsample": 1.0},
}


def choose(best_rows: list, preferred: str = MD.LOGISTIC) -> tuple[object, float | None]:
    """Pick the candidate with the highest F1; the preferred model wins ties.

    ``best_rows`` are the per-model best sweep rows (one per candidate, collected).
    Returns the chosen row and the other candidates' best F1.
    """
    if not best_rows:
        raise ValueError("no candidate model has validation scores")
    ordered = sorted(best_rows, key=lambda r: (-r["f1"], r["model_name"] != preferred, str(r["model_name"])))
    runner = ordered[1]["f1"] if len(ordered) > 1 else None
    return ordered[0], runner


def _selection(m: MO.Modeling, out: Outputs) -> tuple[DataFrame, DataFrame]:
    """Validation scores of both candidates, written once, and the chosen row (boosting must strictly win)."""
    scores = out.write("validation_scores", MO._validation_scores(m, [MD.LOGISTIC, MD.BOOSTING]))
    best = TH.select_threshold(TH.threshold_sweep(scores, ["model_name"]), ["model_name"]).collect()
    pick, runner = choose(best)
    chosen = m.spark.createDataFrame(
        [(pick["model_name"], float(pick["threshold"]), float(pick["f1"]), float(pick["precision"]),
          float(pick["recall"]), runner)],
        "model_name string, threshold double, f1 double, precision double, recall double, runner_up_f1 double",
    )
    return scores, chosen


def develop(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full development run on training and validation rows; returns the threshold lock.

    The lock and all validation diagnostics are written to ``out_dir`` (by default a fresh
    folder under the shared folder).
    """
    out = Outputs(spark, out_dir, "development")
    m = MO.Modeling(spark, base_dir)
    SP.check_split_summary(SP.split_summary(m.current(), ROLES.target))
    scores, chosen = _selection(m, out)
    lock = chosen.select(
        F.lit(LOCK_STATUS).alias("status"),
        F.lit(False).alias("test_used_for_selection"),
        F.col("threshold").alias("operating_threshold"),
        "model_name",
        F.lit("validation").alias("threshold_selected_on"),
        F.lit("none").alias("calibration_method"),
        F.lit(False).alias("hyperparameter_tuning_performed"),
        "f1", "precision", "recall", "runner_up_f1",
        F.current_timestamp().alias("locked_at"),
    )
    keys = ["model_name"]
    lock = out.write("lock", lock, "json")
    out.write("threshold_sweep", TH.threshold_sweep(scores, keys).drop("_grid_index"), "csv")
    table = out.write("calibration_table", C.calibration_table(scores, keys), "csv")
    out.write("calibration_summary", C.calibration_summary(scores, table, keys), "csv")
    banded = R.equal_count_bins(scores, keys)
    out.write("risk_bands", R.risk_bands(banded, keys), "csv")
    out.write("top_risk_groups", R.top_risk_groups(banded, keys), "csv")
    thr = chosen.select("model_name", F.col("threshold").alias("_thr"))
    ctx = m.validation().select(ROLES.id, *CATEGORICAL_COLUMNS, ROLES.date)
    rows = scores.join(thr, "model_name").join(ctx, "employee_id").withColumnRenamed("model_name", "run_id")
    errors = out.write("error_table", SL.error_table(rows, "_thr", CATEGORICAL_COLUMNS))
    out.write("error_summary", SL.error_summary(errors), "csv")
    out.write("subgroups", SL.subgroup_metrics(rows, CATEGORICAL_COLUMNS, "_thr"), "csv")
    return lock


def persist_final_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the selected model on training rows, save it with its digest and return the run record."""
    m = MO.Modeling(spark, base_dir)
    out = Outputs(spark, out_dir, "final-model")
    _, chosen = _selection(m, out)
    pick = chosen.first()
    kind = pick["model_name"]
    fitted = m.fitted(kind)
    # The digest covers the model's own folder, so the record goes beside it.
    saved = MD.save_model(spark, fitted.model, fitted.spec, kind, f"{out.folder}/saved_model")
    train = m.train().agg(
        F.min(ROLES.date).alias("start_date"), F.max(ROLES.date).alias("end_date"), F.count(F.lit(1)).alias("rows")
    ).first()
    record = spark.createDataFrame(
        [(kind, saved.path, saved.sha256, float(pick["threshold"]), m.features,
          json.dumps(MODEL_PARAMETERS.get(kind, {}), sort_keys=True),
          (train["start_date"], train["end_date"], int(train["rows"])))],
        T.StructType([
            T.StructField("model_name", T.StringType()),
            T.StructField("model_path", T.StringType()),
            T.StructField("model_sha256", T.StringType()),
            T.StructField("operating_threshold", T.DoubleType()),
            T.StructField("feature_list", T.ArrayType(T.StringType())),
            T.StructField("parameters", T.StringType()),
            T.StructField("train", T.StructType([
                T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
                T.StructField("rows", T.LongType())])),
        ]),
    ).withColumn("recorded_at", F.current_timestamp())
    return out.write("run_record", record, "json")


def evaluation_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregate-only record: holdout metrics, top-risk capture, top features and subgroup extremes.

    Every part is a small aggregate; the record holds no employee id.
    """
    holdout = PS.holdout_evaluation(spark, base_dir)
    inp = PS.Inputs(spark, base_dir)
    runs, rows = PS.holdout_rows(inp)
    top = R.top_risk_groups(R.equal_count_bins(rows, ["run_id"]), ["run_id"])
    extremes = SL.subgroup_extremes(SL.subgroup_metrics(rows, CATEGORICAL_COLUMNS, "operating_threshold"))
    feats = MO.top_features(spark, base_dir)
    metrics = holdout.select("run_id", F.struct(*[c for c in holdout.columns if c != "run_id"]).alias("metrics"))
    top_s = top.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct(
        "requested_top_percentage", "record_count", "attrition_capture_rate", "lift"))).alias("top_risk"))
    ext_s = extremes.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct(
        "extreme_type", "extreme_rank", "group_column", "group_value", "recall", "false_positive_rate"))).alias(
        "subgroup_extremes"))
    feature_rows = [(r.ranking, r.position, r.feature, r.value) for r in feats.orderBy("ranking", "position").collect()]
    feature_array = F.array(*[
        F.struct(F.lit(a).alias("ranking"), F.lit(b).cast("long").alias("position"), F.lit(c).alias("feature"),
                 F.lit(d).cast("double").alias("value"))
        for a, b, c, d in feature_rows
    ]) if feature_rows else F.array().cast("array<struct<ranking:string,position:bigint,feature:string,value:double>>")
    digest = (
        runs.select("run_id", "model_name", "model_label", "operating_threshold")
        .join(metrics, "run_id", "left").join(top_s, "run_id", "left").join(ext_s, "run_id", "left")
        .withColumn("top_features", feature_array)
    )
    return digest.withColumn("digest_json", F.to_json(F.struct(*[c for c in digest.columns])))


def read_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every output of an evaluation run as it reloads: name, format, columns and number of rows.

    Reads the outputs in ``out_dir``; without one, the holdout evaluation runs first.
    :meth:`churnscope.sources.results.Outputs.read` gives the tables themselves.
    """
    out = Outputs(spark, out_dir, "holdout")
    if out_dir is None:
        PS.holdout_evaluation(spark, base_dir, out.folder)
    found = None
    for name, df in out.read().items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.array(*[F.lit(c) for c in df.columns]).alias("columns"), "row_count"
        )
        found = one if found is None else found.union(one)
    return found.join(out.index().select("name", "format"), "name").select("name", "format", "columns", "row_count")
