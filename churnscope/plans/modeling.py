"""Feature fitting, model training and explanation jobs on the current snapshot table.

Training rows are current snapshots in the Train split with a 0/1 target.  Every
statistic is fitted on them only and applied unchanged to later rows.  Fitted
models are saved under the session's shared folder with a SHA-256 digest and
reused within one session while the input files stay the same, so the explanation jobs do not refit the same model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import is_binary_label, month_start
from churnscope.operators import drift as DR
from churnscope.operators import explain as X
from churnscope.operators import features as FT
from churnscope.operators import metrics as M
from churnscope.operators import models as MD
from churnscope.operators import slices as SL
from churnscope.operators import thresholds as T
from churnscope.operators.features import CATEGORICAL, NUMERIC, FeatureSpec
from churnscope.operators.splits import TRAIN, VALIDATION, check_split_summary, split_summary
from churnscope.plans.inputs import Inputs
from churnscope.session import new_job_dir
from churnscope.sources.results import Outputs
from churnscope.sources.tables import CATEGORICAL_COLUMNS, COLUMN_CATALOG, FEATURE_POLICY, ROLES, SNAPSHOTS, table_version


@dataclass
class Fitted:
    kind: str
    model: object
    spec: FeatureSpec
    saved: MD.SavedModel


_CACHE: dict[tuple, object] = {}


class Modeling:
    """Training data, fitted encodings and models for one base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.inp = Inputs(spark, base_dir)
        self.version = table_version(spark, base_dir, [SNAPSHOTS, FEATURE_POLICY, COLUMN_CATALOG])

    def _once(self, key: str, build):
        """``build()``, kept for as long as the application runs and the input files stay the same."""
        k = (self.spark.sparkContext.applicationId, self.base_dir, self.version, key)
        if k not in _CACHE:
            _CACHE[k] = build()
        return _CACHE[k]

    def kinds(self) -> tuple[list[str], list[str]]:
        def build():
            sel = FT.select_features(self.spark, self.inp.raw_snapshots, self.inp.policy)
            rows = FT.feature_kinds(sel).orderBy("table_position").collect()
            return ([r.feature for r in rows if r.kind == NUMERIC], [r.feature for r in rows if r.kind == CATEGORICAL])

        return self._once("kinds", build)

    @property
    def features(self) -> list[str]:
        """Kept features in table order."""
        numeric, categorical = self.kinds()
        order = {c: i for i, c in enumerate(self.inp.raw_snapshots.columns)}
        return sorted(numeric + categorical, key=order.get)

    def labelled_once(self) -> DataFrame:
        """Current snapshots with a 0/1 target and their split, for jobs that read them a single time.

        Nothing is written, and columns that the job doesn't use are never read.
        """
        rows = self.inp.current_with_split.filter(is_binary_label(ROLES.target))
        return rows.withColumn("label", F.col(ROLES.target))

    def current(self) -> DataFrame:
        """Current snapshots with their split, for jobs that read them more than once.

        Written once per session to the shared folder, with the columns that models and their
        reports use: reading files beats recomputing the current table (an aggregation over
        every delivery) for each pass.
        """
        used = {ROLES.id, ROLES.date, ROLES.target, *CATEGORICAL_COLUMNS, *self.features}
        rows = self.inp.current_with_split
        rows = rows.select(*[c for c in rows.columns if c in used], "split")

        def build():
            path = new_job_dir(self.spark, "current-snapshots")
            rows.write.partitionBy("split").parquet(path)
            return path

        return self.spark.read.schema(rows.schema).parquet(self._once("current", build))

    def labelled(self) -> DataFrame:
        """The rows of :meth:`current` with a 0/1 target."""
        rows = self.current().filter(is_binary_label(ROLES.target)).withColumn("label", F.col(ROLES.target))
        return rows.select(*[c for c in rows.columns if c != "split"], "split")

    def train(self) -> DataFrame:
        return self.labelled().filter(F.col("split") == TRAIN)

    def validation(self) -> DataFrame:
        return self.labelled().filter(F.col("split") == VALIDATION)

    def spec(self) -> FeatureSpec:
        numeric, categorical = self.kinds()
        return self._once("spec",
                       lambda: FT.fit_features(self.train(), numeric, categorical))

    def fitted(self, kind: str) -> Fitted:
        def build():
            spec = self.spec()
            if kind == MD.LOGISTIC:
                model = MD.fit_logistic(self.train(), spec)
            elif kind == MD.FOREST:
                spec = spec.unscaled()
                model = MD.fit_forest(self.train(), spec)
            elif kind == MD.BOOSTING:
                spec = spec.unscaled()
                model = MD.fit_boosting(self.train(), spec)
            else:
                raise ValueError(f"unknown model kind {kind}")
            saved = MD.save_model(self.spark, model, spec, kind, new_job_dir(self.spark, f"model-{kind}"))
            return Fitted(kind, model, spec, saved)

        return self._once(f"model:{kind}", build)

    def fit_together(self, kinds: list[str]) -> None:
        """Fit these models side by side: a fit is many short jobs that leave cores free for the others."""
        self.spec()
        with ThreadPool(len(kinds)) as pool:
            pool.map(inheritable_thread_target(self.spark)(self.fitted), kinds)

    def baseline_rate(self) -> float:
        return self._once("prevalence", lambda: MD.prevalence(self.train()))

    def scored(self, kind: str, rows: DataFrame) -> DataFrame:
        if kind == MD.BASELINE:
            return rows.withColumn("score", F.lit(self.baseline_rate()))
        f = self.fitted(kind)
        return MD.score(f.model, rows, f.spec)

    def tree_table(self) -> X.TreeTable:
        def build():
            f = self.fitted(MD.BOOSTING)
            return X.read_trees(self.spark, f"{f.saved.path}/model", f.model.treeWeights, f.spec.width())

        return self._once("trees", build)

    def shap_arrays(self, rows: DataFrame, keep=()) -> DataFrame:
        f = self.fitted(MD.BOOSTING)
        return X.shap_arrays(rows, f.spec, self.tree_table(), self.features, keep=keep)


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training median of every numeric feature (the numeric fill value)."""
    m = Modeling(spark, base_dir)
    numeric, _ = m.kinds()
    return FT.exact_medians(m.labelled_once().filter(F.col("split") == TRAIN), numeric)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Modeling(spark, base_dir)
    _, categorical = m.kinds()
    return FT.modes(m.labelled_once().filter(F.col("split") == TRAIN), categorical)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Modeling(spark, base_dir)
    spec = m.spec()
    return FT.scaling(m.train(), spec.numeric, spec.medians)


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training category of each categorical feature, with its place in the vocabulary."""
    return FT.read_vocabulary(spark, Modeling(spark, base_dir).spec().vocabulary)


def feature_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.lineage(spark, Modeling(spark, base_dir).spec())


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input vector of every current snapshot, from training statistics only."""
    m = Modeling(spark, base_dir)
    return FT.with_slots(m.current(), m.spec(), "features").select(ROLES.id, "split", "features")


def prevalence_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training positive rate as the score of every non-training current snapshot."""
    m = Modeling(spark, base_dir)
    rate = m.baseline_rate()
    rows = m.current().filter(F.col("split") != TRAIN)
    return rows.select(ROLES.id, "split", F.col(ROLES.target).alias("label"), F.lit(rate).alias("score"))


def logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted logistic coefficients per encoded slot, plus the intercept at position -1."""
    m = Modeling(spark, base_dir)
    f = m.fitted(MD.LOGISTIC)
    weights = [(i, float(c)) for i, c in enumerate(f.model.coefficients.toArray())]
    weights = spark.createDataFrame(weights, "position bigint, coefficient double")
    slots = FT.lineage(spark, f.spec).drop("source_feature").join(weights, "position")
    intercept = [(-1, "intercept", float(f.model.intercept))]
    return spark.createDataFrame(intercept, slots.schema).unionByName(slots)


def _non_train_scores(m: Modeling, kind: str, splits: list[str] | None = None) -> DataFrame:
    rows = m.current().filter(F.col("split") != TRAIN)
    if splits is not None:
        rows = rows.filter(F.col("split").isin(*splits))
    return m.scored(kind, rows).select(ROLES.id, "split", "score")


def random_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 300-tree forest fitted on training rows; scores of validation rows."""
    return _non_train_scores(Modeling(spark, base_dir), MD.FOREST, [VALIDATION])


def boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees fitted on training rows; scores of every later current snapshot."""
    return _non_train_scores(Modeling(spark, base_dir), MD.BOOSTING)


def score(spark: SparkSession, base_dir: str, run_id: int = 9001, log_path: str | None = None) -> DataFrame:
    """Score current non-training snapshots with the saved, checksum-verified boosted model.

    The scores are appended to the prediction log at ``log_path`` (by default a fresh one
    under the shared folder) and read back from it.
    """
    m = Modeling(spark, base_dir)
    f = m.fitted(MD.BOOSTING)
    model, spec = MD.load_model(spark, f.saved)
    rows = m.current().filter(F.col("split") != TRAIN)
    scored = MD.score(model, rows, spec).select(
        F.xxhash64(F.lit(run_id), F.col(ROLES.id), F.col(ROLES.date)).alias("prediction_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.col(ROLES.id).alias("employee_id"),
        F.col(ROLES.date).alias("snapshot_date"),
        F.current_timestamp().alias("scored_at"),
        "score",
    )
    log = log_path or f"{new_job_dir(spark, 'scores')}/prediction_log"
    append_scores(scored, log)
    return spark.read.schema(scored.schema).parquet(log).filter(F.col("run_id") == run_id)


def append_scores(scores: DataFrame, log_path: str) -> None:
    """Append scores to a prediction log; a snapshot that a run has already scored is left out.

    So a job that is run again after a failure adds nothing twice.
    """
    try:
        logged = scores.sparkSession.read.schema(scores.schema).parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        scores = scores.join(logged, ["run_id", "employee_id", "snapshot_date"], "left_anti")
    scores.write.mode("append").parquet(log_path)


def _validation_scores(m: Modeling, kinds: list[str]) -> DataFrame:
    m.fit_together([k for k in kinds if k != MD.BASELINE])
    val = m.validation()
    parts = [m.scored(k, val).select(F.lit(k).alias("model_name"), ROLES.id, "label", "score") for k in kinds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed(ROLES.id, "employee_id")


def baseline_evaluation(
    spark: SparkSession, base_dir: str, threshold: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """Prevalence baseline and logistic model on validation rows at one threshold.

    Fails if a split is empty or out of time order.  ``out_dir`` gets ``validation_scores``,
    ``score_percentiles`` and ``score_by_class``.
    """
    m = Modeling(spark, base_dir)
    check_split_summary(split_summary(m.current(), ROLES.target))
    out = Outputs(spark, out_dir, "baseline-evaluation")
    scores = out.write("validation_scores", _validation_scores(m, [MD.BASELINE, MD.LOGISTIC]))
    out.write("score_percentiles", M.score_percentiles(scores, ["model_name"]), "csv")
    out.write("score_by_class", M.score_by_class(scores, ["model_name"]), "csv")
    ev = M.evaluate(scores, ["model_name"], threshold)
    return ev.select("model_name", "row_count", "target_prevalence", "roc_auc", "pr_auc", "brier_score",
                     "precision", "recall", "f1")


def model_comparison(
    spark: SparkSession, base_dir: str, threshold: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """Baseline, logistic, forest and boosted models on the same validation rows.

    ``out_dir`` gets ``validation_scores`` and ``score_percentiles``.
    """
    m = Modeling(spark, base_dir)
    out = Outputs(spark, out_dir, "model-comparison")
    scores = out.write("validation_scores", _validation_scores(m, [MD.BASELINE, MD.LOGISTIC, MD.FOREST, MD.BOOSTING]))
    out.write("score_percentiles", M.score_percentiles(scores, ["model_name"]), "csv")
    ev = M.evaluate(scores, ["model_name"], threshold)
    mx = scores.groupBy("model_name").agg(F.max("score").alias("max_score"))
    return ev.join(mx, "model_name").select("model_name", "row_count", "roc_auc", "pr_auc", "brier_score", "f1",
                                            "max_score")


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every feature's values have moved from the training rows, for each later month."""
    m = Modeling(spark, base_dir)
    numeric, categorical = m.kinds()
    trained = (F.col("split") == TRAIN) & is_binary_label(ROLES.target)
    rows = m.current().filter(trained | (F.col("split") != TRAIN))
    rows = rows.withColumn("snapshot_month", month_start(ROLES.date))
    return DR.drift(rows, trained, "snapshot_month", numeric, categorical)


QUARTERS = (dt.date(2025, 7, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 1))


def walk_forward_evaluation(
    spark: SparkSession, base_dir: str, quarters: Sequence[dt.date] = QUARTERS, maturity_days: int = 90, parallel: int = 3
) -> DataFrame:
    """Both candidate models, fitted anew for each quarter on what was known by its start and tested on it.

    An outcome is known ``maturity_days`` after its snapshot.  The fits don't depend on each
    other, so ``parallel`` of them run at a time.
    """
    m = Modeling(spark, base_dir)
    numeric, categorical = m.kinds()
    date = F.col(ROLES.date)

    def tested(quarter: dt.date) -> DataFrame:
        train = m.labelled().filter(date <= F.lit(quarter - dt.timedelta(days=maturity_days)))
        test = m.labelled().filter((date >= F.lit(quarter)) & (date < F.add_months(F.lit(quarter), 3)))
        spec = FT.fit_features(train, numeric, categorical)
        models = {
            MD.LOGISTIC: (MD.fit_logistic(train, spec), spec),
            MD.BOOSTING: (MD.fit_boosting(train, spec.unscaled()), spec.unscaled()),
        }
        scores = [MD.score(f, test, s).select(F.lit(k).alias("model_name"), "label", "score") for k, (f, s) in models.items()]
        found = M.evaluate(scores[0].union(scores[1]), ["model_name"], 0.5)
        return found.select(
            F.lit(quarter).alias("quarter_start"), "model_name", F.lit(train.count()).cast("long").alias("train_count"),
            F.col("row_count").alias("test_count"), "positive_count", "roc_auc", "pr_auc", "brier_score",
        )

    with ThreadPool(parallel) as pool:
        parts = pool.map(inheritable_thread_target(spark)(tested), quarters)
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def tune_boosted_model(
    spark: SparkSession,
    base_dir: str,
    depths: Sequence[int] = (2, 3, 4),
    sizes: Sequence[int] = (50, 100, 200),
    quarters: Sequence[dt.date] = QUARTERS[:2],
    maturity_days: int = 90,
    parallel: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Depth and number of trees of the boosted model, ranked by trials in time order within the training rows.

    Each trial fits on what was known at a quarter's start and tests on that quarter.  One fit for
    each depth serves all numbers of trees.  The best candidate is fitted again on all training rows
    and saved as ``saved_model`` in ``out_dir``, which also gets the ``candidates`` and a
    ``run_record`` with the chosen parameters and the model's digest.
    """
    m = Modeling(spark, base_dir)
    numeric, categorical = m.kinds()
    out = Outputs(spark, out_dir, "tuned-model")
    date, rows = F.col(ROLES.date), m.train()

    def tried(trial: tuple[int, int]) -> list[tuple]:
        quarter, depth = quarters[trial[0]], depths[trial[1]]
        train = rows.filter(date <= F.lit(quarter - dt.timedelta(days=maturity_days)))
        test = rows.filter((date >= F.lit(quarter)) & (date < F.add_months(F.lit(quarter), 3)))
        spec = FT.fit_features(train, numeric, categorical).unscaled()
        model = MD.fit_boosting(train, spec, trees=max(sizes), max_depth=depth)
        saved = MD.save_model(spark, model, spec, MD.BOOSTING, new_job_dir(spark, "trial-model"))
        table = X.read_trees(spark, f"{saved.path}/model", model.treeWeights, spec.width())
        found = M.ranking_metrics(X.scores_by_size(table, spec, test, sizes), ["tree_count"]).collect()
        return [(depth, r.tree_count, r.positive_count + r.negative_count, r.positive_count, r.pr_auc) for r in found]

    trials = [(q, d) for q in range(len(quarters)) for d in range(len(depths))]
    with ThreadPool(parallel) as pool:
        found = [row for part in pool.map(inheritable_thread_target(spark)(tried), trials) for row in part]
    table = spark.createDataFrame(found, "max_depth bigint, tree_count bigint, rows bigint, positives bigint, pr_auc double")
    mean = F.when(F.count("pr_auc") == len(quarters), F.avg("pr_auc"))
    per = table.groupBy("max_depth", "tree_count").agg(
        F.sum("rows").alias("test_count"), F.sum("positives").alias("positive_count"), mean.alias("mean_pr_auc"))
    # one row for each candidate
    best = Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last("mean_pr_auc"), "tree_count", "max_depth")
    ranked = out.write("candidates", per.select(
        F.row_number().over(best).cast("long").alias("rank"), "max_depth", "tree_count", "test_count", "positive_count", "mean_pr_auc"))
    pick = ranked.filter("rank = 1").first()
    if pick is not None:
        spec = m.spec().unscaled()
        model = MD.fit_boosting(rows, spec, trees=pick.tree_count, max_depth=pick.max_depth)
        saved = MD.save_model(spark, model, spec, MD.BOOSTING, f"{out.folder}/saved_model")
        record = [(MD.BOOSTING, saved.path, saved.sha256, pick.max_depth, pick.tree_count, pick.mean_pr_auc, True)]
        out.write("run_record", spark.createDataFrame(record, "model_name string, model_path string, model_sha256 string, "
                  "max_depth bigint, tree_count bigint, mean_pr_auc double, hyperparameter_tuning_performed boolean"), "json")
    return ranked


def model_score_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact score percentiles of each freshly fitted model on the same validation rows."""
    m = Modeling(spark, base_dir)
    scores = _validation_scores(m, [MD.BASELINE, MD.LOGISTIC, MD.FOREST, MD.BOOSTING])
    # written, since the percentiles read them more than once
    return M.score_percentiles(Outputs(spark, None, "model-percentiles").write("validation_scores", scores), ["model_name"])


def feature_importance_report(
    spark: SparkSession, base_dir: str, repeats: int = 20, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Permutation importance of every original feature for the boosted model on validation rows.

    The ranked table is written to ``permutation_importance`` in ``out_dir`` (by default a fresh
    folder under the shared folder) and read back.
    """
    m = Modeling(spark, base_dir)
    ranked = X.permutation_importance(m.tree_table(), m.fitted(MD.BOOSTING).spec, m.validation(), m.features, repeats, seed)
    return Outputs(spark, out_dir, "feature-importance").write("permutation_importance", ranked, "csv")


def partial_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted risk of the validation rows when one feature is set to the same value in all of them."""
    m = Modeling(spark, base_dir)
    cuts = DR.tenths(m.train(), m.kinds()[0])
    return X.partial_dependence(m.tree_table(), m.fitted(MD.BOOSTING).spec, m.validation(), cuts)


def _validation_arrays(m: Modeling) -> DataFrame:
    return m.shap_arrays(m.validation())


def tree_shap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree SHAP value of every encoded slot for every validation row (log-odds)."""
    m = Modeling(spark, base_dir)
    return X.tree_shap(_validation_arrays(m), m.tree_table())


def shap_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Modeling(spark, base_dir)
    return X.rollup(_validation_arrays(m), m.features)


def shap_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean absolute and signed contribution, share and rank of every original feature.

    ``out_dir`` gets this ``shap_summary``, the ``shap_values`` of every validation row and the
    ``local_explanations`` of the example rows.
    """
    out = Outputs(spark, out_dir, "shap-report")
    out.write("shap_values", shap_values_table(spark, base_dir))
    out.write("local_explanations", local_explanations(spark, base_dir), "csv")
    return out.write("shap_summary", _shap_summary(Modeling(spark, base_dir)), "csv")


def _shap_summary(m: Modeling) -> DataFrame:
    return X.shap_summary(X.rollup(_validation_arrays(m), m.features))


def local_explanations(spark: SparkSession, base_dir: str, top_n: int = 5) -> DataFrame:
    """Top contributions for the example rows of the validation boosting run."""
    m = Modeling(spark, base_dir)
    runs = m.inp.runs_where(scope="validation", models=[MD.BOOSTING])
    errors = SL.error_table(m.inp.scored_with_threshold([], runs), "operating_threshold", [])
    examples = SL.explanation_examples(errors).drop("run_id")
    ids = examples.select(F.col("employee_id").alias(ROLES.id)).distinct()
    wanted = m.labelled().join(ids, ROLES.id, "left_semi")
    rolled = X.rollup(m.shap_arrays(wanted), m.features)
    return X.local_explanations(examples, rolled, top_n)


def shap_values_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per validation row: outcome, score, class, error category and one column per feature."""
    m = Modeling(spark, base_dir)
    val = m.validation()
    scored = m.scored(MD.BOOSTING, val).withColumnRenamed(ROLES.id, "employee_id").withColumn("run_id", F.lit(0))
    best = T.select_threshold(T.threshold_sweep(scored, ["run_id"]), ["run_id"]).first()
    threshold = float(best["threshold"])
    arrays = m.shap_arrays(scored.withColumnRenamed("employee_id", ROLES.id), keep=["label", "score"])
    predicted = (F.col("score") >= threshold).cast("long")
    y = F.col("label")
    category = (F.when((predicted == 1) & (y == 1), SL.TP).when((predicted == 0) & (y == 0), SL.TN)
                .when(predicted == 1, SL.FP).otherwise(SL.FN))
    return arrays.select(
        F.col("_id").alias("employee_id"), y.alias("actual_target"), F.col("score").alias("predicted_probability"),
        predicted.alias("predicted_class"), category.alias("error_category"),
        *[F.col("_rolled")[i].alias(f) for i, f in enumerate(m.features)],
    )


def top_features(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten highest features by SHAP share and the ten highest positive permutation importances."""
    shap = _shap_summary(Modeling(spark, base_dir)).filter(F.col("rank") <= k).select(
        F.lit("shap").alias("ranking"), "rank", "feature", F.col("importance_share").alias("value")
    )
    perm = feature_importance_report(spark, base_dir).filter(F.col("importance_mean") > 0)
    w = Window.partitionBy(F.lit(1)).orderBy("rank")
    perm = perm.withColumn("_p", F.row_number().over(w)).filter(F.col("_p") <= k).select(
        F.lit("permutation").alias("ranking"), "rank", "feature", F.col("importance_mean").alias("value")
    )
    both = shap.unionByName(perm)
    # at most 2k rows
    wp = Window.partitionBy("ranking").orderBy("rank")
    return both.select("ranking", F.row_number().over(wp).cast("long").alias("position"), "feature", "value")
