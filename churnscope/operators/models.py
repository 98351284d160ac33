"""Model training, persistence and scoring, on MLlib except for the forest.

Feature vectors hold the slots of :class:`churnscope.operators.features.FeatureSpec`:
numeric slots as SQL expressions, indicator blocks from MLlib's one-hot encoder,
assembled into sparse MLlib vectors.  Models:

* prevalence baseline: the training positive rate for every row;
* logistic regression: minimises ``0.5 * |w|^2 + sum of log-loss`` (inverse
  strength 1, unpenalised intercept, no class weights), which in MLlib's
  mean-loss form is ``regParam = 1 / n_train`` without internal standardization;
* random forest: seeded, square-root feature sampling, grown to pure leaves or a given depth;
* boosted trees: log-loss, 100 trees of depth 3, rate 0.1, every row in every tree.

A saved model is a folder with the model, the vocabulary, the rest of the fitted
encoding as JSON and a SHA-256 digest over all files, verified again before scoring.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import boosting, forest
from churnscope.operators.features import FeatureSpec, numeric_slot, read_vocabulary, with_categories
from churnscope.session import new_job_dir

FEATURES = "features_vector"

LOGISTIC, FOREST, BOOSTING, BASELINE = "logistic_regression", "random_forest", "gradient_boosting", "prevalence_baseline"

MODEL_CLASSES = {
    LOGISTIC: LogisticRegressionModel,
    FOREST: forest.Forest,
    BOOSTING: GBTClassificationModel,
}


def with_vector(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the model input vector; slots as in :class:`FeatureSpec`, stored sparse where that is smaller.

    Each categorical feature becomes its place in the vocabulary (the vocabulary's size for unseen
    values), which MLlib's one-hot encoder turns into indicators, dropping only the unseen one.  So
    a row carries about one value per feature, however many categories there are.
    """
    out = df.withColumns({f"_number_{c}": numeric_slot(spec, c) for c in spec.numeric})
    out = with_categories(out, spec)
    seen = [c for c in spec.categorical if spec.sizes.get(c)]
    places, hot = [f"_category_{c}" for c in seen], [f"_hot_{c}" for c in seen]
    for c, place in zip(seen, places):
        # declared size K + 1: place K (unseen) is the slot the encoder drops
        meta = {"ml_attr": {"type": "nominal", "num_vals": spec.sizes[c] + 1}}
        out = out.withColumn(place, F.col(place).cast("double")).withMetadata(place, meta)
    if seen:
        # sizes come from the column metadata, so fitting reads no rows
        encoder = OneHotEncoder(inputCols=places, outputCols=hot, dropLast=True, handleInvalid="error")
        out = encoder.fit(out.limit(0)).transform(out)
    numbers = [f"_number_{c}" for c in spec.numeric]
    assembler = VectorAssembler(inputCols=numbers + hot, outputCol=FEATURES, handleInvalid="keep")
    # drop the attribute metadata: trees then split indicators by threshold (0.5), like any numeric slot
    return assembler.transform(out).drop(*numbers, *places, *hot).withMetadata(FEATURES, {})


def _without_summary(spark: SparkSession, model):
    """The fitted model without its training summary, which holds on to the session and can't be sent to tasks."""
    path = new_job_dir(spark, "fitted-model")
    model.save(path)
    return type(model).load(path)


def fit_logistic(train: DataFrame, spec: FeatureSpec, label: str = "label", max_iter: int = 1000):
    n = train.count()
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=label, maxIter=max_iter, regParam=1.0 / max(1, n),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-12,
    )
    return _without_summary(train.sparkSession, lr.fit(with_vector(train, spec).withColumn(label, F.col(label).cast("double"))))


def fit_forest(train: DataFrame, spec: FeatureSpec, label: str = "label", trees: int = 300,
               max_depth: int = 30, seed: int = 42):
    """Trees grow until their leaves are pure or ``max_depth`` is reached; see :mod:`churnscope.operators.forest`."""
    return forest.fit(train, spec, label, trees, max_depth, seed)


def fit_boosting(train: DataFrame, spec: FeatureSpec, label: str = "label", trees: int = 100,
                 max_depth: int = 3, step: float = 0.1, seed: int = 42):
    """Boosted trees on all training rows; see :mod:`churnscope.operators.boosting`."""
    return boosting.fit(train, spec, label, FEATURES, trees, max_depth, step, seed)


def score(model, df: DataFrame, spec: FeatureSpec, out: str = "score") -> DataFrame:
    """Append the positive-class probability as ``out``; other columns are kept."""
    if isinstance(model, forest.Forest):
        return model.scored(df, spec, out)
    scored = model.transform(with_vector(df, spec))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        FEATURES, "rawPrediction", "probability", "prediction"
    )


def log_odds(model, df: DataFrame, spec: FeatureSpec, out: str = "log_odds") -> DataFrame:
    """Model log-odds; MLlib's boosted margin is half the log-odds."""
    scored = model.transform(with_vector(df, spec))
    raw = vector_to_array("rawPrediction")
    value = raw[1] - raw[0] if isinstance(model, LogisticRegressionModel) else 2.0 * raw[1]
    return scored.withColumn(out, value).drop(FEATURES, "rawPrediction", "probability", "prediction")


def prevalence(train: DataFrame, label: str = "label") -> float:
    return train.agg(F.avg(F.col(label).cast("double"))).first()[0]


@dataclass
class SavedModel:
    path: str
    kind: str
    sha256: str


def _spec_json(spec: FeatureSpec) -> str:
    return json.dumps(asdict(spec), sort_keys=True)


def _spec_from_json(text: str) -> FeatureSpec:
    return FeatureSpec(**json.loads(text))


def folder_digest(spark: SparkSession, path: str) -> str:
    """SHA-256 over every file of a folder: per-file digests computed on executors, combined in path order."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select("path", F.sha2("content", 256).alias("h"))
    )
    root = path.rstrip("/")
    lines = sorted((r.path[r.path.find(root) + len(root):] if root in r.path else r.path, r.h)
                   for r in files.collect())
    return hashlib.sha256("".join(f"{p}:{h}\n" for p, h in lines).encode()).hexdigest()


def save_model(spark: SparkSession, model, spec: FeatureSpec, kind: str, path: str) -> SavedModel:
    model.save(f"{path}/model")
    if any(spec.sizes.values()):
        read_vocabulary(spark, spec.vocabulary).write.parquet(f"{path}/vocabulary")
    spark.createDataFrame([(kind, _spec_json(spec))], "kind string, spec string").coalesce(1).write.json(f"{path}/encoding")
    return SavedModel(path=path, kind=kind, sha256=folder_digest(spark, path))


class ChecksumError(ValueError):
    """A saved model does not match its recorded digest."""


def load_model(spark: SparkSession, saved: SavedModel):
    digest = folder_digest(spark, saved.path)
    if digest != saved.sha256:
        raise ChecksumError(f"model at {saved.path} has digest {digest}, expected {saved.sha256}")
    meta = spark.read.json(f"{saved.path}/encoding").first()
    model = MODEL_CLASSES[meta.kind].load(f"{saved.path}/model")
    return model, replace(_spec_from_json(meta.spec), vocabulary=f"{saved.path}/vocabulary")
