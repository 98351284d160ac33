"""Feature selection and encoding, fitted on training rows only.

* ``select_features``: which table columns may be model inputs (feature policy).
* ``feature_kinds``: text columns are categorical, everything else numeric.
* Fill values: exact training median per numeric feature, most frequent raw
  value per categorical feature.
* Scaling: mean and population deviation after filling (scale 1 when constant).
* Indicators: one slot per training category (code-point order, none dropped);
  an unseen category gives all zeros.

Fill values and scaling reach the driver as a handful of numbers.  Vocabularies stay a
table, however many categories a feature has: encoding looks a row's categories up with
one left join for each categorical feature, which is a broadcast join as long as the
vocabulary is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.ordering import running_totals
from churnscope.operators.profiling import stacked
from churnscope.session import new_job_dir

CATEGORICAL, NUMERIC = "categorical", "numeric"


def select_features(spark: SparkSession, table: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per table column: 1-based position, its policy (NULL if unlisted) and ``kept``."""
    cols = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)],
        "column_name string, position bigint, data_type string",
    )
    joined = cols.join(policy.select("column_name", "policy"), "column_name", "left")
    kept = F.col("policy").isNull() | (F.col("policy") == "ALLOWED")
    return joined.select("column_name", "position", "policy", kept.alias("kept"), "data_type")


def feature_kinds(selection: DataFrame) -> DataFrame:
    """Kept columns with ``kind`` and their 1-based position within the kind (table order).

    The selection has one row per table column, so this small window is over metadata.
    """
    from pyspark.sql import Window

    kind = F.when(F.col("data_type") == "string", F.lit(CATEGORICAL)).otherwise(F.lit(NUMERIC))
    k = selection.filter("kept").withColumn("kind", kind)
    w = Window.partitionBy("kind").orderBy("position")
    return k.select(
        F.col("column_name").alias("feature"), "kind",
        F.row_number().over(w).cast("long").alias("position"), F.col("position").alias("table_position"),
    )


VOCABULARY = "feature string, category string, category_index bigint"


@dataclass
class FeatureSpec:
    """The fitted encoding.  Slots are the numeric features, then one block per categorical feature."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)  # number of training categories
    vocabulary: str = ""  # folder of the table that VOCABULARY describes
    standardize: bool = True

    def blocks(self) -> list[tuple[str, int, int]]:
        """``(feature, first slot, number of slots)`` in slot order."""
        out = [(c, i, 1) for i, c in enumerate(self.numeric)]
        for c in self.categorical:
            out.append((c, sum(b[2] for b in out), self.sizes.get(c, 0)))
        return out

    def width(self) -> int:
        return sum(size for _, _, size in self.blocks())

    def owner(self, slot: int) -> str:
        """The raw feature behind a slot."""
        return next(c for c, start, size in self.blocks() if start <= slot < start + size)

    def unscaled(self) -> "FeatureSpec":
        return replace(self, standardize=False)


def _finite(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def exact_medians(
    train: DataFrame, numeric: list[str], buckets: int | None = None
) -> DataFrame:
    """Exact median of every numeric column (NULL and NaN ignored), one row per feature.

    Values are stacked to ``(feature, value)``, reduced to distinct values with
    counts, and the middle order statistics are picked from distributed running
    counts, so no feature's values are ever buffered in one task.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), _finite(c).alias("value")) for c in numeric])
    values = train.select(F.inline(cells)).filter(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_totals(
        counts, ["feature"], [("value", True)], ["cnt"], position=None, totals=True,
        buckets=buckets,
    )
    n = F.col("total_cnt")
    before = F.col("cum_cnt") - F.col("cnt")
    lo = F.floor((n - 1) / 2)
    hi = F.floor(n / 2)
    med = cum.groupBy("feature").agg(
        F.max(F.when((before <= lo) & (lo < F.col("cum_cnt")), F.col("value"))).alias("_lo"),
        F.max(F.when((before <= hi) & (hi < F.col("cum_cnt")), F.col("value"))).alias("_hi"),
    )
    names = train.sparkSession.createDataFrame([(c,) for c in numeric], "feature string")
    return names.join(med, "feature", "left").select(
        "feature", ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median")
    )


def modes(train: DataFrame, categorical: list[str]) -> DataFrame:
    """Most frequent non-null raw value per categorical column; ties to the smallest value."""
    counts = (
        stacked(train, categorical).filter(F.col("value").isNotNull())
        .groupBy(F.col("column_name").alias("feature"), "value").agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("feature").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("_b")
    )
    names = train.sparkSession.createDataFrame([(c,) for c in categorical], "feature string")
    return names.join(best, "feature", "left").select(
        "feature", F.col("_b.value").alias("mode_value"), F.col("_b.n").cast("long").alias("mode_count")
    )


def filled_numeric(c: str, median: float | None) -> Column:
    x = _finite(c)
    return x if median is None else F.coalesce(x, F.lit(float(median)))


def filled_categorical(c: str, mode: str | None) -> Column:
    x = F.col(c)
    return x if mode is None else F.coalesce(x, F.lit(mode))


def scaling(train: DataFrame, numeric: list[str], medians: dict[str, float | None]) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each filled numeric column."""
    aggs = []
    for c in numeric:
        v = filled_numeric(c, medians.get(c))
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    one = train.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.when(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) == 0.0, F.lit(1.0))
                 .otherwise(F.col(f"s_{c}")).alias("scale"))
        for c in numeric
    ])
    return one.select(F.inline(rows))


def vocabularies(
    train: DataFrame, categorical: list[str], modes_: dict[str, str | None], buckets: int | None = None
) -> DataFrame:
    """Distinct filled training values per categorical column with a 0-based code-point rank."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("feature"), filled_categorical(c, modes_.get(c)).alias("category"))
        for c in categorical
    ])
    distinct = train.select(F.inline(cells)).filter(F.col("category").isNotNull()).distinct()
    ranked = running_totals(distinct, ["feature"], [("category", True)], position="category_index", buckets=buckets)
    return ranked.select("feature", "category", F.col("category_index").cast("long").alias("category_index"))


def fit_features(
    train: DataFrame, numeric: list[str], categorical: list[str],
    buckets: int | None = None,
) -> FeatureSpec:
    """Fit fill values and scaling on training rows, and write their vocabularies to the shared folder."""
    spark = train.sparkSession
    med = {r.feature: r.median for r in exact_medians(train, numeric, buckets).collect()} if numeric else {}
    mod = {r.feature: r.mode_value for r in modes(train, categorical).collect()} if categorical else {}
    sc = scaling(train, numeric, med).collect() if numeric else []
    path, sizes = new_job_dir(spark, "vocabulary"), {}
    if categorical:
        vocabularies(train, categorical, mod, buckets).write.parquet(path)
        sizes = {r["feature"]: r["count"] for r in read_vocabulary(spark, path).groupBy("feature").count().collect()}
    return FeatureSpec(
        numeric=numeric, categorical=categorical, medians=med, modes=mod,
        means={r.feature: r.mean for r in sc}, scales={r.feature: r.scale for r in sc}, sizes=sizes, vocabulary=path,
    )


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VOCABULARY).parquet(path)


def with_categories(df: DataFrame, spec: FeatureSpec, features: Sequence[str] | None = None) -> DataFrame:
    """Add ``_category_<feature>``: the row's place in the vocabulary, or its size for an unseen value."""
    for c in spec.categorical:
        size = spec.sizes.get(c, 0)
        if not size or (features is not None and c not in features):
            continue
        own = read_vocabulary(df.sparkSession, spec.vocabulary).filter(F.col("feature") == c)
        own = own.select(F.col("category").alias("_seen"), F.col("category_index").alias("_at"))
        joined = df.withColumn("_value", filled_categorical(c, spec.modes.get(c))).join(own, F.col("_value") == F.col("_seen"), "left")
        df = joined.withColumn(f"_category_{c}", F.coalesce("_at", F.lit(size))).drop("_value", "_seen", "_at")
    return df


def numeric_slot(spec: FeatureSpec, c: str) -> Column:
    x = filled_numeric(c, spec.medians.get(c))
    if spec.standardize:
        x = (x - F.lit(spec.means.get(c) or 0.0)) / F.lit(spec.scales.get(c) or 1.0)
    return x.cast("double")


def with_slots(df: DataFrame, spec: FeatureSpec, out: str, slots: Sequence[int] | None = None) -> DataFrame:
    """Add ``out``, an ``array<double>`` of all slots or of the given ones; an unseen category gives zeros."""
    if slots is None:
        df = with_categories(df, spec)
        blocks = [F.array(*[numeric_slot(spec, c) for c in spec.numeric]).cast("array<double>")]
        for c in spec.categorical:
            if size := spec.sizes.get(c, 0):
                blocks.append(F.expr(f"transform(sequence(0, {size - 1}), i -> double(i = `_category_{c}`))"))
        value = F.concat(*blocks)
    else:
        starts = {c: start for c, start, _ in spec.blocks()}
        df = with_categories(df, spec, {spec.owner(s) for s in slots})
        owners = [(s, spec.owner(s)) for s in slots]
        value = F.array(*[
            numeric_slot(spec, c) if c in spec.numeric else (F.col(f"_category_{c}") == s - starts[c]).cast("double")
            for s, c in owners
        ]).cast("array<double>")
    return df.withColumn(out, value).drop(*[f"_category_{c}" for c in spec.categorical])


def lineage(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    """``position``, ``encoded_name`` and ``source_feature`` of every slot."""
    blocks = spark.createDataFrame(spec.blocks(), "source_feature string, start bigint, size bigint")
    numeric = blocks.filter(F.col("source_feature").isin(spec.numeric)).select(
        F.col("start").alias("position"), F.col("source_feature").alias("encoded_name"), "source_feature"
    )
    if not any(spec.sizes.values()):
        return numeric
    words = read_vocabulary(spark, spec.vocabulary).join(blocks, F.col("feature") == F.col("source_feature"))
    return numeric.unionByName(words.select(
        (F.col("start") + F.col("category_index")).alias("position"),
        F.concat_ws("_", "feature", "category").alias("encoded_name"), "source_feature",
    ))
