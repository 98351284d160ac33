"""How far feature values have moved from the training data, as a population stability index.

Each feature's values fall into bins that the training rows fix: up to ten ranges of a number, one
bin for each training text, one for unseen texts and one for missing values.  One scan counts the
bins of training rows and of every later month; all that follows works on these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.ordering import running_totals
from churnscope.session import new_job_dir

LEAST_SHARE = 0.0001  # smaller shares count as this much
MISSING, UNSEEN = "missing", "unseen"


def tenths(train: DataFrame, numeric: Sequence[str]) -> dict[str, list[float]]:
    """Up to nine cut points per feature: the least values with 1 to 9 tenths of the values at or below them."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric])
    values = train.select(F.inline(cells)).filter("value is not null and not isnan(value)")
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    cum = running_totals(counts, ["feature"], [("value", True)], ["rows"], position=None, totals=True)
    cuts = [F.min(F.when(10 * F.col("cum_rows") >= k * F.col("total_rows"), F.col("value"))) for k in range(1, 10)]
    found = cum.groupBy("feature").agg(F.array(*cuts).alias("cuts")).collect()
    return {r["feature"]: sorted(set(r["cuts"])) for r in found}


def _bin(c: str, cuts: list[float] | None) -> Column:
    """Text that names the bin; ``cuts`` are a number's cut points, None stands for a text feature."""
    if cuts is None:
        return F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(MISSING))
    value = F.col(c).cast("double")
    found = F.when(value.isNull() | F.isnan(value), F.lit(MISSING))
    for i, cut in enumerate(cuts):
        found = found.when(value <= cut, F.lit(str(i)))
    return found.otherwise(F.lit(str(len(cuts))))


def _moved(now: Column, then: Column) -> Column:
    q, p = F.greatest(now, F.lit(LEAST_SHARE)), F.greatest(then, F.lit(LEAST_SHARE))
    return (q - p) * F.log(q / p)


def drift(rows: DataFrame, train: Column, period: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Per feature and value of ``period``: rows, share of missing values and stability index.

    ``train`` marks the training rows; all others are compared with them.
    """
    cuts = tenths(rows.filter(train), numeric) if numeric else {}
    bins = {**{c: _bin(c, cuts.get(c, [])) for c in numeric}, **{c: _bin(c, None) for c in categorical}}
    names = F.array(*[F.lit(c) for c in bins])
    # what a row says is worked out before it becomes one row for each feature
    binned = rows.select(train.alias("_train"), F.when(~train, F.col(period)).alias(period), F.array(*bins.values()).alias("_bins"))
    cells = binned.select("_train", period, F.posexplode("_bins").alias("_at", "bin"))
    counts = cells.groupBy("_train", period, "_at", "bin").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("_train", period, names[F.col("_at")].alias("feature"), "bin", "n")
    # all that follows reads these few rows several times
    path = new_job_dir(rows.sparkSession, "bin-counts")
    counts.write.parquet(path)
    counts = rows.sparkSession.read.schema(counts.schema).parquet(path)

    size = counts.filter("_train").groupBy("feature").agg(F.sum("n").alias("size"))
    then = counts.filter("_train").join(size, "feature").select("feature", "bin", (F.col("n") / F.col("size")).alias("then"))
    # What a month would score if it had no row in any training bin; the bins it has correct this below.
    empty = then.groupBy("feature").agg(F.sum(_moved(F.lit(0.0), F.col("then"))).alias("empty"))

    later = counts.filter("not _train").join(then, ["feature", "bin"], "left")
    text = F.col("feature").isin(list(categorical)) & F.col("then").isNull() & (F.col("bin") != MISSING)
    later = later.withColumn("bin", F.when(text, F.lit(UNSEEN)).otherwise(F.col("bin")))
    later = later.groupBy(period, "feature", "bin").agg(F.sum("n").alias("n"), F.coalesce(F.max("then"), F.lit(0.0)).alias("then"))
    months = later.groupBy(period, "feature").agg(F.sum("n").alias("record_count"))
    share = F.col("n") / F.col("record_count")
    moved = later.join(months, [period, "feature"]).groupBy("feature", period, "record_count").agg(
        F.sum(F.when(F.col("bin") == MISSING, share).otherwise(0.0)).alias("missing_share"),
        F.sum(_moved(share, F.col("then")) - _moved(F.lit(0.0), F.col("then"))).alias("_seen"),
    )
    index = F.col("_seen") + F.coalesce("empty", F.lit(0.0))
    return moved.join(empty, "feature", "left").select(
        "feature", period, "record_count", "missing_share", index.alias("population_stability_index")
    )
