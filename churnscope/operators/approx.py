"""Approximate monitoring metrics with stated error bounds.

* Percentiles: Spark's Greenwald-Khanna ``percentile_approx`` returns an actual
  score whose rank is within ``N / accuracy`` of the requested rank; the default
  accuracy 10,000 gives a rank error of at most 0.0001 N.
* ROC-AUC: scores are cut into ``grid`` equal-width buckets; pairs inside one
  bucket count as ties (half credit).  Buckets with so many pairs that this could
  matter are split into single scores.  The error is at most half the share of
  positive-negative pairs that share a bucket without sharing a score, reported
  per group as ``max_error``.
* Distinct counts: HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import join_on_keys
from churnscope.operators.ordering import running_totals

DEFAULT_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def approx_percentiles(
    scored: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    qs = F.array(*[F.lit(float(p) / 100.0) for p in percentiles])
    per_group = scored.groupBy(*group_cols).agg(
        F.percentile_approx("score", qs, accuracy).alias("_values")
    )
    rows = F.arrays_zip(F.array(*[F.lit(int(p)).cast("long") for p in percentiles]).alias("percentile"),
                        F.col("_values").alias("score_value"))
    return per_group.select(*group_cols, F.inline(rows))


def approx_roc_auc(
    scored: DataFrame, group_cols: Sequence[str], grid: int = 100_000, tolerance: float = 0.001
) -> DataFrame:
    """ROC-AUC from a score histogram, at most ``tolerance`` off; counts are exact.

    A bucket counts as crowded if it holds more than ``tolerance ** 2`` of all positive-negative
    pairs.  That can be true of ``1 / tolerance`` buckets at most; they are split into their
    scores, and the pairs left inside the others are too few to matter.
    """
    group_cols = list(group_cols)
    y = F.col("label").cast("long")
    rows = scored.withColumn("_b", F.least(F.floor(F.col("score") * F.lit(float(grid))), F.lit(grid)).cast("long"))
    counts = [F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"), (F.min("score") < F.max("score")).alias("_wide")]
    hist = rows.groupBy(*group_cols, "_b").agg(*counts)
    # at most grid + 1 rows per group: a window per group is bounded by the grid, not the data
    group = Window.partitionBy(*group_cols)
    share = (F.col("pos") / F.sum("pos").over(group)) * (F.col("neg") / F.sum("neg").over(group))
    crowded = hist.withColumn("_share", share).filter(F.col("_wide") & (F.col("_share") > tolerance**2))
    crowded = crowded.select(*group_cols, "_b", F.lit(True).alias("_crowded"))
    if crowded.isEmpty():
        above = group.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = hist.withColumn("cum_pos", F.sum("pos").over(above))
    else:
        split = join_on_keys(rows, crowded, [*group_cols, "_b"], "left").withColumn("_s", F.when(F.col("_crowded"), F.col("score")))
        order = [("_b", False), ("_s", False)]
        cum = running_totals(split.groupBy(*group_cols, "_b", "_s").agg(*counts), group_cols, order, ["pos"], position=None)
    pos, neg, tp = F.col("pos").cast("double"), F.col("neg").cast("double"), F.col("cum_pos").cast("double")
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("positive_count"),
        F.sum("neg").alias("negative_count"),
        F.sum(neg * (2.0 * tp - pos)).alias("_num"),
        F.sum(F.when(F.col("_wide"), pos * neg).otherwise(0.0)).alias("_mixed"),
    )
    p, q = F.col("positive_count").cast("double"), F.col("negative_count").cast("double")
    both = (F.col("positive_count") > 0) & (F.col("negative_count") > 0)
    return agg.select(
        *group_cols,
        "positive_count",
        "negative_count",
        F.when(both, F.col("_num") / (2.0 * p * q)).alias("roc_auc"),
        F.when(both, F.col("_mixed") / (2.0 * p * q)).alias("max_error"),
    )


def approx_distinct(df: DataFrame, group_cols: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(col, rsd).alias("distinct_count"),
    )
