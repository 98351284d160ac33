"""Exact ROC and precision-recall curve points, one per distinct score.

Built on the per-score running counts of :mod:`churnscope.operators.metrics`;
collinear points are kept so the tables can be re-plotted or re-integrated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.metrics import cumulative_score_counts, score_counts


def _cum(scored, group_cols, buckets):
    return cumulative_score_counts(score_counts(scored, group_cols), group_cols, buckets)


def roc_curve(
    scored: DataFrame, group_cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """``(threshold, fpr, tpr)`` per distinct score plus the origin (threshold NULL).

    Groups with no positive or no negative row give no rows.
    """
    group_cols = list(group_cols)
    cum = _cum(scored, group_cols, buckets).filter(
        (F.col("total_pos") > 0) & (F.col("total_neg") > 0)
    )
    points = cum.select(
        *group_cols,
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("total_neg")).alias("fpr"),
        (F.col("cum_pos") / F.col("total_pos")).alias("tpr"),
    )
    origin = cum.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def pr_curve(
    scored: DataFrame, group_cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """``(threshold, recall, precision)`` per distinct score plus the end point (0, 1)."""
    group_cols = list(group_cols)
    cum = _cum(scored, group_cols, buckets).filter(F.col("total_pos") > 0)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    points = cum.select(
        *group_cols,
        F.col("score").alias("threshold"),
        (tp / F.col("total_pos")).alias("recall"),
        (tp / (tp + fp)).alias("precision"),
    )
    end = cum.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"),
        F.lit(1.0).alias("precision"),
    )
    return end.unionByName(points)
