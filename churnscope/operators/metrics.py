"""Binary classification metrics over scored rows, optionally grouped.

Every operator takes a DataFrame of scored rows with a 0/1 ``label`` and a
``score`` in [0, 1], plus grouping columns (a run, a run and a department, ...).

The ranking metrics reduce rows to one row per distinct score first
(``score_counts``), a hash aggregate with a partial step, then take running
sums over the distinct scores in descending order with the distributed
primitive in :mod:`churnscope.operators.ordering`.  From the per-score table:

* ``roc_auc = sum(neg * (2*TP - pos)) / (2*P*Q)``: tied pairs earn half credit;
* ``pr_auc = sum(pos * TP / (TP + FP)) / P``: the step-sum average precision;
* confusion counts at a threshold, Brier score and means, so one pass of the
  row data feeds the whole metric record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import ratio, ratio_or_zero
from churnscope.operators.ordering import running_totals

EVALUATE_COLUMNS = [
    "row_count", "target_prevalence", "threshold", "predicted_positive_count",
    "predicted_positive_rate", "roc_auc", "pr_auc", "brier_score", "precision", "recall", "f1",
    "true_negative", "false_positive", "false_negative", "true_positive",
]


def _threshold_col(threshold: float | str | Column) -> Column:
    if isinstance(threshold, Column):
        return threshold.cast("double")
    if isinstance(threshold, str):
        return F.col(threshold).cast("double")
    if not 0.0 <= float(threshold) <= 1.0:
        raise ValueError("threshold must lie between 0 and 1")
    return F.lit(float(threshold))


def score_counts(
    scored: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score"
) -> DataFrame:
    """One row per group and distinct score: ``pos`` and ``neg`` counts."""
    y = F.col(label).cast("long")
    return scored.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg")
    )


def cumulative_score_counts(
    counts: DataFrame, group_cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Add ``cum_pos`` / ``cum_neg``: rows at or above each distinct score (TP and FP)."""
    return running_totals(
        counts, group_cols, [("score", False)], ["pos", "neg"], position=None, totals=True,
        buckets=buckets,
    )


def _ranking_aggs() -> list[Column]:
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    return [
        F.sum("pos").alias("_P"),
        F.sum("neg").alias("_Q"),
        F.sum(neg * (F.lit(2.0) * tp - pos)).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, pos * tp / (tp + fp)).otherwise(F.lit(0.0))).alias("_ap_num"),
    ]


def _ranking_values() -> tuple[Column, Column]:
    p, q = F.col("_P").cast("double"), F.col("_Q").cast("double")
    roc = F.when((F.col("_P") > 0) & (F.col("_Q") > 0), F.col("_auc_num") / (F.lit(2.0) * p * q))
    ap = F.when(F.col("_P") > 0, F.col("_ap_num") / p)
    return roc, ap


def ranking_metrics(
    scored: DataFrame,
    group_cols: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Per group: ``positive_count, negative_count, roc_auc, pr_auc`` (exact, ties half)."""
    cum = cumulative_score_counts(score_counts(scored, group_cols), group_cols, buckets)
    roc, ap = _ranking_values()
    return cum.groupBy(*group_cols).agg(*_ranking_aggs()).select(
        *group_cols,
        F.col("_P").alias("positive_count"),
        F.col("_Q").alias("negative_count"),
        roc.alias("roc_auc"),
        ap.alias("pr_auc"),
    )


def evaluate(
    scored: DataFrame,
    group_cols: Sequence[str],
    threshold: float | str | Column,
    buckets: int | None = None,
) -> DataFrame:
    """The fifteen-field metric record per group at ``threshold`` (a value or a column).

    A column threshold must be constant within a group (e.g. the run's frozen
    threshold).  ``roc_auc`` is NULL for a one-class group, ``pr_auc`` when there
    are no positives; precision, recall and F1 are 0 on a zero denominator.
    """
    group_cols = list(group_cols)
    keyed = scored.withColumn("threshold", _threshold_col(threshold))
    keys = group_cols + ["threshold"]
    cum = cumulative_score_counts(score_counts(keyed, keys), keys, buckets)
    s = F.col("score")
    flagged = s >= F.col("threshold")
    pos, neg = F.col("pos"), F.col("neg")
    agg = cum.groupBy(*keys).agg(
        *_ranking_aggs(),
        F.sum(F.when(flagged, pos).otherwise(0)).alias("_tp"),
        F.sum(F.when(flagged, neg).otherwise(0)).alias("_fp"),
        F.sum(pos * (s - 1.0) * (s - 1.0) + neg * s * s).alias("_sq"),
        F.sum((pos + neg) * s).alias("_score_sum"),
    )
    roc, ap = _ranking_values()
    n = F.col("_P") + F.col("_Q")
    tp, fp = F.col("_tp"), F.col("_fp")
    fn = F.col("_P") - tp
    tn = F.col("_Q") - fp
    return agg.select(
        *group_cols,
        n.alias("row_count"),
        ratio(F.col("_P"), n).alias("target_prevalence"),
        F.col("threshold"),
        (tp + fp).alias("predicted_positive_count"),
        ratio(tp + fp, n).alias("predicted_positive_rate"),
        roc.alias("roc_auc"),
        ap.alias("pr_auc"),
        ratio(F.col("_sq"), n).alias("brier_score"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, F.col("_P")).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        tn.alias("true_negative"),
        fp.alias("false_positive"),
        fn.alias("false_negative"),
        tp.alias("true_positive"),
        ratio(F.col("_score_sum"), n).alias("average_predicted_probability"),
        F.col("_P").alias("positive_count"),
        F.col("_Q").alias("negative_count"),
    )


def confusion_counts(scored: DataFrame, group_cols: Sequence[str], threshold) -> DataFrame:
    """Per group: ``true_positive, false_positive, true_negative, false_negative, row_count``."""
    flagged = F.col("score") >= _threshold_col(threshold)
    y = F.col("label")
    return scored.groupBy(*group_cols).agg(
        F.count_if(flagged & (y == 1)).alias("true_positive"),
        F.count_if(flagged & (y == 0)).alias("false_positive"),
        F.count_if(~flagged & (y == 0)).alias("true_negative"),
        F.count_if(~flagged & (y == 1)).alias("false_negative"),
        F.count(F.lit(1)).alias("row_count"),
    )


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str], threshold) -> DataFrame:
    """Four rows per group ``(actual, predicted, count)``, zero cells included."""
    counts = confusion_counts(scored, group_cols, threshold)
    cells = F.array(
        F.struct(F.lit(0).cast("long").alias("actual"), F.lit(0).cast("long").alias("predicted"),
                 F.col("true_negative").alias("count")),
        F.struct(F.lit(0).cast("long").alias("actual"), F.lit(1).cast("long").alias("predicted"),
                 F.col("false_positive").alias("count")),
        F.struct(F.lit(1).cast("long").alias("actual"), F.lit(0).cast("long").alias("predicted"),
                 F.col("false_negative").alias("count")),
        F.struct(F.lit(1).cast("long").alias("actual"), F.lit(1).cast("long").alias("predicted"),
                 F.col("true_positive").alias("count")),
    )
    return counts.select(*group_cols, F.inline(cells))


def threshold_metrics(scored: DataFrame, group_cols: Sequence[str], threshold) -> DataFrame:
    """Per group: threshold, flagged count and rate, precision, recall and F1."""
    keyed = scored.withColumn("threshold", _threshold_col(threshold))
    c = confusion_counts(keyed, list(group_cols) + ["threshold"], F.col("threshold"))
    tp, fp, fn = F.col("true_positive"), F.col("false_positive"), F.col("false_negative")
    return c.select(
        *group_cols,
        "threshold",
        (tp + fp).alias("predicted_positive_count"),
        ratio(tp + fp, F.col("row_count")).alias("predicted_positive_rate"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def brier_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    d = F.col("score") - F.col("label")
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("record_count"), F.avg(d * d).alias("brier_score")
    )


def score_by_class(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored.groupBy(*group_cols, F.col("label").alias("actual_class")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg("score").alias("average_predicted_probability"),
    )


def score_percentiles(
    scored: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[float] = (0, 25, 50, 75, 90, 95, 99, 100),
    buckets: int | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between neighbouring order statistics.

    Rows are reduced to distinct scores with counts, the counts are summed in
    ascending score order, and each requested order statistic is picked with a
    conditional aggregate -- no group is ever sorted or buffered in one task.
    """
    group_cols = list(group_cols)
    counts = scored.groupBy(*group_cols, "score").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_totals(
        counts, group_cols, [("score", True)], ["cnt"], position=None, totals=True,
        buckets=buckets,
    )
    n = F.col("total_cnt")
    before = F.col("cum_cnt") - F.col("cnt")
    aggs = []
    for i, p in enumerate(percentiles):
        h = (n - 1).cast("double") * F.lit(float(p)) / F.lit(100.0)
        lo = F.floor(h)
        hi = F.least(lo + 1, n - 1)
        aggs.append(F.max(F.when((before <= lo) & (lo < F.col("cum_cnt")), F.col("score"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((before <= hi) & (hi < F.col("cum_cnt")), F.col("score"))).alias(f"_hi{i}"))
        aggs.append(F.max(h - lo).alias(f"_fr{i}"))
    per_group = cum.groupBy(*group_cols).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(int(p) if float(p).is_integer() else float(p)).alias("percentile"),
            (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias("score_value"),
        )
        for i, p in enumerate(percentiles)
    ])
    out = per_group.select(*group_cols, F.inline(rows))
    return out.withColumn("percentile", F.col("percentile").cast("long"))
