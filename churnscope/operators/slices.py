"""Error tagging, representative errors and subgroup measures.

Subgroups are computed for several categorical columns at once: rows are
unpivoted to ``(group_column, group_value)`` and every measure is one grouped
aggregate, which gives the same result as grouping sets over the columns.  A
NULL value is a group of its own.  Small groups are dropped after aggregation.

Top-n choices use ``row_number`` over a window partitioned by run with a rank
filter; Spark plans this as a per-partition group limit before the shuffle, so
only n rows per run and partition move, however large the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import ratio, ratio_or_zero
from churnscope.operators import metrics as M
from churnscope.operators.profiling import stacked

TP, TN, FP, FN = "TRUE_POSITIVE", "TRUE_NEGATIVE", "FALSE_POSITIVE", "FALSE_NEGATIVE"

SUBGROUP_COLUMNS = [
    "group_column", "group_value", "record_count", "attrition_cases", "attrition_prevalence",
    "average_predicted_probability", "predicted_positive_count", "predicted_positive_rate", "roc_auc",
    "pr_auc", "brier_score", "precision", "recall", "false_positive_rate", "false_negative_rate",
    "true_positive", "true_negative", "false_positive", "false_negative",
]


def error_table(scored: DataFrame, threshold: str | float, context: Sequence[str]) -> DataFrame:
    """Tag each scored row TP / TN / FP / FN at the threshold, with its distance to it."""
    thr = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    predicted = (F.col("score") >= thr).cast("long")
    y = F.col("label")
    category = (
        F.when((predicted == 1) & (y == 1), F.lit(TP))
        .when((predicted == 0) & (y == 0), F.lit(TN))
        .when((predicted == 1) & (y == 0), F.lit(FP))
        .otherwise(F.lit(FN))
    )
    return scored.select(
        "run_id", "employee_id", "snapshot_date", *context,
        y.alias("actual_target"),
        F.col("score").alias("predicted_probability"),
        predicted.alias("predicted_class"),
        thr.alias("operating_threshold"),
        F.abs(F.col("score") - thr).alias("distance_from_threshold"),
        (predicted == y).alias("prediction_correct"),
        category.alias("error_category"),
    )


def error_summary(errors: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    c = F.col("error_category")
    return errors.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(c == TP).alias("true_positive"),
        F.count_if(c == TN).alias("true_negative"),
        F.count_if(c == FP).alias("false_positive"),
        F.count_if(c == FN).alias("false_negative"),
    ).withColumn("error_count", F.col("false_positive") + F.col("false_negative"))


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, label: str,
          rank_col: str = "example_rank", type_col: str = "example_type") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
        .withColumn(type_col, F.lit(label))
    )


def representative_errors(errors: DataFrame, n: int = 5) -> DataFrame:
    """Per run: highest-scored FPs, lowest-scored FNs and errors nearest the threshold."""
    cat = F.col("error_category")
    p, eid = F.col("predicted_probability"), F.col("employee_id")
    parts = [
        top_n(errors.filter(cat == FP), ["run_id"], [p.desc(), eid.asc()], n, "high_confidence_false_positives"),
        top_n(errors.filter(cat == FN), ["run_id"], [p.asc(), eid.asc()], n, "high_confidence_false_negatives"),
        top_n(errors.filter(cat.isin(FP, FN)), ["run_id"],
              [F.col("distance_from_threshold").asc(), eid.asc()], n, "boundary_errors"),
    ]
    cols = ["run_id", "example_type", "example_rank", "employee_id", "actual_target",
            "predicted_probability", "distance_from_threshold", "error_category"]
    out = parts[0].select(*cols)
    for part in parts[1:]:
        out = out.unionByName(part.select(*cols))
    return out


def explanation_examples(errors: DataFrame, n: int = 2) -> DataFrame:
    """Rows to explain: highest scores, highest-scored FPs, lowest-scored FNs (n of each per run)."""
    cat = F.col("error_category")
    p, eid = F.col("predicted_probability"), F.col("employee_id")
    parts = [
        top_n(errors, ["run_id"], [p.desc(), eid.asc()], n, "HIGHEST_RISK"),
        top_n(errors.filter(cat == FP), ["run_id"], [p.desc(), eid.asc()], n, "HIGH_CONFIDENCE_FALSE_POSITIVE"),
        top_n(errors.filter(cat == FN), ["run_id"], [p.asc(), eid.asc()], n, "HIGH_CONFIDENCE_FALSE_NEGATIVE"),
    ]
    cols = ["run_id", "example_type", "example_rank", "employee_id", "actual_target",
            "predicted_probability", "error_category"]
    out = parts[0].select(*cols)
    for part in parts[1:]:
        out = out.unionByName(part.select(*cols))
    return out


def stack_groups(scored: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot group columns to ``(group_column, group_value)``, one row per column per input row."""
    return stacked(scored, columns, keep).withColumnRenamed("column_name", "group_column").withColumnRenamed(
        "value", "group_value"
    )


def subgroup_metrics(
    scored: DataFrame,
    columns: Sequence[str],
    threshold: str | float,
    minimum_group_size: int = 50,
    run_cols: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Seventeen measures per run, group column and raw value; groups under the minimum dropped."""
    run_cols = list(run_cols)
    keep = run_cols + ["employee_id", "label", "score"] + ([threshold] if isinstance(threshold, str) else [])
    long = stack_groups(scored, columns, keep)
    keys = run_cols + ["group_column", "group_value"]
    ev = M.evaluate(long, keys, threshold).filter(F.col("row_count") >= minimum_group_size)
    p, q = F.col("positive_count"), F.col("negative_count")
    return ev.select(
        *keys,
        F.col("row_count").alias("record_count"),
        p.alias("attrition_cases"),
        F.col("target_prevalence").alias("attrition_prevalence"),
        "average_predicted_probability", "predicted_positive_count", "predicted_positive_rate",
        "roc_auc", "pr_auc", "brier_score", "precision", "recall",
        ratio(F.col("false_positive"), q).alias("false_positive_rate"),
        ratio(F.col("false_negative"), p).alias("false_negative_rate"),
        "true_positive", "true_negative", "false_positive", "false_negative",
    )


def subgroup_extremes(subgroups: DataFrame, n: int = 3) -> DataFrame:
    """Highest and lowest recall and highest false positive rate groups per run."""
    gc, gv = F.col("group_column").asc(), F.col("group_value").asc_nulls_last()
    kinds = [
        ("highest_recall", [F.col("recall").desc_nulls_last(), gc, gv]),
        ("lowest_recall", [F.col("recall").asc_nulls_last(), gc, gv]),
        ("highest_false_positive_rate", [F.col("false_positive_rate").desc_nulls_last(), gc, gv]),
    ]
    cols = ["run_id", "extreme_type", "extreme_rank", "group_column", "group_value", "record_count",
            "recall", "false_positive_rate"]
    out = None
    for name, order in kinds:
        part = top_n(subgroups, ["run_id"], order, n, name, "extreme_rank", "extreme_type").select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def subgroup_ranking(subgroups: DataFrame) -> DataFrame:
    """Labelled groups with dense recall and false-positive-rate ranks per run."""
    label = F.concat_ws(": ", F.col("group_column"), F.coalesce(F.col("group_value"), F.lit("null")))
    t = subgroups.select("run_id", label.alias("group_label"), "recall", "false_positive_rate")
    # the subgroup table is already aggregated (groups per run), so these windows are small
    w_r = Window.partitionBy("run_id").orderBy(F.col("recall").desc_nulls_last(), "group_label")
    w_f = Window.partitionBy("run_id").orderBy(F.col("false_positive_rate").desc_nulls_last(), "group_label")
    return t.select(
        "run_id", "group_label", "recall", F.row_number().over(w_r).cast("long").alias("recall_rank"),
        "false_positive_rate", F.row_number().over(w_f).cast("long").alias("fpr_rank"),
    )


def crossed_cells(scored: DataFrame, keys: Sequence[str], threshold: str, minimum: int = 50) -> DataFrame:
    c = M.confusion_counts(scored, keys, threshold).filter(F.col("row_count") >= minimum)
    tp, fp, fn, tn = (F.col(x) for x in ("true_positive", "false_positive", "false_negative", "true_negative"))
    return c.select(
        *keys,
        F.col("row_count").alias("record_count"),
        (tp + fn).alias("attrition_cases"),
        (tp + fp).alias("predicted_positive_count"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio(fp, fp + tn).alias("false_positive_rate"),
    )
