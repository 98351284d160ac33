"""Chronological splits: Train, Validation, Final Test or UNASSIGNED by snapshot date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import is_binary_label, ratio

TRAIN, VALIDATION, FINAL_TEST, UNASSIGNED = "Train", "Validation", "Final Test", "UNASSIGNED"


@dataclass(frozen=True)
class SplitBounds:
    """Inclusive date bounds; train has no lower bound unless ``train_start`` is set."""

    train_end: dt.date = dt.date(2025, 12, 31)
    validation_start: dt.date = dt.date(2026, 1, 1)
    validation_end: dt.date = dt.date(2026, 3, 31)
    test_start: dt.date = dt.date(2026, 4, 1)
    test_end: dt.date = dt.date(2026, 6, 30)
    train_start: dt.date | None = None


DEFAULT_SPLITS = SplitBounds()


def split_label(date_col: str | Column, b: SplitBounds = DEFAULT_SPLITS) -> Column:
    """Split name of a date; when ranges overlap the later split wins."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    d = d.cast("date")
    in_train = d <= F.lit(b.train_end)
    if b.train_start is not None:
        in_train = in_train & (d >= F.lit(b.train_start))
    return (
        F.when(d.between(F.lit(b.test_start), F.lit(b.test_end)), F.lit(FINAL_TEST))
        .when(d.between(F.lit(b.validation_start), F.lit(b.validation_end)), F.lit(VALIDATION))
        .when(in_train, F.lit(TRAIN))
        .otherwise(F.lit(UNASSIGNED))
    )


def assign_split(df: DataFrame, date_col: str = "snapshot_date", b: SplitBounds = DEFAULT_SPLITS) -> DataFrame:
    return df.withColumn("split", split_label(date_col, b))



def split_summary(with_split: DataFrame, target: str, date_col: str = "snapshot_date") -> DataFrame:
    y = F.col(target)
    return with_split.groupBy("split").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(is_binary_label(y)).alias("labelled_count"),
        F.count_if(y == 1).alias("positive_count"),
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
    ).select(
        "split", "record_count", "labelled_count", "positive_count",
        ratio(F.col("positive_count"), F.col("labelled_count")).alias("prevalence"),
        "start_date", "end_date",
    )


class SplitError(ValueError):
    """Splits are empty or out of time order."""


def check_split_summary(summary: DataFrame) -> None:
    """Fail if a modelling split is empty or training does not end before later splits start.

    The summary has at most four rows, so it is collected.
    """
    rows = {r.split: r for r in summary.collect()}
    for name in (TRAIN, VALIDATION, FINAL_TEST):
        if name not in rows or rows[name].record_count == 0:
            raise SplitError(f"split {name} is empty")
    train_end = rows[TRAIN].end_date
    for name in (VALIDATION, FINAL_TEST):
        if not train_end < rows[name].start_date:
            raise SplitError(f"latest Train date {train_end} is not before {name} start {rows[name].start_date}")
