"""Profiling and dataset rules for the snapshot table.

All checks are single grouped aggregates (``count_if`` and friends) so a rule
report costs one scan, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import is_binary_label, iso_date, ratio
from churnscope.session import ship_package
from churnscope.sources.snapshots import CatalogSpec
from churnscope.sources.tables import ROLES, Roles

RULES = ["missing_columns", "empty_table", "duplicate_id", "non_binary_target", "engagement_range"]


class ContractError(ValueError):
    """A dataset rule failed in strict mode."""


def data_contract(raw: DataFrame, spec: CatalogSpec, roles: Roles = ROLES, range_column: str = "engagement_score") -> DataFrame:
    """Violation counts of the dataset rules, one row per rule in fixed order."""
    present = set(raw.columns)
    missing = sum(1 for c in spec.required if c not in present)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs.append(
        F.count_distinct(roles.id).alias("_ids") if roles.id in present else F.lit(None).cast("long").alias("_ids")
    )
    if roles.target in present:
        t = F.col(roles.target)
        aggs.append(F.count_if(t.isNotNull() & ~t.isin(0, 1)).alias("_bad_target"))
    else:
        aggs.append(F.lit(None).cast("long").alias("_bad_target"))
    lo, hi = spec.ranges.get(range_column, (0.0, 100.0))
    if range_column in present:
        c = F.col(range_column)
        bad = c.isNull() | F.isnan(c.cast("double"))
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        aggs.append(F.count_if(bad).alias("_bad_range"))
    else:
        aggs.append(F.lit(None).cast("long").alias("_bad_range"))
    one = raw.agg(*aggs)
    violations = [
        F.lit(missing),
        F.when(F.col("_n") == 0, 1).otherwise(0),
        F.col("_n") - F.col("_ids"),
        F.col("_bad_target"),
        F.col("_bad_range"),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("rule_order"), F.lit(rule).alias("rule"),
                 v.cast("long").alias("violations"))
        for i, (rule, v) in enumerate(zip(RULES, violations))
    ])
    return one.select(F.inline(rows)).withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))


def enforce(report: DataFrame) -> None:
    """Strict mode: raise on the first failed rule in rule order (the report has five rows)."""
    for r in sorted(report.collect(), key=lambda r: r.rule_order):
        if not r.passed:
            raise ContractError(f"rule {r.rule} failed with {r.violations} violations")


def stacked(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, value)`` with values as text."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return df.select(*keep, F.inline(cells))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of every non-null raw value of each column, with its share of the column."""
    counts = (
        stacked(df, columns).filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("record_count"))
    )
    # the counts table has one row per distinct value, so this window is over a small table
    total = F.sum("record_count").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("record_count") / total)


@F.pandas_udf(T.StringType())
def canonical_text(values: pd.Series) -> pd.Series:
    """Strip surrounding white space and apply Unicode case folding."""
    return values.map(lambda v: None if v is None else v.strip().casefold())


def category_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group spellings that differ only in case or surrounding white space.

    Rows are first reduced to distinct raw spellings with counts (a hash aggregate);
    the Python case folding then runs on that small vocabulary only.
    """
    ship_package(df.sparkSession)
    spellings = (
        stacked(df, columns).filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    canon = spellings.withColumn("canonical_value", canonical_text("value"))
    return canon.groupBy("column_name", "canonical_value").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("n").alias("record_count"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("preferred_value"),
    )


def monthly_labels(current: DataFrame, roles: Roles = ROLES) -> DataFrame:
    y = F.col(roles.target)
    return current.groupBy(F.trunc(roles.date, "month").alias("snapshot_month")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(is_binary_label(y)).alias("labelled_count"),
        F.count_if(y.isNull()).alias("pending_count"),
        F.count_if(y == 1).alias("positive_count"),
    ).withColumn("prevalence", ratio(F.col("positive_count"), F.col("labelled_count")))


def profile(current: DataFrame, column_count: int, roles: Roles = ROLES) -> DataFrame:
    y = F.col(roles.target)
    return current.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(column_count).cast("long").alias("column_count"),
        F.min(roles.date).alias("min_snapshot_date"),
        F.max(roles.date).alias("max_snapshot_date"),
        F.count_if(is_binary_label(y)).alias("labelled_count"),
        ratio(F.count_if(y == 1), F.count_if(is_binary_label(y))).alias("target_rate"),
    )


def changed_columns(first: str, last: str, columns: Sequence[str]) -> F.Column:
    """Names of ``columns`` whose values differ between two structs (NULL = NULL, NaN = NaN)."""
    flags = [
        F.when(~F.col(f"{first}.{c}").eqNullSafe(F.col(f"{last}.{c}")), F.lit(c)) for c in columns
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def restatements(raw: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Employees delivered more than once with different content, and what changed.

    Copies (same id and ``loaded_at``) collapse first; the first- and last-loaded
    rows per employee come from one aggregate with a partial step.
    """
    compared = [c for c in raw.columns if c != roles.loaded_at]
    row = F.struct(*[F.col(c) for c in raw.columns])
    distinct_rows = raw.dropDuplicates([roles.id, roles.loaded_at])
    per = distinct_rows.groupBy(roles.id).agg(
        F.count(F.lit(1)).alias("delivery_count"),
        F.min(roles.loaded_at).alias("first_loaded_at"),
        F.max(roles.loaded_at).alias("last_loaded_at"),
        F.min_by(row, F.col(roles.loaded_at)).alias("_first"),
        F.max_by(row, F.col(roles.loaded_at)).alias("_last"),
    ).filter(F.col("delivery_count") >= 2)
    return per.select(
        roles.id, "delivery_count", "first_loaded_at", "last_loaded_at",
        changed_columns("_first", "_last", compared).alias("changed_columns"),
    )


def leakage_check(current: DataFrame, horizon_days: int = 90, roles: Roles = ROLES) -> DataFrame:
    """Leakage columns against the target: they should light up only for leavers."""
    term = iso_date("termination_date")
    d = F.col(roles.date)
    within = term.isNotNull() & (term >= d) & (term <= F.date_add(d, horizon_days))
    return current.groupBy(
        F.coalesce(F.col(roles.target).cast("string"), F.lit("null")).alias("target_value")
    ).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("termination_date").isNotNull()).alias("with_termination_date"),
        F.count_if(within).alias("termination_within_horizon"),
        F.count_if(F.col("exit_interview_complete") == 1).alias("exit_interview_done"),
        F.count_if(F.col("final_pay_indicator") == 1).alias("final_pay_done"),
        F.count_if(F.col("termination_reason").isNotNull()).alias("with_reason"),
    )
