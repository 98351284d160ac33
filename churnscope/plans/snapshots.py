"""Snapshot-table jobs: loading, merging, profiling, splits and data-quality reports.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import days_since_midnight_utc, iso_date, month_start, ratio
from churnscope.operators import approx as A
from churnscope.operators import curves as CV
from churnscope.operators import features as FT
from churnscope.operators import metrics as M
from churnscope.operators import profiling as PR
from churnscope.operators import ranking as R
from churnscope.operators import splits as SP
from churnscope.plans.inputs import Inputs
from churnscope.plans.slices import holdout_rows
from churnscope.sources import snapshots as S
from churnscope.sources.results import Outputs
from churnscope.sources.tables import CATEGORICAL_COLUMNS, ROLES


def load_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct clean snapshot rows (date parsed); fails at once on a schema mismatch.

    ``out_dir`` (here and below by default a fresh folder under the shared folder) gets the table
    ``clean_snapshots``, the ``quarantined_snapshots`` with the first rule that each row broke, and
    the numbers of rows as ``load_counts``.  Rows are counted while they are written.
    """
    inp = Inputs(spark, base_dir)
    out = Outputs(spark, out_dir, "load-snapshots")
    read = Observation()
    raw = inp.raw_snapshots.observe(read, F.count(F.lit(1)).alias("rows"))
    out.write("quarantined_snapshots", S.split_delivery(raw, inp.spec).quarantine)
    clean = out.write("clean_snapshots", S.split_delivery(inp.raw_snapshots, inp.spec).clean)
    counts = (read.get["rows"], out.rows["clean_snapshots"], out.rows["quarantined_snapshots"])
    out.write("load_counts", spark.createDataFrame([counts], "rows_read bigint, rows_clean bigint, rows_quarantined bigint"), "json")
    return clean


def upsert_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current table after merging every clean delivery: latest clean row per employee."""
    inp = Inputs(spark, base_dir)
    return S.merge_current(None, S.clean_rows(inp.raw_snapshots, inp.spec))


def data_contract(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Violations of the five dataset rules on the raw table, in rule order."""
    inp = Inputs(spark, base_dir)
    report = PR.data_contract(inp.raw_snapshots, inp.spec)
    if strict:
        PR.enforce(report)
    return report


def inspect_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size, date range and target rate of the current table.

    The dataset rules are checked first, on the raw table.  ``out_dir`` gets their report
    (``data_contract``), the ``profile``, the ``target_counts`` and the ``policy_counts`` of columns.
    """
    inp = Inputs(spark, base_dir)
    out = Outputs(spark, out_dir, "inspection")
    out.write("data_contract", PR.data_contract(inp.raw_snapshots, inp.spec), "csv")
    out.write("target_counts", PR.value_counts(inp.current, [ROLES.target]), "csv")
    out.write("policy_counts", inp.policy.groupBy("policy").agg(F.count(F.lit(1)).alias("column_count")), "csv")
    return out.write("profile", PR.profile(inp.current, len(inp.raw_snapshots.columns)), "csv")


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [ROLES.target] + CATEGORICAL_COLUMNS
    return PR.value_counts(Inputs(spark, base_dir).current, cols)


def category_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.category_variants(Inputs(spark, base_dir).current, CATEGORICAL_COLUMNS)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return FT.select_features(spark, inp.raw_snapshots, inp.policy).drop("data_type")


def feature_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return FT.feature_kinds(FT.select_features(spark, inp.raw_snapshots, inp.policy)).drop("table_position")


def late_arrival_report(spark: SparkSession, base_dir: str, late_after_days: float = 30.0) -> DataFrame:
    """Per snapshot month: deliveries, late deliveries and the largest lag (every raw row counts)."""
    raw = Inputs(spark, base_dir).raw_snapshots
    d = iso_date(ROLES.date)
    rows = raw.select(d.alias("_d"), ROLES.loaded_at).filter(F.col("_d").isNotNull())
    lag = days_since_midnight_utc(ROLES.loaded_at, "_d")
    return rows.groupBy(month_start("_d").alias("snapshot_month")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(lag > late_after_days).alias("late_count"),
        F.max(lag).alias("max_lag_days"),
    ).select(
        "snapshot_month", "record_count", "late_count",
        ratio(F.col("late_count"), F.col("record_count")).alias("late_share"), "max_lag_days",
    )


def assign_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).current_with_split.select(ROLES.id, ROLES.date, "split")


def split_summary(spark: SparkSession, base_dir: str, check: bool = True) -> DataFrame:
    """Rows, labels, prevalence and date extent per split.

    Fails if a split is empty or out of time order, unless ``check`` is false.
    """
    summary = SP.split_summary(Inputs(spark, base_dir).current_with_split, ROLES.target)
    if check:
        SP.check_split_summary(summary)
    return summary


def overview_chart_data(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts per calendar month and split (the table behind the split timeline chart).

    ``out_dir`` gets these ``monthly_split_counts`` and the other tables behind the overview charts:
    ``target_counts``, and for the validly locked final-test runs ``confusion_matrix``,
    ``risk_bands``, ``roc_curve`` and ``pr_curve``.
    """
    inp = Inputs(spark, base_dir)
    out = Outputs(spark, out_dir, "overview-charts")
    out.write("target_counts", PR.value_counts(inp.current, [ROLES.target]), "csv")
    _, tested = holdout_rows(inp)
    run = ["run_id"]
    out.write("confusion_matrix", M.confusion_matrix(tested, run, "operating_threshold"), "csv")
    out.write("risk_bands", R.risk_bands(R.equal_count_bins(tested, run), run), "csv")
    out.write("roc_curve", CV.roc_curve(tested, run), "csv")
    out.write("pr_curve", CV.pr_curve(tested, run), "csv")
    monthly = inp.current_with_split.groupBy(month_start(ROLES.date).alias("snapshot_month"), "split")
    return out.write("monthly_split_counts", monthly.agg(F.count(F.lit(1)).alias("record_count")), "csv")


def label_maturity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.monthly_labels(Inputs(spark, base_dir).current)


def restatement_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.restatements(Inputs(spark, base_dir).raw_snapshots)


def leakage_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.leakage_check(Inputs(spark, base_dir).current)


def approx_distinct_employees(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct employees (HyperLogLog++, about 1% error) per raw location."""
    raw = Inputs(spark, base_dir).raw_snapshots
    counts = A.approx_distinct(raw, ["location"], ROLES.id, rsd)
    # the true count lies in [1, rows], so clamping the estimate never moves it away from the truth
    estimate = F.least(F.greatest(F.col("distinct_count"), F.lit(1)), F.col("row_count"))
    return counts.select("location", "row_count", estimate.alias("distinct_employees"))
