"""Table names, column roles and readers for the snapshot, score and run tables.

A *base directory* holds one Parquet dataset per table, named ``<table>.parquet``.
Every job takes the base directory (or DataFrames) as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOTS = "employee_snapshots"
PREDICTIONS = "prediction_log"
RUNS = "scoring_runs"
FEATURE_POLICY = "feature_policy"
COLUMN_CATALOG = "column_catalog"

# Columns of the raw snapshot table, in table order.
SNAPSHOT_COLUMNS = [
    "employee_id", "snapshot_date", "department", "job_family", "job_level", "location",
    "employment_type", "age", "tenure_months", "monthly_salary_annualized", "overtime_hours_90d",
    "absences_90d", "performance_score", "engagement_score", "manager_changes_12m",
    "months_since_promotion", "commute_minutes", "training_hours_12m", "remote_work_ratio",
    "salary_change_pct_12m", "internal_moves_24m", "attrition_within_90_days", "termination_date",
    "termination_reason", "exit_interview_complete", "final_pay_indicator", "loaded_at",
]

# Categorical context columns carried next to scores for slicing.
CATEGORICAL_COLUMNS = ["department", "job_family", "job_level", "location", "employment_type"]


@dataclass(frozen=True)
class Roles:
    """Names of the columns that play a fixed role in the snapshot table."""

    id: str = "employee_id"
    date: str = "snapshot_date"
    target: str = "attrition_within_90_days"
    loaded_at: str = "loaded_at"


ROLES = Roles()


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def table_version(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """Identifies the files of some tables: other files, sizes or write times give another value."""
    paths = [table_path(base_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    found = files.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h")
    ).first()
    return f"{found.n}:{found.h}"
