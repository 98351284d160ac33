"""Snapshot, split, error and lock reports compared with reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from churnscope.plans import slices, snapshots
from churnscope.plans import snapshots_sql as S
from conftest import data_dir
from oracle import assert_same

PAIRS = {
    "assign_split": (snapshots.assign_split, S.ASSIGN_SPLIT),
    "split_summary": (snapshots.split_summary, S.SPLIT_SUMMARY),
    "overview_chart_data": (snapshots.overview_chart_data, S.OVERVIEW_CHART_DATA),
    "label_maturity_report": (snapshots.label_maturity_report, S.LABEL_MATURITY_REPORT),
    "inspect_snapshots": (snapshots.inspect_snapshots, S.INSPECT_SNAPSHOTS),
    "value_counts": (snapshots.value_counts, S.VALUE_COUNTS),
    "data_contract": (snapshots.data_contract, S.DATA_CONTRACT),
    "late_arrival_report": (snapshots.late_arrival_report, S.LATE_ARRIVAL_REPORT),
    "leakage_consistency": (snapshots.leakage_consistency, S.LEAKAGE_CONSISTENCY),
    "error_table": (slices.error_table, S.ERROR_TABLE),
    "error_summary": (slices.error_summary, S.ERROR_SUMMARY),
    "holdout_lock_check": (slices.holdout_lock_check, S.HOLDOUT_LOCK_CHECK),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_dir(), folder)
    fn, sql = PAIRS[name]
    assert_same(fn(spark, base), base, sql)
