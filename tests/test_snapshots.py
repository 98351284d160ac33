"""Snapshot loading, merging and profiling on built rows and on the dirty test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators import profiling as PR
from churnscope.plans import snapshots as Q
from churnscope.sources import snapshots as S
from churnscope.sources.tables import SNAPSHOT_COLUMNS
from conftest import data_dir

SPEC = S.CatalogSpec(
    types={"employee_id": "string", "snapshot_date": "string", "attrition_within_90_days": "long",
           "engagement_score": "double", "loaded_at": "timestamp"},
    required=["employee_id", "snapshot_date", "attrition_within_90_days", "engagement_score"],
    ranges={"engagement_score": (0.0, 100.0)},
)
SCHEMA = ("employee_id string, snapshot_date string, department string, attrition_within_90_days long, "
          "engagement_score double, loaded_at timestamp")


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def raw_rows(spark):
    rows = [
        ("E1", "2026-01-05", "Sales", 0, 50.0, ts(6)),
        ("E1", "2026-01-05", "Sales", 0, 50.0, ts(6)),        # exact re-delivery
        ("E1", "2026-01-05", "sales ", 0, 55.0, ts(9)),       # restatement, later
        ("E1", "2026-13-05", "Sales", 0, 60.0, ts(20)),       # later but bad date
        ("E2", "05/01/2026", "Ops", 1, 40.0, ts(7)),          # bad date format
        ("E3", "2026-01-07", "Ops", 2, 40.0, ts(8)),          # bad target
        ("E4", "2026-01-07", "Ops", None, float("nan"), ts(8)),  # NaN engagement
        ("E5", "2026-01-08", None, None, 100.0, ts(9)),       # null target passes
        ("e5", "2026-01-08", None, 1, 0.0, ts(9)),            # ids match exactly
        ("E6", None, "Ops", 0, 10.0, ts(3)),                  # null date
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_clean_plus_quarantine_covers_input(spark):
    raw = raw_rows(spark)
    res = S.split_delivery(raw, SPEC)
    rules = {r.employee_id + r.snapshot_date if r.snapshot_date else r.employee_id: r.failed_rule
             for r in res.quarantine.collect()}
    assert rules["E1" + "2026-13-05"] == S.RULE_SNAPSHOT_DATE
    assert rules["E3" + "2026-01-07"] == S.RULE_TARGET
    assert rules["E4" + "2026-01-07"].startswith(S.RULE_RANGE)
    assert rules["E6"] == S.RULE_SNAPSHOT_DATE
    clean = res.clean.collect()
    assert len(clean) == 4  # E1 twice (two loads), E5, e5
    assert res.quarantine.count() + res.clean.count() + 1 == raw.count()  # one exact copy collapsed


def test_current_table_takes_latest_clean_row(spark):
    cur = {r.employee_id: r for r in S.current_snapshots(raw_rows(spark), SPEC).collect()}
    assert set(cur) == {"E1", "E5", "e5"}
    assert cur["E1"].department == "sales " and cur["E1"].engagement_score == 55.0
    assert cur["E1"].snapshot_date == dt.date(2026, 1, 5)


def test_merge_is_idempotent_and_order_free(spark):
    clean = S.clean_rows(raw_rows(spark), SPEC)
    once = S.merge_current(None, clean)
    twice = S.merge_current(once, clean)
    early = clean.filter(F.col("loaded_at") < F.lit(ts(8)))
    late = clean.filter(F.col("loaded_at") >= F.lit(ts(8)))
    batched = S.merge_current(S.merge_current(None, early), late)

    def rows(df):
        return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)

    assert rows(once) == rows(twice) == rows(batched)


def test_schema_check_fails_fast(spark):
    raw = raw_rows(spark).drop("engagement_score")
    with pytest.raises(S.SchemaError):
        S.split_delivery(raw, SPEC)
    wrong = raw_rows(spark).withColumn("attrition_within_90_days", F.col("attrition_within_90_days").cast("string"))
    with pytest.raises(S.SchemaError):
        S.split_delivery(wrong, SPEC)


def test_contract_rules_in_order(spark):
    report = PR.data_contract(raw_rows(spark), SPEC).orderBy("rule_order").collect()
    assert [r.rule for r in report] == PR.RULES
    got = {r.rule: r.violations for r in report}
    assert got["duplicate_id"] == 10 - 7
    assert got["non_binary_target"] == 1
    assert got["engagement_range"] == 1
    with pytest.raises(PR.ContractError, match="duplicate_id"):
        PR.enforce(PR.data_contract(raw_rows(spark), SPEC))


def test_category_variants_fold_case_and_space(spark):
    rows = [(v,) for v in ["Sales", "Sales", " sales", "SALES ", "Straße", "STRASSE", "Ops", "O ps"]]
    df = spark.createDataFrame(rows, "department string")
    out = {r.canonical_value: r for r in PR.category_variants(df, ["department"]).collect()}
    assert out["sales"].variant_count == 3 and out["sales"].record_count == 4
    assert out["sales"].preferred_value == "Sales"
    assert out["strasse"].variant_count == 2 and out["strasse"].preferred_value == "STRASSE"
    assert "o ps" in out and "ops" in out


def test_restatements_list_changed_columns(spark):
    out = {r.employee_id: r for r in PR.restatements(raw_rows(spark)).collect()}
    assert out["E1"].delivery_count == 3
    assert out["E1"].changed_columns == ["snapshot_date", "engagement_score"]
    assert "E3" not in out


def test_dirty_tables_conserve_rows(spark):
    base = os.path.join(data_dir(), "odd")
    from churnscope.plans.inputs import Inputs

    inp = Inputs(spark, base)
    res = S.split_delivery(inp.raw_snapshots, inp.spec)
    distinct_good = inp.raw_snapshots.filter(S.failed_rule(inp.spec.ranges).isNull()).distinct().count()
    assert res.clean.count() == distinct_good
    assert res.quarantine.count() + inp.raw_snapshots.filter(
        S.failed_rule(inp.spec.ranges).isNull()).count() == inp.raw_snapshots.count()
    assert Q.upsert_snapshots(spark, base).count() == Q.upsert_snapshots(spark, base).select(
        "employee_id").distinct().count()


def test_columns_listed_in_table_order(spark):
    sel = Q.select_features(spark, os.path.join(data_dir(), "sf0.001")).orderBy("position").collect()
    assert [r.column_name for r in sel] == SNAPSHOT_COLUMNS
    assert sum(r.kept for r in sel) == 19
    kinds = Q.feature_kinds(spark, os.path.join(data_dir(), "sf0.001")).collect()
    assert sum(r.kind == "categorical" for r in kinds) == 5 and len(kinds) == 19
