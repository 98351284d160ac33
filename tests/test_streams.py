"""Streaming ingestion and landing: restarts give the same tables as one batch job."""

from __future__ import annotations

import datetime as dt
import os

from churnscope.sources import snapshots as S
from churnscope.streaming import predictions as SP
from churnscope.streaming import snapshots as SS
from churnscope.streaming.batches import BatchTable

SPEC_COLUMNS = ("employee_id string, snapshot_date string, department string, attrition_within_90_days long, "
                "engagement_score double, loaded_at timestamp")


def catalog(spark):
    rows = [
        ("employee_id", "string", True, None, None, "id"),
        ("snapshot_date", "string", True, None, None, "date"),
        ("department", "string", False, None, None, "department"),
        ("attrition_within_90_days", "long", True, None, None, "target"),
        ("engagement_score", "double", True, 0.0, 100.0, "engagement"),
        ("loaded_at", "timestamp", False, None, None, "load time"),
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, required boolean, "
                                       "min_value double, max_value double, description string")


def deliveries():
    t = dt.datetime
    return [
        [("E1", "2025-12-01", "Sales", 0, 40.0, t(2025, 12, 2)), ("E2", "2025-12-01", "Ops", 1, 60.0, t(2025, 12, 2)),
         ("E3", "2025-12-01", "Ops", 0, 150.0, t(2025, 12, 2))],
        # late restatement of E1 and a copy of E2
        [("E1", "2025-12-01", "Sales", 0, 45.0, t(2026, 6, 20)), ("E2", "2025-12-01", "Ops", 1, 60.0, t(2025, 12, 2))],
        # a bad later delivery must not replace E2's clean row
        [("E2", "N/A", "Ops", 1, 61.0, t(2026, 7, 1)), ("E4", "2026-01-03", None, None, 10.0, t(2026, 1, 4))],
    ]


def write_file(spark, rows, folder, name):
    spark.createDataFrame(rows, SPEC_COLUMNS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def rows_of(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def test_ingest_resumes_after_a_stop(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    batches = deliveries()
    staged = os.path.join(scratch_dir, "staged")
    for i, rows in enumerate(batches):
        write_file(spark, rows, staged, f"d{i}")
    paths = SS.IngestPaths(source=source, current=os.path.join(scratch_dir, "current"),
                           quarantine=os.path.join(scratch_dir, "quarantine"),
                           checkpoint=os.path.join(scratch_dir, "checkpoint"))
    schema = spark.read.parquet(os.path.join(staged, "d0")).schema
    for i in range(len(batches)):
        # each delivery arrives, the query runs until idle and stops, then restarts for the next one
        for f in os.listdir(os.path.join(staged, f"d{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, f"d{i}", f), os.path.join(source, f"d{i}-{f}"))
        SS.start_ingest(spark, paths, catalog(spark), schema).awaitTermination()
    SS.start_ingest(spark, paths, catalog(spark), schema).awaitTermination()  # nothing new: no change
    current = SS.read_current(spark, paths, schema)
    every = spark.createDataFrame([r for rows in batches for r in rows], SPEC_COLUMNS)
    expected = S.current_snapshots(every, S.catalog_spec(catalog(spark)))
    assert rows_of(current) == rows_of(expected)
    got = {r.employee_id: r for r in current.collect()}
    assert got["E1"].engagement_score == 45.0 and got["E2"].engagement_score == 60.0 and "E3" not in got
    rules = [r.failed_rule for r in SS.read_quarantine(spark, paths, schema).collect()]
    assert sorted(rules) == ["invalid_snapshot_date", "out_of_range:engagement_score"]


def test_landing_keeps_each_prediction_once(spark, scratch_dir):
    t = dt.datetime(2026, 4, 1)
    schema = "prediction_id long, run_id long, employee_id string, snapshot_date date, scored_at timestamp, score double"
    d = dt.date(2026, 3, 1)
    files = [
        [(1, 10, "E1", d, t, 0.2), (2, 10, "E2", d, t, float("nan"))],
        [(1, 10, "E1", d, t, 0.2), (3, 10, "E3", None, t, 1.2)],
        [(2, 10, "E2", d, t, float("nan")), (4, 11, "E1", d, t, None)],
    ]
    source = os.path.join(scratch_dir, "feed")
    os.makedirs(source)
    target, ckpt = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "ckpt")
    struct = spark.createDataFrame(files[0], schema).schema
    runs = spark.createDataFrame([(10, 0.1), (11, 0.1)], "run_id long, operating_threshold double")
    for i, rows in enumerate(files):
        staged = os.path.join(scratch_dir, f"s{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, f), os.path.join(source, f"p{i}-{f}"))
        SP.start_dedupe(spark, source, struct, target, ckpt).awaitTermination()
        SP.start_monitor(spark, source, struct, runs, f"{scratch_dir}/summary", f"{scratch_dir}/monitor").awaitTermination()
    landed = spark.read.parquet(target)
    assert sorted(r.prediction_id for r in landed.collect()) == [1, 2, 3, 4]
    # restarted for every file, the summary counts each prediction once
    day = t.date()
    assert sorted(map(tuple, SP.read_summary(spark, f"{scratch_dir}/summary").collect())) == [
        (10, day, 3, 1, 0.2, 1), (11, day, 1, 0, None, 0)]


def test_an_unfinished_batch_leaves_no_trace(spark, scratch_dir):
    table = BatchTable(spark, scratch_dir)
    rows = spark.createDataFrame([(i, i % 3) for i in range(9)], "n int, part int")
    schema = rows.drop("part").schema
    assert table.read(schema).count() == 0
    table.write(0, rows, [0, 1, 2])
    rows.write.partitionBy("part").parquet(f"{scratch_dir}/000000000001-stopped")  # written, but without a commit
    assert table.read(schema).count() == 9 and not table.has(1)
    table.write(1, rows.filter("n = 1"), [1])
    assert sorted(r.n for r in table.read(schema).collect()) == [0, 1, 2, 3, 5, 6, 8] and table.has(1)
