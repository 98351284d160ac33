"""Run the streaming jobs over a base directory until all available input is processed.

Each run gets fresh folders under the session's shared folder for its output,
quarantine and checkpoint; restarting a query with the same folders resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.plans.inputs import Inputs
from churnscope.session import new_job_dir
from churnscope.sources.tables import PREDICTIONS, SNAPSHOTS, table_path
from churnscope.streaming import predictions as SP
from churnscope.streaming import snapshots as SS


def ingest_snapshots_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream every snapshot delivery into the current table; returns the final current table."""
    inp = Inputs(spark, base_dir)
    root = new_job_dir(spark, "snapshot-ingest")
    paths = SS.IngestPaths(
        source=table_path(base_dir, SNAPSHOTS), current=f"{root}/current",
        quarantine=f"{root}/quarantine", checkpoint=f"{root}/checkpoint",
    )
    q = SS.start_ingest(spark, paths, inp.catalog, inp.raw_snapshots.schema)
    q.awaitTermination()
    return SS.read_current(spark, paths, inp.raw_snapshots.schema)


def dedupe_prediction_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the prediction feed with each prediction once; returns the landed table."""
    inp = Inputs(spark, base_dir)
    root = new_job_dir(spark, "prediction-landing")
    q = SP.start_dedupe(spark, table_path(base_dir, PREDICTIONS), inp.predictions.schema,
                        f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def monitor_scores_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and scoring day summary of the prediction feed; returns the final summary."""
    inp = Inputs(spark, base_dir)
    root = new_job_dir(spark, "score-monitor")
    q = SP.start_monitor(spark, table_path(base_dir, PREDICTIONS), inp.predictions.schema, inp.runs,
                         f"{root}/summary", f"{root}/checkpoint")
    q.awaitTermination()
    return SP.read_summary(spark, f"{root}/summary")
