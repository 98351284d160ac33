"""Streaming jobs over the prediction feed.

* ``start_dedupe``: lands the feed into a Parquet table holding each prediction
  once.  Deduplication is stateful on ``prediction_id`` with no watermark, so a
  copy arriving any time later is still recognised; the file sink and the
  checkpoint make the output exactly-once across restarts.
* ``start_monitor``: per run and scoring day (UTC), counts each prediction once
  and keeps running totals.  State is one row per (run, day) -- bounded by runs x
  days -- and late rows update their own day; nothing is dropped for lateness.

The ids seen so far lie in a RocksDB state store, outside the executors' heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from churnscope.functions.columns import is_valid_score, utc_day
from churnscope.streaming.batches import BatchTable

PREDICTION_COLUMNS = ["prediction_id", "run_id", "employee_id", "snapshot_date", "scored_at", "score"]


SUMMARY = (
    "run_id bigint, scored_day date, prediction_count bigint, valid_count bigint, average_score double, flagged_count bigint"
)
MANY_FILES = 1000  # read in one batch at most
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start with the state on disk; a query keeps the settings that it starts with."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder to watch and reader options: a dataset folder as is, a single file via its parent and a filter."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, {}
    return str(p.getParent().toString()), {"pathGlobFilter": p.getName()}


def read_feed(spark: SparkSession, source: str, schema, max_files_per_trigger: int = MANY_FILES) -> DataFrame:
    folder, options = stream_source(spark, source)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(folder)


def start_dedupe(spark: SparkSession, source: str, schema, target: str, checkpoint: str, available_now: bool = True):
    feed = read_feed(spark, source, schema).select(*PREDICTION_COLUMNS)
    once = feed.dropDuplicates(["prediction_id"])
    writer = (
        once.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(spark, writer, available_now)


def daily_summary(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Streaming aggregate per run and scoring day, each prediction counted once."""
    once = feed.dropDuplicates(["prediction_id"])
    with_thr = once.join(runs.select("run_id", "operating_threshold"), "run_id", "left")
    valid = is_valid_score("score")
    return with_thr.groupBy("run_id", utc_day("scored_at").alias("scored_day")).agg(
        F.count(F.lit(1)).alias("prediction_count"),
        F.count_if(valid).alias("valid_count"),
        F.sum(F.when(valid, F.col("score"))).alias("_score_sum"),
        F.count_if(valid & (F.col("score") >= F.col("operating_threshold"))).alias("flagged_count"),
    )


def finish_summary(summary: DataFrame) -> DataFrame:
    return summary.select(
        "run_id", "scored_day", "prediction_count", "valid_count",
        (F.col("_score_sum") / F.col("valid_count")).alias("average_score"), "flagged_count",
    )


def start_monitor(spark: SparkSession, source: str, schema, runs: DataFrame, target: str, checkpoint: str,
                  available_now: bool = True):
    """Keep the per-day summary current: each batch replaces the :class:`BatchTable` at ``target``."""
    summary = daily_summary(read_feed(spark, source, schema), runs)
    table = BatchTable(spark, target)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.write(batch_id, finish_summary(batch))

    writer = summary.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(spark, writer, available_now)


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    return BatchTable(spark, target).read(StructType.fromDDL(SUMMARY))
