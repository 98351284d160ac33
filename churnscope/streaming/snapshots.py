"""Continuous snapshot ingestion into a current per-employee table.

Deliveries are read as a file stream.  Each micro-batch is checked with the
snapshot row rules; bad rows go to a quarantine folder and clean rows are merged
into the current table (latest clean row per employee).

The current table is split into ``PARTS`` by a hash of the employee id, and a batch rewrites
only the parts that its employees lie in.  The stream's checkpoint records which files each
batch read, so a restarted query resumes where it stopped, and :mod:`churnscope.streaming.batches`
makes each batch count once.  Lateness never drops a row: there is no watermark, and the merge
compares ``loaded_at`` values only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from churnscope.sources import snapshots as S
from churnscope.sources.tables import ROLES
from churnscope.streaming.batches import PART, BatchTable
from churnscope.streaming.predictions import MANY_FILES, read_feed

PARTS = 64


@dataclass
class IngestPaths:
    source: str        # folder (or file) the deliveries arrive in
    current: str       # root of the versioned current table
    quarantine: str    # root of the quarantine folders
    checkpoint: str    # stream checkpoint


def _clean_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, DateType() if f.name == ROLES.date else f.dataType) for f in schema])


def _merge_batch(spark: SparkSession, spec: S.CatalogSpec, paths: IngestPaths):
    current, quarantine = BatchTable(spark, paths.current), BatchTable(spark, paths.quarantine)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("failed_rule", S.failed_rule(spec.ranges))
        if not quarantine.has(batch_id):
            quarantine.write(batch_id, tagged.filter(F.col("failed_rule").isNotNull()))
        if current.has(batch_id):
            return
        clean = S.with_parsed_date(tagged.filter(F.col("failed_rule").isNull()).drop("failed_rule"))
        part = F.pmod(F.xxhash64(ROLES.id), F.lit(PARTS)).cast("int")
        touched = [r[0] for r in clean.select(part).distinct().collect()]
        merged = S.merge_current(current.read(clean.schema, touched), clean)
        current.write(batch_id, merged.withColumn(PART, part).repartition(PART), touched)

    return handle


def start_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    catalog: DataFrame,
    schema,
    max_files_per_trigger: int = MANY_FILES,
    available_now: bool = True,
):
    """Start the ingestion query; returns the ``StreamingQuery``."""
    spec = S.catalog_spec(catalog)
    stream = read_feed(spark, paths.source, schema, max_files_per_trigger)
    S.check_schema(stream, spec)
    writer = stream.writeStream.foreachBatch(_merge_batch(spark, spec, paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current(spark: SparkSession, paths: IngestPaths, schema: StructType) -> DataFrame:
    """The current table after the last complete batch; ``schema`` is that of the deliveries."""
    return BatchTable(spark, paths.current).read(_clean_schema(schema))


def read_quarantine(spark: SparkSession, paths: IngestPaths, schema: StructType) -> DataFrame:
    """Every bad row with the first rule it broke."""
    return BatchTable(spark, paths.quarantine).history(StructType([*schema, StructField("failed_rule", StringType())]))
