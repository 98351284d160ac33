"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.session import new_job_dir, ship_package


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The plan behind the result is a file scan, so a lost executor costs a re-read
    and never a recomputation of what came before.
    """
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def workers_ready(spark: SparkSession) -> SparkSession:
    """Make this package importable in the executors' Python workers."""
    ship_package(spark)
    return spark

