"""Outputs of a job run: tables and records in one folder, with an index of their schemas.

Row-level tables go to Parquet; summary tables can also be CSV with a header; records are JSON
with null fields kept.  The index has a row for each output with its format, schema and number of
rows, so later jobs reload every output with the types it was written with.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.session import new_job_dir

INDEX = "name string, format string, row_count bigint, schema string, written_at timestamp"
OPTIONS: Mapping[str, dict[str, str]] = {
    "parquet": {},
    "csv": {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"ignoreNullFields": "false"},
}


class Outputs:
    """The outputs below ``folder``, or below a fresh one in the shared folder.

    An output is never replaced: writing a name twice fails.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, job: str = "outputs"):
        self.spark = spark
        self.folder = (folder or new_job_dir(spark, job)).rstrip("/")
        self.rows: dict[str, int] = {}  # of each output written here

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Write ``df`` and return the written table.  Its rows are counted while they are written."""
        seen = Observation()
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.options(**OPTIONS[fmt]).format(fmt).save(f"{self.folder}/{name}")
        self.rows[name] = seen.get["rows"]
        row = self.spark.createDataFrame([(name, fmt, self.rows[name], df.schema.json(), None)], INDEX)
        row = row.withColumn("written_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").json(f"{self.folder}/index")
        return self._load(name, fmt, df.schema)

    def _load(self, name: str, fmt: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.options(**OPTIONS[fmt]).schema(schema).format(fmt).load(f"{self.folder}/{name}")

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX).json(f"{self.folder}/index")

    def read(self) -> dict[str, DataFrame]:
        """Every output by name.  The index has one row for each, so it is collected."""
        return {r.name: self._load(r.name, r.format, T.StructType.fromJson(json.loads(r.schema)))
                for r in self.index().collect()}
