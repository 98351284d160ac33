"""Tables that a stream changes batch by batch.

A batch writes only the parts it touches, into a fresh folder, and then one commit record that
names the folder.  Readers follow the commits, so they never see half a batch.  Nothing is
overwritten or deleted: what a failed attempt left behind has no commit and doesn't count, and a
batch that is replayed after its commit is left out.  A table belongs to one stream checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"
COMMIT = "batch_id bigint, folder string, parts array<int>"


class BatchTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT).json(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT)

    def has(self, batch_id: int) -> bool:
        return not self.commits().filter(F.col("batch_id") == batch_id).isEmpty()

    def write(self, batch_id: int, rows: DataFrame, parts: list[int] | None = None) -> None:
        """Replace ``parts``, numbered by the column ``part``, or the whole table if that is None."""
        folder = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        if parts is None:
            rows.write.parquet(f"{self.root}/{folder}/{PART}=0")
        elif parts:
            rows.write.partitionBy(PART).parquet(f"{self.root}/{folder}")
        commit = self.spark.createDataFrame([(batch_id, folder, [0] if parts is None else parts)], COMMIT)
        commit.coalesce(1).write.mode("append").json(f"{self.root}/commits")

    def _load(self, schema: StructType, folders: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [f"{self.root}/{folder}/{PART}={part}" for folder, part in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, schema: StructType, parts: list[int] | None = None) -> DataFrame:
        """The table after the last complete batch, or some of its parts."""
        written = self.commits().select("batch_id", "folder", F.explode("parts").alias(PART))
        if parts is not None:
            written = written.filter(F.col(PART).isin(parts))
        # one row for each part
        newest = written.groupBy(PART).agg(F.max_by("folder", "batch_id").alias("folder")).orderBy(PART).collect()
        return self._load(schema, [(r.folder, r.part) for r in newest])

    def history(self, schema: StructType) -> DataFrame:
        """What all batches have written, for tables to which each batch adds."""
        rows = self.commits().select("folder", F.explode("parts").alias(PART)).orderBy("folder", PART).collect()
        return self._load(schema, [(r.folder, r.part) for r in rows])
