"""Lazy access to the tables under one base directory, and the derived tables every job shares."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.splits import DEFAULT_SPLITS, SplitBounds, assign_split
from churnscope.sources import predictions as P
from churnscope.sources import snapshots as S
from churnscope.sources.tables import (
    COLUMN_CATALOG, FEATURE_POLICY, PREDICTIONS, RUNS, SNAPSHOTS, read_table,
)


class Inputs:
    """The tables of one base directory plus the current table and scored rows.

    Nothing is computed on construction; every property is a lazy DataFrame
    except the column catalog spec, a small control table read once.
    """

    def __init__(self, spark: SparkSession, base_dir: str, splits: SplitBounds = DEFAULT_SPLITS):
        self.spark = spark
        self.base_dir = base_dir
        self.splits = splits

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def raw_snapshots(self) -> DataFrame:
        return self.table(SNAPSHOTS)

    @cached_property
    def predictions(self) -> DataFrame:
        return self.table(PREDICTIONS)

    @cached_property
    def runs(self) -> DataFrame:
        return self.table(RUNS)

    @cached_property
    def policy(self) -> DataFrame:
        return self.table(FEATURE_POLICY)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table(COLUMN_CATALOG)

    @cached_property
    def spec(self) -> S.CatalogSpec:
        return S.catalog_spec(self.catalog)

    @cached_property
    def current(self) -> DataFrame:
        """One clean row per employee: the latest delivery."""
        return S.current_snapshots(self.raw_snapshots, self.spec)

    @cached_property
    def current_with_split(self) -> DataFrame:
        return assign_split(self.current, "snapshot_date", self.splits)

    def scored(self, context_columns: list[str] | None = None, runs: DataFrame | None = None) -> DataFrame:
        """Scored rows of all runs, or of ``runs`` only.

        The ids of ``runs`` (rows of the small run table) are fetched first, so the scan of the
        prediction log skips what other runs wrote.
        """
        log = self.predictions
        if runs is not None:
            log = log.filter(F.col("run_id").isin([r.run_id for r in runs.select("run_id").collect()]))
        return P.scored_rows(log, self.current, context_columns)

    def scored_with_threshold(
        self, context_columns: list[str] | None = None, runs: DataFrame | None = None
    ) -> DataFrame:
        return P.with_thresholds(self.scored(context_columns, runs), self.runs)

    def runs_where(self, scope: str | None = None, models: list[str] | None = None) -> DataFrame:
        r = self.runs
        if scope is not None:
            r = r.filter(F.col("scope") == scope)
        if models is not None:
            r = r.filter(F.col("model_name").isin(*models))
        return r
