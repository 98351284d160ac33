"""Snapshot ingestion: schema check, row rules, quarantine and the current table.

The raw snapshot table is delivered repeatedly: exact re-deliveries, restatements
with a later ``loaded_at`` and dirty rows all occur.  The jobs here

* check the delivered schema against the column catalog (fail fast),
* tag every row with the first row rule it breaks (quarantine) or keep it (clean),
* reduce clean rows to the *current table*: one row per employee, the clean row
  with the greatest ``loaded_at``.

The current table is an aggregation with a partial (map-side) step, so a key that
holds a large share of all rows is combined before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import iso_date
from churnscope.sources.tables import ROLES, Roles

CATALOG_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}

# Row rules in the order they are checked; the first failure names the row's quarantine reason.
RULE_SNAPSHOT_DATE = "invalid_snapshot_date"
RULE_TARGET = "invalid_target"
RULE_RANGE = "out_of_range"


class SchemaError(ValueError):
    """The delivered table does not match the column catalog."""


@dataclass(frozen=True)
class CatalogSpec:
    """What the column catalog asks of a delivery."""

    types: dict[str, str]
    required: list[str]
    ranges: dict[str, tuple[float | None, float | None]]


def catalog_spec(catalog: DataFrame) -> CatalogSpec:
    """Collect the column catalog (a small, fixed control table) to the driver."""
    rows = catalog.select("column_name", "data_type", "required", "min_value", "max_value").collect()
    types = {r.column_name: r.data_type for r in rows}
    required = [r.column_name for r in rows if r.required]
    ranges = {
        r.column_name: (r.min_value, r.max_value)
        for r in rows
        if r.min_value is not None or r.max_value is not None
    }
    return CatalogSpec(types=types, required=required, ranges=ranges)


def check_schema(raw: DataFrame, spec: CatalogSpec) -> None:
    """Raise ``SchemaError`` if a required column is missing or a catalog column has another type."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    missing = [c for c in spec.required if c not in fields]
    if missing:
        raise SchemaError(f"required columns missing: {missing}")
    wrong = []
    for name, type_name in spec.types.items():
        expected = CATALOG_TYPES.get(type_name)
        if name in fields and expected is not None and fields[name] != expected:
            if not (type_name == "timestamp" and isinstance(fields[name], T.TimestampNTZType)):
                wrong.append((name, type_name, fields[name].simpleString()))
    if wrong:
        raise SchemaError(f"columns with the wrong type: {wrong}")


def _out_of_range(c: Column, lo: float | None, hi: float | None) -> Column:
    bad = c.isNull() | F.isnan(c.cast("double"))
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return bad


def failed_rule(ranges: dict[str, tuple[float | None, float | None]], roles: Roles = ROLES) -> Column:
    """Name of the first row rule a raw row breaks, NULL for a clean row.

    A NULL target passes; a target other than 0 or 1 fails.  A range column that is
    NULL, NaN or outside its inclusive range fails.
    """
    target = F.col(roles.target)
    expr = F.when(iso_date(roles.date).isNull(), F.lit(RULE_SNAPSHOT_DATE)).when(
        target.isNotNull() & ~target.isin(0, 1), F.lit(RULE_TARGET)
    )
    for name, (lo, hi) in ranges.items():
        expr = expr.when(_out_of_range(F.col(name), lo, hi), F.lit(f"{RULE_RANGE}:{name}"))
    return expr


def with_parsed_date(df: DataFrame, roles: Roles = ROLES) -> DataFrame:
    return df.withColumn(roles.date, iso_date(roles.date))


@dataclass
class LoadResult:
    clean: DataFrame
    quarantine: DataFrame


def split_delivery(raw: DataFrame, spec: CatalogSpec, roles: Roles = ROLES) -> LoadResult:
    """Split raw rows into distinct clean rows and every quarantined row.

    Clean rows keep all values, with the snapshot date parsed to a date; exact
    re-deliveries (same id and ``loaded_at``) are kept once.  Quarantined rows keep
    their raw values plus ``failed_rule``.  Clean plus quarantined covers every input row.
    """
    check_schema(raw, spec)
    columns = raw.columns
    tagged = raw.withColumn("failed_rule", failed_rule(spec.ranges, roles))
    clean = (
        tagged.filter(F.col("failed_rule").isNull())
        .select(*columns)
        .dropDuplicates([roles.id, roles.loaded_at])
    )
    clean = with_parsed_date(clean, roles)
    quarantine = tagged.filter(F.col("failed_rule").isNotNull())
    return LoadResult(clean=clean, quarantine=quarantine)


def clean_rows(raw: DataFrame, spec: CatalogSpec, roles: Roles = ROLES) -> DataFrame:
    """Clean rows without the de-duplication step, for callers that aggregate anyway."""
    check_schema(raw, spec)
    return with_parsed_date(raw.filter(failed_rule(spec.ranges, roles).isNull()), roles)


def latest_per_key(rows: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """One row per id: the row with the greatest ``loaded_at``.

    Rows equal in id and ``loaded_at`` are copies, so the winner is unique.  Every
    column is an aggregate of its own: the planner drops those that a query does not
    use, and the scan then skips them.  Duplicates of a hot id collapse map-side.
    """
    latest = [F.max_by(c, roles.loaded_at).alias(c) for c in rows.columns if c != roles.id]
    return rows.groupBy(roles.id).agg(*latest).select(*rows.columns)


def current_snapshots(raw: DataFrame, spec: CatalogSpec, roles: Roles = ROLES) -> DataFrame:
    """The current table: per id, the clean row with the greatest ``loaded_at``."""
    return latest_per_key(clean_rows(raw, spec, roles), roles)


def merge_current(current: DataFrame | None, batch_clean: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Merge clean rows into a current table; a row is replaced only by a later clean row.

    Merging is idempotent and order-free: the result is the latest row per id over
    the union, so re-running a batch or merging batches in any order gives the same table.
    """
    rows = batch_clean if current is None else current.unionByName(batch_clean.select(*current.columns))
    return latest_per_key(rows, roles)
