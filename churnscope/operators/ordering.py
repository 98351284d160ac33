"""Distributed rank and running totals.

``Window.partitionBy(run).orderBy(score)`` sends a whole run to one task, and a
window without a partition sends the whole table to one task.  Ranks and running
sums are built here in three steps instead:

1. Write the input once to the shared folder, range-partitioned on the composite
   sort key (group keys, then order keys).  The number of a row's range partition
   is stored with it as its *bucket*, so later steps and retried tasks all see the
   same buckets.
2. Total each ``(group, bucket)``; this table has at most groups x buckets rows.
   A small window over it gives every bucket the totals of the earlier buckets.
3. Join those offsets back and finish with a window partitioned by
   ``(group, bucket)``: each task sorts one bucket only.

Because the order keys are part of the range key, a group whose rows all share
one score (a constant scorer) still spreads over many buckets.  The number of
buckets is that of Spark's shuffle partitions, which adaptive execution merges up
to its advisory size; it affects balance, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import delete_at_exit, new_job_dir

OrderKey = tuple[str, bool]  # (column name, ascending)

BUCKET = "_bucket"


def _sort_order(keys: Sequence[OrderKey]) -> list:
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys]


def bucketize(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[OrderKey],
    buckets: int | None = None,
) -> DataFrame:
    """``df`` written once, with ``_bucket``: its range of the composite key (group keys, then ``order``).

    The written copy is deleted when the application ends.
    """
    keys = _sort_order([(g, True) for g in group_cols] + list(order))
    ranged = df.repartitionByRange(buckets, *keys) if buckets else df.repartitionByRange(*keys)
    bucketed = ranged.withColumn(BUCKET, F.spark_partition_id())
    path = new_job_dir(df.sparkSession, "ranked-input")
    bucketed.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(bucketed.schema).parquet(path)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[OrderKey],
    value_cols: Sequence[str] = (),
    *,
    position: str | None = "position",
    group_size: str | None = None,
    totals: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` of ``value_cols`` within each group.

    ``order`` must be a total order within a group (add a unique key as the last
    order column).  ``position`` (0-based rank) and ``group_size`` are added when
    named; ``totals`` adds the group sums ``total_<v>``.  NULL group keys form their
    own group.
    """
    group_cols = list(group_cols)
    bucketed = bucketize(df, group_cols, order, buckets)
    part = group_cols + [BUCKET]

    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(v).alias(f"_s_{v}") for v in value_cols]
    per_bucket = bucketed.groupBy(*part).agg(*aggs)
    before = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = per_bucket.select(
        *part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_n").over(whole).alias("_group_n"),
        *[F.coalesce(F.sum(f"_s_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_s_{v}").over(whole).alias(f"_tot_{v}") for v in value_cols],
    )
    # rename the keys on the small side so the join never depends on lineage-based column resolution
    renamed = offsets.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(part)],
        *[F.col(c) for c in ["_off_n", "_group_n"] + [f"_off_{v}" for v in value_cols]
          + [f"_tot_{v}" for v in value_cols]],
    )
    cond = None
    for i, k in enumerate(part):
        term = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        cond = term if cond is None else cond & term
    joined = bucketed.join(renamed, cond, "inner").drop(*[f"_key{i}" for i in range(len(part))])

    w = Window.partitionBy(*[F.col(c) for c in part]).orderBy(*_sort_order(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    if position is not None:
        out = out.withColumn(position, F.col("_off_n") + F.row_number().over(w) - 1)
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.col(f"_off_{v}") + F.sum(v).over(running))
    if group_size is not None:
        out = out.withColumn(group_size, F.col("_group_n"))
    if totals:
        for v in value_cols:
            out = out.withColumn(f"total_{v}", F.col(f"_tot_{v}"))
    drop = [BUCKET, "_off_n", "_group_n"] + [f"_off_{v}" for v in value_cols]
    drop += [f"_tot_{v}" for v in value_cols]
    return out.drop(*drop)
