"""Monotone recalibration: scores corrected to the outcome rates they turned out to have.

The correction is the never-decreasing function of the score with the least sum of squared
differences from the labels.  Neighbouring scores whose rates are out of order are pooled into
blocks until all rates rise.  Each range partition pools its own scores first; pooling the blocks
of all partitions afterwards gives the same function.  Rates that rise strictly are different
fractions, so n rows leave far fewer blocks than n, about ``n ** (2 / 3)`` at the very most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.metrics import score_counts
from churnscope.operators.ordering import running_totals
from churnscope.session import ship_package

Block = tuple[float, float, int, int]  # lowest score, highest score, positives, rows


def pooled(blocks: Iterator[Block]) -> list[Block]:
    """Merge blocks, given in score order, until the share of positives rises from each to the next."""
    out: list[Block] = []
    for low, high, positives, rows in blocks:
        while out and out[-1][2] * rows >= positives * out[-1][3]:
            low, _, p, n = out.pop()
            positives, rows = positives + p, rows + n
        out.append((low, high, positives, rows))
    return out


def fit_correction(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The correction of each group as points ``(score, value)``, one or two for each block."""
    ship_package(scored.sparkSession)
    group_cols = list(group_cols)
    counts = score_counts(scored, group_cols).select(
        *group_cols, F.col("score").alias("low"), F.col("score").alias("high"),
        F.col("pos").alias("positives"), (F.col("pos") + F.col("neg")).alias("rows"),
    )
    names = ["low", "high", "positives", "rows"]

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        """One group's rows in any order."""
        ordered = frame.sort_values("low")
        out = pd.DataFrame(pooled(zip(*(ordered[c].tolist() for c in names))), columns=names)
        for i, c in enumerate(group_cols):
            out.insert(i, c, frame[c].iloc[0])
        return out

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, own in frame.groupby(group_cols, dropna=False, sort=False):
                yield merge(own)

    local = counts.repartitionByRange(*group_cols, "low").sortWithinPartitions(*group_cols, "low")
    blocks = local.mapInPandas(each, counts.schema).groupBy(*group_cols).applyInPandas(merge, counts.schema)
    points = F.array_distinct(F.array("low", "high"))
    return blocks.select(*group_cols, F.explode(points).alias("score"), (F.col("positives") / F.col("rows")).alias("value"))


def correct(scores: DataFrame, correction: DataFrame, group_cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the correction at each score, in a straight line between its points and level beyond them.

    A running count of points numbers the last one at or below each score, so the lookup is an
    equi-join however many points there are.  Groups without a correction give no rows.
    """
    group_cols = list(group_cols)
    rows = scores.withColumn("_point", F.lit(0)).withColumn("_value", F.lit(None).cast("double"))
    points = correction.select(*group_cols, "score", F.lit(1).alias("_point"), F.col("value").alias("_value"))
    placed = running_totals(
        rows.unionByName(points, allowMissingColumns=True), group_cols, [("score", True), ("_point", False)], ["_point"], position=None
    )
    known = placed.filter("_point = 1")
    last = known.select(*group_cols, F.col("cum__point").alias("_at"), F.col("score").alias("_s0"), F.col("_value").alias("_v0"))
    following = known.select(*group_cols, (F.col("cum__point") - 1).alias("_at"), F.col("score").alias("_s1"), F.col("_value").alias("_v1"))
    segments = last.join(following, [*group_cols, "_at"], "left")
    found = placed.filter("_point = 0").withColumn("_at", F.greatest("cum__point", F.lit(1))).join(segments, [*group_cols, "_at"])
    line = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("score") - F.col("_s0")) / (F.col("_s1") - F.col("_s0"))
    level = (F.col("score") <= F.col("_s0")) | F.col("_s1").isNull()
    value = F.when(level, F.col("_v0")).otherwise(F.least(line, F.col("_v1")))
    return found.withColumn(out, value).select(*scores.columns, out)
