"""Equal-count bins, risk bands, cumulative gains and top-fraction capture.

Rows are ranked per group by score (descending for risk bands, ascending for
calibration bins), ties broken by the row id ascending in both directions.  With
0-based position ``i``, ``N`` rows and ``b = min(bins, N)`` the bin is
``(i * b) div N + 1``: sizes differ by at most one and the larger bins are spread
out, unlike ``ntile`` which puts them first.  Positions come from the distributed
rank in :mod:`churnscope.operators.ordering`, never from a window over a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import ratio, ratio_or_zero
from churnscope.operators.ordering import running_totals

DEFAULT_FRACTIONS = (0.05, 0.10, 0.20)


def equal_count_bins(
    scored: DataFrame,
    group_cols: Sequence[str],
    bins: int = 10,
    descending: bool = True,
    id_col: str = "employee_id",
    bin_col: str = "risk_band",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``position`` (0-based), ``group_rows`` and the bin number to every scored row."""
    if int(bins) < 2:
        raise ValueError("bins must be an integer of at least 2")
    ranked = running_totals(
        scored,
        group_cols,
        [("score", not descending), (id_col, True)],
        position="position",
        group_size="group_rows",
        buckets=buckets,
    )
    b = F.least(F.lit(int(bins)).cast("long"), F.col("group_rows"))
    return ranked.withColumn(bin_col, F.floor(F.col("position") * b / F.col("group_rows")).cast("long") + 1)


def risk_bands(banded: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Band table with cumulative columns; band 1 holds the highest scores.

    Input: rows from :func:`equal_count_bins` (descending).  The per-band table is
    small (groups x bins), so the cumulative window over it is cheap.
    """
    group_cols = list(group_cols)
    per_band = banded.groupBy(*group_cols, "risk_band").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("label").alias("attrition_cases"),
        F.avg("score").alias("average_predicted_probability"),
    )
    whole = Window.partitionBy(*group_cols)
    upto = Window.partitionBy(*group_cols).orderBy("risk_band").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n = F.sum("record_count").over(whole)
    p = F.sum("attrition_cases").over(whole)
    cum_n = F.sum("record_count").over(upto)
    cum_p = F.sum("attrition_cases").over(upto)
    t = per_band.select(
        *group_cols, "risk_band", "record_count", "attrition_cases", "average_predicted_probability",
        n.alias("_n"), p.alias("_p"), cum_n.alias("cumulative_record_count"),
        cum_p.alias("cumulative_attrition_cases"),
    )
    overall = ratio(F.col("_p"), F.col("_n"))
    rate = ratio(F.col("attrition_cases"), F.col("record_count"))
    has_pos = F.col("_p") > 0
    cum_pop = ratio(F.col("cumulative_record_count"), F.col("_n"))
    cum_cap = F.when(has_pos, ratio(F.col("cumulative_attrition_cases"), F.col("_p"))).otherwise(0.0)
    return t.select(
        *group_cols,
        "risk_band",
        "record_count",
        "attrition_cases",
        "average_predicted_probability",
        rate.alias("observed_attrition_rate"),
        ratio(F.col("record_count"), F.col("_n")).alias("population_share"),
        F.when(has_pos, ratio(F.col("attrition_cases"), F.col("_p"))).otherwise(0.0).alias(
            "band_attrition_capture_rate"
        ),
        F.when(has_pos, rate / overall).otherwise(0.0).alias("lift"),
        "cumulative_record_count",
        cum_pop.alias("cumulative_population_rate"),
        "cumulative_attrition_cases",
        cum_cap.alias("cumulative_capture_rate"),
        F.when(has_pos, cum_cap / cum_pop).otherwise(0.0).alias("cumulative_lift"),
    )


def cumulative_gains(bands: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return bands.select(
        *group_cols, "risk_band", "cumulative_population_rate", "cumulative_capture_rate",
        "cumulative_lift",
    )


def top_count(n: F.Column, fraction: float) -> F.Column:
    """``max(1, ceil(N * f))`` with the product in double precision."""
    return F.greatest(F.lit(1).cast("long"), F.ceil(n.cast("double") * F.lit(float(fraction))).cast("long"))


def top_risk_groups(
    banded: DataFrame, group_cols: Sequence[str], fractions: Sequence[float] = DEFAULT_FRACTIONS
) -> DataFrame:
    """Capture and lift within the top fractions of each group's ranking.

    Input: rows with ``position`` and ``group_rows`` (score descending).  All
    fractions are evaluated in one grouped aggregate with conditional sums.
    """
    fr = [float(f) for f in fractions]
    for f in fr:
        if not 0.0 < f <= 1.0:
            raise ValueError(f"fraction {f} is not in (0, 1]")
    group_cols = list(group_cols)
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_p")]
    for i, f in enumerate(fr):
        inside = F.col("position") < top_count(F.col("group_rows"), f)
        aggs += [
            F.count_if(inside).alias(f"_k{i}"),
            F.sum(F.when(inside, F.col("label")).otherwise(0)).alias(f"_c{i}"),
            F.sum(F.when(inside, F.col("score")).otherwise(0.0)).alias(f"_s{i}"),
        ]
    per_group = banded.groupBy(*group_cols).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f).alias("requested_top_percentage"),
            F.col(f"_k{i}").alias("record_count"),
            F.col(f"_c{i}").alias("attrition_cases"),
            F.col(f"_s{i}").alias("_score_sum"),
        )
        for i, f in enumerate(fr)
    ])
    long = per_group.select(*group_cols, "_n", "_p", F.inline(rows))
    k, c = F.col("record_count"), F.col("attrition_cases")
    has_pos = F.col("_p") > 0
    observed = ratio(c, k)
    return long.select(
        *group_cols,
        "requested_top_percentage",
        "record_count",
        ratio(k, F.col("_n")).alias("actual_population_rate"),
        "attrition_cases",
        ratio_or_zero(c, F.col("_p")).alias("attrition_capture_rate"),
        observed.alias("observed_attrition_rate"),
        ratio(F.col("_score_sum"), k).alias("average_predicted_probability"),
        F.when(has_pos, observed / ratio(F.col("_p"), F.col("_n"))).otherwise(0.0).alias("lift"),
    )
