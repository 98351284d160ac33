"""Scored rows: the prediction log reduced to one evaluable score per run and employee.

The log repeats predictions (same ``prediction_id``), rescoring writes several
scores for one employee, and some scores are NULL, NaN or outside [0, 1].  The
*scored rows* of a run are:

1. per ``(run_id, employee_id)`` the prediction with the latest ``scored_at``
   (then the highest ``prediction_id``) -- copies of one prediction tie exactly;
2. joined on the exact employee id to the current snapshot table;
3. kept when the target is 0 or 1 and the score is a number in [0, 1].

Step 1 is a hash aggregate (partial, then final) so repeats collapse before the
shuffle; step 2 is an equi-join on the employee id that adaptive execution may
turn into a broadcast join when the current table turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import is_binary_label, is_valid_score
from churnscope.sources.tables import CATEGORICAL_COLUMNS, ROLES, Roles

SCORED_COLUMNS = ["run_id", "employee_id", "snapshot_date", "label", "score"]


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per ``prediction_id`` (rows sharing an id are copies)."""
    return predictions.dropDuplicates(["prediction_id"])



def latest_order_key() -> F.Column:
    """One sortable number for (``scored_at``, ``prediction_id``): later first, then higher id.

    ``unix_micros * 10^20 + (prediction_id + 2^63)`` fits a DECIMAL(38, 0), so the
    latest score per key is a ``max_by`` over fixed-width buffers (a hash aggregate
    with a partial step) instead of a sort-based aggregate over structs.
    """
    from decimal import Decimal

    micros = F.unix_micros("scored_at").cast("decimal(38,0)")
    shifted = F.col("prediction_id").cast("decimal(38,0)") + F.lit(Decimal(2**63)).cast("decimal(38,0)")
    return (micros * F.lit(Decimal(10**20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def latest_scores(predictions: DataFrame) -> DataFrame:
    """Per run and employee, the score with the latest ``scored_at``, then the highest id."""
    return predictions.groupBy("run_id", "employee_id").agg(F.max_by("score", latest_order_key()).alias("score"))


def scored_rows(
    predictions: DataFrame,
    current: DataFrame,
    context_columns: list[str] | None = None,
    roles: Roles = ROLES,
) -> DataFrame:
    """Evaluable scored rows: ``run_id, employee_id, snapshot_date, label, score`` plus context.

    ``context_columns`` (default: the categorical columns) are copied from the current
    snapshot unchanged; column pruning drops them when a query does not use them.
    """
    context = CATEGORICAL_COLUMNS if context_columns is None else context_columns
    snaps = current.select(
        F.col(roles.id).alias("employee_id"),
        F.col(roles.date).alias("snapshot_date"),
        F.col(roles.target).alias("label"),
        *[F.col(c) for c in context],
    )
    joined = latest_scores(predictions).join(snaps, "employee_id", "inner")
    return joined.filter(is_binary_label("label") & is_valid_score("score")).select(
        *SCORED_COLUMNS, *context
    )


def with_thresholds(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each run's frozen ``operating_threshold``.

    The run table is a small control table; the planner broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return scored.join(runs.select("run_id", "operating_threshold"), "run_id", "inner")
