"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; NULL for anything else (never raises)."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0 (the zero-division rule)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def is_binary_label(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & c.isin(0, 1)


def is_valid_score(c: str | Column) -> Column:
    """Score that can be evaluated: not NULL, not NaN and within [0, 1]."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0.0) & (c <= 1.0)


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def days_since_midnight_utc(ts: str | Column, day: str | Column) -> Column:
    """Fractional days from midnight UTC of ``day`` (a date) to instant ``ts``."""
    start = F.unix_date(col(day)).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(col(ts)) - start).cast("double") / F.lit(float(MICROS_PER_DAY))


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def join_on_keys(left, right, keys: list[str], how: str = "inner"):
    """Join two frames on ``keys`` where NULL matches NULL (a NULL group is a group).

    The result has one copy of each key column, taken from the left side.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"_rkey{i}") for i, k in enumerate(keys)],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"_rkey{i}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_rkey{i}" for i in range(len(keys))])
