"""Column expressions shared by every job: actions, days, buckets and ratios.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 15 * 60


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- actions -----------------------------------------------------------------
# An action counts only when it is exactly 'view' or 'like'; 'Like', 'VIEW',
# 'view ' and other values are ignored, never normalised.


def is_view(action="action") -> Column:
    return col(action) == F.lit("view")


def is_like(action="action") -> Column:
    return col(action) == F.lit("like")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def views(post_required: bool = True) -> Column:
    cond = is_view()
    if post_required:
        cond = cond & F.col("post_id").isNotNull()
    return count_where(cond)


def likes(post_required: bool = True) -> Column:
    cond = is_like()
    if post_required:
        cond = cond & F.col("post_id").isNotNull()
    return count_where(cond)


# --- arithmetic --------------------------------------------------------------


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num, den) -> Column:
    """``100 * num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def pct_change(current, previous) -> Column:
    """``100 * (current / previous - 1)``, NULL when undefined."""
    return (ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)


def round2(c) -> Column:
    """Round half-even to two places."""
    return F.bround(col(c), 2)


# --- dates and times ---------------------------------------------------------


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    """Parse a UTC timestamp given as text, date or datetime (kept naive)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("T", " ")).replace(tzinfo=None)


def ts_lit(value) -> Column:
    """A timestamp literal read in the session time zone (UTC)."""
    return F.lit(as_timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def day(c="time") -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(col(c))


def time_between_days(first_day, last_day, c="time") -> Column:
    """Rows whose UTC day lies in ``[first_day, last_day]``; a bound of None is open.

    Written as a half-open range on the raw timestamp so that Parquet row
    groups outside the range are skipped by the scan.
    """
    within = col(c).isNotNull()
    if first_day is not None:
        within &= col(c) >= ts_lit(as_date(first_day))
    if last_day is not None:
        within &= col(c) < ts_lit(as_date(last_day) + dt.timedelta(days=1))
    return within


def time_before(as_of, c="time") -> Column:
    return col(c) < ts_lit(as_of)


def bucket_start(c="time") -> Column:
    """Start of the 15-minute UTC bucket holding the timestamp."""
    secs = F.unix_micros(col(c))
    return F.timestamp_micros(
        F.floor(secs / F.lit(BUCKET_SECONDS * 1_000_000)) * F.lit(BUCKET_SECONDS * 1_000_000)
    )


def hm(c="ts") -> Column:
    return F.date_format(col(c), "HH:mm")


def day_offset(as_of, days: int) -> dt.date:
    """The UTC day ``days`` after the day of ``as_of`` (negative for before)."""
    return as_timestamp(as_of).date() + dt.timedelta(days=days)
