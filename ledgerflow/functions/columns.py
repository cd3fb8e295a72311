"""Column expressions shared by the marts, the checks and the questions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed down to the Parquet scan where possible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import schemas


def day_of(ts: str | Column = "event_timestamp") -> Column:
    """Calendar day of a zone-less timestamp: the wall-clock date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def ntz_literal(moment: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def on_days(start: dt.date | None, end: dt.date | None, ts: str = "event_timestamp") -> Column:
    """True for timestamps whose day lies in ``[start, end]``; an open bound is ``None``.

    Written as a half-open range on the raw column so that it reaches the
    Parquet scan as pushed filters. A NULL timestamp falls on no day.
    """
    col = F.col(ts)
    cond = col.isNotNull()
    if start is not None:
        cond = cond & (col >= ntz_literal(start))
    if end is not None:
        cond = cond & (col < ntz_literal(end + dt.timedelta(days=1)))
    return cond


def valid_amount(amount: str = "amount") -> Column:
    """Amounts that count: not NULL, not NaN and above zero.

    NaN compares greater than every number in Spark, so it is excluded
    explicitly.
    """
    col = F.col(amount)
    return col.isNotNull() & ~F.isnan(col) & (col > 0)


def is_login(name: str = "event_name") -> Column:
    """Events named exactly ``login``; case and white space matter."""
    return F.col(name) == F.lit(schemas.LOGIN_EVENT)


def zero_if_null(col: str | Column, zero: object = 0) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(zero))


def activity_label(active: Column) -> Column:
    """``ACTIVE`` where ``active`` holds, else ``INACTIVE``."""
    return F.when(active, F.lit(schemas.ACTIVE)).otherwise(F.lit(schemas.INACTIVE))


def day_sequence(start: dt.date, end: dt.date) -> Column:
    """Array of every date from ``start`` to ``end``, inclusive."""
    check_range(start, end)
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def check_range(start: dt.date, end: dt.date) -> None:
    """Reject a range whose start is after its end (``sequence`` would count down)."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
