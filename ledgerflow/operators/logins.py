"""Logins: daily counts and the latest login as of each day's end.

A login is a ``user_events`` row named exactly ``login``, with a timestamp.
Exact repeats count once: logins are counted by distinct id and the latest one is a
maximum, so repeats need no removal beforehand. ``last_login`` on a day covers that day and all
earlier history, including history before the range being built: it is the
larger of a per-user seed (latest login before the range) and a running
maximum over the range's days. This replaces a rescan of the whole history
for every day with one scan and one per-user window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_of, is_login, on_days
from ledgerflow.operators.dense import densify


def logins(events: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Login rows, repeats included, whose day is in ``[start, end]`` (open bounds allowed)."""
    return events.where(is_login() & on_days(start, end))


def daily_logins(events: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Per (user_id, date): distinct non-NULL login ids and the day's latest login."""
    return (
        logins(events, start, end)
        .select("user_id", day_of().alias("date"), "id", "event_timestamp")
        .repartition("user_id", "date")
        .groupBy("user_id", "date")
        .agg(
            F.count_distinct("id").alias("num_login"),
            F.max("event_timestamp").alias("day_last_login"),
        )
    )


def last_login_before(events: DataFrame, day: dt.date, since: dt.date | None = None) -> DataFrame:
    """Per user, the latest login on a day before ``day`` (all earlier history, or from ``since`` on)."""
    return (
        logins(events, since, day - dt.timedelta(days=1))
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("seed_login"))
    )


def last_login_as_of(events: DataFrame, users: DataFrame, day: dt.date) -> DataFrame:
    """Every user's latest login whose day is on or before ``day``; NULL if none."""
    latest = (
        logins(events, None, day).groupBy("user_id").agg(F.max("event_timestamp").alias("last_login"))
    )
    return users.join(latest, "user_id", "left").select("user_id", "last_login")


def login_stats(
    events: DataFrame,
    users: DataFrame,
    start: dt.date,
    end: dt.date,
    partitions: int | None = None,
    other_daily: DataFrame | None = None,
    other_defaults: dict[str, object] | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """One row per (user, date) of ``[start, end]``: the day's logins and ``last_login``.

    ``other_daily`` optionally holds further per-(user_id, date) measures that
    are generated on the same dense rows (with ``other_defaults`` for missing
    days), so a wide per-user table needs one dense expansion, not a join of two.
    ``before`` gives each user's latest login before the range, if it is known already.
    """
    daily = daily_logins(events, start, end)
    defaults: dict[str, object] = {"num_login": 0, "day_last_login": None}
    if other_daily is not None:
        daily = daily.join(other_daily, ["user_id", "date"], "full")
        defaults.update(other_defaults or {})
    before = last_login_before(events, start) if before is None else before
    seeded_users = users.join(before, "user_id", "left")
    seeded = densify(seeded_users, "user_id", daily, start, end, defaults, partitions)
    running = Window.partitionBy("user_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last = F.greatest(F.col("seed_login"), F.max("day_last_login").over(running))
    extra = [c for c in defaults if c not in ("num_login", "day_last_login")]
    return seeded.select("user_id", "date", *extra, "num_login", last.alias("last_login"))
