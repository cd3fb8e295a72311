"""Daily and date-range mart jobs over a ``MartStore``.

``backfill`` is the one code path: it builds every mart for an inclusive
range in one plan per mart and replaces exactly the range's partitions. A
daily run is a backfill of one day. The order matters only where one mart
reads another: ``movement_stats`` is written first and read back by the two
balance marts, and ``user_status`` reads the stored ``user_balance``, so no
aggregate is computed twice; independent marts are written concurrently.
The currency dimension is refreshed on every run, so a currency that first
appears later still gets its rows. Mart tables that a run leaves absent
(an empty first ``movement_stats``) are created empty.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.columns import check_range
from ledgerflow.operators import logins, movements, surrogate
from ledgerflow.plans.marts import MartPlan
from ledgerflow.plans.store import MartStore
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import BaseTables


def logins_before(store: MartStore, tables: BaseTables, day: dt.date) -> DataFrame:
    """Each user's latest login before ``day``, as ``user_id, seed_login``.

    Where the events have a table log, the marts keep this as a history with the log entry
    it covers. A run then reads only the days since, and the rows that arrived later for
    earlier days, however late they are. Without a log nothing tells which rows are
    new, so all logins are read.
    """
    events, version, one_day = tables.user_events, tables.events_version, dt.timedelta(days=1)
    if version is None:
        return logins.last_login_before(events, day)
    spark = store.spark

    def covered(of: dt.date) -> int | None:
        return store.read("login_history", of, of).agg(F.max("seen_entry")).first()[0]

    stored = sorted(store.stored_days("login_history", dt.date.min, day - one_day), reverse=True)
    last, seen = next(((d, seen) for d in stored if (seen := covered(d)) is not None), (None, None))
    changes = version.changed_since(spark, seen) if last is not None else None
    if last is None or changes.replaced:
        latest = logins.last_login_before(events, day)
    else:
        parts = [store.read("login_history", last, last).select("user_id", "seed_login"), logins.last_login_before(events, day, last + one_day)]
        if changes.since is not None and changes.since <= last:
            parts.append(logins.last_login_before(version.read(spark, after=seen), last + one_day))
        latest = reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(F.max("seed_login").alias("seed_login"))
    settled = day - one_day
    # Stored first, since the history of the same day may be replaced by it.
    latest = cut_lineage(latest.withColumn("date", F.lit(settled)).withColumn("seen_entry", F.lit(version.entry)))
    store.write_days("login_history", latest, settled, settled)
    return latest.select("user_id", "seed_login")


def build_range(store: MartStore, tables: BaseTables, start: dt.date, end: dt.date) -> None:
    """Build and store the five marts and the currency dimension for ``[start, end]``.

    ``movement_stats`` is written first; the three marts that follow read it
    (or nothing stored) and run as concurrent Spark jobs, ``user_status``
    after the ``user_balance`` it reads.
    """
    check_range(start, end)
    known = store.write_currencies(movements.currencies(tables.deposit, tables.withdrawals))
    plan = MartPlan(tables, start, end).sized()
    store.write_days("movement_stats", plan.movement_stats(), start, end)
    stored_ms = store.read("movement_stats", start, end)

    def balances_and_status() -> None:
        store.write_days("user_balance", plan.user_balance(stored_ms), start, end)
        stored_ub = store.read("user_balance", start, end)
        store.write_days("user_status", plan.user_status(stored_ub), start, end, by_day=True)

    _run_concurrently(
        balances_and_status,
        lambda: store.write_days("currency_balance", plan.currency_balance(stored_ms, known), start, end),
        lambda: store.write_days("login_stats", plan.login_stats(logins_before(store, tables, start)), start, end),
    )
    store.create_missing()


def _run_concurrently(*steps) -> None:
    """Run independent write steps as concurrent jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def build_mart(store: MartStore, tables: BaseTables, mart: str, start: dt.date, end: dt.date) -> DataFrame:
    """Build and store one mart for ``[start, end]``; returns its stored rows of the range.

    Marts derived from ``movement_stats`` compute it within their own plan;
    ``currency_balance`` refreshes the currency dimension first.
    """
    check_range(start, end)
    plan = MartPlan(tables, start, end)
    if mart in ("user_balance", "user_status", "login_stats"):
        plan = plan.sized()
    if mart == "currency_balance":
        known = store.write_currencies(movements.currencies(tables.deposit, tables.withdrawals))
        result = plan.currency_balance(currencies=known)
    else:
        result = getattr(plan, mart)()
    store.write_days(mart, result, start, end)
    return store.read(mart, start, end)


NUMBERED_MOVEMENTS = "movement_stats_numbered"


def movement_side() -> Column:
    """What identifies a movement_stats row beside user, day and currency: null, or its side where one of them is null."""
    known = F.col("user_id").isNotNull() & F.col("currency").isNotNull()
    return F.when(~known, F.when(F.col("total_amount_dp") > 0, "deposit").otherwise("withdrawal"))


def number_movement_stats(
    store: MartStore, tables: BaseTables, start: dt.date, end: dt.date
) -> DataFrame:
    """Store the range's ``movement_stats`` rows with permanent ids; a row keeps its id when its day is rebuilt.

    A registry holds the id of every row that was ever stored. Only the days of the range
    are compared with it; new rows get ids above all others, and a vanished row's id is never
    given away. The registry is written first, so a stopped run is repeated with the same ids.
    """
    check_range(start, end)
    key = ["user_id", "date", "currency", "side"]
    rows = cut_lineage(MartPlan(tables, start, end).movement_stats().withColumn("side", movement_side()))
    known = store.read("movement_ids", start, end).select(*[F.col(c).alias(f"known_{c}") for c in key], "id")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in key])
    new = rows.join(known, same, "left_anti").select(*key)
    top = store.read("movement_ids").agg(F.max("id")).first()[0] or 0
    store.append("movement_ids", cut_lineage(surrogate.with_ids(new, ["user_id", "currency"], start_after=top)))
    known = store.read("movement_ids", start, end).select(*[F.col(c).alias(f"known_{c}") for c in key], "id")
    store.write_days(NUMBERED_MOVEMENTS, rows.join(known, same), start, end)
    return store.read(NUMBERED_MOVEMENTS, start, end)


def build_days(
    store: MartStore,
    tables: BaseTables,
    days: list[dt.date],
    login_days: list[dt.date] | None = None,
    currency_days: list[dt.date] | None = None,
) -> None:
    """Rebuild the marts for a set of days; only those days are written.

    ``login_days`` and ``currency_days`` are the days to rebuild of ``login_stats`` and
    ``currency_balance``, where these differ from the days of the other marts.
    """
    login_days = days if login_days is None else login_days
    currency_days = days if currency_days is None else currency_days
    known = store.write_currencies(movements.currencies(tables.deposit, tables.withdrawals))
    if days:
        plan = MartPlan(tables, min(days), max(days)).sized()
        store.write_day_set("movement_stats", plan.movement_stats(), days)

    def balances_and_status() -> None:
        if days:
            store.write_day_set("user_balance", plan.user_balance(store.read_days("movement_stats", days)), days)
            store.write_day_set("user_status", plan.user_status(store.read_days("user_balance", days)), days, by_day=True)

    def currencies() -> None:
        if currency_days:
            whole = MartPlan(tables, min(currency_days), max(currency_days))
            moved = store.read_days("movement_stats", currency_days)
            store.write_day_set("currency_balance", whole.currency_balance(moved, known), currency_days)

    def login_mart() -> None:
        if login_days:
            store.write_day_set("login_stats", MartPlan(tables, min(login_days), max(login_days)).sized().login_stats(), login_days)

    _run_concurrently(balances_and_status, currencies, login_mart)
    store.create_missing()


def add_users(
    store: MartStore,
    tables: BaseTables,
    new_users: DataFrame,
    start: dt.date,
    end: dt.date,
    built: list[dt.date],
    login_built: list[dt.date],
) -> None:
    """Add the rows of new users to the stored marts of ``[start, end]``.

    Days in ``built`` (for ``login_stats``, ``login_built``) hold them already. The rows
    come beside those stored, so a call must not be repeated; after a failure, rebuild.
    """
    own_events = tables.user_events.join(new_users, "user_id", "left_semi")
    plan = MartPlan(tables.replace(users=new_users, user_events=own_events), start, end).sized()
    own_moves = store.read("movement_stats", start, end).join(new_users, "user_id", "left_semi")
    balance = plan.user_balance(own_moves).where(~F.col("date").isin(built))
    _run_concurrently(
        lambda: store.append("user_balance", balance),
        lambda: store.append("user_status", plan.user_status(balance)),
        lambda: store.append("login_stats", plan.login_stats().where(~F.col("date").isin(login_built))),
    )


def stored_counts(store: MartStore, start: dt.date, end: dt.date) -> DataFrame:
    """Rows stored per (mart, date) over the range, 0 for a day without rows."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [store.day_counts(mart, start, end) for mart in schemas.MARTS],
    )


def backfill(store: MartStore, tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Build every mart for every day of ``[start, end]``; returns the stored row counts."""
    build_range(store, tables, start, end)
    return stored_counts(store, start, end)


def run_day(store: MartStore, tables: BaseTables, day: dt.date) -> DataFrame:
    """The daily job: the five marts for one day. Running a day again replaces it."""
    return backfill(store, tables, day, day)


def scheduled_catchup(
    store: MartStore,
    tables: BaseTables,
    start: dt.date,
    end: dt.date,
    retries: int = 2,
    retry_wait_seconds: float = 5.0,
) -> DataFrame:
    """Run the daily job for each day of the range in date order, one run at a time.

    A failed day is retried before any later day runs; each run reads what
    the earlier runs stored.
    """
    check_range(start, end)
    day = start
    while day <= end:
        for attempt in range(retries + 1):
            try:
                build_range(store, tables, day, day)
                break
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(retry_wait_seconds)
        day += dt.timedelta(days=1)
    return stored_counts(store, start, end)


def _nonzero(mart: str) -> F.Column:
    if mart == "movement_stats":
        return F.lit(True)
    if mart == "user_status":
        return F.col("status") == F.lit(schemas.ACTIVE)
    if mart == "login_stats":
        return F.col("num_login") > 0
    return (F.col("num_dp_total") > 0) | (F.col("num_wd_total") > 0)


def day_summary(store: MartStore, day: dt.date) -> DataFrame:
    """Per mart: rows stored for ``day`` and how many of them record activity."""
    parts = [
        store.read(mart, day, day).agg(
            F.count("*").alias("rows"), F.count_if(_nonzero(mart)).alias("nonzero_rows")
        ).select(F.lit(mart).alias("mart"), "rows", "nonzero_rows")
        for mart in schemas.MARTS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def without_day(tables: BaseTables, day: dt.date) -> BaseTables:
    """The tables with every deposit and withdrawal of ``day`` removed."""
    def drop(tx: DataFrame) -> DataFrame:
        on_day = F.col("event_timestamp").cast("date") == F.lit(day)
        return tx.where(~F.coalesce(on_day, F.lit(False)))

    return tables.replace(deposit=drop(tables.deposit), withdrawals=drop(tables.withdrawals))


def rerun_day(store: MartStore, tables: BaseTables, day: dt.date, corrected: BaseTables | None = None) -> DataFrame:
    """Run a day, then run it again on corrected facts; stale rows must vanish.

    ``corrected`` defaults to the tables with that day's transactions removed.
    """
    build_range(store, tables, day, day)
    build_range(store, corrected if corrected is not None else without_day(tables, day), day, day)
    return day_summary(store, day)
