"""Active users over ranges of days, estimated from daily summaries and compared with exact counts."""

from __future__ import annotations

import datetime as dt
import random

from ledgerflow import schemas
from ledgerflow.plans import rolling

START = dt.date(2024, 1, 1)


def made_up(spark, golden, days=60, seed=2):
    """Deposits of busy and quiet days, some of them repeated, and the users of each day."""
    chance, facts, active = random.Random(seed), [], {}
    for n in range(days):
        day = START + dt.timedelta(days=n)
        users = {f"u{int(chance.paretovariate(0.4))}" for _ in range(0 if n % 9 == 4 else 10 ** chance.randint(0, 3))} | ({""} if n == 3 else set())
        if users:
            active[day] = users
        facts += [(n, dt.datetime.combine(day, dt.time(23, 59, 59, 999_999)), u, 1.0, "mxn", "complete") for u in users for _ in (1, 2)]
    facts += [(1, dt.datetime(2024, 1, 5), None, 1.0, "mxn", "complete"), (1, dt.datetime(2024, 1, 5), "zero", 0.0, "mxn", "complete")]
    deposit = spark.createDataFrame(facts, schemas.DEPOSIT)
    return golden.replace(deposit=deposit, withdrawals=golden.withdrawals.limit(0)), active


def exact(active, start, end):
    return len(set().union(*[users for day, users in active.items() if start <= day <= end]))


def close(estimate, count):
    return abs(estimate - count) <= 0.05 * count


def test_ranges_are_answered_from_stored_summaries(spark, golden, tmp_path):
    tables, active = made_up(spark, golden)
    store, end = rolling.summary_store(spark, str(tmp_path)), START + dt.timedelta(days=59)
    rolling.store_summaries(store, tables, START, end)
    found = rolling.rolling_active_users(store).collect()
    assert {r.date for r in found} == set(active)
    for r in found:
        for n in (1, 7, 30):
            assert close(r[f"active_{n}"], exact(active, r.date - dt.timedelta(days=n - 1), r.date)), (r, n)
    assert close(rolling.active_in_range(store, START, end), exact(active, START, end))
    assert rolling.active_in_range(store, dt.date(1999, 1, 1), dt.date(1999, 2, 1)) == 0

    # Late rows replace the summary of their own day alone.
    day = START + dt.timedelta(days=4)
    late = spark.createDataFrame([(1, dt.datetime(2024, 1, 5), f"late{i}", 1.0, "mxn", "complete") for i in range(5)], schemas.DEPOSIT)
    rolling.replace_summaries(store, tables.replace(deposit=late), [day])
    assert rolling.active_in_range(store, day, day) == 5
    assert close(rolling.active_in_range(store, START, day), exact(active, START, day) + 5)
