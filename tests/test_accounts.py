"""Account analytics and mart answers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import GOLDEN_END, GOLDEN_START, D, rows, ts

from ledgerflow import schemas
from ledgerflow.plans import accounts, mart_questions, pipeline
from ledgerflow.plans.store import MartStore


def test_running_balance(golden):
    got = rows(accounts.running_balance(golden.deposit, golden.withdrawals))
    assert got == [
        ("u1", "btc", D(2020, 1, 2), 0.5, 0.0, 0.5),
        ("u1", "mxn", D(2020, 1, 1), 7.0, 0.0, 7.0),
        ("u1", "mxn", D(2020, 1, 2), 157.0, 30.0, 127.0),
        ("u1", "mxn", D(2020, 1, 4), 160.0, 30.0, 130.0),
        ("u2", "usd", D(2020, 1, 2), 0.0, 20.0, -20.0),
    ]


def test_currency_mix_counts_null_users_in_the_total(golden):
    got = rows(accounts.currency_mix(golden.deposit, D(2020, 1, 2), D(2020, 1, 2)))
    assert got == [("u1", "btc", 0.5, 1.0), ("u1", "mxn", 150.0, pytest.approx(150 / 158))]


def test_hot_accounts_rank_ties_by_name_and_null_last(golden):
    got = rows(accounts.hot_accounts(golden, 2).where("date = '2020-01-02' and table_name <> 'user_events'"))
    assert got == [
        ("deposit", D(2020, 1, 2), 1, "u1", 3, 3 / 7),
        ("deposit", D(2020, 1, 2), 2, "u3", 3, 3 / 7),
        ("withdrawals", D(2020, 1, 2), 1, "u1", 1, 1 / 3),
        ("withdrawals", D(2020, 1, 2), 2, "u2", 1, 1 / 3),
    ]


def test_monthly_retention(spark, golden):
    later = [(20, ts("2020-03-05 00:00:00"), "u1", 1.0, "mxn", "x"), (21, ts("2020-02-01 00:00:00"), "u4", 1.0, "mxn", "x"), (22, ts("2020-03-01 00:00:00"), "gone", 1.0, "mxn", "x")]
    tables = golden.replace(deposit=golden.deposit.union(spark.createDataFrame(later, schemas.DEPOSIT)))
    jan, feb, mar = D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)
    assert rows(accounts.monthly_retention(tables)) == [(jan, jan, 2, 2), (jan, feb, 2, 0), (jan, mar, 2, 1), (feb, feb, 1, 1), (feb, mar, 1, 0)]


def test_withdrawal_last_login(spark, golden):
    got = {(r.id, r.user_id): (r.last_login, r.seconds_since_login) for r in accounts.withdrawal_last_login(golden.withdrawals, golden.user_events).collect()}
    assert got == {
        (1, "u1"): (ts("2020-01-02 09:00:00"), 6 * 3600),
        (2, "u2"): (ts("2019-12-31 08:00:00"), 2 * 86400 + 8 * 3600),
        (3, None): (None, None),
    }


def test_withdrawal_last_login_of_a_busy_account(spark):
    chance = random.Random(5)
    moment = lambda: ts("2024-03-30 22:00:00") + dt.timedelta(minutes=10 * chance.randrange(300), microseconds=chance.choice([0, 999_999]))
    logins = [(i, moment(), chance.choice(["hot", "hot", "cold"]), chance.choice(["login", "login", "LOGIN"])) for i in range(60)]
    paid = [(i, moment(), chance.choice(["hot", "cold", "none"]), 1.0, "app", "mxn", "complete") for i in range(300)]
    got = accounts.withdrawal_last_login(spark.createDataFrame(paid, schemas.WITHDRAWALS), spark.createDataFrame(logins, schemas.USER_EVENTS))
    want = {}
    for i, at, user, *_ in paid:
        last = max((t for _, t, u, name in logins if u == user and name == "login" and t <= at), default=None)
        want[i] = last, None if last is None else (at - last) // dt.timedelta(seconds=1)
    assert {r.id: (r.last_login, r.seconds_since_login) for r in got.collect()} == want


def test_withdrawal_last_login_of_odd_rows(spark):
    noon, later = ts("2024-03-10 12:00:00"), ts("2024-03-10 12:30:00")
    paid = [(1, noon, "u1", 5.0, "app", "mxn", "complete")] * 2  # a copy counts once
    paid += [(1, noon, "u1", 5.0, "web", "mxn", "complete"), (2, noon, None, 5.0, "app", None, None), (None, later, "u1", 5.0, None, None, None)]
    paid += [(3, None, "u1", 5.0, "app", "mxn", "complete"), (4, noon, "u1", float("nan"), "app", "mxn", "complete"), (5, noon, "u1", None, "app", "mxn", "complete")]
    logins = [(1, ts("2024-03-09 23:00:00"), "u1", "login")] * 2 + [(2, ts("2024-03-10 12:10:00"), "u1", "login"), (3, noon, None, "login"), (4, None, "u1", "login"), (5, noon, "u1", None)]
    got = accounts.withdrawal_last_login(spark.createDataFrame(paid, schemas.WITHDRAWALS), spark.createDataFrame(logins, schemas.USER_EVENTS))
    assert rows(got.select("id", "user_id", "last_login", "seconds_since_login")) == [
        (None, "u1", ts("2024-03-10 12:10:00"), 1200), (1, "u1", ts("2024-03-09 23:00:00"), 46800),
        (1, "u1", ts("2024-03-09 23:00:00"), 46800), (2, None, None, None),
    ]


def test_answers_from_stored_marts(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path / "marts"))
    pipeline.build_range(store, golden, GOLDEN_START, GOLDEN_END)
    assert rows(mart_questions.daily_answers(store, GOLDEN_START, GOLDEN_END, "mxn")) == [
        (D(2020, 1, 2), 2, 2, 2, 158.0), (D(2020, 1, 3), 0, 0, 0, 0.0), (D(2020, 1, 4), 1, 1, 0, 3.0),
    ]
    store = MartStore(spark, str(tmp_path / "history"))
    pipeline.build_mart(store, golden, "movement_stats", D(2020, 1, 1), GOLDEN_END)
    pipeline.build_mart(store, golden, "login_stats", GOLDEN_START, GOLDEN_END)
    assert rows(mart_questions.user_answers(store, GOLDEN_START, GOLDEN_END, 5)) == [
        ("u1", True, 6, True, dt.datetime(2020, 1, 2, 21), 2), ("u2", False, 0, False, dt.datetime(2019, 12, 31, 8), 0),
        ("u3", False, 0, False, dt.datetime(2020, 1, 3, 11), 1), ("u4", False, 0, False, None, 0),
    ]
