"""Plan shape and invariants of the marts over the sf0.01 tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import logins, quality
from ledgerflow.plans import accounts, questions
from ledgerflow.plans.marts import MartPlan
from ledgerflow.sources.tables import BaseTables

START, END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def plan(spark, data_dir):
    return MartPlan(BaseTables.read(spark, os.path.join(data_dir, "sf0.01")), START, END).sized()


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "mart", ["movement_stats", "user_balance", "currency_balance", "login_stats", "user_status", "user_day_profile"]
)
def test_no_cross_join_no_python(plan, mart):
    text = physical(getattr(plan, mart)())
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text, (mart, banned)


def test_dense_rows_are_not_shuffled(plan):
    text = physical(plan.login_stats())
    # Everything above the explode runs without another exchange.
    above_generate = text.split("Generate")[0]
    assert "Exchange" not in above_generate


def test_dates_pushed_to_scan(plan):
    text = physical(plan.movement_stats())
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp,2024-03-01T00:00)" in text


def test_balances_add_up(plan):
    ms = plan.movement_stats().where(F.col("user_id").isNotNull())
    known = plan.users()
    ms_known = ms.join(known, "user_id", "left_semi").agg(F.sum("num_dp"), F.sum("num_wd")).collect()[0]
    ub = plan.user_balance().agg(F.sum("num_dp_total"), F.sum("num_wd_total")).collect()[0]
    assert tuple(ms_known) == tuple(ub)
    all_ms = plan.movement_stats().where(F.col("currency").isNotNull()).agg(F.sum("num_dp"), F.sum("num_wd")).collect()[0]
    cb = plan.currency_balance().agg(F.sum("num_dp_total"), F.sum("num_wd_total")).collect()[0]
    assert tuple(all_ms) == tuple(cb)


def test_dense_sizes_and_monotone_last_login(plan):
    users = plan.users().count()
    ls = plan.login_stats()
    assert ls.count() == users * 31
    rows = ls.where(F.col("last_login").isNotNull()).orderBy("user_id", "date").collect()
    previous = {}
    for r in rows:
        assert r.last_login >= previous.get(r.user_id, r.last_login)
        previous[r.user_id] = r.last_login


def test_active_users_agrees_with_status(plan):
    by_status = {
        r.date: r.n
        for r in plan.user_status().where("status = 'ACTIVE'").groupBy("date").agg(F.count("*").alias("n")).collect()
    }
    for r in questions.active_users(plan.tables, START, END).collect():
        assert r.active_users == by_status.get(r.date, 0)


@pytest.mark.parametrize("mart", ["movement_stats", "user_balance", "currency_balance", "login_stats"])
def test_plan_does_not_grow_with_days(plan, mart):
    one = MartPlan(plan.tables, START, START, plan.dense_partitions)
    month = MartPlan(plan.tables, START, END, plan.dense_partitions)

    def shape(p):
        text = physical(getattr(p, mart)())
        return sum(text.count(op) for op in ("Exchange", "Join", "Aggregate", "Window", "Generate"))

    assert shape(one) == shape(month)


def test_facts_are_shuffled_once(plan):
    tables = plan.tables
    # One shuffle of each side serves the dedup, the counts and the join.
    assert physical(plan.movement_stats()).count("Exchange") == 2
    assert physical(logins.daily_logins(tables.user_events, START, END)).count("Exchange") == 1


def test_retention_reads_no_whole_rows(plan):
    assert "tx_status" not in physical(accounts.monthly_retention(plan.tables))


def test_latest_logins_are_reduced_before_the_shuffle(plan):
    assert physical(logins.last_login_before(plan.tables.user_events, START)).count("Exchange") == 1


def test_key_check_compares_rows_once_dealt_by_key(plan):
    text = physical(quality.primary_key_violations(plan.tables.deposit, "deposit"))
    assert text.count("REPARTITION_BY_COL") == 1


def test_only_rows_of_unknown_users_are_compared(plan):
    text = physical(quality.orphan_references(plan.tables.deposit, plan.tables.users, "deposit"))
    whole_rows = text.index("tx_status")
    assert "LeftSemi" in text[whole_rows:]


def test_payouts_and_logins_are_shuffled_once(spark, plan):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which shuffles are shared
    try:
        text = physical(accounts.withdrawal_last_login(plan.tables.withdrawals, plan.tables.user_events))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Withdrawals, logins, hours with withdrawals, hours to accounts and back.
    assert text.count("Exchange hashpartitioning") == 5 and text.count("ReusedExchange") == 1
