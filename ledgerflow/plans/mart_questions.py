"""The business questions answered from stored marts instead of raw facts.

Once the marts are stored, each question is a small scan of one mart with
partition pruning on ``date``, instead of a rescan of the transaction and
event history. Questions about history (who never deposited, who deposited
more than n times) need ``movement_stats`` stored for all history up to the
day asked about; the others need only the days they cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.calendar import fill_days
from ledgerflow.plans.store import MartStore


def active_users(store: MartStore, start: dt.date, end: dt.date) -> DataFrame:
    """Per day of the range: users labelled ACTIVE in ``user_status``."""
    per_day = (
        store.read("user_status", start, end)
        .groupBy("date")
        .agg(F.count_if(F.col("status") == F.lit("ACTIVE")).alias("active_users"))
    )
    return fill_days(per_day, start, end, {"active_users": 0})


def users_without_deposit(store: MartStore, users: DataFrame) -> DataFrame:
    """Users with no deposit in the stored ``movement_stats`` (which must hold all history)."""
    depositors = (
        store.read("movement_stats")
        .where((F.col("num_dp") > 0) | (F.col("total_amount_dp") > 0))
        .select("user_id")
        .distinct()
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return known.join(depositors, "user_id", "left_anti")


def frequent_depositors(store: MartStore, day: dt.date, n: int = 5) -> DataFrame:
    """Users with more than ``n`` deposits through ``day``, from stored ``movement_stats``."""
    return (
        store.read("movement_stats", None, day)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("num_dp").alias("num_deposits"))
        .where(F.col("num_deposits") > n)
    )


def last_login(store: MartStore, day: dt.date) -> DataFrame:
    """Each user's latest login as of ``day``: one partition of ``login_stats``."""
    return store.read("login_stats", day, day).select("user_id", "last_login")


def logins_between(store: MartStore, start: dt.date, end: dt.date) -> DataFrame:
    """Each user's logins in the range, summed from ``login_stats``."""
    return (
        store.read("login_stats", start, end)
        .groupBy("user_id")
        .agg(F.sum("num_login").alias("num_login"))
    )


def currencies_moved(store: MartStore, day: dt.date, side: str) -> DataFrame:
    """Currencies with a deposit (``side='dp'``) or withdrawal (``'wd'``) on ``day``."""
    moved = (F.col(f"num_{side}_total") > 0) | (F.col(f"amount_{side}_total") > 0)
    return (
        store.read("currency_balance", day, day)
        .agg(F.count_if(moved).alias("num_currencies"))
        .select(F.lit(day).alias("date"), "num_currencies")
    )


def amount_deposited(store: MartStore, currency: str, day: dt.date) -> DataFrame:
    """Amount deposited in ``currency`` on ``day``, from ``currency_balance``."""
    return (
        store.read("currency_balance", day, day)
        .where(F.col("currency") == F.lit(currency))
        .agg(F.coalesce(F.sum("amount_dp_total"), F.lit(0.0)).alias("amount"))
        .select(F.lit(currency).alias("currency"), F.lit(day).alias("date"), "amount")
    )


def daily_answers(store: MartStore, start: dt.date, end: dt.date, currency: str) -> DataFrame:
    """Per day: active users, currencies moved each way and the amount deposited in ``currency``."""
    def moved(side: str) -> F.Column:
        return F.count_if((F.col(f"num_{side}_total") > 0) | (F.col(f"amount_{side}_total") > 0))

    asked = F.when(F.col("currency") == F.lit(currency), F.col("amount_dp_total"))
    flows = store.read("currency_balance", start, end).groupBy("date").agg(
        moved("dp").alias("currencies_deposited"),
        moved("wd").alias("currencies_withdrawn"),
        F.coalesce(F.sum(asked), F.lit(0.0)).alias("amount_deposited"),
    )
    zeros = {"currencies_deposited": 0, "currencies_withdrawn": 0, "amount_deposited": 0.0}
    return active_users(store, start, end).join(fill_days(flows, start, end, zeros), "date")


def user_answers(store: MartStore, start: dt.date, end: dt.date, n: int = 5) -> DataFrame:
    """Per user: deposits so far, latest login and logins in the range.

    Needs ``movement_stats`` for all history through ``end`` and ``login_stats`` for the range.
    """
    deposited = (F.col("num_dp") > 0) | (F.col("total_amount_dp") > 0)
    deposits = store.read("movement_stats", None, end).groupBy("user_id").agg(
        F.bool_or(deposited).alias("has_deposited"), F.sum("num_dp").alias("num_deposits")
    )
    users = last_login(store, end).join(logins_between(store, start, end), "user_id").join(deposits, "user_id", "left")
    count = F.coalesce("num_deposits", F.lit(0))
    return users.select(
        "user_id", F.coalesce("has_deposited", F.lit(False)).alias("has_deposited"), count.alias("num_deposits"),
        (count > n).alias("frequent"), "last_login", "num_login",
    )
