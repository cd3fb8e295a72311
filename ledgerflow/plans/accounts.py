"""Analytics per account: running balances, shares, retention, payouts and hot accounts.

A valid transaction is as in the marts: dated, with a positive amount, exact repeats
counted once. Facts are reduced to one row per account and day before any window
or join on accounts, so the account with most rows costs a task days, not rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_of, is_login, on_days, valid_amount
from ledgerflow.operators import cleaning
from ledgerflow.sources.tables import BaseTables


def _valid(tx: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return tx.where(on_days(start, end) & valid_amount()).distinct()


def running_balance(deposit: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Deposited, withdrawn and their difference so far, per user, currency and day with movement."""
    def daily(tx: DataFrame, name: str, other: str) -> DataFrame:
        known = _valid(tx).where("user_id is not null and currency is not null")
        per_day = known.groupBy("user_id", "currency", day_of().alias("date")).agg(F.sum("amount").alias(name))
        return per_day.withColumn(other, F.lit(0.0))

    moved = daily(deposit, "dp", "wd").unionByName(daily(withdrawals, "wd", "dp"))
    moved = moved.groupBy("user_id", "currency", "date").agg(F.sum("dp").alias("dp"), F.sum("wd").alias("wd"))
    so_far = Window.partitionBy("user_id", "currency").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = moved.select("user_id", "currency", "date", F.sum("dp").over(so_far).alias("deposited"), F.sum("wd").over(so_far).alias("withdrawn"))
    return totals.withColumn("balance", F.col("deposited") - F.col("withdrawn"))


def currency_mix(deposit: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each user's amount deposited per currency and its share of all deposits in that currency."""
    amounts = _valid(deposit, start, end).where("currency is not null").groupBy("user_id", "currency").agg(F.sum("amount").alias("amount"))
    totals = amounts.groupBy("currency").agg(F.sum("amount").alias("total"))
    shares = amounts.where("user_id is not null").join(totals, "currency")
    return shares.select("user_id", "currency", "amount", (F.col("amount") / F.col("total")).alias("share"))


def hot_accounts(tables: BaseTables, k: int = 10) -> DataFrame:
    """Per table and day, the ``k`` accounts with the most raw rows and their share of all rows."""
    def counts(name: str) -> DataFrame:
        dated = tables.table(name).where("event_timestamp is not null")
        per_account = dated.groupBy(day_of().alias("date"), "user_id").agg(F.count("*").alias("rows"))
        return per_account.select(F.lit(name).alias("table_name"), "date", "user_id", "rows")

    accounts = reduce(DataFrame.unionByName, map(counts, ("deposit", "withdrawals", "user_events")))
    day = ["table_name", "date"]
    totals = accounts.groupBy(*day).agg(F.sum("rows").alias("total"))
    order = Window.partitionBy(*day).orderBy(F.desc("rows"), F.asc_nulls_last("user_id"))
    top = accounts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, day).select(*day, "rank", "user_id", "rows", (F.col("rows") / F.col("total")).alias("share"))


def monthly_retention(tables: BaseTables) -> DataFrame:
    """Per month of first movement and each later month: the cohort's users and those active.

    One row is enough to be active, so whole rows are never compared: each task keeps users and months.
    """
    month = F.trunc(day_of(), "month").alias("month")
    moved = [tx.where(on_days(None, None) & valid_amount()).select("user_id", month) for tx in (tables.deposit, tables.withdrawals)]
    active = reduce(DataFrame.union, moved).distinct()
    active = active.join(cleaning.distinct_users(tables.users), "user_id", "left_semi")
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    seen = active.join(first, "user_id").groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    sizes = seen.where("cohort = month").select("cohort", F.col("active_users").alias("cohort_users"))
    last = seen.agg(F.max("month").alias("last"))  # one row
    months = sizes.join(F.broadcast(last)).select("cohort", "cohort_users", F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month"))
    return months.join(seen, ["cohort", "month"], "left").select("cohort", "month", "cohort_users", F.coalesce("active_users", F.lit(0)).alias("active_users"))


def withdrawal_last_login(withdrawals: DataFrame, events: DataFrame) -> DataFrame:
    """Every valid withdrawal with the account's latest login at or before it and the seconds since.

    A running maximum in two levels: first within every hour of an account, where logins
    and withdrawals are compared by time, then from hour to hour, by one row each. An
    account with a large share of all rows is thus spread over tasks by the hour. Whole
    rows are shuffled once, by account and hour; what follows within an hour stays in place.
    """
    hour = [day_of().alias("date"), F.hour("event_timestamp").alias("hour")]
    account_hour = ["user_id", "date", "hour"]
    paid = withdrawals.where(on_days(None, None) & valid_amount()).select("*", *hour)
    valid = cleaning.dedup_rows(paid.repartition(*account_hour))
    # Renamed before the shuffle, the columns are read alike by both uses below, so Spark shuffles the logins once.
    logins = events.where(is_login() & on_days(None, None) & F.col("user_id").isNotNull())
    logins = logins.select(F.col("user_id").alias("account"), F.col("event_timestamp").alias("login"), *hour).repartition("account", "date", "hour")
    logins = logins.select(F.col("account").alias("user_id"), "date", "hour", "login")

    moments = valid.unionByName(logins.withColumn("event_timestamp", F.col("login")), allowMissingColumns=True)
    so_far = Window.partitionBy(*account_hour).orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_hour = moments.withColumn("recent", F.max("login").over(so_far)).where("login is null")

    asked = paid.where("user_id is not null").select(*account_hour).distinct()
    hours = asked.unionByName(logins, allowMissingColumns=True).groupBy(*account_hour)
    hours = hours.agg(F.max("login").alias("latest"), F.bool_or(F.col("login").isNull()).alias("asked"))
    before = Window.partitionBy("user_id").orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.withColumn("earlier", F.max("latest").over(before)).where("asked").select(*account_hour, "earlier")

    found = same_hour.join(earlier, account_hour, "left")
    last = F.coalesce("recent", "earlier")
    since = F.floor(F.timestamp_diff("MICROSECOND", last, F.col("event_timestamp")) / 1_000_000)
    return found.select("id", "event_timestamp", "user_id", "amount", "currency", last.alias("last_login"), since.cast("long").alias("seconds_since_login"))
