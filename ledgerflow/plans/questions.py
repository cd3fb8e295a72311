"""Business questions and analytics over the account-activity tables.

Each function returns a lazy DataFrame. Date bounds are inclusive. A question
about "history" (who never deposited, who has deposited more than n times)
reads all history up to its day, not only a reporting range.

Per-day answers are completed with a calendar of the range (one row per day,
generated from ``sequence``), so a quiet day reports zeros instead of being
missing. Only per-day aggregates, which have at most one row per day of the range,
are ever broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_of, is_login, on_days, valid_amount
from ledgerflow.operators import balances, cleaning, logins, movements
from ledgerflow.operators.calendar import fill_days
from ledgerflow.sources.tables import BaseTables

# Relative standard deviation of the distinct-count sketches: about 2% typical
# error, well inside a 5% tolerance, with 4 KB of sketch per group.
SKETCH_RSD = 0.02


def _known(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows whose user_id is in the user dimension (a semi join)."""
    return df.join(cleaning.distinct_users(users), "user_id", "left_semi")


def _active_user_days(tables: BaseTables, start, end) -> DataFrame:
    """Distinct (user_id, date) pairs with a valid deposit or withdrawal, any user id."""
    def pairs(tx: DataFrame) -> DataFrame:
        return (
            tx.where(on_days(start, end) & valid_amount() & F.col("user_id").isNotNull())
            .select("user_id", day_of().alias("date"))
        )

    return pairs(tables.deposit).unionByName(pairs(tables.withdrawals)).distinct()


# -- the eight questions -----------------------------------------------------


def active_users(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Per day of the range, users in the dimension with any valid movement that day."""
    per_day = (
        _known(_active_user_days(tables, start, end), tables.users)
        .groupBy("date")
        .agg(F.count("*").alias("active_users"))
    )
    return fill_days(per_day, start, end, {"active_users": 0})


def users_without_deposit(tables: BaseTables) -> DataFrame:
    """Users that never made a valid deposit, over all history."""
    depositors = (
        tables.deposit.where(on_days(None, None) & valid_amount())
        .select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    return cleaning.distinct_users(tables.users).join(depositors, "user_id", "left_anti")


def deposit_counts_through(deposit: DataFrame, day: dt.date) -> DataFrame:
    """Per non-NULL user: daily distinct deposit ids per currency, summed over all days to ``day``."""
    return (
        movements.daily_flows(deposit, "num_dp", "total_amount_dp", None, day)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("num_dp").alias("num_deposits"))
    )


def frequent_depositors(deposit: DataFrame, day: dt.date, n: int = 5) -> DataFrame:
    """Users (in the dimension or not) with more than ``n`` deposits through ``day``."""
    return deposit_counts_through(deposit, day).where(F.col("num_deposits") > n)


def last_login(tables: BaseTables, day: dt.date) -> DataFrame:
    """Every user's latest login as of the end of ``day``; NULL for none."""
    return logins.last_login_as_of(
        tables.user_events, cleaning.distinct_users(tables.users), day
    )


def logins_between(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Every user's number of logins (distinct ids per day, summed) in the range."""
    counts = (
        logins.daily_logins(tables.user_events, start, end)
        .groupBy("user_id")
        .agg(F.sum("num_login").alias("num_login"))
    )
    return (
        cleaning.distinct_users(tables.users)
        .join(counts, "user_id", "left")
        .select("user_id", F.coalesce("num_login", F.lit(0)).alias("num_login"))
    )


def currencies_moved(tx: DataFrame, day: dt.date) -> DataFrame:
    """Distinct non-NULL currencies with a valid row on ``day``, by any user."""
    return (
        tx.where(on_days(day, day) & valid_amount() & F.col("currency").isNotNull())
        .agg(F.count_distinct("currency").alias("num_currencies"))
        .select(F.lit(day).alias("date"), "num_currencies")
    )


def currencies_deposited(tables: BaseTables, day: dt.date) -> DataFrame:
    return currencies_moved(tables.deposit, day)


def currencies_withdrawn(tables: BaseTables, day: dt.date) -> DataFrame:
    return currencies_moved(tables.withdrawals, day)


def amount_deposited(tables: BaseTables, currency: str, day: dt.date) -> DataFrame:
    """Sum of valid deposits in ``currency`` (exact text) on ``day``; 0.0 when none."""
    valid = movements.valid_transactions(tables.deposit, day, day).where(
        F.col("currency") == F.lit(currency)
    )
    return valid.agg(F.sum("amount").alias("amount")).select(
        F.lit(currency).alias("currency"),
        F.lit(day).alias("date"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
    )


# -- further questions -------------------------------------------------------


def frequent_depositors_series(
    deposit: DataFrame, start: dt.date, end: dt.date, n: int = 5
) -> DataFrame:
    """Per day of the range, users whose deposits through that day exceed ``n``.

    Each user crosses the threshold at most once, so the answer is a running
    count of crossing days: a per-user running sum finds the crossing day
    (per-user rows are bounded by the number of active days), and the per-day
    crossing counts are accumulated over the calendar.
    """
    daily = (
        movements.daily_flows(deposit, "num_dp", "total_amount_dp", None, end)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.sum("num_dp").alias("num_dp"))
    )
    running = Window.partitionBy("user_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    crossings = (
        daily.withColumn("total", F.sum("num_dp").over(running))
        .where(F.col("total") > n)
        .groupBy("user_id")
        .agg(F.min("date").alias("crossed"))
        .select(F.greatest(F.col("crossed"), F.lit(start)).alias("date"))
        .groupBy("date")
        .agg(F.count("*").alias("crossed_users"))
    )
    per_day = fill_days(crossings, start, end, {"crossed_users": 0})
    over_days = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "date", F.sum("crossed_users").over(over_days).cast("bigint").alias("frequent_users")
    )


def users_never_logged_in(tables: BaseTables) -> DataFrame:
    """Users without any login at any time."""
    loggers = (
        tables.user_events.where(is_login() & F.col("event_timestamp").isNotNull())
        .select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    return cleaning.distinct_users(tables.users).join(loggers, "user_id", "left_anti")


def approx_active_users(tables: BaseTables) -> DataFrame:
    """Per day with any valid movement by a non-NULL user: estimated distinct users.

    A HyperLogLog++ sketch per day is merged map-side, so only sketches are
    shuffled, never the (user, day) pairs an exact count needs.
    """
    def users_by_day(tx: DataFrame) -> DataFrame:
        return tx.where(
            on_days(None, None) & valid_amount() & F.col("user_id").isNotNull()
        ).select(day_of().alias("date"), "user_id")

    both = users_by_day(tables.deposit).unionByName(users_by_day(tables.withdrawals))
    return both.groupBy("date").agg(
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("active_users")
    )


def approx_distinct_depositors(tables: BaseTables) -> DataFrame:
    """Per (currency, month): estimated distinct users with a valid deposit."""
    valid = tables.deposit.where(
        on_days(None, None)
        & valid_amount()
        & F.col("user_id").isNotNull()
        & F.col("currency").isNotNull()
    )
    return (
        valid.select("currency", F.trunc(day_of(), "month").alias("month"), "user_id")
        .groupBy("currency", "month")
        .agg(F.approx_count_distinct("user_id", SKETCH_RSD).alias("depositors"))
    )


def logged_in_but_inactive(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Per (user, date) of the range: users who logged in but moved no money that day."""
    daily = _known(logins.daily_logins(tables.user_events, start, end), tables.users)
    active = _active_user_days(tables, start, end)
    return daily.join(active, ["user_id", "date"], "left_anti").select(
        "user_id", "date", "num_login"
    )


def same_day_round_trips(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Known-id users who deposited and withdrew one currency on one day."""
    return movements.round_trips(
        movements.movement_stats(tables.deposit, tables.withdrawals, start, end)
    )


def users_active_in_range(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Users in the dimension active in the range, with their number of active days."""
    return (
        _known(_active_user_days(tables, start, end), tables.users)
        .groupBy("user_id")
        .agg(F.count("*").alias("active_days"))
    )


def daily_login_totals(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Per day of the range: logins of known users and how many of them logged in."""
    daily = _known(logins.daily_logins(tables.user_events, start, end), tables.users)
    per_day = daily.groupBy("date").agg(
        F.sum("num_login").alias("logins"), F.count("*").alias("users_logged_in")
    )
    return fill_days(per_day, start, end, {"logins": 0, "users_logged_in": 0})


def currency_flow_range(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Per known currency, the four ``currency_balance`` totals summed over the range."""
    ms = movements.movement_stats(tables.deposit, tables.withdrawals, start, end)
    sums = balances.currency_day_totals(ms).groupBy("currency").agg(
        *[F.sum(c).alias(c) for c in balances.TOTALS]
    )
    known = movements.currencies(tables.deposit, tables.withdrawals)
    return known.join(sums, "currency", "left").select(
        "currency", *[F.coalesce(c, F.lit(z)).alias(c) for c, z in balances.ZERO_TOTALS.items()]
    )


def user_flow_range(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Per user in the dimension, the four ``user_balance`` totals summed over the range."""
    ms = movements.movement_stats(tables.deposit, tables.withdrawals, start, end)
    sums = balances.user_day_totals(ms).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in balances.TOTALS]
    )
    return cleaning.distinct_users(tables.users).join(sums, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(z)).alias(c) for c, z in balances.ZERO_TOTALS.items()]
    )


def flow_reconciliation(tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """Per day: flows seen per currency against those of known users.

    The gap between the two is money moved by NULL or unknown user ids, which
    ``currency_balance`` counts and ``user_balance`` cannot.
    """
    ms = movements.movement_stats(tables.deposit, tables.withdrawals, start, end).where(
        F.col("currency").isNotNull()
    )
    known = cleaning.distinct_users(tables.users).withColumn("_known", F.lit(True))
    flagged = ms.join(known, "user_id", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))

    def only_known(c: str):
        return F.sum(F.when(is_known, F.col(c)).otherwise(F.lit(0)))

    per_day = flagged.groupBy("date").agg(
        F.sum("num_dp").alias("dp_all"),
        F.sum("total_amount_dp").alias("amt_dp_all"),
        F.sum("num_wd").alias("wd_all"),
        F.sum("total_amount_wd").alias("amt_wd_all"),
        only_known("num_dp").alias("dp_users"),
        F.sum(F.when(is_known, F.col("total_amount_dp")).otherwise(F.lit(0.0))).alias("amt_dp_users"),
        only_known("num_wd").alias("wd_users"),
        F.sum(F.when(is_known, F.col("total_amount_wd")).otherwise(F.lit(0.0))).alias("amt_wd_users"),
    )
    zeros = {
        "dp_all": 0, "amt_dp_all": 0.0, "wd_all": 0, "amt_wd_all": 0.0,
        "dp_users": 0, "amt_dp_users": 0.0, "wd_users": 0, "amt_wd_users": 0.0,
    }
    return fill_days(per_day, start, end, zeros)


def first_activity(tables: BaseTables) -> DataFrame:
    """Per user in the dimension: first day with a valid movement and first login day.

    The users table carries no sign-up date; these two days are the nearest
    stand-ins. Either is NULL for a user who never moved money or logged in.
    """
    def first_day(tx: DataFrame) -> DataFrame:
        return tx.where(on_days(None, None) & valid_amount()).select("user_id", day_of().alias("d"))

    moved = (
        first_day(tables.deposit).unionByName(first_day(tables.withdrawals))
        .groupBy("user_id")
        .agg(F.min("d").alias("first_movement_day"))
    )
    logged = (
        tables.user_events.where(is_login() & on_days(None, None))
        .groupBy("user_id")
        .agg(F.min(day_of()).alias("first_login_day"))
    )
    return (
        cleaning.distinct_users(tables.users)
        .join(moved, "user_id", "left")
        .join(logged, "user_id", "left")
        .select("user_id", "first_movement_day", "first_login_day")
    )


def dormant_users(tables: BaseTables, day: dt.date, idle_days: int = 30) -> DataFrame:
    """Users who moved money before but not in the ``idle_days`` days ending on ``day``.

    Returns ``user_id``, ``last_active_day`` and ``days_idle`` (days from the
    last active day to ``day``), a win-back list. Only users in the dimension
    count; activity after ``day`` is ignored.
    """
    def days_of(tx: DataFrame) -> DataFrame:
        return tx.where(on_days(None, day) & valid_amount()).select("user_id", day_of().alias("d"))

    last = (
        days_of(tables.deposit).unionByName(days_of(tables.withdrawals))
        .groupBy("user_id")
        .agg(F.max("d").alias("last_active_day"))
    )
    cutoff = day - dt.timedelta(days=idle_days - 1)
    return (
        _known(last, tables.users)
        .where(F.col("last_active_day") < F.lit(cutoff))
        .select(
            "user_id",
            "last_active_day",
            F.datediff(F.lit(day), F.col("last_active_day")).cast("bigint").alias("days_idle"),
        )
    )


def near_miss_logins(events: DataFrame) -> DataFrame:
    """Event names that are ``login`` only after trimming and lower-casing, with row counts."""
    name = F.col("event_name")
    folded = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    return (
        cleaning.dedup_rows(events)
        .where(name.isNotNull() & (name != F.lit("login")) & (folded == F.lit("login")))
        .groupBy("event_name")
        .agg(F.count("*").alias("rows"))
    )
