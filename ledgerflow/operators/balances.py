"""Daily gross totals per user and per currency, and the activity status.

A "balance" here is one day's gross flow: neither cumulative nor net of
withdrawals. ``user_balance`` adds amounts of different currencies without
any conversion, so its amounts are only meaningful as activity measures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import activity_label
from ledgerflow.operators.dense import densify

TOTALS = ["num_dp_total", "amount_dp_total", "num_wd_total", "amount_wd_total"]
ZERO_TOTALS = {"num_dp_total": 0, "amount_dp_total": 0.0, "num_wd_total": 0, "amount_wd_total": 0.0}


def _sum_totals() -> list:
    return [
        F.sum("num_dp").alias("num_dp_total"),
        F.sum("total_amount_dp").alias("amount_dp_total"),
        F.sum("num_wd").alias("num_wd_total"),
        F.sum("total_amount_wd").alias("amount_wd_total"),
    ]


def user_day_totals(movements: DataFrame) -> DataFrame:
    """``movement_stats`` summed over currencies per (user_id, date), known ids only."""
    return movements.where(F.col("user_id").isNotNull()).groupBy("user_id", "date").agg(*_sum_totals())


def currency_day_totals(movements: DataFrame) -> DataFrame:
    """``movement_stats`` summed over users per (currency, date), NULL users included."""
    return (
        movements.where(F.col("currency").isNotNull())
        .groupBy("currency", "date")
        .agg(*_sum_totals())
    )


def user_balance(
    movements: DataFrame,
    users: DataFrame,
    start: dt.date,
    end: dt.date,
    partitions: int | None = None,
) -> DataFrame:
    """Every user's totals for every day of ``[start, end]``, zero when nothing moved."""
    return densify(users, "user_id", user_day_totals(movements), start, end, ZERO_TOTALS, partitions)


def currency_balance(
    movements: DataFrame, known_currencies: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Every known currency's totals for every day of ``[start, end]``, zero-filled."""
    return densify(
        known_currencies, "currency", currency_day_totals(movements), start, end, ZERO_TOTALS
    )


def is_active() -> F.Column:
    """A user-day with at least one valid deposit or withdrawal.

    Valid amounts are strictly positive, so a positive amount total also marks
    a day whose only valid rows carry a NULL id (and so count zero ids).
    """
    return (
        (F.col("num_dp_total") > 0)
        | (F.col("num_wd_total") > 0)
        | (F.col("amount_dp_total") > 0)
        | (F.col("amount_wd_total") > 0)
    )


def user_status(balance: DataFrame) -> DataFrame:
    """``ACTIVE`` or ``INACTIVE`` per user and day, from ``user_balance``."""
    return balance.select("user_id", "date", activity_label(is_active()).alias("status"))
