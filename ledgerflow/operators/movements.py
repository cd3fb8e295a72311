"""Money movement: valid transactions and the sparse ``movement_stats`` mart.

A valid transaction is a row of ``deposit`` or ``withdrawals``, exact repeats
counted once, with a timestamp and an amount that is not NULL, not NaN and
above zero. Its status is ignored: failed and pending transactions count.

Plan shape, per side: scan with the date and amount filters pushed down, then
one shuffle by (user_id, date, currency). Dedup over every column, the count of
distinct ids, the sum and the full outer join of the two sides all follow
without another. A hot account is spread over tasks by day and currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_of, on_days, valid_amount, zero_if_null
from ledgerflow.operators.cleaning import dedup_rows

MOVEMENT_KEYS = ["user_id", "date", "currency"]


def valid_transactions(
    tx: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Distinct valid rows of a transaction table whose day is in ``[start, end]``.

    The row filter runs before deduplication; both are per-row decisions on
    equal rows, so the result is the same and the filter reaches the scan.
    """
    return dedup_rows(tx.where(on_days(start, end) & valid_amount()))


def daily_flows(
    tx: DataFrame,
    count_name: str,
    amount_name: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Per (user_id, date, currency): distinct non-NULL ids and the amount sum.

    NULL user ids and currencies group together. Two different rows sharing
    an id both add to the sum but count once.
    """
    valid = tx.where(on_days(start, end) & valid_amount()).withColumn("date", day_of())
    return (
        dedup_rows(valid.repartition(*MOVEMENT_KEYS))
        .groupBy(*MOVEMENT_KEYS)
        .agg(F.count_distinct("id").alias(count_name), F.sum("amount").alias(amount_name))
    )


def movement_stats(
    deposit: DataFrame,
    withdrawals: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """One row per (user_id, date, currency) where money moved.

    A deposit group and a withdrawal group share a row only when both keys are
    non-NULL and equal: an equi-join never matches NULLs, so a NULL user (or
    currency) with both kinds of movement yields two rows.
    """
    dp = daily_flows(deposit, "num_dp", "total_amount_dp", start, end)
    wd = daily_flows(withdrawals, "num_wd", "total_amount_wd", start, end)
    return dp.join(wd, MOVEMENT_KEYS, "full").select(
        "user_id",
        "date",
        "currency",
        zero_if_null("num_dp").alias("num_dp"),
        zero_if_null("total_amount_dp", 0.0).alias("total_amount_dp"),
        zero_if_null("num_wd").alias("num_wd"),
        zero_if_null("total_amount_wd", 0.0).alias("total_amount_wd"),
    )


def round_trips(movements: DataFrame) -> DataFrame:
    """Rows of ``movement_stats`` where a known user deposited and withdrew one currency."""
    has_dp = (F.col("num_dp") > 0) | (F.col("total_amount_dp") > 0)
    has_wd = (F.col("num_wd") > 0) | (F.col("total_amount_wd") > 0)
    return movements.where(
        F.col("user_id").isNotNull() & F.col("currency").isNotNull() & has_dp & has_wd
    )


def currencies(deposit: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Every non-NULL currency in either table, whatever the row's amount or date.

    Compared as exact text: ``mxn`` and ``MXN`` are two currencies.
    """
    return (
        deposit.select("currency")
        .unionByName(withdrawals.select("currency"))
        .where(F.col("currency").isNotNull())
        .distinct()
    )


def null_currency_rows(deposit: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per table, rows whose currency is NULL (left out of the currency dimension)."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(F.col("currency").isNull()).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )

    return count(deposit, "deposit").unionByName(count(withdrawals, "withdrawals"))
