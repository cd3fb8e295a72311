"""The calendar of a date range: one row per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_sequence


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date of ``[start, end]``; its size is the range length."""
    return spark.range(1).select(F.explode(day_sequence(start, end)).alias("date"))


def fill_days(per_day: DataFrame, start: dt.date, end: dt.date, zeros: dict[str, object]) -> DataFrame:
    """Complete a per-day aggregate with every day of the range, missing values set to zero.

    ``per_day`` has at most one row per day of the range, so its size is
    bounded by the range length and it is broadcast.
    """
    days = calendar(per_day.sparkSession, start, end)
    filled = days.join(F.broadcast(per_day), "date", "left")
    return filled.select(
        "date", *[F.coalesce(F.col(c), F.lit(z)).alias(c) for c, z in zeros.items()]
    )
