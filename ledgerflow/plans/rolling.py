"""Active users over any range of days, from one small stored summary a day.

A summary is a mergeable sketch of the day's users. Merging the sketches of several days
counts a user once, so a range is answered without reading transactions again. Late rows
replace the summaries of their own days only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from ledgerflow.functions.columns import day_of, on_days, valid_amount
from ledgerflow.plans.store import MartStore
from ledgerflow.sources.tables import BaseTables

SUMMARIES = "active_user_sketches"
#: Logarithm of a sketch's registers: a standard error of about 1.2%, in 8 kB a day.
PRECISION = 13


def summary_store(spark: SparkSession, root: str) -> MartStore:
    return MartStore(spark, root, {SUMMARIES: StructType([StructField("date", DateType()), StructField("users", BinaryType())])})


def _summaries(tables: BaseTables, start: dt.date | None, end: dt.date | None) -> DataFrame:
    moved = [t.where(on_days(start, end) & valid_amount() & F.col("user_id").isNotNull()).select(day_of().alias("date"), "user_id") for t in (tables.deposit, tables.withdrawals)]
    # Sketches pass over empty text, which is a user id like any other here.
    user = F.concat(F.lit("="), "user_id")
    return moved[0].union(moved[1]).groupBy("date").agg(F.hll_sketch_agg(user, PRECISION).alias("users"))


def store_summaries(store: MartStore, tables: BaseTables, start: dt.date, end: dt.date) -> None:
    """Store the summaries of the days ``[start, end]``, replacing those of the same days."""
    store.write_days(SUMMARIES, _summaries(tables, start, end), start, end)


def replace_summaries(store: MartStore, tables: BaseTables, days: list[dt.date]) -> None:
    """Replace the summaries of single days, such as those that late rows belong to."""
    if days:
        store.write_day_set(SUMMARIES, _summaries(tables, min(days), max(days)), days)


def active_in_range(store: MartStore, start: dt.date, end: dt.date) -> int:
    """About how many users were active on any of the days ``[start, end]``."""
    merged = store.read(SUMMARIES, start, end).agg(F.hll_sketch_estimate(F.hll_union_agg("users")))
    return merged.first()[0] or 0


def rolling_active_users(store: MartStore, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``date, active_<span>``: about how many users were active on any of the ``span`` days up to each day with activity."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    reached = store.read(SUMMARIES).select("users", F.col("date").alias("day"), ahead.alias("age")).withColumn("date", F.date_add("day", F.col("age")))
    within = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"active_{n}") for n in spans]
    return reached.groupBy("date").agg(*within, F.min("age").alias("youngest")).where("youngest = 0").drop("youngest")
