"""Audit of stored marts: which days no longer agree with the raw tables.

Every mart is computed afresh and compared with what is stored, row by row. Rows equal
in every column cancel out in a plain sum; only those left over are compared by tolerance.
Both steps follow one shuffle on all columns but the amounts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans.marts import MartPlan
from ledgerflow.plans.store import MartStore
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import BaseTables

#: Relative difference up to which two amounts are the same: sums depend on the order of addition.
TOLERANCE = 1e-9


def _same(a: Column, b: Column) -> Column:
    """Equal, both NULL, or within ``TOLERANCE`` of the larger one."""
    near = F.abs(a - b) < TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def compare_days(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """``date, missing_rows, extra_rows`` for each day on which two tables differ.

    Each row matches at most one row of the other side: a changed row counts on both
    sides, a doubled one as extra. No two rows of ``expected`` may be equal.
    """
    amounts = [f.name for f in expected.schema if f.dataType.simpleString() == "double"]
    exact = [c for c in expected.columns if c not in amounts]
    both = expected.withColumn("copies", F.lit(-1)).unionByName(stored.withColumn("copies", F.lit(1)))
    # What is left of equal rows: below zero if one is missing, above if too many are stored.
    left = both.repartition(*exact).groupBy(*expected.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    values = F.struct(F.lit(0).alias("_"), *amounts)
    # Collected sets leave NULLs out. They hold the versions of one row, not its copies.
    rows = left.groupBy(*exact).agg(
        F.collect_set(F.when(F.col("copies") < 0, values)).alias("want"),
        F.collect_set(F.when(F.col("copies") > 0, values)).alias("have"),
        F.sum(F.greatest("copies", F.lit(0))).alias("n_have"),
    )

    def stored_too(want: Column) -> Column:
        return F.exists("have", lambda have: reduce(Column.__and__, [_same(want[a], have[a]) for a in amounts], F.lit(True)))

    matched = F.size(F.filter("want", stored_too))
    days = rows.groupBy("date").agg(
        F.sum(F.size("want") - matched).alias("missing_rows"), F.sum(F.col("n_have") - matched).alias("extra_rows")
    )
    return days.where("missing_rows > 0 or extra_rows > 0")


def audit_marts(store: MartStore, tables: BaseTables, start: dt.date, end: dt.date) -> DataFrame:
    """``mart, date, missing_rows, extra_rows`` for each stored day of ``[start, end]`` to rebuild.

    Finds corrections and late rows that were never rebuilt, and runs that stored their
    rows twice. Nothing stored is changed.
    """
    plan = MartPlan(tables, start, end).sized()
    movements = cut_lineage(plan.movement_stats())
    balance = plan.user_balance(movements)
    fresh = {
        "movement_stats": movements,
        "user_balance": balance,
        "currency_balance": plan.currency_balance(movements),
        "login_stats": plan.login_stats(),
        "user_status": plan.user_status(balance),
    }
    found = [
        compare_days(fresh[mart].select(schemas.MART_SCHEMAS[mart].fieldNames()), store.read(mart, start, end)).select(
            F.lit(mart).alias("mart"), "date", "missing_rows", "extra_rows"
        )
        for mart in schemas.MARTS
    ]
    return reduce(DataFrame.unionByName, found)
