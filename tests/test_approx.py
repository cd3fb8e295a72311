"""Sketch-based distinct counts stay within their stated error of the exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_of, on_days, valid_amount
from ledgerflow.plans import questions
from ledgerflow.sources.tables import BaseTables


def within_tolerance(pairs: list[tuple[int, int]]) -> None:
    errors = [abs(est - exact) / exact for est, exact in pairs]
    assert errors, "nothing to compare"
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_active_users(spark, data_dir):
    t = BaseTables.read(spark, os.path.join(data_dir, "sf0.1"))

    def pairs(tx):
        return tx.where(on_days(None, None) & valid_amount() & F.col("user_id").isNotNull()).select(
            day_of().alias("date"), "user_id"
        )

    exact = (
        pairs(t.deposit).unionByName(pairs(t.withdrawals))
        .groupBy("date").agg(F.count_distinct("user_id").alias("exact"))
    )
    joined = questions.approx_active_users(t).join(exact, "date", "full").collect()
    assert all(r.active_users is not None and r.exact is not None for r in joined)
    within_tolerance([(r.active_users, r.exact) for r in joined])


def test_approx_distinct_depositors(spark, data_dir):
    t = BaseTables.read(spark, os.path.join(data_dir, "sf0.1"))
    valid = t.deposit.where(
        on_days(None, None) & valid_amount() & F.col("user_id").isNotNull() & F.col("currency").isNotNull()
    )
    exact = valid.groupBy("currency", F.trunc(day_of(), "month").alias("month")).agg(
        F.count_distinct("user_id").alias("exact")
    )
    joined = questions.approx_distinct_depositors(t).join(exact, ["currency", "month"], "full").collect()
    assert all(r.depositors is not None and r.exact is not None for r in joined)
    within_tolerance([(r.depositors, r.exact) for r in joined])
