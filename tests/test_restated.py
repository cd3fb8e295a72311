"""Totals restated by late rows, on rows made up for the tests."""

from __future__ import annotations

from conftest import D, rows, ts

from ledgerflow import schemas
from ledgerflow.plans.restated import restated_totals


def test_late_rows_restate_their_day(spark, golden):
    paid = [
        (1, ts("2024-01-01 10:00:00"), "a", 1.0, "mxn", "complete"),
        (1, ts("2024-01-01 10:00:00"), "a", 1.0, "mxn", "complete"),  # repeated
        (2, ts("2024-01-02 10:00:00"), "a", 2.0, "mxn", "complete"),
        (3, ts("2024-01-01 11:00:00"), "b", 4.0, "mxn", "complete"),  # a day late
        (4, ts("2024-01-05 00:00:00"), "b", 0.0, "mxn", "complete"),  # not valid, moves no day
        (5, ts("2024-01-01 12:00:00"), None, 8.0, None, "complete"),
        (6, ts("2024-01-04 00:00:00"), "b", 16.0, "mxn", "complete"),
        (6, ts("2024-01-02 00:00:00"), "b", 32.0, "mxn", "failed"),  # same id, another day
        (None, ts("2024-01-01 13:00:00"), "c", 64.0, "usd", "complete"),
    ]
    tables = golden.replace(deposit=spark.createDataFrame(paid, schemas.DEPOSIT), withdrawals=golden.withdrawals.limit(0))
    first, second, fourth = D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 4)
    assert rows(restated_totals(tables)) == [
        ("deposit", first, None, 0, 0.0, 1, 8.0, second),
        ("deposit", first, "mxn", 1, 1.0, 2, 5.0, second),
        ("deposit", first, "usd", 1, 64.0, 1, 64.0, first),
        ("deposit", second, "mxn", 1, 2.0, 2, 34.0, fourth),
        ("deposit", fourth, "mxn", 1, 16.0, 1, 16.0, fourth),
    ]


def test_rows_without_any_id(spark, golden):
    paid = [(None, ts("2024-01-01 10:00:00"), "a", 1.0, "mxn", "complete")]
    tables = golden.replace(deposit=spark.createDataFrame(paid, schemas.DEPOSIT), withdrawals=golden.withdrawals.limit(0))
    assert rows(restated_totals(tables)) == [("deposit", D(2024, 1, 1), "mxn", 1, 1.0, 1, 1.0, D(2024, 1, 1))]
