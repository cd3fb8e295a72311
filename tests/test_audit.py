"""The audit of stored marts names exactly the days that no longer agree with the raw tables."""

from __future__ import annotations

from conftest import D, GOLDEN_END, GOLDEN_START, rows

from ledgerflow.plans import audit, pipeline
from ledgerflow.plans.store import MartStore


def test_fresh_marts_agree(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    pipeline.build_range(store, golden, GOLDEN_START, GOLDEN_END)
    assert rows(audit.audit_marts(store, golden, GOLDEN_START, GOLDEN_END)) == []


def test_corrections_and_doubled_rows(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    pipeline.build_range(store, golden, GOLDEN_START, GOLDEN_END)
    again = spark.createDataFrame(store.read("movement_stats", D(2020, 1, 4), D(2020, 1, 4)).collect(), store.schemas["movement_stats"])
    again.write.mode("append").partitionBy("date").parquet(store.path("movement_stats"))
    # u2's only movement goes, and with it the currency usd; a login of u3 is added.
    late = spark.createDataFrame([(99, "u3", "login")], "id long, user_id string, event_name string")
    late = late.selectExpr("id", "timestamp_ntz'2020-01-03 12:00:00' as event_timestamp", "user_id", "event_name")
    now = golden.replace(withdrawals=golden.withdrawals.where("id <> 2"), user_events=golden.user_events.unionByName(late))
    assert rows(audit.audit_marts(store, now, GOLDEN_START, GOLDEN_END)) == [
        ("currency_balance", D(2020, 1, 2), 0, 1),
        ("currency_balance", D(2020, 1, 3), 0, 1),
        ("currency_balance", D(2020, 1, 4), 0, 1),
        ("login_stats", D(2020, 1, 3), 1, 1),
        ("login_stats", D(2020, 1, 4), 1, 1),
        ("movement_stats", D(2020, 1, 2), 0, 1),
        ("movement_stats", D(2020, 1, 4), 0, 1),
        ("user_balance", D(2020, 1, 2), 1, 1),
        ("user_status", D(2020, 1, 2), 1, 1),
    ]


def test_amounts_match_within_the_tolerance(spark):
    columns = "date date, currency string, amount double"
    day = D(2020, 1, 1)
    want = spark.createDataFrame([(day, "a", 100.0), (day, "b", 100.0), (day, "c", 0.0), (day, None, 1.0), (day, None, 2.0)], columns)
    have = spark.createDataFrame([(day, "a", 100.00000000001), (day, "b", 100.001), (day, "c", None), (day, None, 2.0)], columns)
    assert rows(audit.compare_days(want, have)) == [(day, 3, 2)]


def test_equal_rows_cancel_out_before_the_rest_is_compared(spark):
    columns = "date date, currency string, amount double"
    first, second = D(2020, 1, 1), D(2020, 1, 2)
    near, nan = 1.0 + 1e-12, float("nan")
    want = spark.createDataFrame([(first, "a", 1.0), (first, "a", near), (second, None, None), (second, "b", nan), (second, "c", 1.0)], columns)
    have = spark.createDataFrame([(first, "a", 1.0), (second, None, None), (second, "b", nan), (second, "b", nan), (second, "c", near), (second, "c", near)], columns)
    # A stored row matches one row at most, whether equal or near; a second copy is extra.
    assert rows(audit.compare_days(want, have)) == [(first, 1, 0), (second, 0, 2)]
    assert rows(audit.compare_days(want.select("date", "currency").distinct(), have.select("date", "currency").where("currency <> 'a'"))) == [(first, 1, 0), (second, 1, 2)]
