"""Stored marts: reruns, replaced days, backfills and surrogate ids."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from conftest import GOLDEN_END, GOLDEN_START, rows, ts
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import pipeline
from ledgerflow.plans import store as store_module
from ledgerflow.plans.marts import MartPlan
from ledgerflow.plans.store import MartStore
from ledgerflow.schemas import MARTS
from ledgerflow.sources import versions
from ledgerflow.sources.tables import BaseTables


def stored(store, start=GOLDEN_START, end=GOLDEN_END):
    return {m: rows(store.read(m, start, end)) for m in MARTS}


def test_backfill_equals_plan_and_rerun_changes_nothing(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    pipeline.backfill(store, golden, GOLDEN_START, GOLDEN_END)
    first = stored(store)
    plan = MartPlan(golden, GOLDEN_START, GOLDEN_END)
    assert first["movement_stats"] == rows(plan.movement_stats())
    assert first["login_stats"] == rows(plan.login_stats())
    pipeline.backfill(store, golden, GOLDEN_START, GOLDEN_END)
    assert stored(store) == first


def test_backfill_equals_single_days(spark, golden, tmp_path):
    whole = MartStore(spark, str(tmp_path / "whole"))
    pipeline.backfill(whole, golden, GOLDEN_START, GOLDEN_END)
    daily = MartStore(spark, str(tmp_path / "daily"))
    day = GOLDEN_START
    while day <= GOLDEN_END:
        pipeline.run_day(daily, golden, day)
        day += dt.timedelta(days=1)
    assert stored(daily) == stored(whole)


def test_rerun_after_correction_removes_stale_rows(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    day = dt.date(2020, 1, 2)
    summary = {r.mart: r for r in pipeline.rerun_day(store, golden, day).collect()}
    assert (summary["movement_stats"].rows, summary["movement_stats"].nonzero_rows) == (0, 0)
    assert (summary["user_balance"].rows, summary["user_balance"].nonzero_rows) == (4, 0)
    assert summary["user_status"].nonzero_rows == 0
    # The corrected tables keep only mxn (on other days), and currencies are refreshed.
    assert (summary["currency_balance"].rows, summary["currency_balance"].nonzero_rows) == (1, 0)
    assert summary["login_stats"].nonzero_rows == 1


def test_other_days_untouched(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    pipeline.backfill(store, golden, GOLDEN_START, GOLDEN_END)
    before = rows(store.read("movement_stats", dt.date(2020, 1, 4), dt.date(2020, 1, 4)))
    pipeline.rerun_day(store, golden, dt.date(2020, 1, 2))
    assert rows(store.read("movement_stats", dt.date(2020, 1, 4), dt.date(2020, 1, 4))) == before


def test_range_must_not_run_backwards(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    try:
        pipeline.backfill(store, golden, GOLDEN_END, GOLDEN_START)
    except ValueError:
        return
    raise AssertionError("a backwards range was accepted")


def test_surrogate_ids_continue(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    first = [r.id for r in pipeline.number_movement_stats(store, golden, GOLDEN_START, dt.date(2020, 1, 2)).collect()]
    assert sorted(first) == list(range(1, len(first) + 1))
    later = [r.id for r in pipeline.number_movement_stats(store, golden, dt.date(2020, 1, 3), GOLDEN_END).collect()]
    assert sorted(later) == list(range(len(first) + 1, len(first) + len(later) + 1))


def test_rebuilt_rows_keep_their_ids(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))

    def numbered(tables):
        found = pipeline.number_movement_stats(store, tables, GOLDEN_START, GOLDEN_END).withColumn("side", pipeline.movement_side())
        return {(r.user_id, r.date, r.currency, r.side): r.id for r in found.collect()}

    first = numbered(golden)
    assert {k[3] for k in first if k[0] is None} == {"deposit", "withdrawal"}
    fewer = numbered(golden.replace(deposit=golden.deposit.where("currency <> 'btc'").withColumn("amount", F.col("amount") * 2)))
    assert fewer == {k: v for k, v in first.items() if k[2] != "btc"}
    renamed = golden.replace(deposit=golden.deposit.withColumn("currency", F.regexp_replace("currency", "btc", "xbt")))
    again = numbered(renamed)
    (new,) = [v for k, v in again.items() if k not in first]
    assert new == max(first.values()) + 1 and {k: v for k, v in again.items() if k in first} == fewer
    assert numbered(renamed) == again and numbered(golden) == first


def scattered(spark, store, mart="movement_stats"):
    """Two days of rows, one of them repeated, in several files a day; one day is a single file already."""
    rows = [(f"u{i % 7}", dt.date(2020, 1, 1 + i % 2), "mxn", 1, float(i % 3), 0, 0.0) for i in range(40)]
    spark.createDataFrame(rows, schemas.MOVEMENT_STATS).repartition(6).write.partitionBy("date").parquet(store.path(mart))
    store.append(mart, spark.createDataFrame([("u1", dt.date(2020, 1, 5), "mxn", 1, 1.0, 0, 0.0)], schemas.MOVEMENT_STATS))
    return rows + [("u1", dt.date(2020, 1, 5), "mxn", 1, 1.0, 0, 0.0)]


def test_compaction_merges_crowded_days_only(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    want = sorted(scattered(spark, store))
    untouched = {p.name for p in tmp_path.glob("movement_stats/date=2020-01-05/*.parquet")}
    assert store.compact("movement_stats") == [dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    assert rows(store.read("movement_stats")) == want
    assert [r.files for r in store.files_of_days("movement_stats").collect()] == [1, 1, 1]
    assert {p.name for p in tmp_path.glob("movement_stats/date=2020-01-05/*.parquet")} == untouched
    assert store.compact("movement_stats") == [] and store.compact("user_balance") == []


def test_large_days_keep_several_files(spark, tmp_path, monkeypatch):
    store = MartStore(spark, str(tmp_path))
    want = sorted(scattered(spark, store))
    monkeypatch.setattr(store_module, "FILE_BYTES", 4000)
    store.compact("movement_stats")
    assert rows(store.read("movement_stats")) == want
    assert all(1 <= r.files <= 4 for r in store.files_of_days("movement_stats").collect())


@pytest.mark.parametrize("stop_at", ["_note", "_write_merged", "half"])
def test_a_stopped_compaction_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, stop_at):
    store = MartStore(spark, str(tmp_path))
    want = sorted(scattered(spark, store))
    whole = MartStore._write_merged

    def stop(self, rows, files, path, mode):
        if mode != "overwrite":
            return whole(self, rows, files, path, mode)
        if stop_at == "half":  # one day has been exchanged, another is gone
            whole(self, rows.where("date = '2020-01-01'"), files, path, mode)
            whole(self, rows.where("date = '2020-01-01'").withColumn("date", F.lit(dt.date(2020, 1, 2))), files, path, mode)
        raise InterruptedError

    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(MartStore, "_note" if stop_at == "_note" else "_write_merged", fail if stop_at == "_note" else stop)
        with pytest.raises(InterruptedError):
            store.compact("movement_stats")
        assert rows(store.read("movement_stats")) == want
    # The next write finishes the exchange before it replaces its own day.
    day = dt.date(2020, 1, 5)
    store.write_days("movement_stats", store.read("movement_stats").limit(0), day, day)
    store.compact("movement_stats")
    assert rows(store.read("movement_stats")) == [r for r in want if r[1] != day]
    assert rows(spark.read.parquet(store.path("movement_stats")).select(schemas.MOVEMENT_STATS.fieldNames())) == [r for r in want if r[1] != day]


def test_scheduled_catchup_equals_backfill(spark, golden, tmp_path):
    a = MartStore(spark, str(tmp_path / "a"))
    pipeline.scheduled_catchup(a, golden, GOLDEN_START, GOLDEN_END)
    b = MartStore(spark, str(tmp_path / "b"))
    pipeline.backfill(b, golden, GOLDEN_START, GOLDEN_END)
    assert stored(a) == stored(b)


def test_daily_runs_notice_logins_however_late_they_land(spark, golden, tmp_path):
    folder, store = str(tmp_path / "tables"), MartStore(spark, str(tmp_path / "marts"))
    versions.publish(spark, folder, [(name, golden.table(name)) for name in schemas.BASE_TABLES])
    first, second = dt.date(2020, 8, 3), dt.date(2020, 8, 5)
    pipeline.run_day(store, BaseTables.read(spark, folder), first)
    late = [(90, ts("2020-01-15 07:00:00"), "u3", "login"), (91, ts("2020-08-04 08:00:00"), "u1", "login"), (92, None, "u2", "login")]
    versions.append(spark, folder, {"user_events": spark.createDataFrame(late, schemas.USER_EVENTS)})
    tables = BaseTables.read(spark, folder)
    pipeline.run_day(store, tables, second)
    want = MartPlan(tables, second, second).login_stats()
    assert rows(store.read("login_stats", second, second)) == rows(want)
    assert {r.user_id: r.last_login for r in want.collect()}["u3"] == ts("2020-01-15 07:00:00")


def test_daily_runs_build_on_the_stored_history(spark, golden, tmp_path):
    folder, store = str(tmp_path / "tables"), MartStore(spark, str(tmp_path / "marts"))
    versions.publish(spark, folder, [(name, golden.table(name)) for name in schemas.BASE_TABLES])
    tables, first, second = BaseTables.read(spark, folder), dt.date(2020, 2, 3), dt.date(2020, 2, 5)
    pipeline.run_day(store, tables, first)
    # The second run needs no event before the first day: without them it gives the same.
    recent = replace(tables, user_events=tables.user_events.where("event_timestamp >= '2020-02-03'"))
    pipeline.run_day(store, recent, second)
    assert rows(store.read("login_stats", second, second)) == rows(MartPlan(tables, second, second).login_stats())
    # A replaced table starts the history anew.
    without = golden.user_events.where("user_id <> 'u1'")
    versions.publish(spark, folder, [("user_events", without)])
    tables = BaseTables.read(spark, folder)
    pipeline.run_day(store, tables, second)
    assert rows(store.read("login_stats", second, second)) == rows(MartPlan(golden.replace(user_events=without), second, second).login_stats())


def test_stored_marts_are_compressed_well(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path / "marts"))
    pipeline.build_range(store, golden, GOLDEN_START, GOLDEN_END)
    for mart in MARTS:
        files = store.read(mart).inputFiles()
        assert files and all(".zstd." in f for f in files), mart
