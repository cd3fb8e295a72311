"""Streaming upkeep against the batch marts, with late rows, repeats and restarts.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from conftest import rows, ts

from ledgerflow import schemas
from ledgerflow.operators import movements
from ledgerflow.streaming import daily, last_login, quarantine

DEPOSIT_ARRIVALS = [
    [
        (1, ts("2024-01-01 10:00:00"), "u1", 5.0, "mxn", "complete"),
        (2, ts("2024-01-02 10:00:00"), "u2", 7.0, "usd", "failed"),
        (3, ts("2024-01-02 11:00:00"), None, 1.0, "mxn", "complete"),
    ],
    [
        (4, ts("2024-01-03 10:00:00"), "u1", 2.0, "mxn", "complete"),
        # Late row for the first day, and an exact repeat of an earlier row.
        (5, ts("2024-01-01 09:00:00"), "u1", 3.0, "mxn", "complete"),
        (1, ts("2024-01-01 10:00:00"), "u1", 5.0, "mxn", "complete"),
        (6, ts("2024-01-03 12:00:00"), "u3", float("nan"), "mxn", "complete"),
    ],
]

WITHDRAWAL_ARRIVALS = [
    [(1, ts("2024-01-02 15:00:00"), "u2", 4.0, "web", "usd", "complete")],
    [(2, ts("2024-01-01 15:00:00"), None, 4.0, "app", "mxn", "complete")],
]

EVENT_ARRIVALS = [
    [
        (1, ts("2024-01-02 09:00:00"), "u1", "login"),
        (2, ts("2024-01-02 10:00:00"), "u1", "LOGIN"),
    ],
    [
        (3, ts("2024-01-01 09:00:00"), "u1", "login"),
        (1, ts("2024-01-02 09:00:00"), "u1", "login"),
        (4, ts("2024-01-03 09:00:00"), "u2", "login"),
    ],
]


def land(spark, folder, arrivals, schema, start=0):
    for i, batch in enumerate(arrivals, start=start):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def all_rows(arrivals):
    return [r for batch in arrivals for r in batch]


def test_transaction_stream_equals_batch(spark, tmp_path):
    dp_dir, wd_dir = str(tmp_path / "dp"), str(tmp_path / "wd")
    land(spark, dp_dir, DEPOSIT_ARRIVALS, schemas.DEPOSIT)
    land(spark, wd_dir, WITHDRAWAL_ARRIVALS, schemas.WITHDRAWALS)
    users = spark.createDataFrame([("u1",), ("u2",)], schemas.USERS)
    root, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    daily.run_transaction_stream(spark, dp_dir, wd_dir, root, cp, users, max_files_per_trigger=1)

    dp = spark.createDataFrame(all_rows(DEPOSIT_ARRIVALS), schemas.DEPOSIT)
    wd = spark.createDataFrame(all_rows(WITHDRAWAL_ARRIVALS), schemas.WITHDRAWALS)
    want = rows(movements.movement_stats(dp, wd))
    assert rows(daily.read_output(spark, root, "movement_stats")) == want
    active = rows(daily.read_output(spark, root, "active_users"))
    assert active == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 3), 1)]
    flow = {(r.currency, r.date): r for r in daily.read_output(spark, root, "currency_flow").collect()}
    assert flow[("mxn", dt.date(2024, 1, 1))].num_dp_total == 2
    assert flow[("mxn", dt.date(2024, 1, 1))].amount_dp_total == 8.0

    # Restarting on the same checkpoint, with the same files, changes nothing;
    # a new arrival with a late row updates only its own day.
    daily.run_transaction_stream(spark, dp_dir, wd_dir, root, cp, users)
    assert rows(daily.read_output(spark, root, "movement_stats")) == want
    late = [(7, ts("2024-01-02 08:00:00"), "u2", 1.0, "usd", "complete")]
    land(spark, dp_dir, [late], schemas.DEPOSIT, start=10)
    daily.run_transaction_stream(spark, dp_dir, wd_dir, root, cp, users)
    got = {(r.user_id, r.date, r.currency): r for r in daily.read_output(spark, root, "movement_stats").collect()}
    assert got[("u2", dt.date(2024, 1, 2), "usd")].num_dp == 2
    assert got[("u2", dt.date(2024, 1, 2), "usd")].total_amount_dp == 8.0


def test_login_streams(spark, tmp_path):
    ev_dir = str(tmp_path / "ev")
    land(spark, ev_dir, EVENT_ARRIVALS, schemas.USER_EVENTS)
    daily.run_login_stream(spark, ev_dir, str(tmp_path / "s1"), str(tmp_path / "c1"), max_files_per_trigger=1)
    counts = rows(daily.read_output(spark, str(tmp_path / "s1"), "login_counts"))
    assert counts == [
        ("u1", dt.date(2024, 1, 1), 1),
        ("u1", dt.date(2024, 1, 2), 1),
        ("u2", dt.date(2024, 1, 3), 1),
    ]
    last_login.run_last_login_stream(spark, ev_dir, str(tmp_path / "s2"), str(tmp_path / "c2"), max_files_per_trigger=1)
    latest = rows(last_login.read_last_login(spark, str(tmp_path / "s2")))
    assert latest == [("u1", ts("2024-01-02 09:00:00")), ("u2", ts("2024-01-03 09:00:00"))]


def test_quarantine_stream_rejudges_earlier_lines(spark, tmp_path):
    files = tmp_path / "files" / "landing" / "deposit"
    os.makedirs(files)
    # Made-up landed files; the second repeats id 1 with another amount.
    (files / "a.csv").write_text(
        "id,event_timestamp,user_id,amount,currency,tx_status\n"
        "1,2024-01-01 10:00:00,u1,5.0,mxn,complete\n"
        "2,2024-01-01 11:00:00,u1,abc,mxn,complete\n"
        ",,,,,\n"
        "4,2024-01-01 11:00:00,u1,abc,mxn,complete\n"
    )
    known = spark.createDataFrame([("u1",)], schemas.USERS)
    root, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    quarantine.run_quarantine_stream(spark, str(tmp_path / "files"), root, cp, known_users=known)
    assert [r.id for r in quarantine.read_clean(spark, root).collect()] == [1]
    (files / "b.csv").write_text(
        "id,event_timestamp,user_id,amount,currency,tx_status\n"
        "1,2024-01-01 10:00:00,u1,6.0,mxn,complete\n"
        "3,2024-01-01 12:00:00,u1,1.0,mxn,complete\n"
        "4,2024-01-01 11:00:00,u1,8.0,mxn,complete\n"
    )
    quarantine.run_quarantine_stream(spark, str(tmp_path / "files"), root, cp, known_users=known)
    assert [r.id for r in quarantine.read_clean(spark, root).collect()] == [3]
    bad = sorted((r.file_name, r.line_no, tuple(r.reasons)) for r in quarantine.read_quarantine(spark, root).collect())
    assert bad == [
        ("landing/deposit/a.csv", 2, ("repeated_id",)),
        ("landing/deposit/a.csv", 3, ("bad_value",)),
        ("landing/deposit/a.csv", 5, ("bad_value", "repeated_id")),
        ("landing/deposit/b.csv", 2, ("repeated_id",)),
        ("landing/deposit/b.csv", 4, ("repeated_id",)),
    ]
