"""Roster payloads and integrity checks, on rows made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from conftest import ts

from ledgerflow import schemas
from ledgerflow.operators import payloads, quality
from ledgerflow.operators.cleaning import dedup_stored_rows
from ledgerflow.operators.movements import valid_transactions

# Invented roster responses, including broken ones.
PAYLOADS = [
    (1, ts("2024-01-01 00:00:00"), '{"message": "success", "number": 2, "people": [{"name": "Ana", "craft": "Lab"}, {"name": "Bo", "craft": "Lab"}]}'),
    (2, ts("2024-01-02 00:00:00"), None),
    (3, ts("2024-01-03 00:00:00"), '{"message": "rate limited"}'),
    (4, ts("2024-01-04 00:00:00"), '{"message": "success", "number": 3, "people": [{"name": "Ana"'),
    (5, ts("2024-01-05 00:00:00"), '{"message": "success", "number": 3, "people": [{"name": null, "craft": "Ring"}, {"name": " Zoë "}]}'),
    (6, ts("2024-01-06 00:00:00"), '{"message": "success", "number": 0, "people": []}'),
]


def payload_df(spark):
    return spark.createDataFrame(PAYLOADS, "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING")


def test_roster_messages(spark):
    got = sorted(tuple(r) for r in payloads.roster_messages(payload_df(spark)).collect())
    assert got == [
        (1, 0, "Ana", "Lab", "Ana is currently in space flying on the Lab! Hello! :)"),
        (1, 1, "Bo", "Lab", "Bo is currently in space flying on the Lab! Hello! :)"),
        (5, 0, None, "Ring", "null is currently in space flying on the Ring! Hello! :)"),
        (5, 1, " Zoë ", None, " Zoë  is currently in space flying on the null! Hello! :)"),
    ]


def test_head_counts(spark):
    got = {r.payload_id: (r.number, r.people, r.agrees) for r in payloads.head_counts(payload_df(spark)).collect()}
    assert got == {
        1: (2, 2, True),
        2: (None, None, None),
        3: (None, None, None),
        4: (None, None, None),
        5: (3, 2, False),
        6: (0, 0, True),
    }


def test_craft_headcount(spark):
    got = sorted(
        (r.payload_id, r.craft or "", r.people) for r in payloads.craft_headcount(payload_df(spark)).collect()
    )
    assert got == [(1, "Lab", 2), (5, "", 1), (5, "Ring", 1)]


# Invented deposits with repeats, NULL rows and bad amounts.
DEPOSITS = [
    (1, ts("2024-01-01 10:00:00"), "u1", 5.0, "mxn", "complete"),
    (1, ts("2024-01-01 10:00:00"), "u1", 5.0, "mxn", "complete"),
    (1, ts("2024-01-01 10:00:00"), "u1", 5.0, "mxn", "failed"),
    (2, ts("2024-01-01 11:00:00"), "ghost", float("nan"), "mxn", "complete"),
    (2, ts("2024-01-01 11:00:00"), "ghost", float("nan"), "mxn", "complete"),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
    (None, None, None, 0.0, None, None),
    (3, None, "u1", 7.0, "bitcoin_cash", "complete"),
    (4, ts("2024-01-02 11:00:00"), None, -1.0, "usd", "complete"),
]


def deposit_df(spark):
    return spark.createDataFrame(DEPOSITS, schemas.DEPOSIT)


def test_exact_duplicates(spark):
    got = sorted((r.id, r.copies) for r in quality.exact_duplicate_rows(deposit_df(spark)).collect())
    assert got == [(1, 2), (2, 2)]


def test_all_null_rows(spark):
    got = quality.all_null_row_count(deposit_df(spark), "deposit").collect()[0]
    assert got.null_rows == 2


def test_primary_keys(spark):
    got = sorted(
        ((r.id if r.id is not None else -1), r.distinct_rows)
        for r in quality.primary_key_violations(deposit_df(spark), "deposit").collect()
    )
    assert got == [(-1, 1), (1, 2)]


def test_orphans_and_lengths(spark):
    users = spark.createDataFrame([("u1",)], schemas.USERS)
    orphans = [tuple(r) for r in quality.orphan_references(deposit_df(spark), users, "deposit").collect()]
    assert orphans == [("deposit", "ghost", 1)]
    lengths = [tuple(r) for r in quality.length_violations(deposit_df(spark), "deposit").collect()]
    assert lengths == [("deposit", "currency", "bitcoin_cash", 1)]


def test_excluded_and_undated(spark):
    got = sorted(tuple(r) for r in quality.excluded_amount_rows(deposit_df(spark), "deposit").collect())
    assert got == [("deposit", "nan", 1), ("deposit", "negative", 1), ("deposit", "zero", 1)]
    undated = quality.undated_transactions(deposit_df(spark), "deposit").collect()[0]
    assert (undated.rows, undated.amount) == (1, 7.0)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_reaches_scan(spark, tmp_path):
    path = str(tmp_path / "deposit.parquet")
    deposit_df(spark).write.parquet(path)
    df = valid_transactions(spark.read.parquet(path), dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(event_timestamp" in plan and "LessThan(event_timestamp" in plan
    assert "GreaterThan(amount,0.0)" in plan


def test_stored_rows_are_kept_once(spark):
    df = deposit_df(spark).union(spark.createDataFrame([(9, None, "u1", 0.0, "mxn", None), (9, None, "u1", -0.0, "mxn", None)], schemas.DEPOSIT))
    once = dedup_stored_rows(df)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, df.distinct().collect()))
    # Rows that occur once are not shuffled: one part of the result has no exchange of whole rows.
    assert "hashpartitioning(id" not in plan_text(once).split("Union")[0]


def test_repeated_rows_are_found_wherever_their_mark_lies(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 7 = 0, null, string(id)) AS name")
    once = dedup_stored_rows(df.union(df.where("id % 3 = 0")).union(df.where("id = 6")))
    assert once.count() == 20_000 and once.distinct().count() == 20_000
    # A row looks up one number; taking a byte out of binary marks would copy them for every row.
    text = plan_text(once)
    assert "getbit(" in text and "substring(" not in text
