"""Tables that are replaced, appended to and restored by versions; rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import ts

from ledgerflow import schemas
from ledgerflow.sources import versions
from ledgerflow.sources.tables import BaseTables, read_table, table_path


def users(spark, *names):
    return spark.createDataFrame([(n,) for n in names], schemas.USERS)


def stored(spark, folder, name="users"):
    return sorted(r[0] for r in read_table(spark, folder, name).collect())


def stopping_after(*tables):
    yield from tables
    raise InterruptedError


def test_a_stopped_load_leaves_every_table_as_it_was(spark, golden, tmp_path):
    folder = str(tmp_path)
    for name in schemas.BASE_TABLES:
        golden.table(name).write.parquet(table_path(folder, name))
    with pytest.raises(InterruptedError):
        versions.publish(spark, folder, stopping_after(("users", users(spark, "new")), ("deposit", golden.deposit.limit(1))))
    tables = BaseTables.read(spark, folder)
    assert {n: tables.table(n).count() for n in schemas.BASE_TABLES} == {n: golden.table(n).count() for n in schemas.BASE_TABLES}
    versions.publish(spark, folder, [("users", users(spark, "new")), ("deposit", golden.deposit.limit(1))])
    tables = BaseTables.read(spark, folder)
    assert stored(spark, folder) == ["new"] and tables.deposit.count() == 1 and tables.user_events.count() == golden.user_events.count()


def test_a_write_that_fails_on_an_executor_changes_nothing(spark, tmp_path):
    versions.publish(spark, str(tmp_path), [("users", users(spark, "a"))])
    with pytest.raises(Exception, match="broken"):
        versions.publish(spark, str(tmp_path), [("users", users(spark, "b").selectExpr("raise_error('broken') AS user_id"))])
    with pytest.raises(Exception, match="broken"):
        versions.append(spark, str(tmp_path), {"users": users(spark, "b").selectExpr("string(raise_error('broken')) AS user_id")})
    assert stored(spark, str(tmp_path)) == ["a"]
    versions.append(spark, str(tmp_path), {"users": users(spark, "c")})
    assert stored(spark, str(tmp_path)) == ["a", "c"]


def test_releases_are_restored_and_appended_to(spark, tmp_path):
    folder = str(tmp_path)
    versions.publish(spark, folder, [("users", users(spark, "a"))], release=1)
    versions.append(spark, folder, {"users": users(spark, "b")})
    versions.publish(spark, folder, [("users", read_table(spark, folder, "users").union(users(spark, "c")))], release=2)
    assert stored(spark, folder) == ["a", "b", "c"]
    versions.restore(spark, folder, 1)
    assert stored(spark, folder) == ["a"]
    versions.append(spark, folder, {"users": users(spark, "d")})
    versions.append(spark, folder, {"users": users(spark, "e")})
    assert stored(spark, folder) == ["a", "d", "e"]
    # A numbered release never changes.
    versions.publish(spark, folder, [("users", users(spark, "x"))], release=2)
    assert stored(spark, folder) == ["a", "b", "c"]
    with pytest.raises(ValueError, match="no release 7"):
        versions.restore(spark, folder, 7)


def test_the_log_tells_what_is_new(spark, golden, tmp_path):
    folder = str(tmp_path)
    golden.user_events.write.parquet(table_path(folder, "user_events"))
    for day in ("2020-03-01", "2019-05-01"):
        event = [(1, ts(f"{day} 10:00:00"), day, "login"), (2, None, "undated", "login")]
        versions.append(spark, folder, {"user_events": spark.createDataFrame(event, schemas.USER_EVENTS)})
    now = versions.current_versions(spark, folder)["user_events"]
    assert now.changed_since(spark, 0) == (False, dt.date(2019, 5, 1))
    assert now.changed_since(spark, 1) == (False, dt.date(2019, 5, 1)) and now.changed_since(spark, 2) == (False, None)
    assert sorted(r.user_id for r in now.read(spark, after=1).collect()) == ["2019-05-01", "undated"]
    assert now.read(spark).count() == golden.user_events.count() + 4
