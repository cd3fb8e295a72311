from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerflow import schemas
from ledgerflow.sources.tables import BaseTables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


D = dt.date

# Hand-made rows covering the mart rules; every value is invented for the tests.
GOLDEN_USERS = [("u1",), ("u2",), ("u3",), ("u4",)]

GOLDEN_DEPOSIT = [
    (1, ts("2020-01-01 12:00:00"), "u1", 7.0, "mxn", "complete"),
    (2, ts("2020-01-02 00:00:00"), "u1", 100.0, "mxn", "complete"),
    (3, ts("2020-01-02 23:59:59.999999"), "u1", 50.0, "mxn", "failed"),
    (4, ts("2020-01-02 10:00:00"), "u1", 0.5, "btc", "complete"),
    (5, ts("2020-01-02 11:00:00"), "u3", 0.0, "eth", "complete"),
    (6, ts("2020-01-02 11:05:00"), "u3", -5.0, "mxn", "complete"),
    (7, ts("2020-01-02 11:10:00"), "u3", None, "mxn", "complete"),
    (8, ts("2020-01-02 12:00:00"), None, 8.0, "mxn", "complete"),
    (9, ts("2020-01-04 00:00:00"), "u1", 1.0, "mxn", "complete"),
    (10, ts("2020-01-04 09:00:00"), "u1", 2.0, "mxn", "complete"),
    (11, None, "u1", 64.0, "mxn", "complete"),
]

GOLDEN_WITHDRAWALS = [
    (1, ts("2020-01-02 15:00:00"), "u1", 30.0, "app", "mxn", "complete"),
    (2, ts("2020-01-02 16:00:00"), "u2", 20.0, "web", "usd", "complete"),
    (3, ts("2020-01-02 17:00:00"), None, 4.0, "web", "mxn", "complete"),
]

GOLDEN_EVENTS = [
    (1, ts("2019-12-31 08:00:00"), "u2", "login"),
    (2, ts("2020-01-02 09:00:00"), "u1", "login"),
    (3, ts("2020-01-02 21:00:00"), "u1", "login"),
    (4, ts("2020-01-03 10:00:00"), "u1", "LOGIN"),
    (5, ts("2020-01-03 11:00:00"), "u3", "login"),
    (6, ts("2020-01-04 12:00:00"), "u2", "login_api"),
    (7, ts("2020-01-05 00:00:00"), "u4", "login"),
]

GOLDEN_START = D(2020, 1, 2)
GOLDEN_END = D(2020, 1, 4)


@pytest.fixture(scope="session")
def golden(spark) -> BaseTables:
    return BaseTables(
        users=spark.createDataFrame(GOLDEN_USERS, schemas.USERS),
        deposit=spark.createDataFrame(GOLDEN_DEPOSIT, schemas.DEPOSIT),
        withdrawals=spark.createDataFrame(GOLDEN_WITHDRAWALS, schemas.WITHDRAWALS),
        user_events=spark.createDataFrame(GOLDEN_EVENTS, schemas.USER_EVENTS),
    )


def rows(df, *order):
    """Collected rows as tuples, sorted with NULLs first."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is not None, v) for v in r))
