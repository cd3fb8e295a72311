"""Every job compared with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from ledgerflow import jobs
from ledgerflow.plans import reference_sql

TABLES = ("users", "deposit", "withdrawals", "user_events", "snapshot_lines", "api_payloads")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    return tuple((v is None, "" if v is None else (repr(v) if isinstance(v, float) else v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), (len(got), len(want))
    # Sort on the non-float columns first so float noise cannot reorder rows.
    def order(row):
        return tuple(
            (v is None, "" if v is None else str(v)) for v in row if not isinstance(v, float)
        )

    for g, w in zip(sorted(got, key=order), sorted(want, key=order)):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def connection(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


# "odd" is a small copy of the tables with extra NULLs, repeated rows and keys.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    sf_dir = os.path.join(data_dir, folder)
    con = connection(sf_dir)
    df = getattr(jobs, name)(spark, sf_dir)
    want_cur = con.execute(reference_sql.BY_JOB[name])
    want_cols = [d[0] for d in want_cur.description]
    want = [tuple(r) for r in want_cur.fetchall()]
    assert df.columns == want_cols
    got = [tuple(r) for r in df.collect()]
    same_rows(got, want)
