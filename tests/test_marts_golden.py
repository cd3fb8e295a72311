from __future__ import annotations

import datetime as dt

from conftest import GOLDEN_END, GOLDEN_START, D, rows, ts

from ledgerflow.plans.marts import MartPlan


def plan(golden):
    return MartPlan(golden, GOLDEN_START, GOLDEN_END)


def test_movement_stats(golden):
    got = rows(plan(golden).movement_stats())
    assert got == rows_expected_movements()


def rows_expected_movements():
    expected = [
        ("u1", D(2020, 1, 2), "btc", 1, 0.5, 0, 0.0),
        ("u1", D(2020, 1, 2), "mxn", 2, 150.0, 1, 30.0),
        ("u2", D(2020, 1, 2), "usd", 0, 0.0, 1, 20.0),
        (None, D(2020, 1, 2), "mxn", 1, 8.0, 0, 0.0),
        (None, D(2020, 1, 2), "mxn", 0, 0.0, 1, 4.0),
        ("u1", D(2020, 1, 4), "mxn", 2, 3.0, 0, 0.0),
    ]
    return sorted(expected, key=lambda r: tuple((v is not None, v) for v in r))


def test_user_balance_and_status(golden):
    p = plan(golden)
    balance = rows(p.user_balance())
    assert len(balance) == 12
    nonzero = [r for r in balance if any(r[2:])]
    assert nonzero == [
        ("u1", D(2020, 1, 2), 3, 150.5, 1, 30.0),
        ("u1", D(2020, 1, 4), 2, 3.0, 0, 0.0),
        ("u2", D(2020, 1, 2), 0, 0.0, 1, 20.0),
    ]
    status = rows(p.user_status())
    active = [(u, d) for u, d, s in status if s == "ACTIVE"]
    assert active == [("u1", D(2020, 1, 2)), ("u1", D(2020, 1, 4)), ("u2", D(2020, 1, 2))]
    assert sum(1 for r in status if r[2] == "INACTIVE") == 9


def test_currency_balance(golden):
    got = rows(plan(golden).currency_balance())
    assert len(got) == 12
    assert {r[0] for r in got} == {"btc", "eth", "mxn", "usd"}
    nonzero = [r for r in got if any(r[2:])]
    assert nonzero == [
        ("btc", D(2020, 1, 2), 1, 0.5, 0, 0.0),
        ("mxn", D(2020, 1, 2), 3, 158.0, 2, 34.0),
        ("mxn", D(2020, 1, 4), 2, 3.0, 0, 0.0),
        ("usd", D(2020, 1, 2), 0, 0.0, 1, 20.0),
    ]


def test_login_stats(golden):
    got = rows(plan(golden).login_stats())
    d2, d3, d4 = D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 4)
    assert got == [
        ("u1", d2, 2, ts("2020-01-02 21:00:00")),
        ("u1", d3, 0, ts("2020-01-02 21:00:00")),
        ("u1", d4, 0, ts("2020-01-02 21:00:00")),
        ("u2", d2, 0, ts("2019-12-31 08:00:00")),
        ("u2", d3, 0, ts("2019-12-31 08:00:00")),
        ("u2", d4, 0, ts("2019-12-31 08:00:00")),
        ("u3", d2, 0, None),
        ("u3", d3, 1, ts("2020-01-03 11:00:00")),
        ("u3", d4, 0, ts("2020-01-03 11:00:00")),
        ("u4", d2, 0, None),
        ("u4", d3, 0, None),
        ("u4", d4, 0, None),
    ]


def test_profile_matches_its_parts(golden):
    p = plan(golden)
    profile = {(r.user_id, r.date): r for r in p.user_day_profile().collect()}
    assert len(profile) == 12
    for r in p.user_balance().collect():
        assert profile[(r.user_id, r.date)].amount_dp_total == r.amount_dp_total
    for r in p.login_stats().collect():
        got = profile[(r.user_id, r.date)]
        assert (got.num_login, got.last_login) == (r.num_login, r.last_login)
    for r in p.user_status().collect():
        assert profile[(r.user_id, r.date)].status == r.status


def test_single_day_equals_slice_of_range(golden):
    whole = MartPlan(golden, GOLDEN_START, GOLDEN_END)
    for offset in range(3):
        day = GOLDEN_START + dt.timedelta(days=offset)
        one = MartPlan(golden, day, day)
        for mart in ("movement_stats", "user_balance", "currency_balance", "login_stats"):
            sliced = getattr(whole, mart)().where(f"date = DATE'{day.isoformat()}'")
            assert rows(getattr(one, mart)()) == rows(sliced), (mart, day)


def test_sized_plan_same_result(golden):
    p = plan(golden)
    assert rows(p.sized().user_balance()) == rows(p.user_balance())
    assert rows(p.sized().login_stats()) == rows(p.login_stats())
