"""movement_stats against a brute-force computation on random small tables.

The tables are generated for the test: few users, currencies and days, so
keys collide, with NULLs, NaN, zero and negative amounts and exact repeats.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow import schemas
from ledgerflow.operators.movements import movement_stats

DAYS = [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 23, 59, 59, 999999), dt.datetime(2024, 1, 2, 0, 0)]

tx = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(DAYS)),
    st.one_of(st.none(), st.sampled_from(["u1", "u2"])),
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, 0.0, -1.0, float("nan")])),
    st.one_of(st.none(), st.sampled_from(["mxn", "MXN"])),
    st.sampled_from(["complete", "failed"]),
)


def brute(dp_rows, wd_rows):
    def side(rows):
        groups = defaultdict(lambda: [set(), 0.0])
        for r in set(rows):
            rid, ts, user, amount, currency = r[0], r[1], r[2], r[3], r[-2]
            if ts is None or amount is None or math.isnan(amount) or amount <= 0:
                continue
            g = groups[(user, ts.date(), currency)]
            if rid is not None:
                g[0].add(rid)
            g[1] += amount
        return {k: (len(v[0]), v[1]) for k, v in groups.items()}

    dp, wd = side(dp_rows), side(wd_rows)
    out = []
    for k, (n, a) in dp.items():
        if k[0] is not None and k[2] is not None and k in wd:
            out.append((*k, n, a, *wd[k]))
        else:
            out.append((*k, n, a, 0, 0.0))
    for k, (n, a) in wd.items():
        if not (k[0] is not None and k[2] is not None and k in dp):
            out.append((*k, 0, 0.0, n, a))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tx, max_size=12), st.lists(tx, max_size=8))
def test_movement_stats_matches_brute_force(spark, dp, wd):
    wd = [(i, t, u, a, "app", c, s) for (i, t, u, a, c, s) in wd]
    got = movement_stats(
        spark.createDataFrame(dp, schemas.DEPOSIT), spark.createDataFrame(wd, schemas.WITHDRAWALS)
    ).collect()
    got = sorted((tuple(r) for r in got), key=repr)
    want = brute(dp, wd)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[3] == w[3] and g[5] == w[5]
        assert math.isclose(g[4], w[4]) and math.isclose(g[6], w[6])
