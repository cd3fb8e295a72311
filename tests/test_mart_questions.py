"""Questions answered from stored marts agree with the answers from the raw tables."""

from __future__ import annotations

import datetime as dt

from conftest import GOLDEN_END, rows

from ledgerflow.plans import mart_questions, pipeline, questions
from ledgerflow.plans.store import MartStore

HISTORY_START = dt.date(2019, 12, 31)


def test_mart_answers_match(spark, golden, tmp_path):
    store = MartStore(spark, str(tmp_path))
    pipeline.backfill(store, golden, HISTORY_START, GOLDEN_END)
    d2, d3 = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    assert rows(mart_questions.active_users(store, d2, GOLDEN_END)) == rows(
        questions.active_users(golden, d2, GOLDEN_END)
    )
    assert rows(mart_questions.users_without_deposit(store, golden.users)) == rows(
        questions.users_without_deposit(golden)
    )
    for day, n in ((GOLDEN_END, 5), (d2, 4)):
        assert rows(mart_questions.frequent_depositors(store, day, n)) == rows(
            questions.frequent_depositors(golden.deposit, day, n)
        )
    assert rows(mart_questions.last_login(store, GOLDEN_END)) == rows(questions.last_login(golden, GOLDEN_END))
    assert rows(mart_questions.logins_between(store, d2, d3)) == rows(questions.logins_between(golden, d2, d3))
    assert rows(mart_questions.currencies_moved(store, d2, "dp")) == rows(questions.currencies_deposited(golden, d2))
    assert rows(mart_questions.currencies_moved(store, d2, "wd")) == rows(questions.currencies_withdrawn(golden, d2))
    assert rows(mart_questions.amount_deposited(store, "mxn", d2)) == rows(
        questions.amount_deposited(golden, "mxn", d2)
    )
    assert rows(mart_questions.amount_deposited(store, "mxn", d2))[0][2] == 158.0
