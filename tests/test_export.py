"""The cleaned-deposit CSV export reads back to exactly the cleaned rows."""

from __future__ import annotations

import os

from ledgerflow import jobs
from ledgerflow.operators.cleaning import clean_rows
from ledgerflow.sources.tables import read_table


def test_export_round_trip(spark, data_dir, tmp_path):
    sf_dir = os.path.join(data_dir, "odd")
    got = jobs.export_clean_csv(spark, sf_dir, target=str(tmp_path / "csv"))
    want = clean_rows(read_table(spark, sf_dir, "deposit"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == "id,event_timestamp,user_id,amount,currency,tx_status"
