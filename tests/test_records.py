"""CSV records over several lines, in files split over tasks; every file is made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources.records import fields_of, read_records


def expected(text):
    """``first_line, num_lines, fields`` of each record, by a reader that takes the file as a whole."""
    lines = io.StringIO(text, newline="\n")
    reader, first, out = csv.reader(lines), 1, []
    for fields in reader:
        if fields:
            out.append((first, reader.line_num + 1 - first, fields))
        first = reader.line_num + 1
    return out


def made_up(chance, records):
    field = lambda: "".join(chance.choices(["a", "é ", "\n", ",", '"', "xyz", "\n\n"], k=chance.randint(0, 6)))
    plain = lambda: "".join(chance.choices(["a", " b", '"', "5"], k=chance.randint(1, 4))).lstrip('"') or "c"
    quoted = lambda: '"' + field().replace('"', '""') + '"'
    row = lambda: ",".join(chance.choice([plain, quoted, quoted, lambda: ""])() for _ in range(chance.randint(2, 5)))
    return "".join(row() + chance.choice(["\n", "\n", "\n\n"]) for _ in range(records))


@pytest.fixture
def small_splits(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_equals_a_reader_of_whole_files(spark, tmp_path, small_splits):
    chance = random.Random(6)
    files = {f"{name}.csv": made_up(chance, n) for name, n in [("a b", 400), ("c+d%20e", 60), ("é", 1)]}
    # One field over many splits; a file without a last line break; one that never closes a quote.
    files |= {"long.csv": 'x,"' + "lorem, ipsum\n" * 300 + '",y\nlast,"""",', "open.csv": 'a,b\nc,"d\n' + "e,f\n" * 300, "empty.csv": ""}
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    found = read_records(spark, str(tmp_path)).withColumn("fields", fields_of(F.col("record")))
    got = {}
    for r in found.collect():
        got.setdefault(r.file.rsplit("/", 1)[1], []).append((r.first_line, r.num_lines, r.fields))
    open_record = got.pop("open.csv")
    assert sorted(open_record)[0] == (1, 1, ["a", "b"]) and len(open_record) == 2
    files.pop("open.csv")
    assert {name: sorted(rows) for name, rows in got.items()} == {n: expected(t) for n, t in files.items() if t}


def test_windows_line_ends(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,"b\r\nc"\r\n\r\nd,e\r\n', newline="")
    rows = read_records(spark, str(tmp_path)).orderBy("first_line").select("first_line", "num_lines", fields_of(F.col("record"))).collect()
    assert [tuple(r) for r in rows] == [(1, 2, ["a", "b\r\nc"]), (4, 1, ["d", "e"])]


def test_a_file_in_parts(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text('a,b\nc,"d\n')
    (tmp_path / "part-00001.csv").write_text('e\n')
    (tmp_path / "part-00002.csv").write_text('f",g\nh\n')
    found = read_records(spark, str(tmp_path), in_parts=True).orderBy("first_line").select("first_line", "num_lines", "record").collect()
    assert [tuple(r) for r in found] == [(1, 1, "a,b"), (2, 3, 'c,"d\ne\nf",g'), (5, 1, "h")]
