import hashlib
import random

import pyarrow as pa
import zstandard

from ledgerflow.llm import warc

SCHEMA = "page_id long, url string, html string, size int"


def pages():
    """Pages made up for the test: copies, short, null and odd ones."""
    chance = random.Random(4)
    html = ["<p>" + " ".join(chance.choices(["tea", "é", "\r\n\r\n", "P*M\x18", "\x00"], k=chance.randint(0, 300))) for _ in range(40)]
    html += [html[3], html[3], html[7], "short", "short", None, None, "", "x" * 300_000]
    rows = [(i, f"http://a.example/{i}\n x", h, 1) for i, h in enumerate(html)]
    chance.shuffle(rows)
    return [*rows, (900, None, "no url" * 50, None), (None, "http://b.example", "no id" * 50, None)]


def test_round_trip(spark, tmp_path):
    rows = pages()
    folder = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    first = {}
    for page_id, _, html, _ in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    for page_id, _, html, _ in rows:
        record, payload = found[None if page_id is None else str(page_id)], (html or "").encode()
        assert record.digest == hashlib.sha256(payload).hexdigest()
        if page_id is not None and first.get(html, page_id) != page_id:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", str(first[html]), b"")
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)


def test_archive_starts_with_its_dictionary_and_single_records_decompress(spark, tmp_path):
    folder = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(pages(), SCHEMA), folder)
    (file,) = tmp_path.glob("archives/part-*")
    data = file.read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    size = int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    at = 8 + size + 8  # past the empty frame after it
    record = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(data[at:])
    assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Record-ID") == 1
    assert len(list(warc.read_records(pa.py_buffer(data)))) == len(pages())


def test_repeated_rows_and_empty_table(spark, tmp_path):
    rows = [(1, "u", "x" * 200, 0)] * 3 + [(2, "u", "x" * 200, 0)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a")
    assert sorted(r.record_type for r in warc.read_archives(spark, f"{tmp_path}/a").collect()) == ["response"] * 3 + ["revisit"]
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0
