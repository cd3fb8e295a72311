import re
from collections import Counter

from ledgerflow.llm import decontamination
from .rows import SCHEMA, documents


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_rows(rows, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        names = sorted(str(i) for i in found if i is not None)
        yield doc_id, len(own), len(hit), len(names), tuple(names), bool(hit)


def check(spark, rows, items):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string, lang string"))
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found.collect())
    expected = Counter(expected_rows(rows, [i[:2] for i in items]))
    assert got == expected
    return expected


def test_equals_brute_force(spark):
    rows = documents()
    long = [r[1] for r in rows if r[1] and len(r[1].split()) > 50]
    items = [(i, " ".join(t.encode().upper().decode().split()[5 + i : 40])) for i, t in enumerate(long[:12])]
    items += [(100, "one"), (101, "Two, words!"), (102, ""), (103, None), (104, "the the the the"), (None, "no id here"), (105, "nowhere to be found at all")]
    expected = check(spark, rows, [(*i, "en") for i in items])
    assert sum(n for r, n in expected.items() if r[-1]) > 12


def test_common_shingles_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", 3)
    rows = [(i, " ".join(["a b c"] * 10 + [f"d{i}"] + ["a b c"] * (i % 4)), None, None, None) for i in range(20)]
    check(spark, rows, [(1, "a b c a b c a b c d3", None), (2, "b c a b c a b c a b c a", None), (3, "c d7 a", None)])


def test_empty_tables(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, none).filter("contaminated or n_hit > 0").count() == 0
    assert decontamination.contamination(docs.limit(0), spark.createDataFrame([(1, "a b")], none.schema)).count() == 0
