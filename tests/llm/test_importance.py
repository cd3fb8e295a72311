import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerflow.llm import importance
from .rows import SCHEMA, documents


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def buckets(text, max_words, n_buckets):
    own = words(text)
    return [zlib.crc32(" ".join(own[i : i + n]).encode()) % n_buckets for n in range(1, max_words + 1) for i in range(len(own) - n + 1)]


def expected_rows(rows, items, max_words, size):
    s = Counter(b for r in rows for b in buckets(r[1], max_words, size))
    t = Counter(b for i in items for b in buckets(i[1], max_words, size))
    scored = []
    for doc_id, text, *_ in rows:
        own = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in buckets(text, max_words, size)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text))))
    long = sorted((r for r in scored if r[-1] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = long[: 10 * len(long) // 100]
    ranked = [(*r[:4], i + 1) for i, r in enumerate(drawn)]
    return Counter(ranked + [(*r[:4], None) for r in (Counter(scored) - Counter(drawn)).elements()])


@pytest.mark.parametrize("max_words, size", [(1, 10_000), (3, 500)])
def test_equals_brute_force(spark, max_words, size):
    rows = documents(count=300) + [(7000 + i, "Same WORDS, other id! " * 6, None, None, None) for i in range(30)]
    items = [(i, r[1], "clash") for i, r in enumerate(rows[:12])] + [(None, None, None), (99, "", None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", weight string").repartition(5)
    got = importance.resample(docs, spark.createDataFrame(items, "item_id long, text string, rank string"), 2024, max_words=max_words, n_buckets=size)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = expected_rows(rows, items, max_words, size)
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert sum(r[-1] is not None for r in expected) > 15


def test_target_texts_are_preferred(spark):
    rows = [(i, ("blue sky over the sea " if i % 10 == 0 else "red rock under a tree ") * 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = importance.resample(docs, spark.createDataFrame([("sky and sea and sky",)], "text string"), 1).filter("rank is not null")
    assert drawn.count() == 100 and drawn.filter("doc_id % 10 = 0").count() > 50


def test_empty_tables(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    none = docs.limit(0)
    assert importance.resample(none, docs, 1).count() == 0
    assert importance.resample(docs, none, 1).filter("rank is not null").count() > 0
