import hashlib
import re
from collections import Counter

import pytest

from ledgerflow.llm.substrings import remove_repeated_passages
from .rows import SCHEMA, documents


def expected_rows(rows, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    counts = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    for row, words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield row[0], len(words), len(gone), kept if gone else row[1] or "", hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize(("window", "seed"), [(35, 5), (35, 6), (14, 7)])
def test_equals_brute_force(spark, window, seed):
    rows = documents(seed)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window)
    assert Counter(map(tuple, found.collect())) == Counter(expected_rows(rows, window))
    assert sum(r[2] > 0 for r in expected_rows(rows, window)) > 10


def test_partial_repeats_with_different_partners(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [words[:120], words[60:180], ["x"] + words[100:150] + ["y"], words[30:64] + ["z"], words[10:45]]
    rows = [(i, " ".join(t), None, None, None) for i, t in enumerate(texts)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, found.collect())) == Counter(expected_rows(rows, 35))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
