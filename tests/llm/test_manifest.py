import hashlib
import random
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import jobs, merkle
from .rows import SCHEMA, documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    """All levels of a tree, from its leaves to the level of one node."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, at):
    for level in tree[:-1]:
        run = at - at % 16
        yield level[run:at], level[at + 1 : run + 16]
        at //= 16


def expected_rows(rows):
    """``doc_id, leaf, subroot, root, proof, folded root, verified`` of ``doc_id, source, lang, n_chars, text`` rows."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    trees = [(list(own), levels([leaf(r) for r in own])) for _, g in groupby(rows, key=lambda r: r[1]) for own in [list(g)]]
    top = levels([tree[-1][0] for _, tree in trees])
    for n, (own, tree) in enumerate(trees):
        for i, row in enumerate(own):
            path = [*siblings(tree, i), *siblings(top, n)]
            text = row[4]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf((*row[:4], text))
            for left, right in path:
                folded = sha(*left, folded, *right)
            proof = sha(*[d for left, right in path for d in (*left, *right)])
            yield row[0], tree[0][i], tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0]


def as_counts(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


@pytest.mark.parametrize("sources", [[None, "web", "books", "é", "z"], [f"s{i}" for i in range(40)]])
def test_equals_brute_force(spark, tmp_path, sources):
    chance = random.Random(3)
    rows = [(i, t and t.capitalize(), lang, chance.choice(sources[:1] * 20 + sources), n) for i, t, lang, _, n in documents(count=700)]
    rows += [(5000, "Alone", None, "alone", None), (5000, "Alone", None, "alone", None)]
    spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", leaf string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.dataset_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    expected = as_counts(expected_rows([(i, source, lang, n, text) for i, text, lang, source, n in rows]))
    assert as_counts(tuple(r) for r in got.collect()) == expected
    assert {r[-1] for r in expected} == {True, False}


def test_windows_meet_at_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 16)
    docs = spark.range(300).withColumn("source", F.lit("one"))
    found = merkle.manifest(docs, merkle.row_digest([F.col("id")]), order=["id"], group="source")
    root = levels([leaf((i,)) for i in range(300)])[-1][0]
    found = found.select(merkle.hex_text(F.col("root")).alias("root"), merkle.fold(F.col("leaf"), F.col("siblings")).alias("folded"))
    assert {(r.root, bytes(r.folded).hex()) for r in found.collect()} == {(root, root)}


@pytest.mark.parametrize("count", [0, 1])
def test_few_rows(spark, count):
    docs = spark.createDataFrame(documents(), SCHEMA).limit(count)
    found = merkle.manifest(docs, merkle.row_digest([F.col("text")]), order=["doc_id"]).collect()
    assert [(r.leaf, r.subroot, r.siblings) for r in found] == [(r.root, r.root, []) for r in found] and len(found) == count
