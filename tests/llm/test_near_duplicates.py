import random
import re

import xxhash

from ledgerflow.llm import components, simhash
from .rows import SCHEMA, documents


def fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, ids, bits):
    group = list(range(len(values)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits:
                group[find(i)] = find(j)
    lowest = {}
    for i, id_ in enumerate(ids):
        if id_ is not None:
            lowest[find(i)] = min(id_, lowest.get(find(i), id_))
    return [lowest.get(find(i)) for i in range(len(values))]


def test_components_equal_brute_force(spark):
    rows = documents()
    found = simhash.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    values = [fingerprint(r[1]) for r in rows]
    expected = zip([r[0] for r in rows], values, smallest_reachable(values, [r[0] for r in rows], 2))
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in found), key=key) == sorted(expected, key=key)


def test_large_group_of_near_copies_is_linked_without_all_pairs(spark):
    chance = random.Random(3)
    centre = chance.getrandbits(64)
    values = {centre ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(64)} | {chance.getrandbits(64) for _ in range(300)}
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    edges = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert edges.count() < 60 * len(values)
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    expected = smallest_reachable([v & (2**64 - 1) for v in values], values, 2)
    assert [roots.get(v, v) for v in values] == expected


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    assert {(r.node, r.root) for r in components.connected_components(edges).collect()} == {(i, 0) for i in range(200)}


def test_empty_table(spark):
    assert simhash.near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0
