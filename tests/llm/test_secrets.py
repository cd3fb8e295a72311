"""All credentials here are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from ledgerflow.llm import jobs, secrets
from .rows import SCHEMA, documents

FORMS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def known_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (p, ok)) in enumerate(FORMS.items()) for m in re.finditer(p, text or "", re.A) if ok(m)]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def made_up(chance, alphabet, size):
    return "".join(chance.choices(alphabet, k=size))


def texts():
    chance = random.Random(8)
    mixed = string.ascii_letters + string.digits
    out = [r[1] for r in documents()]
    out += [
        "secret=token: abcdefg", "PassWord = 'hunter2-hunter2' passwd:short api_key\":\"abc.def=\"", "token==abcdef token=ab", "\U0001f511é api-key token:  abcdef",
        "AKIAAKIA" + "A" * 11, "AKIA" + "B" * 16 + "akia", "xAKIA" + "7" * 40 + "é" + "0123456789abcdef" * 3 + "token=" + "ab" * 20, "0" * 24, "f" * 23, "ſecret=abcdefgh toKen=abcdefgh",
        "".join(f"token={made_up(chance, 'abc', 7)}\U0001f511 " for _ in range(1800)),
    ]
    for _ in range(40):
        out.append(" ".join(made_up(chance, chance.choice([mixed, "0123456789abcdef", "AKI", "=: tokensecret"]), chance.randint(1, 60)) for _ in range(30)))
    return out


def test_known_forms_equal_brute_force(spark, tmp_path):
    rows = [(i, t, None, None, i, "clash") for i, t in enumerate(texts())]
    spark.createDataFrame([*rows, rows[-1], (None, *rows[-2][1:])], SCHEMA + ", spans string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.secret_scan(spark, str(tmp_path)).collect()
    expected = []
    for i, text in [(r[0], r[1]) for r in rows] + [rows[-1][:2], (None, rows[-2][1])]:
        spans = known_spans(text)
        counts = Counter(s.split(":")[0] for s in spans)
        expected.append((i, *[counts[k] for k in FORMS], hashlib.sha256(",".join(spans).encode()).hexdigest(), tuple(spans)))
    got = [(*r[:5], tuple(s for s in r.spans.split(",") if s and not s.startswith("entropy"))) for r in found]
    assert Counter(got) == Counter(expected)


def test_entropy_equals_that_of_every_window(spark, monkeypatch):
    chance = random.Random(4)
    monkeypatch.setattr(secrets, "_PIECE", 30)
    strings = [made_up(chance, alphabet, size) for alphabet in ("ab", "0123456789abcdef", string.ascii_letters, "a") for size in (20, 21, 30, 49, 50, 51, 200)]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    for s, got in df.select("s", secrets.highest_entropy(df.s)).collect():
        assert math.isclose(got, max(entropy(s[i : i + 20]) for i in range(len(s) - 19)), abs_tol=1e-9)


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    chance = random.Random(1)
    random_ones = [made_up(chance, string.ascii_letters + string.digits + "+/", 40) for _ in range(50)]
    harmless = [
        "550e8400-e29b-41d4-a716-446655440000", "some_long_function_name_with_words", "/usr/local/share/doc/readme-2024", "Donaudampfschifffahrtsgesellschaft",
        "12345678901234567890123", "=" * 60, "sha256-" + random_ones[0], "EXAMPLE" + random_ones[1], "q" * 5000,
    ]
    df = spark.createDataFrame([(i, f"é see {t}\nend") for i, t in enumerate(random_ones + harmless)], "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(df).collect()}
    assert all(found[i] == [(6, 3, 46, "entropy")] for i in range(50))
    assert not any(found[i] for i in range(50, len(found)))


def test_other_columns_and_no_rows(spark):
    df = spark.createDataFrame([("token=abcdef", 1)], "text string, assign int")
    assert secrets.find_secrets(df, carry=["assign", "text"]).columns == ["assign", "text", "spans"]
    assert secrets.find_secrets(df.limit(0), carry=["assign"]).count() == 0
