import random

import pytest

from ledgerflow.llm.licenses import TEMPLATES, TEXTS, LicenceMatcher, licence_matches, normalised, variant
from .rows import SCHEMA, documents


def test_notices_and_texts_in_documents(spark):
    mit = TEXTS[0][1]
    texts = {
        1: "Some prose.\nReleased under the MIT licence.\nReleased under the MIT License!",
        2: "prose\n\n" + mit.replace(" to ", "\nto ") + "\n\nmore prose " * 50,
        3: "Licensed under the Apache License, Version 1.1.",
        4: "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3",
        5: "nothing of the kind",
        6: None,
        7: "",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license): r for r in licence_matches(docs).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (3, "Apache-1.1"), (4, "GPL-3.0")}
    assert found[1, "MIT"].dice == 1.0 and found[1, "MIT"].passage == "Released under the MIT License!"


def test_prose_holds_no_licence(spark):
    assert licence_matches(spark.createDataFrame(documents(), SCHEMA)).count() == 0


NOTICES = {
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "Licensed under the GNU GPL v3.0",
    "GPL": "Distributed under the GNU General Public License.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This software is licensed under the GNU Lesser General Public License v3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, Version 3.0",
    "BSD-2-Clause": "This project is licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-clause license.",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC0-1.0": "Released under the CC0 1.0",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    **{f"CC-{c}-4.0": f"Licensed under CC {c} 4.0." for c in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}


@pytest.mark.parametrize("licence", NOTICES)
def test_version_and_variant_decide(licence):
    assert [name for name, *_ in LicenceMatcher(TEMPLATES, 0.8).text(f"Some prose\n{NOTICES[licence]}\nmore")] == [licence]


def test_every_template_is_found_as_itself():
    match = LicenceMatcher(TEMPLATES, 0.8)
    assert not [(name, text) for name, text in TEMPLATES if match.passage(normalised(text)) != (name, 1.0)]


def test_pruning_changes_nothing():
    chance, match = random.Random(3), LicenceMatcher(TEMPLATES, 0.8)
    pairs = lambda words: sorted(zip(words, words[1:]))
    known = [(name, normalised(text)) for name, text in TEMPLATES]
    for _ in range(300):
        words = list(chance.choice(known)[1])
        for _ in range(chance.randint(0, 4)):
            words[chance.randrange(len(words))] = chance.choice(["the", "2.0", "lesser", "version", "x"])
        words = words[: chance.randint(1, len(words))] if chance.random() < 0.2 else words
        scores = []
        for name, other in known:
            left, shared = pairs(other), 0
            for pair in pairs(words):
                if pair in left:
                    left.remove(pair)
                    shared += 1
            dice = 2 * shared / max(len(words) + len(other) - 2, 1)
            if dice >= 0.8 and variant(other) == variant(words):
                scores.append((-dice, name))
        assert match.passage(words) == ((min(scores)[1], -min(scores)[0]) if scores else None)


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")] * 2, "doc_id long, text string")
    assert [r.license for r in licence_matches(docs).collect()] == ["MIT", "MIT"]
    assert licence_matches(docs.limit(0)).count() == 0
