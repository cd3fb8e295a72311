"""Finding licence texts and notices in documents.

A passage, that is a line, a paragraph or the whole text, is normalised and compared
with each licence template by the Dice coefficient over word bigrams, repeats counted.
Two texts with ``a`` and ``b`` bigrams reach at most ``2 min(a, b) / (a + b)``, so only
templates within a factor of the passage's size are compared at all. Licences that differ
in little but their version or variant, such as GPL 2 and 3, are told apart by these words,
which must agree; a passage counts for its best licence alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import limit_batches

#: Least Dice coefficient of a match.
MIN_DICE = 0.8

#: How notices begin.
OPENINGS = (
    "Licensed under", "Licensed under the", "Released under the", "Distributed under the", "This work is licensed under a", "This work is licensed under the",
    "This software is licensed under the", "This project is licensed under the",
)
#: Licences by the names that notices use.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal License"],
    "Unlicense": ["Unlicense"],
}
#: GNU licences: short name, further word of the name, versions.
GNU = (("GPL", "", ("1", "2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",)))
#: Creative Commons licences: conditions beside attribution, and versions.
CONDITIONS = {"SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
COMMONS = ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND"))
COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: Texts and longer notices.
TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
]
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_ENDORSEMENT = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)


def _templates() -> list[tuple[str, str]]:
    """Licence names with their customary notices and texts."""
    names = {licence: list(forms) for licence, forms in NAMES.items()}
    texts = [*TEXTS, ("BSD-2-Clause", _BSD), ("BSD-3-Clause", _BSD + _ENDORSEMENT)]
    for short, further, versions in GNU:
        full = f"GNU {further}General Public License"
        names[short] = [full]
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            names[licence] = [f"{full}, version {version}", f"{full} v{version}", f"GNU {short} v{version}"]
            texts.append((
                licence,
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published by "
                f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            ))
    for conditions in COMMONS:
        for version, port in COMMONS_VERSIONS.items():
            short, full = "-".join(["BY", *conditions]), "-".join(["Attribution", *(CONDITIONS[c] for c in conditions)])
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {full} {version} {port} License"]
    return texts + [(licence, f"{opening} {form}.") for licence, forms in names.items() for form in forms for opening in OPENINGS]


TEMPLATES = _templates()

#: Words that make another licence of a similar name, by what they stand for.
_VARIANTS = {w: full.lower() for short, full in CONDITIONS.items() for w in (short.lower(), full.lower())} | {
    "noderivs": "noderivatives", "lesser": "lesser", "lgpl": "lesser", "affero": "affero", "agpl": "affero",
}
_BEFORE_VERSION = {"version", "v", "license", "licence", "gpl", "by", "cc0", "attribution", "unported", *_VARIANTS}
_VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*)")
_WORDS = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def normalised(text: str) -> list[str]:
    """Lower-case words and version numbers."""
    return _WORDS.findall(text.lower())


def variant(words: list[str]) -> frozenset[str]:
    """The version and variant that a passage names."""
    found = {_VARIANTS[w] for w in words if w in _VARIANTS}
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        if (number := _VERSION.fullmatch(word)) and (before in _BEFORE_VERSION or word[0] == "v" or after == "clause"):
            found.add(number[1].removesuffix(".0"))
    return frozenset(found)


def _bigrams(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:]))


class LicenceMatcher:
    """Compares passages with the templates that their size admits."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float) -> None:
        known = [(len(words) - 1, name, _bigrams(words), variant(words)) for name, text in templates if len(words := normalised(text)) > 1]
        self._known = sorted(known, key=lambda t: t[:2])
        self._sizes = [t[0] for t in self._known]
        self._all_bigrams = set().union(*[t[2] for t in self._known])
        # A little lower, so that rounding excludes no template at the very bound.
        self._least, self._factor = min_dice, min_dice / (2 - min_dice) * (1 - 1e-9)

    def passage(self, words: list[str]) -> tuple[str, float] | None:
        """The licence that the passage matches best, and its coefficient; the first by name of equal ones."""
        size = len(words) - 1
        low = bisect_left(self._sizes, size * self._factor)
        high = bisect_right(self._sizes, size / self._factor)
        if size < 1 or low == high:
            return None
        # At most so many bigrams of the passage can be missing from a template that it matches.
        known = sum(map(self._all_bigrams.__contains__, zip(words, words[1:])))
        if 2 * known / (size + self._sizes[low]) < self._least:
            return None
        own, named = _bigrams(words), variant(words)
        found = []
        for n, name, template, its_variant in self._known[low:high]:
            if its_variant == named and (dice := 2 * (own & template).total() / (n + size)) >= self._least:
                found.append((-dice, name))
        return (min(found)[1], -min(found)[0]) if found else None

    def text(self, text: str) -> list[tuple[str, float, str]]:
        """``licence, dice, passage`` of the best passage for each licence found."""
        lines = text.split("\n")
        words = [normalised(line) for line in lines]
        blank = [-1, *(i for i, w in enumerate(words) if not w), len(lines)]
        spans = {(i, i + 1) for i in range(len(lines))} | {(a + 1, b) for a, b in zip(blank, blank[1:])} | {(0, len(lines))}
        best: dict[str, tuple[float, str]] = {}
        for a, b in sorted(spans):
            match = self.passage(words[a] if b == a + 1 else [w for line in words[a:b] for w in line])
            if match and match[1] > best.get(match[0], (0.0,))[0]:
                best[match[0]] = (match[1], "\n".join(lines[a:b]))
        return [(name, *match) for name, match in sorted(best.items())]


def licence_matches(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """``id_col, license, dice, passage`` for each licence that a document holds.

    Each line, paragraph and whole text counts for the licence it matches best, and each
    licence is reported with its best passage, the first of equal ones. A GNU notice without
    a version gives the family's name. Null and empty texts hold none; repeated rows are reported as often as they occur.
    """

    limit_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<license:string,dice:double,passage:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        match = LicenceMatcher(templates, min_dice).text
        return texts.map(lambda t: [dict(zip(("license", "dice", "passage"), m)) for m in match(t)])

    found = docs.select(id_col, F.explode(scan(F.coalesce(F.col(text_col), F.lit("")))).alias("match"))
    return found.select(id_col, "match.*")
