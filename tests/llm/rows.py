"""Texts made up for the tests: copies, near copies, shared passages and odd inputs."""

from __future__ import annotations

import random

SYLLABLES = ["ta", "ri", "no", "el", "so", "mi", "ku", "da", "re", "lo", "é", "ß"]


def sentence(chance: random.Random, words: int) -> list[str]:
    return ["".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(words)]


def documents(seed: int = 5, count: int = 60) -> list[tuple]:
    """``doc_id, text, lang, source, n_chars`` rows with exact and near copies and shared passages."""
    chance = random.Random(seed)
    passage = sentence(chance, 60)
    texts: list[str | None] = []
    for i in range(count):
        words = sentence(chance, chance.choice([3, 15, 40, 80, 300]))
        if i % 5 == 1 and texts[-1]:
            words = texts[-1].split()
            if i % 10 == 1:
                words[len(words) // 2] = "changed"
        if i % 7 == 3:
            at = chance.randint(0, len(words))
            words[at:at] = passage[chance.randint(0, 10) : chance.randint(40, 60)]
        texts.append("".join(w + chance.choice([" ", " ", "  ", "\n", "\t"]) for w in words))
    texts += [None, "", " \n\t", "one", "two words", "THE The the " * 40, "a " * 5000, "\x1f\x0b\xa0x", "word " * 34 + "word"]
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else "books", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[4], (None, "no id here", None, None, None)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
