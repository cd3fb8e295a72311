"""Token counts of byte-level BPE vocabularies, without producing token ids.

A piece of text starts as one symbol per byte. The adjacent pair with the lowest
merge rank is merged again and again, taken from a heap over a linked list of
symbols; the count is the number of bytes less the number of merges. That needs
n log n steps even for a piece without any break, and each distinct piece is
counted once per task as long as it is remembered.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import limit_batches

_REMEMBERED = 600_000
_SPACE = r"\t-\r \x85\xa0  -     　"
#: White space but the one space that belongs to the word after it, or a word with that space.
_CHUNKS = regex.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The vocabulary's split pattern inside a chunk.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable Latin-1 as itself, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeCounter:
    """Counts the tokens of texts under a byte-level BPE file of the tokenizers library."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary = content["model"]["vocab"]
        letters = _byte_letters()
        self._bytes = [0] * 256
        for letter, byte in letters.items():
            self._bytes[byte] = vocabulary[letter]
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        special = [t["content"] for t in content.get("added_tokens", ())]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._known: dict[str, int] = {}

    def piece(self, data: bytes) -> int:
        """Tokens of one piece: its bytes less the merges."""
        symbols = [self._bytes[b] for b in data]
        n = len(symbols)
        if n < 2:
            return n
        merges = self._merges
        heap = [(*found, i) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        count = n
        while heap:
            rank, merged, i = heappop(heap)
            j = after[i]
            # The pair may have gone, or changed, since it was pushed.
            if symbols[i] < 0 or j >= n or merges.get((symbols[i], symbols[j])) != (rank, merged):
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            count -= 1
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(heap, (*found, i))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(heap, (*found, h))
        return count

    def _chunk(self, chunk: str) -> int:
        count = sum(self.piece(p.encode()) for p in _PIECES.findall(chunk))
        if len(chunk) < 100:
            self._known[chunk] = count
        return count

    def __call__(self, text: str) -> int:
        if self._special and (found := len(self._special.findall(text))):
            return found + sum(map(self, self._special.split(text)))
        if len(self._known) > _REMEMBERED:
            self._known = {}
        known = self._known
        return sum(known[c] if c in known else self._chunk(c) for c in _CHUNKS.findall(text))


_counters: dict[str, BpeCounter] = {}


def with_token_count(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``: tokens of the whole text; special strings in a text are one token each.

    Null and empty texts have none. ``tokenizer_file`` must be readable on every executor.
    """

    limit_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if tokenizer_file not in _counters:
            _counters[tokenizer_file] = BpeCounter(tokenizer_file)
        return texts.map(_counters[tokenizer_file]).astype("int64")

    return docs.withColumn("n_tokens", count(F.coalesce(F.col(text_col), F.lit(""))))
