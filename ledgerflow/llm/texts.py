"""Shared text helpers: byte-level words and hashes of word ranges.

Texts travel to Python as UTF-8 bytes. ``bytes.split()`` splits exactly on the
space and the characters 0x09-0x0D, and ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BATCH_ROWS = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def as_bytes(column: str | Column) -> Column:
    """The text as UTF-8 bytes; null becomes the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column, F.lit("")).cast("binary")


def lower_ascii(column: str | Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def limit_batches(spark: SparkSession) -> None:
    """Have the session send Python workers few texts at once, so that long texts fit in memory."""
    if int(spark.conf.get(_BATCH_ROWS)) not in range(1, MAX_BATCH_ROWS + 1):
        spark.conf.set(_BATCH_ROWS, MAX_BATCH_ROWS)


def identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """``id, text_hash, text``: the key under which results are joined back to their rows.

    Columns to ``carry`` along are in a further struct ``row``.

    Rows that repeat both id and text are the same document and get the same
    result, so a join on the key never mixes up or multiplies rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.struct(*carry).alias("row")] if carry else []
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"), *row)


def same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["text_hash"] == right["text_hash"])


class Powers:
    """Powers of the base and their inverses, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 14)
            steps = np.full((2, size), _BASE, np.uint64)
            steps[1] = _INVERSE
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHashes:
    """Hashes of any range of a text's words, in constant time per range."""

    def __init__(self, words: list[bytes]) -> None:
        n = len(words)
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        up, self._down = _powers(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(each * up[:n], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash of the words from each start up to, not including, its stop."""
        return mixed((self._sums[stops] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every run of ``length`` consecutive words, by its start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n])


def covered(n_words: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n_words`` words lie in at least one of the ranges."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, stops, -1)
    return np.cumsum(steps[:-1]) > 0
