"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within two bits differ in at most two of their eight bytes, so they
share at least six bytes at the same positions. The inverted index holds each
fingerprint under every choice of six positional bytes (28 lists): two
fingerprints meet in a list exactly when their tally of shared positional bytes
reaches that guaranteed minimum. Within a list only two bytes can differ, hence a
list never holds more than 65,536 different fingerprints, however many documents
are copies of each other. Members are then verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.texts import as_bytes, limit_batches
from ledgerflow.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_BLOCK = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = min(shingle_words, len(words)) - 1
    n = len(words) - last
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        to = min(n, at + _BLOCK)
        shingles = map(joined.__getitem__, map(slice, starts[at:to].tolist(), ends[at + last : to + last].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8", to - at)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (bigint): a bit is 1 if set in over half the shingle hashes.

    Words are separated by white space, A-Z lower-cased; a text with fewer words
    than a shingle is one shingle; null and blank texts have fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(as_bytes(text_col)))


def _flips(max_bits: int) -> np.ndarray:
    """All ways to change up to ``max_bits`` bits of the two bytes that a list leaves open."""
    return np.array([sum(1 << b for b in bits) for k in range(1, max_bits + 1) for bits in combinations(range(16), k)], np.int64)


def _link_lists(fingerprints: np.ndarray, lists: np.ndarray, rest: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each member of the given whole lists to the first one it reaches in its list."""
    key = (lists << 16) | rest  # unique, as the fingerprints are
    order = np.argsort(key)
    key, fingerprints = key[order], fingerprints[order]
    root = np.arange(len(key))
    pairs = []
    for flip in flips:
        other = np.minimum(np.searchsorted(key, key ^ flip), len(key) - 1)
        found = np.flatnonzero((key[other] == key ^ flip))
        pairs.append(np.stack([found, other[found]]))
    a, b = np.concatenate(pairs, axis=1)
    while len(a):
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if np.array_equal(lower, root):
            break
        root = lower
    linked = root != np.arange(len(key))
    return fingerprints[linked], fingerprints[root[linked]]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect the distinct ``fingerprint`` values at most ``max_bits`` apart.

    The edges have the same connected components as all such pairs, but each
    list gives one edge per member at most instead of all pairs. ``max_bits`` is 0 to 2.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the index guarantees shared bytes for up to two differing bits")
    entries = []
    for k, (i, j) in enumerate(combinations(range(8), 2)):
        byte = lambda at: F.shiftrightunsigned("fingerprint", 8 * at).bitwiseAND(F.lit(255))
        open_bytes = F.lit(255).cast("long")
        opened = F.shiftleft(open_bytes, 8 * i).bitwiseOR(F.shiftleft(open_bytes, 8 * j))
        kept = F.col("fingerprint").bitwiseAND(F.bitwise_not(opened))
        entries.append(F.struct(F.lit(k).alias("positions"), kept.alias("kept"), (byte(i) + 256 * byte(j)).cast("int").alias("rest")))
    index = fingerprints.select("fingerprint", F.explode(F.array(*entries)).alias("e")).select("fingerprint", "e.*")
    flips = _flips(max_bits)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last list may go on in the next batch
        for batch in batches:
            columns = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("fingerprint", "positions", "kept", "rest")])
            held = columns if held is None else np.concatenate([held, columns], axis=1)
            start = np.r_[True, np.any(held[1:3, 1:] != held[1:3, :-1], axis=0)]
            cut = np.flatnonzero(start)[-1]
            yield from edges(held[:, :cut], start[:cut])
            held = held[:, cut:]
        if held is not None:
            yield from edges(held, np.r_[True, np.zeros(held.shape[1] - 1, bool)])

    def edges(columns: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not columns.shape[1]:
            return
        lists = np.cumsum(start) - 1
        several = np.bincount(lists)[lists] > 1
        if several.any():
            a, b = _link_lists(columns[0, several], lists[several], columns[3, several], flips)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        index.repartition("positions", "kept")
        .sortWithinPartitions("positions", "kept")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_col, fingerprint, component_id`` per document.

    Documents whose fingerprints are at most ``max_bits`` apart are linked;
    ``component_id`` is the smallest id reachable over links. Copies share a
    fingerprint and are counted once, so a group of any size costs one index
    entry. Repeated rows each get a row. A null id takes part in linking but is
    never a component's smallest id, unless the component has no other.
    """
    limit_batches(docs.sparkSession)
    rows = cut_lineage(with_fingerprint(docs.select(id_col, text_col), text_col, shingle_words).select(id_col, "fingerprint"))
    classes = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits))
    classes = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")
