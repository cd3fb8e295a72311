"""Removing long passages that occur more than once in a corpus.

Seed and extend: winnowing picks, in every window of ``WINDOW`` words, the seed of
``SEED_WORDS`` words with the smallest hash, so two equal windows always pick the
same seed. Neighbouring windows with one seed form a run. Only runs whose seed
occurs again can repeat. Such a run is extended to both sides as far as its seed
reaches: if the whole extended passage occurs again, all its windows do; if not,
its content differs near an end of the repeat, and its windows are compared one by
one, also with one occurrence of each passage that repeats as a whole. Occurrences are counted, never paired, so a passage that a third of all
documents share costs one row per occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import WordHashes, covered, identified, limit_batches, same_document
from ledgerflow.session import cut_lineage

WINDOW = 35
SEED_WORDS = 12


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def _runs(text: bytes, window: int, seed_words: int) -> tuple[np.ndarray, ...] | None:
    """``seed, passage, first, last, weight`` of each run of windows with one seed."""
    words = text.split()
    if len(words) < window:
        return None
    hashes = WordHashes(words)
    seeds = hashes.windows(seed_words)
    least = _sliding_min(seeds, window - seed_words + 1)
    first = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    last = np.r_[first[1:], len(least)] - 1
    seed = least[first]
    ordered = np.sort(seeds)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    # A seed that a text holds twice may repeat a window within a single run.
    weight = 1 + np.isin(seed, twice) if len(twice) else np.ones(len(seed), np.int64)
    return seed.view(np.int64), hashes.ranges(first, last + window).view(np.int64), first, last, weight


def _keyed(batch: pa.RecordBatch, rows: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Result columns beside the id and text hash of the rows they belong to."""
    taken = {c: batch.column(c).take(pa.array(rows)) for c in ("id", "text_hash")}
    return pa.RecordBatch.from_pydict(taken | {k: pa.array(v) for k, v in columns.items()})


def _seed_runs(texts: DataFrame, window: int, seed_words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, r) for i, t in enumerate(batch.column("text").to_pylist()) if (r := _runs(t, window, seed_words))]
            if found:
                rows = np.repeat([i for i, _ in found], [len(r[0]) for _, r in found])
                seed, passage, first, last, weight = map(np.concatenate, zip(*(r for _, r in found)))
                yield _keyed(batch, rows, {"seed": seed, "passage": passage, "first": first.astype(np.int32), "last": last.astype(np.int32), "weight": weight.astype(np.int32)})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {id_type}, text_hash long, seed long, passage long, first int, last int, weight int")


def _open_windows(texts: DataFrame, window: int) -> DataFrame:
    """The windows, one row each, of the runs to compare; those that repeat for sure weigh 2."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, starts, weights = [], [], [], []
            for i, (text, runs) in enumerate(zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())):
                open_runs = [r for r in runs or () if r["compared"]]
                if open_runs:
                    at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in open_runs])
                    weights.append(np.repeat([1 + r["whole"] for r in open_runs], [r["last"] + 1 - r["first"] for r in open_runs]))
                    rows.append(np.full(len(at), i))
                    starts.append(at)
                    hashes.append(WordHashes(text.split()).ranges(at, at + window).view(np.int64))
            if rows:
                yield _keyed(batch, np.concatenate(rows), {"hash": np.concatenate(hashes), "first": np.concatenate(starts).astype(np.int32), "weight": np.concatenate(weights).astype(np.int32)})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {id_type}, text_hash long, hash long, first int, weight int")


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The key values that occur at least twice, going by ``weight``."""
    return rows.groupBy(key).agg(F.sum("weight").alias("total")).filter("total > 1").select(key)


def _marked(runs: DataFrame) -> DataFrame:
    """``id, text_hash, runs``: each text's runs that may repeat.

    ``whole`` runs occur again with their whole passage. ``compared`` are the others,
    and one occurrence of each whole passage whose seed others have too.
    """
    # Only the seeds are grouped first; few runs are left after the join with them.
    seeded = cut_lineage(runs.join(cut_lineage(_repeated(runs, "seed")), "seed"))
    place = F.struct("id", "text_hash", "first")
    passages = seeded.groupBy("seed", "passage").agg(F.count("*").alias("n"), F.min(place).alias("chosen"))
    mixed = passages.groupBy("seed").agg(F.min("n").alias("fewest"), F.max("n").alias("most")).filter("fewest = 1 and most > 1")
    whole = passages.filter("n > 1").join(mixed, "seed", "left").select(
        "seed", "passage", F.lit(True).alias("whole"), F.when(F.col("most").isNotNull(), F.col("chosen")).alias("chosen")
    )
    flags = [F.coalesce("whole", F.lit(False)).alias("whole"), (F.col("whole").isNull() | F.coalesce(F.col("chosen") == place, F.lit(False))).alias("compared")]
    run = F.struct("first", "last", *flags).alias("run")
    marked = seeded.join(whole, ["seed", "passage"], "left").select("id", "text_hash", run)
    return marked.groupBy("id", "text_hash").agg(F.collect_set("run").alias("runs"))


def _kept(texts: pd.Series, spans: pd.Series, window: int) -> pd.DataFrame:
    out = []
    for text, ranges in zip(texts, spans):
        words = text.split()
        total = len(words)
        if ranges is not None and len(ranges):
            bounds = np.array([(r["first"], r["last"]) for r in ranges], np.int64)
            gone = covered(total, bounds[:, 0], bounds[:, 1] + window)
            words = [w for w, g in zip(words, gone.tolist()) if not g]
        kept = b" ".join(words)
        out.append((total, total - len(words), (kept if len(words) < total else text).decode(), hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text", "kept_sha256"])


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    seed_words: int = SEED_WORDS,
    carry: list[str] | None = None,
) -> DataFrame:
    """``id_col, n_words, n_removed, kept_text, kept_sha256`` per document.

    With ``carry``, these columns of ``docs`` come along in a struct ``row``.

    A word is removed if some window of ``window`` consecutive words over it occurs
    anywhere else in the corpus, in the same document too; every occurrence goes,
    judged on the texts as given. ``kept_text`` is the remaining words joined with
    single spaces, or the text itself if it keeps all; ``kept_sha256`` is the digest of
    the joined words in either case. Null and blank texts have no words. Repeated rows count as
    further occurrences and each get a row. Equality of passages is that of 64-bit
    hashes over all their words.
    """
    limit_batches(docs.sparkSession)
    texts = identified(docs, id_col, text_col, carry or [])
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    runs = cut_lineage(_seed_runs(texts.drop("row"), window, seed_words))
    marked = cut_lineage(_marked(runs))

    # Both joins below read one shuffle of the texts.
    beside = lambda found: texts.join(found, same_document(texts, found), "left")
    windows = cut_lineage(_open_windows(beside(marked).select(*[texts[c] for c in texts.columns], "runs"), window))
    again = windows.join(cut_lineage(_repeated(windows, "hash")), "hash")
    spans = marked.select("id", "text_hash", F.explode(F.filter("runs", lambda r: r["whole"])).alias("run")).select(
        "id", "text_hash", "run.first", "run.last"
    )
    spans = spans.union(again.select("id", "text_hash", "first", F.col("first").alias("last")))
    spans = spans.groupBy("id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string, kept_sha256 string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return _kept(texts, spans, window)

    # Evaluated once, even where a caller filters on its result.
    kept = kept.asNondeterministic()
    row = [texts["row"]] if carry else []
    result = beside(spans).select(texts["id"].alias(id_col), *row, kept("text", "spans").alias("kept"))
    return result.select(id_col, *(["row"] if carry else []), "kept.*")
