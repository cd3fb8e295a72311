"""Sampling documents that resemble a target, by importance weights of hashed word n-grams.

Two passes over the texts, both with Arrow's own kernels: the first counts features per
bucket, the second weighs every document by the mean gain of its features. Words become
indices into a dictionary; shifted indices give the n-grams, and only distinct ones are
hashed. The counts of all buckets, whose number is a parameter, are all that the driver
sees. Documents are drawn by the Gumbel top-k trick, so each draw is a random sample.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.places import with_places
from ledgerflow.llm.texts import limit_batches
from ledgerflow.session import cut_lineage

#: Whatever lies between words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
N_BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
#: Gains and the logarithm of chance are counted in thousandths.
SCALE = 1000


def features(texts: pa.Array, max_words: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, bucket`` of every feature, and the number of words of each text.

    Features are the runs of 1 to ``max_words`` consecutive words, joined by a space; a
    feature's bucket is the CRC-32 of its UTF-8 bytes modulo ``n_buckets``.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    flat = pc.list_flatten(split)
    # A text that begins or ends with a separator has an empty first or last part.
    filled = pc.not_equal(flat, "")
    owner = pc.list_parent_indices(split).filter(filled).to_numpy()
    encoded = flat.filter(filled).dictionary_encode()
    words = [w.encode() for w in encoded.dictionary.to_pylist()]
    word = encoded.indices.to_numpy().astype(np.int64)
    names, runs = words, word  # distinct features of the current length, and the one that starts at each word
    hashed = lambda: np.fromiter((zlib.crc32(n) % n_buckets for n in names), np.int64, len(names))
    owners, buckets = [owner], [hashed()[runs]]
    for n in range(2, max_words + 1):
        if len(word) < n:
            break
        # A run of n words is one of n - 1 words and the word after it, all of one text.
        pairs = runs[: len(word) - n + 1] * len(words) + word[n - 1 :]
        distinct, runs = np.unique(pairs, return_inverse=True)
        names = [names[p // len(words)] + b" " + words[p % len(words)] for p in distinct.tolist()]
        within = owner[: len(runs)] == owner[n - 1 :]
        owners.append(owner[: len(runs)][within])
        buckets.append(hashed()[runs[within]])
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, text_col: str = "text", max_words: int = 1, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """The number of features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            total += np.bincount(features(batch.column("text"), max_words, n_buckets)[1], minlength=n_buckets)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    limit_batches(docs.sparkSession)
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    found = np.zeros(n_buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most n_buckets rows
        found[bucket] = n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the corpus, one feature added to each: logarithms in thousandths, rounded down."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    ratios = ((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def with_weights(docs: DataFrame, gain: np.ndarray, id_col: str, text_col: str, max_words: int) -> DataFrame:
    """``id_col, n_words, n_features, weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of = pa.array(gain)
        for batch in batches:
            owner, bucket, n_words = features(batch.column("text"), max_words, len(gain))
            order = np.argsort(owner, kind="stable")
            n = np.bincount(owner, minlength=batch.num_rows)
            sums, some = np.zeros(batch.num_rows, np.int64), n > 0
            if some.any():
                own = gain_of.take(pa.array(bucket[order])).to_numpy()
                sums[some] = np.add.reduceat(own, (np.cumsum(n) - n)[some])
            weight = sums // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (n_words.astype(np.int64), n.astype(np.int64), weight))], ["id", "n_words", "n_features", "weight"])

    limit_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def resample(
    docs: DataFrame,
    target: DataFrame,
    seed: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = 1,
    n_buckets: int = N_BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of every document.

    ``weight`` is the mean gain of the document's features, rounded down (0 without any);
    ``score`` adds a draw from the Gumbel distribution that depends on ``seed`` and the id
    alone. Of the documents of at least ``min_words`` words, ``percent`` in a hundred with
    the highest scores are drawn: they have a ``rank`` from 1, ties to the smaller id, and
    the others none. Null texts have no words. Rows that repeat an id share their chance
    but count and rank one by one.
    """
    gain = gains(bucket_counts(docs, text_col, max_words, n_buckets), bucket_counts(target, text_col, max_words, n_buckets))
    weighed = with_weights(docs, gain, id_col, text_col, max_words)
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(chance))))
    # Documents too short to be drawn come last, as a group of their own.
    scored = cut_lineage(scored)  # the ranking reads it twice
    placed = with_places(scored.withColumn("short", F.col("n_words") < min_words), ["short"], [F.col("score").desc(), F.col(id_col)])
    drawn = ~F.col("short") & (F.col("place") < F.floor(F.col("size") * percent / 100))
    return placed.select(id_col, "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))
