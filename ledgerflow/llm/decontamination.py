"""Finding benchmark passages in documents with DataFrame operations alone.

Each benchmark item gives windows of ``WINDOW`` consecutive words, a shorter item one
window of all its words. A document contains a window only if it contains every
shingle of it, so the rarest shingle of the window, by its number of occurrences in
the corpus, is a sufficient prefix to join on. Where it matches, its position fixes
where the window must start; windows that would begin before the text or end after it
are dropped, and the rest are compared word by word.

The benchmark's shingles are sent to every task in blocks of ``BLOCK_SHINGLES`` at
most, so no benchmark is too large to broadcast, and documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerflow.llm.texts import identified, same_document
from ledgerflow.session import cut_lineage

WINDOW = 10
SHINGLE_WORDS = 3
#: Shingles broadcast at once; with their hash and count this is under 100 MB.
BLOCK_SHINGLES = 1_000_000
#: All ASCII characters but digits and lower-case letters separate words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _shingle(at: Column, size: int) -> Column:
    """Hash of the ``size`` words from position ``at`` (from 0); null if they go past the end."""
    inside = [F.get("words", at + k) for k in range(size)]
    return F.when(inside[-1].isNotNull(), F.xxhash64(*inside))


def _windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """``item_id, size, window, length``: distinct windows with the shingle size that fits them."""
    items = benchmark.select(F.col(item_col).alias("item_id"), words(text_col).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = items.select("item_id", "words", F.explode(starts).alias("start"))
    cut = cut.select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("window")).distinct()
    return cut.withColumn("length", F.size("window")).withColumn("size", F.least(F.lit(SHINGLE_WORDS), "length"))


def _shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of every window with its place in the window."""
    parts = []
    for size in range(1, SHINGLE_WORDS + 1):
        own = windows.filter(F.col("size") == size).withColumn("words", F.col("window"))
        own = own.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - size)).alias("place"))
        parts.append(own.withColumn("shingle", _shingle(F.col("place"), size)).drop("words"))
    return reduce(DataFrame.union, parts)


def _occurrences(texts: DataFrame, shingles: DataFrame, sizes: list[int], *columns: Column) -> DataFrame:
    """Where documents hold one of the ``size, shingle`` rows; ``columns`` may use ``words`` and ``at``."""
    blocks = shingles.count() // BLOCK_SHINGLES + 1
    placed = texts.select("id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
    found = []
    for size in sizes:
        hashed = placed.withColumn("shingle", _shingle(F.col("at"), size))
        for block in range(blocks):
            own = shingles.filter((F.col("size") == size) & (F.pmod(F.col("shingle"), F.lit(blocks)) == block))
            found.append(hashed.join(F.broadcast(own.select("shingle")), "shingle").select(F.lit(size).alias("size"), "shingle", *columns))
    return reduce(DataFrame.union, found)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``id_col, n_words, n_hit, n_items, items, contaminated`` per document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items``
    lists the items with such windows, sorted as strings. Null texts have no words;
    items without words match nothing; an item with a null id hits words but is
    not listed. Repeated rows each get a row.
    """
    texts = identified(docs, id_col, text_col).select("id", "text_hash", words("text").alias("words"))
    windows = cut_lineage(_windows(benchmark, item_col, item_text_col, window))
    shingles = cut_lineage(_shingles(windows))
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    if not sizes:
        return _report(texts, None, id_col)

    # Order each window's shingles by rarity and keep the rarest as its prefix.
    counts = _occurrences(texts, shingles.select("size", "shingle").distinct(), sizes).groupBy("size", "shingle").agg(F.count("*").alias("n"))
    by_rarity = W.partitionBy("item_id", "window").orderBy("n", "place")
    ranked = shingles.join(counts, ["size", "shingle"], "left").fillna(0, ["n"]).withColumn("rank", F.row_number().over(by_rarity))
    prefixes = cut_lineage(ranked.filter("rank = 1 and n > 0").drop("rank", "n"))

    # The words around a match: enough for any window through it, and none beyond the text.
    before = F.least("at", F.lit(window - 1))
    around = F.slice("words", F.col("at") - before + 1, before + window)
    seeds = _occurrences(texts, prefixes.select("size", "shingle").distinct(), sizes, "id", "text_hash", "at", before.alias("before"), around.alias("around"))
    fits = (F.col("place") <= F.col("before")) & (F.col("before") - F.col("place") + F.col("length") <= F.size("around"))
    same = F.slice("around", F.col("before") - F.col("place") + 1, F.col("length")) == F.col("window")
    hits = seeds.join(prefixes, ["size", "shingle"]).filter(fits).filter(same)
    hits = hits.select("id", "text_hash", "item_id", (F.col("at") - F.col("place")).alias("start"), "length")
    return _report(texts, cut_lineage(hits), id_col)


def _report(texts: DataFrame, hits: DataFrame | None, id_col: str) -> DataFrame:
    sized = texts.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    if hits is None:
        found = sized.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    else:
        key = ["id", "text_hash"]
        spans = hits.select(*key, "start", "length").distinct()
        inside = spans.select(*key, F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("at")).distinct()
        hit = inside.groupBy(*key).agg(F.count("*").alias("n_hit"))
        items = hits.groupBy(*key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        both = hit.join(items, hit["id"].eqNullSafe(items["id"]) & (hit["text_hash"] == items["text_hash"])).select(hit["id"], hit["text_hash"], "n_hit", "items")
        found = sized.join(both, same_document(sized, both), "left").select(
            sized["id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
        )
    return found.select(
        F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", (F.col("n_hit") > 0).alias("contaminated")
    )
