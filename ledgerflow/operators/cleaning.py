"""Row cleaning: exact repeats, all-NULL rows and the user dimension.

Deduplication compares whole typed rows (``1.5`` equals ``1.50``, NaN equals
NaN, NULL equals NULL). Spark plans it as an aggregate over every column with
a map-side partial step, so copies of one row collapse before the shuffle
even when a single row is repeated millions of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column."""
    return df.dropDuplicates()


#: Groups of 64 words of 64 bits in which rows that may be repeated are marked: about 32 MB at most.
_GROUPS = 1 << 16


def dedup_stored_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column, for stored tables in which most rows occur once.

    Only hashes of the rows are shuffled to find repeated ones, which are marked in a bitmap of fixed
    size. Rows that fall on a mark are compared in full; the others are unique and stay where they are read.
    Each row looks up one number of the bitmap, so no part of it is copied for a row.
    """
    row_hash = F.xxhash64(*df.columns)
    group = F.pmod(F.shiftright("_hash", 12), F.lit(_GROUPS)).alias("_group")
    word = F.pmod(F.shiftright("_hash", 6), F.lit(64)).cast("int").alias("_word")
    bit = F.pmod("_hash", F.lit(64)).cast("int").alias("_bit")

    repeated = df.groupBy(row_hash.alias("_hash")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    words = repeated.select(group, word, bit).repartition("_group").groupBy("_group", "_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    by_word = words.groupBy("_group").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    marks = by_word.select("_group", F.expr("transform(sequence(0, 63), w -> coalesce(try_element_at(_words, w), 0L))").alias("_marks"))

    hashed = df.withColumn("_hash", row_hash).select("*", group)
    marked = F.coalesce(F.getbit(F.get("_marks", word), bit) == 1, F.lit(False))
    found = hashed.join(F.broadcast(marks), "_group", "left").withColumn("_marked", marked)
    once = found.where(~F.col("_marked")).select(df.columns)
    return once.unionByName(dedup_rows(found.where("_marked").select(df.columns)))


def drop_all_null_rows(df: DataFrame) -> DataFrame:
    """Remove rows that are NULL in every column; partly NULL rows and NaN stay."""
    return df.where(~all_null(df))


def clean_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed and all-NULL rows dropped, as a snapshot load does."""
    return dedup_rows(drop_all_null_rows(df))


def all_null(df: DataFrame) -> F.Column:
    """True for a row that is NULL in every column."""
    cond = F.lit(True)
    for name in df.columns:
        cond = cond & F.col(name).isNull()
    return cond


def distinct_users(users: DataFrame) -> DataFrame:
    """The user dimension: distinct non-NULL ``user_id`` values, exact text."""
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
