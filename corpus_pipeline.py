"""Turns a table of documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. A stage that fails, or loses
executors, is repeated from the table before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, outliers, packing, simhash, substrings
from ledgerflow.llm.jobs import tokenizer_file
from ledgerflow.llm.texts import identified, same_document
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers of their language and source."""
    # Documents stay apart from the results, whose names their columns may have.
    whole = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    return outliers.judge_documents(whole, carry=["document"]).filter("kept").select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id; one without an id only if none has one."""
    # Ids may be missing or repeated, so a document is known by its id and text; rows equal in both are copies.
    keyed = identified(docs, carry=docs.columns)
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash").alias("key")
    groups = simhash.near_duplicate_components(keyed.select(key, "text"), "key")
    counted = groups.groupBy("key").agg(F.count("*").alias("n"), F.first("component_id").alias("first"))
    # Most documents have no copy: only those that have one are looked up.
    stays = F.col("key").eqNullSafe(F.col("first"))
    copied = cut_lineage(counted.withColumn("stays", stays).filter("n > 1 or not stays").select("key.id", "key.text_hash", "stays"))
    single = keyed.join(copied, same_document(keyed, copied), "left_anti")
    first = copied.filter("stays")
    once = keyed.join(first, same_document(keyed, first), "left_semi").dropDuplicates(["id", "text_hash"])
    return single.union(once).select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere; documents of which nothing is left go."""
    others = [c for c in docs.columns if c != "text"]
    found = substrings.remove_repeated_passages(docs, carry=others).filter("n_removed < n_words or n_words = 0")
    size = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars"))
    columns = {"text": F.col("kept_text"), "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return found.select([columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = identified(docs, carry=docs.columns)
    keys = keyed.select(F.struct("id", "text_hash").alias("key"), "text")
    found = decontamination.contamination(keys, read_table(spark, folder, "benchmark"), id_col="key")
    bad = found.filter("contaminated").select("key.*").distinct()
    return keyed.join(bad, same_document(keyed, bad), "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
