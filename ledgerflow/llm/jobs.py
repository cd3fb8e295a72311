"""Ready-to-run corpus jobs: ``(spark, folder of Parquet tables) -> DataFrame``.

The folder holds ``documents``, ``pages``, ``benchmark`` and ``labels``. Tokenizer files
are taken from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe_counts, decontamination, importance, licenses, merkle, outliers, packing, quality_model, secrets, simhash, substrings, url_rules, warc
from ledgerflow.llm.texts import lower_ascii
from ledgerflow.session import cut_lineage, new_run_dir
from ledgerflow.sources.tables import read_table

#: Hosts and paths whose verdict is settled by hand: ``host, path, verdict``.
HOST_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
MAX_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by host rules, else by token rules mined from document labels.

    A page shows the document whose number ends its path; it is bad if that
    document is labelled toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    shown = F.regexp_extract(url_rules.split_url("url")[1], r"/(\d{1,18})(?:\.html|/)?$", 1)
    labelled = pages.withColumn("doc_id", shown.try_cast("bigint")).join(labels, "doc_id")
    return url_rules.judge_urls(pages, labelled.select("url", "bad"), HOST_RULES)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences whose notices or texts each document holds."""
    return licenses.licence_matches(read_table(spark, folder, "documents"))


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's record."""
    pages = read_table(spark, folder, "pages")
    archives = new_run_dir(spark, "warc")
    warc.write_archives(pages, archives)
    records = warc.read_archives(spark, archives).select(
        F.col("page_id").cast(pages.schema["page_id"].dataType).alias("page_id"),
        "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "digest",
    )
    records = cut_lineage(records)
    # A revisit's payload is that of the response with its digest.
    responses = records.filter("record_type = 'response'").groupBy("payload_digest").agg(F.first("payload_bytes").alias("full_bytes"))
    revisited = records.filter("record_type = 'revisit'").select("digest").distinct()
    originals = revisited.join(responses, F.col("digest") == F.col("payload_digest")).select(F.col("digest").alias("original"), "full_bytes")
    full = records.join(originals, (F.col("record_type") == "revisit") & (F.col("digest") == F.col("original")), "left")
    revisit = F.col("record_type") == "revisit"
    return full.select(
        "page_id",
        F.when(revisit, F.col("full_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("original")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicate_components(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with trees fitted on two thirds of the quality labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    measured = quality_model.with_statistics(read_table(spark, folder, "documents").select("doc_id", "text"))
    measured = cut_lineage(measured.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "statistics"))
    labels = read_table(spark, folder, "labels").filter("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit_quality(measured.filter("not held_out").join(labels, "doc_id").select("statistics", "label"))
    scored = quality_model.with_score(measured, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words and benchmark items shared with the benchmark."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    judged = outliers.judge_documents(read_table(spark, folder, "documents"), carry=["doc_id"])
    return judged.select("doc_id", *outliers.COUNTS, "base_failed", "kept")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and byte-level BPE tokens, and whether it exceeds 1,024 tokens."""
    counted = bpe_counts.with_token_count(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those in passages that occur elsewhere, and a digest of the rest."""
    found = substrings.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against one root digest, after tampering with about a fifth of them.

    Where 5 divides the CRC-32 of a document's id, its capitals A-Z are lower-cased
    before the root is computed again from its leaf; only changed texts then fail.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lower_ascii("text")).otherwise(F.col("text"))
    leaf = merkle.row_digest([*fields, F.col("text")])
    docs = docs.withColumn("checked", merkle.row_digest([*fields, tampered]))
    proven = merkle.manifest(docs, leaf, order=["doc_id"], group="source", carry=["doc_id", "checked"])
    proven = proven.withColumn("folded", merkle.fold(F.col("row.checked"), F.col("siblings")))
    digests = {c: merkle.hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")}
    return proven.select(
        "row.doc_id",
        *digests.values(),
        merkle.hex_text(merkle.proof_digest(F.col("siblings"))).alias("proof_sha256"),
        merkle.hex_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and how many of each known form."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != secrets.ENTROPY)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind, *_ in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents that resembles the benchmark most, with some chance."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), seed=2024)
