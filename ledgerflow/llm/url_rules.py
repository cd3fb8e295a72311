"""Blocking URLs by given host rules and by mined token combinations.

Given rules decide the URLs they fit. For the others, Spark's FP-growth mines token
combinations that occur often among labelled URLs and nearly always mean a bad page.
Of the mined rules those implied by a shorter one are dropped. The rest are held in an
inverted index under one token each, the rarest of the rule, so that a URL is only
compared with rules whose rarest token it has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage

#: Smallest share of the labelled URLs that must hold a rule's tokens and be bad.
MIN_SUPPORT = 0.001
#: Bad URLs that a rule must rest on, however few are labelled.
MIN_COUNT = 5
MIN_CONFIDENCE = 0.8
_BAD = "label=bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty for null and for URLs without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substring(after, F.length(host) + 1, F.length(after)), r"^([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct ``rule, verdict`` of the longest ``(host, path, verdict)`` rule that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    ``rules`` is a hand-written list; it becomes part of the expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the words of the host, its registered domain and the path's first folder, if any."""
    words = F.transform(F.split(host, r"[.\-]"), lambda w: F.concat(F.lit("host:"), w))
    domain = F.concat(F.lit("domain:"), F.substring_index(host, ".", -2))
    folder = F.concat(F.lit("folder:"), F.regexp_extract(path, r"^/([^/]*)/", 1))
    return F.filter(F.array_distinct(F.concat(words, F.array(domain, folder))), lambda t: ~t.endswith(":"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``rule_id, tokens, token, confidence, support`` of token combinations that mean a bad URL.

    ``labelled`` has ``tokens`` and the boolean ``bad``. ``token`` is the rule's rarest.
    """
    items = labelled.select(F.when(F.col("bad"), F.array_append("tokens", _BAD)).otherwise(F.col("tokens")).alias("items"))
    least = max(min_support, MIN_COUNT / max(items.count(), MIN_COUNT))
    model = FPGrowth(minSupport=least, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(_BAD)))
    rules = cut_lineage(rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    # A rule adds nothing to a shorter one whose tokens it holds.
    parts = rules.select("tokens", F.explode("tokens").alias("token"))
    shorter = rules.select(F.col("tokens").alias("fewer"))
    implied = parts.join(shorter.withColumn("token", F.col("fewer")[0]), "token")
    implied = implied.filter((F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0))
    rules = rules.join(implied.select("tokens").distinct(), "tokens", "left_anti")
    counts = labelled.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    rarest = rules.select("*", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens").agg(
        F.min_by("token", F.struct("n", "token")).alias("token"), F.first("confidence").alias("confidence"), F.first("support").alias("support")
    )
    return cut_lineage(rarest.withColumn("rule_id", F.concat_ws(" ", "tokens")))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict, mined_rule, confidence`` per page.

    ``labelled`` has ``url`` and the boolean ``bad``. The verdict is that of the given
    rule, else ``block`` if a mined rule matches, else ``allow``; of several mined
    rules the most confident is named. Without bad labels nothing is mined. Repeated
    pages each get a row.
    """
    host, path = split_url("url")
    known = labelled.filter("bad is not null").select(url_tokens(host, path).alias("tokens"), "bad")
    mined = mine_rules(cut_lineage(known))
    host, path = split_url(url_col)
    urls = pages.select(id_col, host.alias("host"), path.alias("path"))
    # Few different token sets stand for many pages.
    sets = urls.select(url_tokens(F.col("host"), F.col("path")).alias("set")).distinct()
    hits = sets.select("set", F.explode("set").alias("token")).join(mined, "token").filter(F.size(F.array_except("tokens", "set")) == 0)
    best = F.max_by(F.struct(F.col("rule_id").alias("mined_rule"), "confidence"), F.struct("confidence", "support", "rule_id"))
    # Stored first, its size is known: small, it is sent to the pages; large, hot sets are split.
    verdicts = cut_lineage(hits.groupBy("set").agg(best.alias("mined")))
    judged = urls.withColumn("set", url_tokens(F.col("host"), F.col("path"))).join(verdicts, "set", "left")
    given = match_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("given", given).select(
        id_col,
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "mined.mined_rule",
        "mined.confidence",
    )
