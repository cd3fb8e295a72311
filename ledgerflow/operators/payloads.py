"""Stored roster API responses: parse, flatten and summarise.

A payload is a JSON object ``{"message", "number", "people": [{"name",
"craft"}]}`` stored as text, one per fetch. Malformed, truncated or rate-limited
payloads parse to NULL instead of failing the job; flattening is a ``posexplode`` in the same
stage, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The greeting appended to each person's line.
GREETING = "Hello! :)"


def parsed(payloads: DataFrame) -> DataFrame:
    """``payload_id``, ``fetched_at``, the announced ``number`` and the list ``people``.

    Each list item stays a value of its own, so an odd one costs no other. Brackets
    around the payload make text after its closing brace a parse error.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return payloads.select(
        "payload_id",
        "fetched_at",
        F.when(alone, F.try_variant_get(wrapped, "$[0].number", "int")).alias("number"),
        F.when(alone, F.try_variant_get(wrapped, "$[0].people", "array<variant>")).alias("people"),
    )


def people(payloads: DataFrame) -> DataFrame:
    """One row per listed person and fetch: ``payload_id``, ``item``, ``name``, ``craft``.

    Payloads that are NULL, do not parse or have no list give no rows; a person
    listed twice gives two rows, an item that is no object a row without name and craft.
    """
    return parsed(payloads).select("payload_id", F.posexplode("people").alias("item", "person")).select(
        "payload_id",
        F.col("item").cast("int").alias("item"),
        F.try_variant_get("person", "$.name", "string").alias("name"),
        F.try_variant_get("person", "$.craft", "string").alias("craft"),
    )


def roster_messages(payloads: DataFrame, greeting: str = GREETING) -> DataFrame:
    """One greeting line per listed person; a NULL name or craft prints as ``null``."""
    template = "%s is currently in space flying on the %s! " + greeting.replace("%", "%%")
    return people(payloads).select(
        "payload_id",
        "item",
        "name",
        "craft",
        F.format_string(template, F.col("name"), F.col("craft")).alias("message"),
    )


def head_counts(payloads: DataFrame) -> DataFrame:
    """Per fetch: the announced ``number``, the list length and whether they agree."""
    number = F.col("number")
    listed = F.when(F.col("people").isNotNull(), F.size("people"))
    return parsed(payloads).select(
        "payload_id",
        "fetched_at",
        "number",
        listed.alias("people"),
        F.when(number.isNotNull() & listed.isNotNull(), number == listed).alias("agrees"),
    )


def craft_headcount(payloads: DataFrame) -> DataFrame:
    """Per (fetch, craft): how many listed items name that craft; NULL craft is a group."""
    return people(payloads).groupBy("payload_id", "craft").agg(F.count("*").alias("people"))
