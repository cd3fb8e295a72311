"""Which fields and value types semi-structured payloads hold, and since when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class _Members(list):
    """An object's members as ``(name, value)`` pairs; names may repeat."""


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


# Numbers stay text-free: only their type matters, and any size is valid.
_decode = json.JSONDecoder(
    object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_no_number
).decode


def value_types(payload: str | None) -> Counter[tuple[str, str]]:
    """How many values each ``(path, type)`` of a payload has.

    Paths begin with ``$``; members add ``.name`` and list items ``[]``. A null payload
    is ``missing``; one that is not JSON, or nested too deep to read, is ``invalid``.
    """
    if payload is None:
        return Counter([("$", "missing")])
    try:
        waiting = [("$", _decode(payload))]
    except (ValueError, RecursionError):
        return Counter([("$", "invalid")])
    found: Counter[tuple[str, str]] = Counter()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            kind = "object"
            waiting += [(f"{path}.{name}", v) for name, v in value]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(f"{path}[]", v) for v in value]
        elif value is None:
            kind = "null"
        else:
            kind = {str: "string", bool: "boolean", int: "number"}[type(value)]
        found[path, kind] += 1
    return found


def schema_history(payloads: DataFrame) -> DataFrame:
    """Per month, path and type: payloads and values, the earliest payload, and whether the type is new there.

    Payloads that repeat within a month are read once.
    """
    month = F.trunc("fetched_at", "month").alias("month")
    fetch = F.struct("fetched_at", "payload_id")
    distinct = payloads.groupBy(month, "payload").agg(F.count("*").alias("fetches"), F.min(fetch).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, path, kind, n) for i, p in enumerate(batch.column("payload").to_pylist()) for (path, kind), n in value_types(p).items()]
            row, path, kind, n = map(list, zip(*found)) if found else ([], [], [], [])
            rows = pa.array(row, pa.int64())
            taken = [batch.column(c).take(rows) for c in ("month", "fetches", "first")]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(path, pa.string()), pa.array(kind, pa.string()), pa.array(n, pa.int64())], ["month", "fetches", "first", "path", "type", "n"])

    schema = distinct.select("month", "fetches", "first").schema.add("path", "string").add("type", "string").add("n", "long")
    typed = distinct.mapInArrow(read, schema).groupBy("month", "path", "type").agg(
        F.sum("fetches").alias("payloads"), F.sum(F.col("fetches") * F.col("n")).alias("num_values"), F.min("first").alias("first")
    )
    seen_before = F.min("month").over(Window.partitionBy("path", "type")) < F.col("month")
    return typed.select("month", "path", "type", "payloads", "num_values", F.col("first.payload_id").alias("first_payload_id"), (~seen_before).alias("is_new"))
