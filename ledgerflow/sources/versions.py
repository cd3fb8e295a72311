"""Stored tables that no stopped write can damage.

A write never touches rows that readers see. It fills a folder of its own and, last,
adds one small file to the folder's table log; readers follow the latest entry of each
table. One entry can switch several tables at once, so they always fit together, and
earlier versions can be restored. Rows appended to a table lie in partitions of the
entry that added them: the log tells what is new since any earlier entry, and how far
back in time it reaches. One writer at a time may change a folder of tables.

A table never written this way is the plain Parquet table ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = (
    "entry BIGINT, release BIGINT, table_name STRING, parts ARRAY<STRUCT<path: STRING, upto: BIGINT>>, "
    "replaced BOOLEAN, since DATE"
)
_ENTRY = "table_entry"
_TIME = "event_timestamp"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Changes(NamedTuple):
    replaced: bool
    #: The earliest day of the appended rows, None without any on a day.
    since: dt.date | None


@dataclass(frozen=True)
class Version:
    """A table as of one log entry: the rows of its parts.

    A part is a folder of entries, read up to entry ``upto``, or a plain table without one.
    """

    folder: str
    name: str
    entry: int
    release: int | None
    parts: tuple[tuple[str, int | None], ...]

    def read(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        """The table's rows, or only those that entries later than ``after`` added."""
        found = []
        for path, upto in self.parts:
            rows = spark.read.parquet(f"{self.folder}/{path}")
            if upto is not None:
                newer = F.lit(True) if after is None else F.col(_ENTRY) > after
                rows = rows.where((F.col(_ENTRY) <= upto) & newer).drop(_ENTRY)
            elif after is not None:
                rows = rows.limit(0)
            found.append(rows)
        return reduce(DataFrame.unionByName, found)

    def changed_since(self, spark: SparkSession, entry: int) -> Changes:
        """What happened to the table after an earlier entry of its log."""
        newer = _log(spark, self.folder).where(F.col("entry").between(entry + 1, self.entry) & (F.col("table_name") == self.name))
        return Changes(*newer.agg(F.coalesce(F.bool_or("replaced"), F.lit(False)), F.min("since")).first())


def _log(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_if_present(spark, f"{folder.rstrip('/')}/table_log", _LOG)


def current_versions(spark: SparkSession, folder: str, release: int | None = None) -> dict[str, Version]:
    """The version that readers of each logged table see, or that of an earlier release."""
    log = _log(spark, folder)
    if log is None:
        return {}
    if release is not None:
        log = log.where(F.col("release") == release)
    last = log.groupBy("table_name").agg(F.max_by(F.struct("*"), "entry").alias("v")).select("v.*").collect()
    return {v.table_name: Version(folder.rstrip("/"), v.table_name, v.entry, v.release, tuple(map(tuple, v.parts))) for v in last}


def _next_entry(spark: SparkSession, folder: str) -> int:
    log = _log(spark, folder)
    return 1 + ((log.agg(F.max("entry")).first()[0] or 0) if log is not None else 0)


def _record(spark: SparkSession, folder: str, entries: list[tuple]) -> None:
    """Make entries visible together: they are one file, which Spark moves into place when it is whole."""
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/table_log")


def _new_part(name: str) -> str:
    return f"table_versions/{name}-{uuid.uuid4().hex[:12]}"


def publish(
    spark: SparkSession, folder: str, tables: Iterable[tuple[str, DataFrame]], release: int | None = None
) -> None:
    """Replace the named tables, all at once and after the last one is written.

    The rows may be computed from the tables they replace. A numbered ``release`` never
    changes: publishing its number again sends readers back to it.
    """
    if release is not None and current_versions(spark, folder, release):
        restore(spark, folder, release)
        return
    entry = _next_entry(spark, folder)
    written = []
    for name, rows in tables:
        path = _new_part(name)
        rows.write.parquet(f"{folder.rstrip('/')}/{path}/{_ENTRY}={entry}")
        written.append((entry, release, name, [(path, entry)], True, None))
    _record(spark, folder, written)


def restore(spark: SparkSession, folder: str, release: int) -> None:
    """Send readers of all tables of an earlier release back to it; nothing if they read it already."""
    found = current_versions(spark, folder, release)
    if not found:
        raise ValueError(f"no release {release} in {folder}")
    now = current_versions(spark, folder)
    if all(now[name].parts == version.parts for name, version in found.items()):
        return
    entry = _next_entry(spark, folder)
    _record(spark, folder, [(entry, release, name, list(v.parts), True, None) for name, v in found.items()])


def append(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Add rows to the named tables, visible all at once; the log keeps their earliest day.

    An append that stopped midway left rows that nobody reads; the next one replaces them.
    """
    entry, versions = _next_entry(spark, folder), current_versions(spark, folder)
    added = []
    for name, rows in tables.items():
        now = versions.get(name)
        parts = list(now.parts) if now else [(f"{name}.parquet", None)]
        # After a return to an earlier release, the last part also holds rows of later entries.
        if parts[-1][1] is not None and parts[-1][1] == now.entry:
            parts[-1] = (parts[-1][0], entry)
        else:
            parts.append((_new_part(name), entry))
        path = f"{folder.rstrip('/')}/{parts[-1][0]}/{_ENTRY}={entry}"
        rows.write.mode("overwrite").parquet(path)
        since = spark.read.schema(rows.schema).parquet(path).agg(F.min(_TIME).cast("date")).first()[0] if _TIME in rows.columns else None
        added.append((entry, None, name, parts, False, since))
    if added:
        _record(spark, folder, added)
