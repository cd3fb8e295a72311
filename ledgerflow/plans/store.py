"""Stored marts: Parquet folders partitioned by ``date``.

Writing a range replaces exactly the range's days and leaves every other day
as it was, so reruns and backfills are idempotent:

* the new rows are written with dynamic partition overwrite, which replaces
  the partitions present in the result;
* a day of the range whose new result is empty (possible for the sparse
  ``movement_stats``) is not present in the result, so its partition is
  overwritten with an empty frame of the mart's schema.

Daily runs and late additions leave small files; ``compact`` merges those of each day. The
merged day is first written beside the table and noted in a journal. From then until it has
taken the place of the small files, readers of the store get it from there, so a stop at
any point loses and doubles nothing; the next write or compaction finishes the exchange.

Rows are rebalanced by ``date`` before writing. Adaptive execution then cuts
each day into files of the advisory size, splitting a heavy day and packing
light ones, so the number of files follows the data, not the number of tasks
times the number of days.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.operators.calendar import calendar
from ledgerflow.sources.tables import read_if_present


#: A day of up to this size is one file; larger ones get a file for each such size begun.
FILE_BYTES = 128 << 20
#: The dense marts repeat every user id each day; ids are hexadecimal text, which this codec halves.
COMPRESSION = "zstd"
_JOURNAL = "table_name STRING, merged STRING, days ARRAY<DATE>, done BOOLEAN"
_DAY_DIR = re.compile(r"/date=(\d{4}-\d{2}-\d{2})/")


class MartStore:
    """A folder of date-partitioned tables: by default the marts and ``currencies``.

    ``tables`` maps each stored table's name to its schema, which must hold a
    ``date`` column; it defaults to the five marts.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.default_layout = tables is None
        self.schemas = dict(schemas.MART_SCHEMAS if tables is None else tables)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        schema = self.schemas.get(name, schemas.CURRENCIES)
        return read_if_present(self.spark, self.path(name), schema) is not None

    def create_missing(self, names: list[str] | None = None) -> list[str]:
        """Create each absent table (by default the five marts, or every table of a
        custom store) as an empty, date-partitioned table."""
        if names is None:
            names = list(schemas.MARTS) if self.default_layout else list(self.schemas)
        created = []
        for name in names:
            if not self.exists(name):
                schema = self.schemas[name]
                self._empty(schema).write.mode("append").partitionBy("date").parquet(self.path(name))
                created.append(name)
        return created

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def read(self, name: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """A stored table, optionally limited to ``[start, end]`` (partition pruning).

        A table not written yet reads as empty.
        """
        schema = self.schemas[name]
        if not self.exists(name):
            return self._empty(schema)
        df = self._stored(name)
        for merged, days in self._unfinished(name):
            df = df.where(~F.col("date").isin(days)).unionByName(self.spark.read.schema(schema).parquet(merged))
        if start is not None:
            df = df.where(F.col("date") >= F.lit(start))
        if end is not None:
            df = df.where(F.col("date") <= F.lit(end))
        return df.select(schema.fieldNames())

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def _unfinished(self, name: str) -> list[tuple[str, list[dt.date]]]:
        """Merged days that have yet to take the place of their small files: their folder and the days."""
        journal = read_if_present(self.spark, self.path("compactions"), _JOURNAL)
        if journal is None:
            return []
        merges = journal.where(F.col("table_name") == name).groupBy("merged").agg(F.max("days").alias("days"), F.bool_or("done").alias("done"))
        return [(f"{self.root}/{m.merged}", m.days) for m in merges.where("not done").collect()]

    def _note(self, name: str, merged: str, days: list[dt.date], done: bool) -> None:
        entry = self.spark.createDataFrame([(name, merged, days, done)], _JOURNAL)
        entry.coalesce(1).write.mode("append").parquet(self.path("compactions"))

    def _file_sizes(self, path: str) -> DataFrame:
        """``date, files, bytes`` of every day stored at ``path``, from the file listing alone."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        day = F.regexp_extract("path", _DAY_DIR.pattern, 1).try_cast("date").alias("date")
        return files.select(day, "length").where("date is not null").groupBy("date").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))

    def compact(self, name: str) -> list[dt.date]:
        """Merge the files of each day that has more than its size calls for; returns these days.

        Other days are not touched. Every row is kept, repeated ones too.
        """
        if not self.exists(name):
            return []
        self._finish(name)
        wanted = F.ceil(F.greatest(F.col("bytes"), F.lit(1)) / FILE_BYTES)
        # One row per day with too many files.
        crowded = {r.date: r.wanted for r in self._file_sizes(self.path(name)).select("date", "files", wanted.alias("wanted")).where("files > wanted").collect()}
        if crowded:
            days, merged = sorted(crowded), f"compacted/{name}-{uuid.uuid4().hex[:12]}"
            self._write_merged(self._stored(name).where(F.col("date").isin(days)), crowded, f"{self.root}/{merged}", "errorifexists")
            self._note(name, merged, days, False)
            self._finish(name)
        return sorted(crowded)

    def _write_merged(self, rows: DataFrame, files: dict[dt.date, int], path: str, mode: str) -> None:
        """Write each day's rows as so many files; equal rows share one, so a repeated task writes the same."""
        sizes = self.spark.createDataFrame(list(files.items()), "date DATE, wanted BIGINT")
        share = F.pmod(F.xxhash64(*rows.columns), F.col("wanted"))
        dealt = rows.join(F.broadcast(sizes), "date").withColumn("share", share).repartition("date", "share")
        dealt.select(rows.columns).write.mode(mode).option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)

    def _finish(self, name: str) -> None:
        """Put merged days in the place of their small files."""
        for path, days in self._unfinished(name):
            merged = self.spark.read.schema(self.schemas[name]).parquet(path)
            files = {r.date: r.files for r in self._file_sizes(path).collect()}
            self._write_merged(merged, files, self.path(name), "overwrite")
            self._note(name, path.removeprefix(f"{self.root}/"), days, True)

    def read_days(self, name: str, days: list[dt.date]) -> DataFrame:
        """The stored rows of the given days only (partition pruning)."""
        return self.read(name).where(F.col("date").isin(list(days)))

    def stored_days(self, name: str, start: dt.date, end: dt.date) -> set[dt.date]:
        """Days of ``[start, end]`` that have a partition, from the file listing alone."""
        return {d for d in self._listed_days(name) if start <= d <= end}

    def _listed_days(self, name: str) -> set[dt.date]:
        if not self.exists(name):
            return set()
        files = self.spark.read.schema(self.schemas[name]).parquet(self.path(name)).inputFiles()
        days = set()
        for f in files:
            found = _DAY_DIR.search(f)
            if found:
                days.add(dt.date.fromisoformat(found.group(1)))
        return days

    def write_days(self, name: str, df: DataFrame, start: dt.date, end: dt.date, by_day: bool = False) -> None:
        """Replace the days ``[start, end]`` of a table with the rows of ``df`` in that range.

        With ``by_day``, the rows lie together by day already, as those read from another stored table do.
        """
        in_range = F.col("date").between(F.lit(start), F.lit(end))
        self._replace(name, df.where(in_range), self.stored_days(name, start, end), by_day)

    def write_day_set(self, name: str, df: DataFrame, days: list[dt.date], by_day: bool = False) -> None:
        """Replace the given days of a table with the rows of ``df`` on those days (``by_day`` as in ``write_days``)."""
        if not days:
            return
        before = self._listed_days(name) & set(days)
        self._replace(name, df.where(F.col("date").isin(list(days))), before, by_day)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table beside those stored, about one file a day."""
        self._finish(name)
        rows = df.select(self.schemas[name].fieldNames()).hint("rebalance", F.col("date"))
        rows.write.mode("append").option("compression", COMPRESSION).partitionBy("date").parquet(self.path(name))

    def _replace(self, name: str, rows: DataFrame, before: set[dt.date], by_day: bool) -> None:
        self._finish(name)
        schema = self.schemas[name]
        replace_partitions(rows.select(schema.fieldNames()), self.path(name), "date", before, by_day)

    def files_of_days(self, name: str) -> DataFrame:
        """``date, row_count, files`` of every stored day with rows."""
        rows = self._stored(name).select("date", F.col("_metadata.file_path").alias("file"))
        return rows.groupBy("date").agg(F.count("*").alias("row_count"), F.count_distinct("file").cast("int").alias("files"))

    def write_currencies(self, currencies: DataFrame, null_rows: DataFrame | None = None) -> DataFrame:
        """Overwrite the currency dimension, sorted, and return it as stored.

        ``null_rows`` optionally holds the per-table count of rows with a NULL
        currency, which cannot be a member; it is stored beside the dimension.
        """
        path = self.path("currencies")
        currencies.orderBy(F.asc_nulls_last("currency")).write.mode("overwrite").parquet(path)
        if null_rows is not None:
            null_rows.write.mode("overwrite").parquet(self.path("currencies_null_rows"))
        return self.read_currencies()

    def read_currencies(self) -> DataFrame:
        return self.spark.read.schema(schemas.CURRENCIES).parquet(self.path("currencies"))

    def day_counts(self, name: str, start: dt.date, end: dt.date) -> DataFrame:
        """Rows stored per day of ``[start, end]``: (mart, date, rows), 0 for empty days."""
        per_day = self.read(name, start, end).groupBy("date").agg(F.count("*").alias("rows"))
        days = calendar(self.spark, start, end)
        return days.join(F.broadcast(per_day), "date", "left").select(
            F.lit(name).alias("mart"), "date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )


def replace_partitions(rows: DataFrame, path: str, column: str, before: set, dealt: bool = False) -> None:
    """Replace partitions of a table partitioned by ``column`` with ``rows``.

    Dynamic overwrite replaces the partitions present in ``rows``; each value of
    ``before`` (partitions stored before, which the caller means to replace)
    that is absent from ``rows`` has its partition overwritten with no rows.
    The values present are observed while writing; there is at most one per
    partition being replaced. Rows are shuffled by ``column`` first, unless they are ``dealt`` so already.
    """
    written = Observation(f"partitions-{uuid.uuid4().hex[:8]}")
    observed = rows.observe(written, F.collect_set(column).alias("values"))
    (
        (observed if dealt else observed.hint("rebalance", F.col(column)))
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    present = set(written.get.get("values") or [])
    data_schema = StructType([f for f in rows.schema.fields if f.name != column])
    empty = rows.sparkSession.createDataFrame([], data_schema)
    for value in sorted(set(before) - present):
        text = value.isoformat() if hasattr(value, "isoformat") else str(value)
        # Overwriting a partition with no rows removes its stale rows.
        empty.write.mode("overwrite").parquet(f"{path}/{column}={text}")
