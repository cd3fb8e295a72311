"""Streaming load of landed CSV files with a quarantine for bad lines.

Files are read as they land, large ones split over tasks, and their lines are
numbered, parsed and checked as in the snapshot loads. Most checks look at one line; ``repeated_id`` does not: a second,
different row for an id makes every line of that id a violation, including
lines that arrived, and were loaded as clean, in earlier micro-batches.

State, all under one root folder and written per micro-batch ``N``:

* ``clean/batch_id=N`` and ``quarantine/batch_id=N``: the batch's lines, split
  by outcome. A replayed batch overwrites its own folders, so it adds nothing.
* ``rows/batch_id=N``: the typed rows with an id that no earlier batch held, sorted by
  a hash bucket of the id. A batch looks only for the buckets of its own ids to find
  which of them now carry two different rows.

An id that becomes repeated has a line quarantined for that in the batch that shows it.
When the tables are read, all earlier lines of the id count as quarantined for it too.

Work per batch follows the batch and the index buckets it touches; earlier lines
are neither read nor rewritten. Each landed line ends in exactly one of the clean
rows and the quarantine; blank and all-empty lines in neither.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerflow import schemas
from ledgerflow.session import cut_lineage
from ledgerflow.sources import snapshots
from ledgerflow.sources.tables import read_if_present, read_or_empty

# Hash buckets of the id index. A batch reads the buckets its ids fall in, so
# more buckets mean less of the index read per batch; size it to the history.
ID_BUCKETS = 64

_QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reasons ARRAY<STRING>, id BIGINT"


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def _line_schema(table: str) -> str:
    typed = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.BASE_TABLES[table].fields)
    return f"file_name STRING, line_no BIGINT, line STRING, {typed}"


def quarantine_batch(
    root: str, table: str, known_users: DataFrame | None, buckets: int
) -> Callable:
    names = snapshots.FIELDS[table]
    index_schema = StructType(
        list(schemas.BASE_TABLES[table].fields)
        + [StructField("bucket", IntegerType()), StructField("batch_id", LongType())]
    )

    def process(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        parsed = cut_lineage(snapshots.parse_lines(snapshots.numbered_lines(files), table))
        repeated = None
        if "id" in names:
            keyed = parsed.where(F.col("id").isNotNull())
            rows = keyed.select(*names).distinct()
            earlier = read_if_present(spark, f"{root}/rows", index_schema)
            if earlier is not None:
                ids = keyed.select("id").distinct()
                touched = [r.bucket for r in ids.select(_bucket(buckets).alias("bucket")).distinct().collect()]

                def of_batch(index: DataFrame) -> DataFrame:
                    return index.where(F.col("bucket").isin(touched)).join(ids, "id", "left_semi")

                earlier = of_batch(earlier.where(F.col("batch_id") < F.lit(batch_id)))
                rows = rows.subtract(earlier.select(*names))
            rows = rows.withColumn("bucket", _bucket(buckets)).sortWithinPartitions("bucket")
            rows.write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
            # The index holds each typed row once, so two rows of an id differ.
            index = read_or_empty(spark, f"{root}/rows", index_schema).where(F.col("batch_id") <= F.lit(batch_id))
            counts = (index if earlier is None else of_batch(index)).groupBy("id").count()
            repeated = cut_lineage(counts.where(F.col("count") >= 2).select("id"))

        checked = cut_lineage(snapshots.check_parsed(parsed, table, known_users, repeated_ids=repeated))
        clean = checked.where(F.size("reasons") == 0).select("file_name", "line_no", "line", *names)
        bad = checked.where(F.size("reasons") > 0)
        bad = bad.select("file_name", "line_no", "line", "reasons", (F.col("id") if "id" in names else F.lit(None).cast("bigint")).alias("id"))
        clean.write.mode("overwrite").parquet(f"{root}/clean/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")

    return process


def run_quarantine_stream(
    spark: SparkSession,
    landing_folder: str,
    root: str,
    checkpoint: str,
    table: str = "deposit",
    known_users: DataFrame | None = None,
    buckets: int = ID_BUCKETS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Load the CSV files landing in ``landing_folder`` (``landing/<table>/*.csv``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = snapshots.with_position(reader.text(f"{landing_folder.rstrip('/')}/landing/{table}"))
    writer = files.writeStream.foreachBatch(
        quarantine_batch(root, table, known_users, buckets)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    lines = read_or_empty(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)
    return lines.where(F.array_contains("reasons", "repeated_id")).select("id").distinct()


def read_clean(spark: SparkSession, root: str, table: str = "deposit") -> DataFrame:
    """The clean table: distinct typed rows of clean lines whose id never became repeated."""
    names = snapshots.FIELDS[table]
    lines = read_or_empty(spark, f"{root}/clean", _line_schema(table))
    if "id" in names:
        lines = lines.join(_repeated_ids(spark, root), "id", "left_anti")
    return lines.select(*names).distinct()


def read_quarantine(spark: SparkSession, root: str, table: str = "deposit") -> DataFrame:
    """Every quarantined line with all its reasons, those that later files gave it included."""
    lines = read_or_empty(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)
    if "id" in snapshots.FIELDS[table]:
        repeated = _repeated_ids(spark, root).withColumn("repeated", F.lit(True))
        clean = read_or_empty(spark, f"{root}/clean", _line_schema(table)).join(repeated, "id", "left_semi")
        clean = clean.select("file_name", "line_no", "line", F.array().cast("array<string>").alias("reasons"), "id")
        known = F.coalesce("repeated", F.lit(False)) & ~F.array_contains("reasons", "repeated_id")
        reasons = F.when(known, F.array_append("reasons", F.lit("repeated_id"))).otherwise(F.col("reasons"))
        lines = lines.select(clean.columns).unionByName(clean).join(repeated, "id", "left").withColumn("reasons", reasons)
    return lines.select("file_name", "line_no", "line", "reasons")
