"""Streaming upkeep of daily tables, late rows included.

Transactions and events arrive as files in landing folders and are read with
Structured Streaming (``readStream``, a fixed schema, ``availableNow`` or a
processing-time trigger). Late rows may arrive days after later days' rows,
and a late row must still land in its own day. A windowed streaming
aggregate would need a watermark and would drop rows later than it, and
exact-repeat elimination without a watermark keeps every row in the state
store forever. So state lives in tables instead:

1. each micro-batch's valid rows are appended to a raw store as they are;
2. the outputs are recomputed for the days the batch touched only, and
   those days' partitions are replaced. Exact repeats count once there, across
   batches too, which also makes a replayed batch harmless.

Work per batch grows with the days it touches, not with the history. The
streaming checkpoint records which files were processed, so a stopped job
resumes where it left off; a batch interrupted before its checkpoint commit
is replayed, and both steps are idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ledgerflow import schemas
from ledgerflow.functions.columns import day_of, is_login, on_days, valid_amount
from ledgerflow.operators import balances, cleaning, logins, movements
from ledgerflow.plans.store import MartStore
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import read_or_empty


def with_date(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("date", DateType(), True)])


# Raw stores: the valid rows seen so far, with their day.
RAW_TABLES = {
    "deposit": with_date(schemas.DEPOSIT),
    "withdrawals": with_date(schemas.WITHDRAWALS),
    "logins": with_date(schemas.USER_EVENTS),
}

CURRENCY_FLOW = StructType(
    [StructField("currency", StringType()), StructField("date", DateType())]
    + [f for f in schemas.CURRENCY_BALANCE.fields if f.name in balances.TOTALS]
)
ACTIVE_USERS = StructType([StructField("date", DateType()), StructField("active_users", LongType())])
LOGIN_COUNTS = StructType(
    [StructField("user_id", StringType()), StructField("date", DateType()), StructField("num_login", LongType())]
)

OUTPUT_TABLES = {
    "movement_stats": schemas.MOVEMENT_STATS,
    "currency_flow": CURRENCY_FLOW,
    "active_users": ACTIVE_USERS,
    "login_counts": LOGIN_COUNTS,
}


def stream_of(spark: SparkSession, folder: str, schema: StructType, max_files: int | None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (at any depth), in arrival order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class DailyStreamState:
    """The raw stores and the outputs of one streaming job, under one root folder.

    Raw stores are append-only and keep rows in the order of arrival. That is nearly
    the order of time, so the Parquet statistics skip most other days when a few are read.
    Outputs are partitioned by day, because a batch replaces the days it touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.out = MartStore(spark, f"{root}/out", OUTPUT_TABLES)

    def _raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def append_raw(self, name: str, rows: DataFrame) -> list[dt.date]:
        """Append rows (with ``date``) to a raw store; returns the days touched."""
        written = Observation(f"days-{uuid.uuid4().hex[:8]}")
        rows = rows.select(RAW_TABLES[name].fieldNames()).observe(written, F.collect_set("date").alias("days"))
        rows.write.mode("append").parquet(self._raw_path(name))
        return sorted(written.get.get("days") or [])

    def raw_days(self, name: str, days: list[dt.date]) -> DataFrame:
        """The stored rows of some days; rows that arrived repeatedly are repeated."""
        stored = read_or_empty(self.spark, self._raw_path(name), RAW_TABLES[name])
        return stored.where(F.col("date").isin(list(days))).drop("date")


def _valid_tx(batch: DataFrame, kind: str) -> DataFrame:
    fields = schemas.BASE_TABLES[kind].fieldNames()
    return batch.where(on_days(None, None) & valid_amount()).select(*fields, day_of().alias("date"))


TRANSACTION_OUTPUTS = ("movement_stats", "currency_flow", "active_users")


def transaction_batch(
    state: DailyStreamState, users: DataFrame | None, outputs: tuple[str, ...] = TRANSACTION_OUTPUTS
) -> Callable:
    """The ``foreachBatch`` body of the transaction stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        touched: set[dt.date] = set()
        for kind in schemas.TRANSACTION_TABLES:
            part = batch.where(F.col("_kind") == F.lit(kind)).drop("_kind")
            touched.update(state.append_raw(kind, _valid_tx(part, kind)))
        days = sorted(touched)
        if not days:
            return
        dp, wd = state.raw_days("deposit", days), state.raw_days("withdrawals", days)
        ms = movements.movement_stats(dp, wd)
        if len(outputs) > 1:
            ms = cut_lineage(ms)
        if "movement_stats" in outputs:
            state.out.write_day_set("movement_stats", ms, days)
        if "currency_flow" in outputs:
            state.out.write_day_set("currency_flow", balances.currency_day_totals(ms), days)
        if "active_users" in outputs and users is not None:
            active = (
                ms.where(F.col("user_id").isNotNull())
                .join(cleaning.distinct_users(users), "user_id", "left_semi")
                .select("user_id", "date")
                .distinct()
                .groupBy("date")
                .agg(F.count("*").alias("active_users"))
            )
            state.out.write_day_set("active_users", active, days)

    return process


def run_transaction_stream(
    spark: SparkSession,
    deposit_folder: str,
    withdrawals_folder: str,
    root: str,
    checkpoint: str,
    users: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    outputs: tuple[str, ...] = TRANSACTION_OUTPUTS,
):
    """Keep ``movement_stats``, per-currency flows and active users current.

    ``outputs`` names the tables to maintain (active users need ``users``).
    Reads both landing folders as one stream. With ``available_now`` the job
    processes what has landed and stops; otherwise it keeps running and the
    returned ``StreamingQuery`` is the caller's to stop.
    """
    state = DailyStreamState(spark, root)
    width = schemas.WITHDRAWALS.fieldNames()

    def tagged(folder: str, kind: str) -> DataFrame:
        df = stream_of(spark, folder, schemas.BASE_TABLES[kind], max_files_per_trigger)
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in width]
        return df.select(*cols, F.lit(kind).alias("_kind"))

    stream = tagged(deposit_folder, "deposit").unionByName(tagged(withdrawals_folder, "withdrawals"))
    writer = (
        stream.writeStream.foreachBatch(transaction_batch(state, users, outputs))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def login_batch(state: DailyStreamState) -> Callable:
    def process(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_login() & on_days(None, None))
        days = state.append_raw("logins", valid.select(*schemas.USER_EVENTS.fieldNames(), day_of().alias("date")))
        if not days:
            return
        counts = logins.daily_logins(state.raw_days("logins", days), None, None).where(
            F.col("user_id").isNotNull()
        )
        state.out.write_day_set("login_counts", counts.select("user_id", "date", "num_login"), days)

    return process


def run_login_stream(
    spark: SparkSession,
    events_folder: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep per-user daily login counts current from the event stream."""
    state = DailyStreamState(spark, root)
    stream = stream_of(spark, events_folder, schemas.USER_EVENTS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(login_batch(state)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An output table of a streaming job, as stored."""
    return DailyStreamState(spark, root).out.read(name)
