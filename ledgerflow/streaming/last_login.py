"""Streaming upkeep of each user's latest login.

The latest login is a maximum, which is insensitive to repeats and to
arrival order, so it is kept with a stateful streaming aggregate: the state
store holds one timestamp per user (bounded by the number of users, not by
the number of events) and is checkpointed with the query. Each micro-batch
emits the users whose maximum changed (update mode); they are written under
the batch's id, so a replayed batch overwrites its own output. Reading takes
the maximum per user over those updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.columns import is_login, on_days
from ledgerflow.streaming.daily import stream_of
from ledgerflow.sources.tables import read_or_empty

UPDATES_SCHEMA = "user_id STRING, last_login TIMESTAMP_NTZ, batch_id BIGINT"


def run_last_login_stream(
    spark: SparkSession,
    events_folder: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Maintain the latest login per non-NULL user from the event stream."""
    events = stream_of(spark, events_folder, schemas.USER_EVENTS, max_files_per_trigger)
    latest = (
        events.where(is_login() & on_days(None, None) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("last_login"))
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_last_login(spark: SparkSession, root: str) -> DataFrame:
    """The latest login per user, as maintained by the stream."""
    updates = read_or_empty(spark, f"{root}/updates", UPDATES_SCHEMA)
    return updates.groupBy("user_id").agg(F.max("last_login").alias("last_login"))
