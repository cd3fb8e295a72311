"""Releases of all base tables: a newer snapshot goes live at once, and an earlier one can come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.cleaning import dedup_stored_rows, drop_all_null_rows
from ledgerflow.sources import versions
from ledgerflow.sources.tables import BaseTables


def publish_release(spark: SparkSession, folder: str, tables: BaseTables, release: int) -> None:
    """Clean all four tables and make them the release that readers of ``folder`` see.

    Publishing a release again changes nothing; after a stop, publish it anew.
    """
    cleaned = ((name, dedup_stored_rows(drop_all_null_rows(tables.table(name)))) for name in schemas.BASE_TABLES)
    versions.publish(spark, folder, cleaned, release)


def readable_release(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name, release, row_count`` of the tables as any reader sees them."""
    current, tables = versions.current_versions(spark, folder), BaseTables.read(spark, folder)
    counts = [
        tables.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(current[name].release).cast("int").alias("release"), "row_count"
        )
        for name in schemas.BASE_TABLES
    ]
    return reduce(DataFrame.union, counts)
