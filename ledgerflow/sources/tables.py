"""Reading the stored base tables.

A table folder holds one Parquet table per name (``<folder>/<name>.parquet``), or
versions of tables with a log of the current ones (``sources/versions.py``). Reads go
through ``spark.read.parquet`` so that Catalyst prunes columns and pushes the date and
amount filters of the marts down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.sources.versions import Version, current_versions, read_if_present, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; base tables are bound to their declared schema."""
    return _read(spark, folder, name, current_versions(spark, folder).get(name))


def _read(spark: SparkSession, folder: str, name: str, version: Version | None) -> DataFrame:
    df = version.read(spark) if version else spark.read.parquet(table_path(folder, name))
    schema = schemas.BASE_TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, empty if none has been written yet."""
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


@dataclass(frozen=True)
class BaseTables:
    """The four raw snapshots the mart jobs read.

    ``events_version`` is the logged version that ``user_events`` was read from, if any.
    """

    users: DataFrame
    deposit: DataFrame
    withdrawals: DataFrame
    user_events: DataFrame
    events_version: Version | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "BaseTables":
        """All tables as of one moment: a release that replaces them is seen whole or not at all."""
        versions = current_versions(spark, folder)
        tables = {name: _read(spark, folder, name, versions.get(name)) for name in schemas.BASE_TABLES}
        return cls(**tables, events_version=versions.get("user_events"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "BaseTables":
        """The same tables, some of them exchanged."""
        return replace(self, **tables, events_version=None if "user_events" in tables else self.events_version)
