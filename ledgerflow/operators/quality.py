"""Integrity checks on the raw tables: the constraints a database would enforce.

Spark's catalog has no primary or foreign keys, so the load jobs find the
rows that would break them before anything is written. Every check groups
with a map-side partial aggregate before it shuffles, and checks against the
user dimension first reduce the facts to one row per user id, so a hot
account or a hot repeated row never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.columns import valid_amount
from ledgerflow.operators.cleaning import all_null, clean_rows, dedup_rows, distinct_users
from ledgerflow.session import cut_lineage


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows occurring two or more times, equal in every column, with their copies."""
    return (
        df.where(~all_null(df))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def all_null_row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name and its number of rows NULL in every column."""
    return df.agg(F.count_if(all_null(df)).alias("null_rows")).select(
        F.lit(table_name).alias("table_name"), "null_rows"
    )


def all_null_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([all_null_row_count(df, name) for name, df in tables.items()])


def primary_key_violations(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Keys that are NULL or carried by two or more distinct rows, with their row count.

    Rows are dealt by key before they are compared: nearly all differ, so a task that
    compared the rows it reads would hold them all. Rows without a key are compared where they are read.
    """
    keyed = clean_rows(df.where(F.col(key).isNotNull()).repartition(key))
    repeated = keyed.groupBy(key).agg(F.count("*").alias("distinct_rows")).where(F.col("distinct_rows") >= 2)
    keyless = clean_rows(df.where(F.col(key).isNull())).groupBy(key).agg(F.count("*").alias("distinct_rows"))
    return repeated.unionByName(keyless).select(F.lit(table_name).alias("table_name"), key, "distinct_rows")


def orphan_references(
    df: DataFrame, users: DataFrame, table_name: str, key: str = "user_id"
) -> DataFrame:
    """Non-NULL user ids not in ``users``, with the number of distinct rows naming each.

    The unknown ids are found and stored first. They are few, so the facts are joined with
    them where they are read, and only rows of unknown users are shuffled and compared.
    """
    named = df.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = cut_lineage(named.join(distinct_users(users), key, "left_anti"))
    return (
        dedup_rows(df.join(unknown, key, "left_semi"))
        .groupBy(key)
        .agg(F.count("*").alias("rows"))
        .select(F.lit(table_name).alias("table_name"), key, "rows")
    )


def length_violations(df: DataFrame, table_name: str) -> DataFrame | None:
    """Values longer than their column's limit, in characters, with row counts."""
    checks = []
    for column in df.columns:
        limit = schemas.LENGTH_LIMITS.get(column)
        if limit is None:
            continue
        checks.append(
            df.where(F.char_length(F.col(column)) > limit)
            .groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("rows"))
            .select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "rows",
            )
        )
    return _union(checks) if checks else None


def amount_reason() -> F.Column:
    """Why an amount is left out of totals: ``null``, ``nan``, ``zero`` or ``negative``."""
    amount = F.col("amount")
    return (
        F.when(amount.isNull(), F.lit("null"))
        .when(F.isnan(amount), F.lit("nan"))
        .when(amount == 0, F.lit("zero"))
        .when(amount < 0, F.lit("negative"))
    )


def excluded_amount_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct rows left out of every total because of their amount, by reason."""
    return (
        clean_rows(df)
        .select(amount_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "reason", "rows")
    )


def undated_transactions(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct rows with a valid amount but no timestamp: their count and amount."""
    undated = dedup_rows(df).where(F.col("event_timestamp").isNull() & valid_amount())
    return undated.agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    ).select(F.lit(table_name).alias("table_name"), "rows", "amount")
