"""How late rows restate the totals of a day that was already reported.

Transactions are numbered as they arrive, so the latest day seen up to an id tells on
which day its row arrived. Following that day needs no pass over all rows in order: a
row was on time exactly if no later day has a smaller id, and a table has only as many
first ids as there are days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_of, on_days, valid_amount
from ledgerflow.schemas import TRANSACTION_TABLES
from ledgerflow.sources.tables import BaseTables


def restated_totals(tables: BaseTables) -> DataFrame:
    """Per table, day and currency: rows and amount that arrived on the day, all of them, and the day the last one came.

    A row without an id arrives on its own day. Rows equal in every column count
    once, different rows that share an id each count.
    """
    day = ["table_name", "date"]

    def valid(name: str) -> DataFrame:
        return tables.table(name).where(on_days(None, None) & valid_amount())

    def named(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), day_of().alias("date"), "id", "currency", "amount")

    ids = reduce(DataFrame.union, (named(t, valid(t)) for t in TRANSACTION_TABLES))
    days = ids.groupBy(*day).agg(F.min("id").alias("first_id"))  # a row for each calendar day
    later = Window.partitionBy("table_name").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("next_day_id", F.min("first_id").over(later))

    rows = reduce(DataFrame.union, (named(t, valid(t).distinct()) for t in TRANSACTION_TABLES))
    rows = rows.join(days.select(*day, "next_day_id"), day)
    on_time = F.coalesce(F.col("id") < F.col("next_day_id"), F.lit(True))
    totals = rows.groupBy(*day, "currency").agg(
        F.count_if(on_time).alias("first_rows"),
        F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0.0)).alias("first_amount"),
        F.count("*").alias("final_rows"),
        F.sum("amount").alias("final_amount"),
        F.max("id").alias("last_id"),
    )
    # Days on which the latest day moved on, in one row a table.
    opened = days.where("first_id < next_day_id or (first_id is not null and next_day_id is null)")
    opened = opened.groupBy("table_name").agg(F.collect_list(F.struct("date", "first_id")).alias("opened"))
    arrived = F.array_max(F.filter("opened", lambda d: d["first_id"] <= F.col("last_id")))["date"]
    return totals.join(opened, "table_name", "left").select(
        *day, "currency", "first_rows", "first_amount", "final_rows", "final_amount",
        F.coalesce(arrived, "date").alias("complete_on"),
    )
