"""Surrogate keys: consecutive 64-bit ids for the rows of a day-partitioned table.

Rows are spread over (date, bucket) groups, where the bucket is a hash of the
row's key. The group sizes form a small table (days x buckets rows, a bound
that does not grow with the data), whose running sum gives each group's
first id; ``row_number`` within a group, ordered by every column, numbers
its rows. Ids are thus 1..N above an offset, each used once, and the same
input always gets the same ids. No step sends all rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per day; bounds both the group-size table and the group sizes.
ID_BUCKETS = 64


def with_ids(
    rows: DataFrame, keys: list[str], start_after: int = 0, buckets: int = ID_BUCKETS, name: str = "id"
) -> DataFrame:
    """``rows`` with ``name`` = ``start_after`` + 1 .. ``start_after`` + N, one per row."""
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)))
    sizes = bucketed.groupBy("date", "_bucket").agg(F.count("*").alias("_size"))
    before = Window.orderBy("date", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "date", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    order = [F.col(c).asc_nulls_first() for c in rows.columns if c != "date"]
    within = Window.partitionBy("date", "_bucket").orderBy(*order)
    numbered = bucketed.join(F.broadcast(offsets), ["date", "_bucket"]).withColumn(
        name, (F.lit(start_after) + F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.select(name, *rows.columns)
