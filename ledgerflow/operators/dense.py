"""Dense daily tables: one row per dimension member per day, zero-filled.

The dense marts have members x days rows (a million users over a multi-year
backfill is over a billion rows), while the facts behind them are sparse. So
the sparse side is aggregated first and the dense rows are generated last:

1. the per-(member, day) facts are folded into one map per member, keyed by
   date. A map holds at most one entry per day of the range, so its size is
   bounded by the range length, never by the data volume or a hot account;
2. the member dimension is hash-partitioned by its key into enough partitions
   for the dense output, and joined with the maps on that key alone. Both
   sides share the partitioning, so the join needs no further shuffle;
3. each member row is expanded with ``explode(sequence(start, end))`` and
   looks its day up in the map.

No cross join is used. The dense rows stay partitioned by member, so a per-member
window (the running ``last_login``) needs only a local sort; storing them by date
then shuffles them once.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_sequence

# Dense rows generated per task; a few million narrow rows is a few hundred MB.
DENSE_ROWS_PER_PARTITION = 4_000_000


def dense_partitions(spark, members: int, days: int) -> int:
    """Partitions for ``members`` x ``days`` dense rows: never below the cluster's parallelism."""
    wanted = math.ceil(max(members, 1) * max(days, 1) / DENSE_ROWS_PER_PARTITION)
    return max(spark.sparkContext.defaultParallelism, wanted)


def densify(
    members: DataFrame,
    key: str,
    per_day: DataFrame,
    start: dt.date,
    end: dt.date,
    defaults: dict[str, object],
    partitions: int | None = None,
) -> DataFrame:
    """Rows (key, date, *values) for every member and every day in ``[start, end]``.

    ``members`` holds distinct, non-NULL keys, and may carry further per-member
    columns, which are kept on every generated row. ``per_day`` holds at most one row
    per (key, date) with the columns named in ``defaults``; a missing day takes
    the default value (``None`` keeps it NULL). Keys of ``per_day`` that are not
    members are left out.
    """
    values = list(defaults)
    by_member = per_day.where(
        F.col(key).isNotNull() & F.col("date").between(F.lit(start), F.lit(end))
    )
    if partitions is not None:
        members = members.repartition(partitions, key)
        by_member = by_member.repartition(partitions, key)
    by_member = by_member.groupBy(key).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("date"), F.struct(*[F.col(v) for v in values])))
        ).alias("_days")
    )
    carried = [c for c in members.columns if c != key]
    expanded = members.join(by_member, key, "left").select(
        key, F.explode(day_sequence(start, end)).alias("date"), "_days", *carried
    )
    found = F.try_element_at(F.col("_days"), F.col("date"))
    cols = []
    for name, default in defaults.items():
        value = found.getField(name)
        if default is not None:
            value = F.coalesce(value, F.lit(default))
        cols.append(value.alias(name))
    return expanded.select(key, "date", *cols, *carried)
