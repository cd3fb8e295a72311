"""The place of every row within its group, found without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage


def with_places(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """``rows`` stored with ``tree``, ``place`` and ``size``.

    ``place`` counts a group's rows from 0 in the given order, ``size`` is their number and
    ``tree`` a number of the group, ascending with the group columns (null first). Rows are
    sorted over range partitions; each then adds the rows of its group in the partitions
    before, of which there is one count per partition and group. An empty ``group`` makes
    all rows one group.
    """
    # Sampling the ranges reads the rows once more, so callers pass stored or cheap ones.
    by = [*(F.col(g) for g in group), *order]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    numbered = cut_lineage(dealt.withColumn("row_number", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("row_number", 33)
    runs = numbered.groupBy(part.alias("part"), *group).agg(F.min("row_number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    runs = runs.select(
        F.col("part").alias("run_part"),
        *[F.col(g).alias(f"run_{g}") for g in group],
        (before - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
        F.min("first").over(whole).alias("tree"),
    )
    own = part == F.col("run_part")
    for g in group:
        own = own & F.col(g).eqNullSafe(F.col(f"run_{g}"))
    placed = numbered.join(runs, own)
    return placed.select(*rows.columns, "tree", (F.col("row_number") + F.col("shift")).alias("place"), "size")
