"""Column types of CSV files of unknown schema, with the evidence against every narrower type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.records import fields_of
from ledgerflow.sources.snapshots import NULL_AMOUNT_TOKENS, TIMESTAMP

_WHOLE = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _as_type(value: Column) -> dict[str, Column]:
    """A text value as each type, narrowest first; null where it does not fit."""
    number = value.try_cast("double")
    return {
        "BIGINT": F.when(value.rlike(_WHOLE), value.try_cast("bigint")),
        "DOUBLE": F.when(value.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number),
        "TIMESTAMP": F.when(value.rlike(TIMESTAMP), F.regexp_replace(value, TIMESTAMP, "$1 $2").try_cast("timestamp_ntz")),
        "STRING": value,
    }


def infer_types(lines: DataFrame) -> DataFrame:
    """For every table, column position and type: how many values misfit, and where the first one stands.

    ``lines`` holds ``table_name, file_name, line_no, line``, line 1 of each file being its
    header. Empty values and those that stand for a missing one fit every type. ``chosen``
    is the first type that all values fit; ``column_name`` comes from the table's first file.
    Each task reduces its lines to one row per column, so tables of any size cost no more.
    """
    fields = lines.where("line <> ''").select("table_name", "file_name", "line_no", F.posexplode(fields_of(F.col("line"))).alias("at", "value"))
    fields = fields.withColumn("position", F.col("at") + 1)
    place = F.struct("file_name", "line_no")
    headers = fields.where("line_no = 1").groupBy("table_name", "position").agg(F.min(F.struct("file_name", "value")).alias("header"))
    first_file = lines.groupBy("table_name").agg(F.min("file_name").alias("first_file"))
    headers = headers.join(first_file, "table_name").where("header.file_name = first_file")
    headers = headers.select("table_name", "position", F.col("header.value").alias("column_name"))

    types = _as_type(F.col("value"))
    misfit = {t: ~F.col("value").isin(NULL_AMOUNT_TOKENS) & value.isNull() for t, value in types.items()}
    evidence = [F.struct(F.count_if(bad).alias("misfits"), F.min(F.when(bad, place)).alias("first")).alias(t) for t, bad in misfit.items()]
    found = fields.where("line_no > 1").groupBy("table_name", "position").agg(*evidence).join(headers, ["table_name", "position"], "full")

    rows, narrower_fits = [], F.lit(False)
    for t in types:
        misfits = F.coalesce(F.col(f"{t}.misfits"), F.lit(0))
        rows.append(F.struct(F.lit(t).alias("type"), misfits.alias("misfits"), F.col(f"{t}.first").alias("first"), (~narrower_fits & (misfits == 0)).alias("chosen")))
        narrower_fits = narrower_fits | (misfits == 0)
    return found.select("table_name", "position", "column_name", F.explode(F.array(*rows)).alias("t")).select(
        "table_name", "position", "t.type", "column_name", "t.misfits",
        F.col("t.first.file_name").alias("first_file"), F.col("t.first.line_no").alias("first_line"), "t.chosen",
    )
