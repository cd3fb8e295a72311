"""CSV records whose quoted fields hold line breaks, from files of any size.

Whether a line break ends a record depends on every quote before it. Each line is
therefore described by what it does to that question: the state (outside or inside a
quoted field) in which it ends, for either state in which it may start. These small
functions compose, first over the lines of each file split, then over the splits of each
file, so a large file stays divided among tasks. Line numbers and the first line of each
record are carried from split to split in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage
from ledgerflow.sources.snapshots import file_path

_TOKENS = r'[^",]+|[",]'
# States within a record: at a field's start, in plain text, in a quoted field, at a quote inside one.
_START, _PLAIN, _QUOTED, _QUOTE = range(4)
# The next state after text, a quote and a comma.
_NEXT = {
    _START: (_PLAIN, _QUOTED, _START),
    _PLAIN: (_PLAIN, _PLAIN, _START),
    _QUOTED: (_QUOTED, _QUOTE, _QUOTED),
    _QUOTE: (_PLAIN, _QUOTED, _START),
}


def _next_state(state: Column, token: Column) -> Column:
    kind = F.when(token == '"', 1).when(token == ",", 2).otherwise(0)
    return F.get(F.array(*[F.lit(s) for after in _NEXT.values() for s in after]), state * 3 + kind)


def _ends_quoted(line: Column, start: int) -> Column:
    """Whether a line that begins in state ``start`` ends inside a quoted field."""
    tokens = F.regexp_extract_all(line, F.lit(_TOKENS), F.lit(0))
    return F.when(line.contains('"'), F.aggregate(tokens, F.lit(start), _next_state) == _QUOTED).otherwise(start == _QUOTED)


def fields_of(record: Column) -> Column:
    """The field values of a CSV record, unquoted, as an array; empty fields are empty text."""
    tokens = F.regexp_extract_all(record, F.lit(_TOKENS), F.lit(0))
    start = F.struct(F.lit(_START).alias("state"), F.lit("").alias("field"), F.array().cast("array<string>").alias("done"))

    def read(at: Column, token: Column) -> Column:
        state = _next_state(at["state"], token)
        # Not text: a comma between fields, the quote that opens a field and every other quote inside one.
        opens, ends = (at["state"] == _START) & (token == '"'), (token == ",") & (at["state"] != _QUOTED)
        text = F.when(opens | (state == _QUOTE), at["field"]).otherwise(F.concat(at["field"], token))
        return F.struct(
            state.alias("state"),
            F.when(ends, "").otherwise(text).alias("field"),
            F.when(ends, F.array_append(at["done"], at["field"])).otherwise(at["done"]).alias("done"),
        )

    quoted = F.aggregate(tokens, start, read, lambda at: F.array_append(at["done"], at["field"]))
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ",", -1))


def _with_start(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add ``from_0, from_1``: is a row's start quoted, if the first row of its group starts outside or inside quotes.

    ``if_0`` and ``if_1`` say the same of the row's end, given its own start. Where they are
    equal, nothing earlier matters; where a row swaps them, its successors count the swaps.
    """
    group = Window.partitionBy(*within).orderBy(order)
    before = group.rowsBetween(Window.unboundedPreceding, -1)
    settles, swaps = F.col("if_0") == F.col("if_1"), F.col("if_0") & ~F.col("if_1")
    rows = rows.withColumn("swaps", F.sum(swaps.cast("long")).over(group.rowsBetween(Window.unboundedPreceding, 0)))
    settled = F.last(F.when(settles, F.struct(F.col("if_0").alias("state"), "swaps")), ignorenulls=True).over(before)
    rows = rows.withColumn("settled", settled).withColumn("turns", F.coalesce(F.lag("swaps").over(group), F.lit(0)))
    odd = (F.col("turns") - F.coalesce("settled.swaps", F.lit(0))) % 2 == 1
    state = lambda start: F.coalesce("settled.state", F.lit(start)) != odd
    return rows.withColumn("from_0", state(False)).withColumn("from_1", state(True)).drop("swaps", "settled", "turns")


def read_records(spark: SparkSession, path: str | list[str], in_parts: bool = False) -> DataFrame:
    """``file, first_line, num_lines, record`` of every record in the CSV files at ``path``.

    ``first_line`` counts the file's lines from 1. A field is quoted if it starts with a
    double quote; inside, commas and line breaks are text and two double quotes stand for
    one. Elsewhere quotes are text. Empty lines between records count as lines but are no
    records. Lines end in LF or CRLF. A quote that is never closed joins the rest of its
    file into one record. Only records of several lines are regrouped. With ``in_parts``
    a folder is one file, cut anywhere between lines into parts, which follow by name.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    file = F.regexp_extract(file_path(), "^(.*)/[^/]*$", 1) if in_parts else file_path()
    lines = text.select(
        file.alias("file"), F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
        _ends_quoted(F.col("value"), _START).alias("if_0"), _ends_quoted(F.col("value"), _QUOTED).alias("if_1"),
    )
    lines = cut_lineage(_with_start(cut_lineage(lines), ["file", "split"], "row"))

    after = lambda start: F.when(F.col(f"from_{start}"), F.col("if_1")).otherwise(F.col("if_0"))
    splits = lines.groupBy("file", "split").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n"),
        F.max_by(after(0), "row").alias("if_0"), F.max_by(after(1), "row").alias("if_1"),
        F.max(F.when(~F.col("from_0"), F.col("row"))).alias("last_0"), F.max(F.when(~F.col("from_1"), F.col("row"))).alias("last_1"),
    )
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = _with_start(splits, ["file"], "split").withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # The last line that starts a record, in this split, by its number in the file.
    last = F.when(F.col("from_0"), F.col("last_1")).otherwise(F.col("last_0")) - F.col("first_row") + F.col("lines_before") + 1
    splits = splits.select("file", "split", "first_row", "lines_before", F.col("from_0").alias("split_quoted"), F.max(last).over(earlier).alias("open_record"))

    placed = lines.join(splits, ["file", "split"]).select(
        "file", "split", (F.col("row") - F.col("first_row") + F.col("lines_before") + 1).alias("line_no"), "line", "open_record",
        F.when(F.col("split_quoted"), F.col("from_1")).otherwise(F.col("from_0")).alias("inside"), "if_0",
    )
    whole = placed.filter("not inside and not if_0 and line not in ('', '\r')")
    parts = placed.filter("inside or if_0")
    upto = Window.partitionBy("file", "split").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    first = F.coalesce(F.max(F.when(~F.col("inside"), F.col("line_no"))).over(upto), F.col("open_record"))
    joined = parts.withColumn("first_line", first).groupBy("file", "first_line").agg(
        F.count("*").cast("int").alias("num_lines"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines")
    )
    records = whole.select("file", F.col("line_no").alias("first_line"), F.lit(1).alias("num_lines"), F.col("line").alias("record"))
    records = records.union(joined.select("file", "first_line", "num_lines", F.array_join("lines.line", "\n")))
    return records.withColumn("record", F.regexp_replace("record", "\r$", ""))
