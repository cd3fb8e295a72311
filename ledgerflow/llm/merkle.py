"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, such as a source; the trees' roots are the
leaves of a last tree. Every ``FANOUT`` consecutive nodes have one parent. On each level,
lag and lead columns at fixed offsets, masked by a node's slot in its run and the run's
length, give its siblings; the first child of each run hashes the parent. Windows span
``BLOCK`` nodes, so a group that holds a third of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.places import with_places
from ledgerflow.session import cut_lineage

FANOUT = 16
#: Nodes in one window, whole runs.
BLOCK = FANOUT**3


def hex_text(digest: Column) -> Column:
    """A stored digest as lower-case hexadecimal text."""
    return F.lower(F.hex(digest))


def joint_digest(digests: Column) -> Column:
    """The SHA-256 digest of joined digests, which enter as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(digests).cast("binary"), 256))


def row_digest(values: Sequence[Column]) -> Column:
    """The SHA-256 digest of a row: each value as its byte count, a colon and its text; a null as ``-``."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, values)).cast("binary"), 256))


def fold(digest: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings on every level lead to."""
    return F.aggregate(siblings, digest, lambda d, s: joint_digest(F.concat(s["left"], d, s["right"])))


def proof_digest(siblings: Column) -> Column:
    """One digest over all siblings, from the leaf's own to those below the root."""
    return joint_digest(F.aggregate(siblings, F.lit(b""), lambda d, s: F.concat(d, s["left"], s["right"])))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``own``: the joined digests ``left`` and ``right`` of each node in its run."""
    place = F.col("place")
    slot = place % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - place + slot)
    block = Window.partitionBy("tree", place - place % BLOCK).orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(block)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(block)) for k in range(1, FANOUT)]
    joined = [F.concat(*[F.coalesce(d, F.lit(b"")) for d in side]) for side in (left, right)]
    return nodes.withColumn("own", F.struct(joined[0].alias("left"), joined[1].alias("right")))


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of the trees that still have several nodes."""
    first = _with_siblings(nodes.select("tree", "place", "size", "digest").filter("size > 1")).filter(F.col("place") % FANOUT == 0)
    return first.select(
        "tree",
        (F.col("place") / FANOUT).cast("long").alias("place"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        joint_digest(F.concat("digest", "own.right")).alias("digest"),
    )


def _prove(leaves: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot, root, siblings`` to the leaves of trees.

    ``above`` gives these for the last node of each tree, ``tree, digest``. They then
    pass down from parents to children, so no key has more than one run of nodes.
    """
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(cut_lineage(_parents(levels[-1])))
        most = -(-most // FANOUT)
    tops = cut_lineage(above(reduce(DataFrame.union, [n.filter("size = 1").select("tree", "digest") for n in levels])))
    proven = None
    for nodes in reversed(levels):
        done = nodes.filter("size = 1").join(tops, "tree")
        if proven is not None:
            upper = cut_lineage(proven.select("tree", F.col("place").alias("parent"), "subroot", "root", F.col("siblings").alias("upper")))
            under = _with_siblings(nodes.filter("size > 1")).withColumn("parent", (F.col("place") / FANOUT).cast("long"))
            under = under.join(upper, ["tree", "parent"]).withColumn("siblings", F.concat(F.array("own"), "upper"))
            done = done.unionByName(under.select(done.columns))
        proven = done
    return proven


def _root(ends: DataFrame) -> DataFrame:
    none = F.array().cast("array<struct<left: binary, right: binary>>")
    return ends.select("tree", F.lit(None).cast("binary").alias("subroot"), F.col("digest").alias("root"), none.alias("siblings"))


def _root_over_trees(ends: DataFrame) -> DataFrame:
    """Join the roots of trees, in their order, under one root."""
    subroots = with_places(ends.select(F.col("tree").alias("number"), "digest"), [], [F.col("number")])
    return _prove(subroots, _root).select(F.col("number").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")


def manifest(rows: DataFrame, digest: Column, order: Sequence[str], group: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """``leaf, subroot, root, siblings`` of every row beside the columns to ``carry``, in a struct ``row``.

    ``digest`` is a row's own digest, such as ``row_digest``. Leaves ascend by the ``order``
    columns, nulls first, ties by digest; a null ``group`` is a group like others and comes
    first. ``siblings`` lists for every level up to the root the joined digests ``left`` and
    ``right`` of the node; ``fold`` leads from a leaf through them to the root. A level of one
    node is the root of its tree. Repeated rows are leaves of their own; no rows give no result.
    """
    group = F.lit(None).cast("string") if group is None else F.col(group)
    leaves = rows.select(group.alias("group"), F.struct(*order).alias("key"), digest.alias("digest"), F.struct(*(carry or order)).alias("row"))
    placed = with_places(cut_lineage(leaves), ["group"], [F.col("key"), F.col("digest")])
    proven = _prove(placed.drop("group", "key"), _root_over_trees)
    return proven.select("row", F.col("digest").alias("leaf"), "subroot", "root", "siblings")
