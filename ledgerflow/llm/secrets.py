"""Secrets in texts: known forms by pattern, others by the entropy of their characters.

All steps are built-in column functions. Candidate strings are long runs of letters,
digits and the signs of base64. A window slides over each; from one window to the next
only the counts of the character that leaves and of the one that enters change, and with
them the sum from which the Shannon entropy follows. Each character class has its own
threshold, since hexadecimal digits can never reach the entropy of mixed letters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``kind, pattern, fewest characters, group they are counted in``, in the order of the results.
FORMS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    ("access", r"AKIA[A-Z0-9]{16,}", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
)
ENTROPY = "entropy"
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes, narrowest first: pattern of the whole string and bits per character from which a window is suspicious.
CLASSES = (
    (r"[0-9]+", math.inf),
    (r"[0-9a-f]+|[0-9A-F]+", 3.2),
    (r"[A-Za-z]+", 4.0),
    (r"[A-Za-z0-9]+", 3.7),
    (r".+", 3.8),
)
#: Strings that are no secrets however random they look: UUIDs, integrity digests and placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme",
)
#: Ordinary words and numbers inside paths and names, which are taken out before a string is judged.
_WORDS = r"(?<![A-Za-z0-9])([A-Za-z]?[a-z]+|[A-Z]+|[0-9]+)(?![A-Za-z0-9])"
#: Windows judged at once; the pieces of longer strings overlap, so no window is missed.
_PIECE = 4096
_BLOCK = 500


def _running_sums(values: Column) -> Column:
    """Sums of an array of integers up to each element, in blocks so that long arrays take linear time."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")), lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))
    nothing = F.array().cast("array<bigint>")

    def add(sums: Column, value: Column) -> Column:
        return F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + value))

    def extend(done: Column, block: Column) -> Column:
        start = F.coalesce(F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(-1)), F.lit(0).cast("bigint"))
        return F.concat(done, F.array(F.aggregate(block, F.array(start), add)))

    sums = F.aggregate(blocks, F.array().cast("array<array<bigint>>"), extend)
    # Each block starts with the sum before it.
    flat = F.flatten(F.transform(sums, lambda s: F.slice(s, F.lit(2), F.size(s) - 1)))
    return F.when(F.size(values) > 0, flat).otherwise(nothing)


def _with_matches(texts: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add array ``name``: ``start, end, found`` of every match, leftmost first, without overlaps.

    The pattern's matches are as many as the gaps between them, less one. Their lengths
    in turn give all positions. Positions count code points.
    """
    matches, gaps = f"{name}_matches", f"{name}_gaps"
    texts = texts.withColumn(matches, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    # Most texts have no match, and are not split.
    texts = texts.withColumn(gaps, F.when(F.size(matches) > 0, F.split("text", pattern, -1)))
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("bigint"))
    texts = texts.withColumn(gaps, F.when(F.size(matches) > 0, _running_sums(steps)))
    found = F.zip_with(gaps, matches, lambda end, match: F.struct((end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("found")))
    none = F.array().cast("array<struct<start: bigint, end: bigint, found: string>>")
    return texts.withColumn(name, F.coalesce(found, none)).drop(matches, gaps)


def _least_sum(piece: Column) -> Column:
    """The least sum of ``n * log2(n)`` over the character counts n of any window in a string."""
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)])
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least"))

    def slide(chars: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            shared = F.slice(chars, F.greatest(at - WINDOW + 1, F.lit(0)) + 1, F.least(at, F.lit(WINDOW - 1)))
            count = lambda char: F.size(F.filter(shared, lambda c: c == char))
            change = lambda n: F.get(terms, n + 1) - F.get(terms, n)
            left = F.when(at >= WINDOW, change(count(F.get(chars, at - WINDOW)))).otherwise(0.0)
            total = state["sum"] - left + change(count(F.get(chars, at)))
            return F.struct(total.alias("sum"), F.when(at >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: s["least"])

    # The characters are an array of one element here, so that they are split once.
    return F.get(F.transform(F.array(F.split(piece, "")), slide), F.lit(0))


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``WINDOW`` characters in a row; strings must have as many."""
    pieces = F.regexp_extract_all(string, F.lit(rf"(?=(.{{{WINDOW},{_PIECE + WINDOW - 1}}})).{{1,{_PIECE}}}"), F.lit(1))
    return math.log2(WINDOW) - F.array_min(F.transform(pieces, _least_sum)) / WINDOW


def _suspicious(string: Column, allowed: Sequence[str]) -> Column:
    threshold = F.lit(math.inf)
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(string.rlike(f"^(?:{pattern})$"), F.lit(bits)).otherwise(threshold)
    harmless = ~F.regexp_replace(string, _WORDS, "").rlike("[A-Za-z0-9]")
    for pattern in allowed:
        harmless = harmless | string.rlike(pattern)
    return ~harmless & (highest_entropy(string) >= threshold)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: Sequence[str] = ALLOWED, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns and ``spans``: ``start, rank, end, kind`` of every secret, in order.

    Spans count code points, the end excluded. Those of one of the ``FORMS`` are the matches
    of its pattern, leftmost first and without overlaps. Other strings are of kind ``entropy``:
    candidates of at least ``WINDOW`` characters of which some window reaches the threshold
    of the string's character class. Strings that overlap a span of a known form, match an
    ``allowed`` pattern or consist of ordinary words and numbers are left out. Null and empty
    texts have no spans; repeated rows each get a row.
    """
    found = docs.select(F.struct(*carry).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = []
    for rank, (kind, pattern, fewest, group) in enumerate(FORMS):
        found = _with_matches(found, kind, pattern)
        counted = lambda s: F.char_length(F.regexp_extract(s["found"], pattern, group)) >= fewest
        span = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        found = found.withColumn(kind, F.transform(F.filter(kind, counted), span))
        spans.append(kind)
    found = _with_matches(found.withColumn("known", F.concat(*spans)), ENTROPY, CANDIDATE)
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    others = F.filter(F.filter(ENTROPY, apart), lambda s: _suspicious(s["found"], allowed))
    span = lambda s: F.struct(s["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), s["end"].alias("end"), F.lit(ENTROPY).alias("kind"))
    return found.select("row.*", F.array_sort(F.concat("known", F.transform(others, span))).alias("spans"))
