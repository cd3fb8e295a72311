"""Quality rules: base rules on words, and robust multivariate outliers.

Each language and source has its own notion of an ordinary document. Its centre and
covariance are minimum-covariance-determinant estimates: from several starts,
concentration steps refit both on the half of the rows nearest to the centre until
the fit settles, and the fit with the smallest determinant is kept. Junk cannot pull
the estimate towards itself while it is clearly less than half of the rows. All
different rows take part, copies once; every step is an aggregation that Spark
pre-aggregates per task, so a source that holds a third of the corpus costs no more
per task than others. A source's fit is blended with that of its language, and that
with the fit of all documents, by the number of rows behind it: the fewer documents a
source has, the more its language decides.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import WordHashes, as_bytes, covered, limit_batches
from ledgerflow.session import cut_lineage

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Share of a group's rows that a concentration step keeps.
CORE_SHARE = 0.5
#: A fit has settled when a step lowers the logarithm of its determinant by no more than this.
SETTLED = 0.01
#: Starts at a row of the group, besides those at its medians and at its shortest halves.
ROW_STARTS = 2
#: Chance that an ordinary document of normally distributed statistics is rejected.
TAIL = 1e-6
#: A wider group's fit counts as much as this many rows of the group itself.
WIDER_ROWS = 50
#: Parts that the rows of one group are split into wherever they meet its fit.
PARTS = 32

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_PUNCTUATION = np.frombuffer(b"!\"'(),-./:;?@[\\]^_`{}~+=", np.uint8)
#: Transformed statistics, in the order of the vector.
STATISTICS = ("length", "word_length", "symbols", "capitals", "digits", "punctuation")
#: Spread that each statistic has at least, so that constant ones reject nobody.
_FLOOR = (0.5, 0.1, 0.05, 0.05, 0.05, 0.05)


def _repeat_words(words: list[bytes]) -> int:
    """Words in windows of ``WINDOW_WORDS`` that occur at least twice in the text."""
    hashes = WordHashes(words).windows(WINDOW_WORDS) if len(words) > WINDOW_WORDS else ()
    if not len(hashes):
        return 0
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(hashes, twice))
    return int(covered(len(words), starts, starts + WINDOW_WORDS).sum())


def _measure(text: bytes) -> tuple:
    words = text.split()
    n = len(words)
    each = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars = int(each.sum() - each[_SPACES].sum() - each[0x80:0xC0].sum())
    symbols = int(each[_SYMBOLS].sum())
    lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else ()
    share = lambda count: math.sqrt(count / max(word_chars, 1))  # steadies the spread of rare characters
    vector = [
        math.log(n + 1.0),
        math.log((word_chars + 5.0) / (n + 1.0)),
        share(symbols),
        share(each[65:91].sum()),
        share(each[48:58].sum()),
        share(each[_PUNCTUATION].sum()),
    ]
    return n, word_chars, symbols, len(lines) - len(set(lines)), _repeat_words(words), vector


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add struct ``m``: the counts of ``COUNTS`` and the transformed ``vector`` of the whole text."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", vector array<double>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t) for t in texts], columns=[*COUNTS, "vector"])

    return docs.withColumn("m", measured(as_bytes(text_col)))


def chi_square_quantile(p_above: float, degrees: int) -> float:
    """Value exceeded with probability ``p_above`` (Wilson-Hilferty approximation)."""
    from statistics import NormalDist

    z = NormalDist().inv_cdf(1 - p_above)
    return degrees * (1 - 2 / (9 * degrees) + z * math.sqrt(2 / (9 * degrees))) ** 3


def _distance(dims: int) -> Column:
    """Squared Mahalanobis distance of ``vector`` from ``centre`` under ``whitening``."""
    gap = [F.col("vector")[i] - F.col("centre")[i] for i in range(dims)]
    total = F.lit(0.0)
    for i in range(dims):
        part = sum((F.col("whitening")[i * dims + j] * gap[j] for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def _shortest_half(quantiles: Column) -> Column:
    """``width, middle`` of the shortest interval that holds half of the values, from their 41 quantiles."""

    def half(i: Column) -> Column:
        low, high = F.get(quantiles, i), F.get(quantiles, i + 20)
        return F.struct((high - low).alias("width"), ((low + high) / 2).alias("middle"))

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(20)), half))


def _starts(rows: DataFrame, keys: list[str], dims: int) -> DataFrame:
    """``keys, start, centre, whitening, log_det``: the first fits of each group."""
    shares = [i / 40 for i in range(41)]
    found = rows.groupBy(*keys).agg(
        *[F.percentile_approx(F.col("vector")[i], shares, 1000).alias(f"q{i}") for i in range(dims)],
        *[F.min_by("vector", F.xxhash64("vector", F.lit(k))).alias(f"row{k}") for k in range(ROW_STARTS)],
    )
    halves = found.withColumn("halves", F.array(*[_shortest_half(F.col(f"q{i}")) for i in range(dims)]))
    medians = F.array(*[F.col(f"q{i}")[20] for i in range(dims)])
    centres = F.array(medians, F.col("halves.middle"), *[F.col(f"row{k}") for k in range(ROW_STARTS)])
    # Half of a normal distribution lies within 0.6745 standard deviations.
    spread = [F.greatest(F.col("halves")[i]["width"] / (2 * 0.6745), F.lit(_FLOOR[i])) for i in range(dims)]
    diagonal = F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i in range(dims) for j in range(dims)])
    fits = halves.select(*keys, F.posexplode(centres).alias("start", "centre"), diagonal.alias("whitening"))
    return cut_lineage(fits.withColumn("log_det", F.lit(math.inf)))


def _shape(dims: int):
    @F.pandas_udf("whitening array<double>, log_det double")
    def shape(centres: pd.Series, products: pd.Series) -> pd.DataFrame:
        out = []
        for centre, product in zip(centres, products):
            covariance = np.zeros((dims, dims))
            covariance[np.tril_indices(dims)] = product
            covariance = covariance + np.tril(covariance, -1).T - np.outer(centre, centre)
            covariance += np.diag(np.square(_FLOOR))
            root = np.linalg.cholesky(covariance)
            out.append((np.linalg.inv(root).ravel(), 2 * np.log(np.diag(root)).sum()))
        return pd.DataFrame(out, columns=["whitening", "log_det"])

    return shape


def _for_parts(fits: DataFrame) -> DataFrame:
    """Every fit once for each part of its group's rows."""
    return fits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def robust_fit(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, centre, whitening, median_distance, size`` of each group.

    ``rows`` has non-null ``keys`` and an array column ``vector``. Every step but a
    fit's last lowers its determinant, which the floors bound, so all fits settle.
    """
    dims = len(STATISTICS)
    each = [*keys, "start"]
    x = [F.col("vector")[i] for i in range(dims)]
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vector"), F.lit(PARTS)).cast("int"))
    moving, fits = _starts(rows, keys, dims), []
    while not fits or not moving.isEmpty():
        near = rows.join(_for_parts(moving), [*keys, "part"]).select(*each, "part", "vector", "log_det", _distance(dims).alias("distance"))
        radius = cut_lineage(near.groupBy(*each).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("radius")))
        core = near.join(_for_parts(radius), [*each, "part"]).filter("distance <= radius").groupBy(*each).agg(
            F.array(*[F.avg(v) for v in x]).alias("centre"),
            F.array(*[F.avg(x[i] * x[j]) for i in range(dims) for j in range(i + 1)]).alias("products"),
            F.first("log_det").alias("before"),
        )
        fit = cut_lineage(core.select(*each, "centre", "before", _shape(dims)("centre", "products").alias("shape")).select(*each, "centre", "before", "shape.*"))
        fits.append(fit)
        moving = fit.filter(F.col("before") - F.col("log_det") > SETTLED).drop("before")
    best = reduce(DataFrame.union, fits).groupBy(*keys).agg(F.min_by(F.struct("centre", "whitening"), "log_det").alias("fit"))
    best = cut_lineage(best.select(*keys, "fit.*"))
    measured = rows.join(_for_parts(best), [*keys, "part"])
    scale = measured.groupBy(*keys).agg(F.percentile_approx(_distance(dims), 0.5, 1000).alias("median_distance"), F.count("*").alias("size"))
    return cut_lineage(best.join(scale, keys))


def _wider(group: list[str]) -> Column:
    """The groups a row belongs to, from its own to that of all rows, as arrays of group values."""
    return F.array(*[F.array(*group[:k]).cast("array<string>") for k in range(len(group), -1, -1)])


def _blend(dims: int):
    # A core narrower than its group overstates distances; the floors may only understate them.
    middle = chi_square_quantile(0.5, dims)

    @F.pandas_udf("centre array<double>, whitening array<double>")
    def blend(sizes: pd.Series, medians: pd.Series, centres: pd.Series, whitenings: pd.Series) -> pd.DataFrame:
        out = []
        for fits in zip(sizes, medians, centres, whitenings):
            centre, covariance, wider = np.zeros(dims), np.zeros((dims, dims)), 0
            for size, median, own_centre, whitening in zip(*fits):
                root = np.linalg.inv(np.reshape(whitening, (dims, dims)))
                own = size / (size + wider)
                centre = own * own_centre + (1 - own) * centre
                covariance = own * max(1.0, median / middle) * (root @ root.T) + (1 - own) * covariance
                wider = WIDER_ROWS
            out.append((centre, np.linalg.inv(np.linalg.cholesky(covariance)).ravel()))
        return pd.DataFrame(out, columns=["centre", "whitening"])

    return blend


def blended_fits(rows: DataFrame, group: list[str]) -> DataFrame:
    """``group, centre, whitening``: each group's fit, blended with those of the groups around it.

    From all rows down to the group, a fit over n rows weighs n against the
    ``WIDER_ROWS`` of what is around it. ``rows`` are different rows of ``group, vector``.
    """
    pools = rows.select(*group).distinct().select(*group, F.explode(_wider(group)).alias("pool"))
    members = rows.select(F.explode(_wider(group)).alias("pool"), "vector").distinct()
    fits = pools.join(robust_fit(cut_lineage(members), ["pool"]), "pool")
    inwards = F.array_sort(F.collect_list(F.struct(F.size("pool").alias("depth"), "size", "median_distance", "centre", "whitening")))
    chains = fits.groupBy(*group).agg(inwards.alias("fits"))  # one fit for each level
    blended = _blend(len(STATISTICS))("fits.size", "fits.median_distance", "fits.centre", "fits.whitening")
    return cut_lineage(chains.select(*group, blended.alias("fit")).select(*group, "fit.*"))


def judge_documents(
    docs: DataFrame,
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    carry: list[str] | None = None,
) -> DataFrame:
    """The ``carry`` columns (default all) plus ``COUNTS``, ``distance``, ``base_failed``, ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT``
    percent of the words in repeated windows; null texts have no words. Documents
    that pass are compared with their group, a null language or source being a
    group value of its own; ``kept`` is false if the squared Mahalanobis distance
    exceeds the ``TAIL`` quantile. A group's fit is widened if its median distance is
    above that of a normal distribution, and blended with the fits of the group without
    its last column, and so on up to all documents (see ``blended_fits``). Only documents
    that fail the base rules can have a null distance. Columns of ``docs`` named like a
    result are replaced.
    """
    limit_batches(docs.sparkSession)
    results = [*COUNTS, "distance", "base_failed", "kept"]
    own = [c for c in (docs.columns if carry is None else carry) if c.lower() not in results]
    group = [f"group_{i}" for i in range(len(group_cols))]
    grouping = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(g) for g, c in zip(group, group_cols)]
    measured = with_counts(docs.select(F.struct(*own).alias("row"), *grouping, F.col(text_col).alias("text")), "text")
    failed = (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words"))
    measured = cut_lineage(measured.drop("text").withColumn("base_failed", failed))
    rows = cut_lineage(measured.filter("not base_failed").select(*group, "m.vector").distinct())
    fit = blended_fits(rows, group)
    parted = measured.withColumn("vector", F.col("m.vector")).withColumn("part", (F.monotonically_increasing_id() % PARTS).cast("int"))
    judged = parted.join(_for_parts(fit), [*group, "part"], "left").withColumn("distance", _distance(len(STATISTICS)))
    near = F.coalesce(F.col("distance") <= chi_square_quantile(TAIL, len(STATISTICS)), F.lit(True))
    return judged.select("row.*", *[f"m.{c}" for c in COUNTS], "distance", "base_failed", (~F.col("base_failed") & near).alias("kept"))
