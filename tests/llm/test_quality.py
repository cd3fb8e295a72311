import random
import re

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgerflow.llm import outliers, quality_model
from ledgerflow.llm.jobs import quality_scores
from .rows import SCHEMA, documents, sentence


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_brute_force(spark):
    rows = [r for r in documents() if len(r[1] or "") < 5000]
    rows += [(500 + i, t, "en", "web", 0) for i, t in enumerate(["a|b # é\na|b # é\n \n \na|b # é ", " ".join(["x y z w v"] * 9), "q " * 9])]
    judged = outliers.judge_documents(spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("clash"))).collect()
    assert sorted((r.text or "", *(r[c] for c in outliers.COUNTS), r.base_failed) for r in judged) == sorted((r[1] or "", *counts(r[1])) for r in rows)
    assert all(r.kept is (not r.base_failed) for r in judged if r.distance is None)


def test_outliers_go_and_ordinary_documents_stay(spark):
    # Made-up prose of two sources, a fifth of one of them full of symbols.
    chance = random.Random(8)
    rows = []
    for i in range(600):
        words = sentence(chance, chance.randint(30, 400))
        junk = i % 2 == 0 and i % 10 == 0
        rows.append((i, (" $$# " if junk else " ").join(words).capitalize() + ".", "en", f"s{i % 2}", int(junk)))
    judged = outliers.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in judged if not r.kept} == {r[0] for r in rows if r[4]}


def test_much_junk_does_not_hide_itself(spark):
    # Made-up prose, two fifths of it full of symbols.
    chance = random.Random(3)
    rows = []
    for i in range(500):
        words = sentence(chance, chance.randint(30, 400))
        junk = i % 5 < 2
        rows.append((i, (" $$# " if junk else " ").join(words).capitalize() + ".", "en", "web", int(junk)))
    judged = outliers.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in judged if not r.kept} == {r[0] for r in rows if r[4]}


def test_small_sources_are_judged_by_wider_groups(spark):
    # Made-up prose of sources with 10 documents each; one language has no more than that.
    chance = random.Random(4)
    rows = []
    for i in range(210):
        words = sentence(chance, chance.randint(30, 400))
        junk = i % 10 == 0
        rows.append((i, (" $$# " if junk else " ").join(words).capitalize() + ".", "en" if i < 200 else None, f"s{i // 10}", int(junk)))
    judged = outliers.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in judged if not r.kept} == {r[0] for r in rows if r[4]}


def test_empty_table(spark):
    assert outliers.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_flat_trees_score_as_the_fitted_model(spark):
    chance = np.random.default_rng(1)
    x = chance.normal(size=(400, 3)).round(2)
    rows = [(r.tolist(), int(r[0] * r[1] > 0.1)) for r in x]
    labelled = spark.createDataFrame(rows, "statistics array<double>, label int")
    flat = quality_model.fit_quality(labelled, trees=5, depth=3)
    vectors = labelled.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double"))
    model = GBTClassifier(maxIter=5, maxDepth=3, maxBins=quality_model.BINS, stepSize=0.3, seed=7).fit(vectors)
    expected = [r.probability[1] for r in model.transform(vectors).select("probability").collect()]
    assert np.allclose(flat.score(x), expected)


def test_held_out_accuracy(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = quality_scores(spark, f"{data_dir}/sf0.1").filter("held_out").join(labels, "doc_id")
    right, good, total = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality"), F.count("*")).first()
    assert total > 1000 and right > max(0.95, good)


def test_scores_of_odd_texts_and_one_class(spark):
    docs = quality_model.with_statistics(spark.createDataFrame(documents(), SCHEMA))
    model = quality_model.fit_quality(docs.select("statistics", F.lit(1).alias("label")))
    assert model == 1.0
    model = quality_model.fit_quality(docs.select("statistics", (F.col("n_chars") > 100).cast("int").alias("label")))
    scores = [r.score for r in quality_model.with_score(docs, model).collect()]
    assert len(scores) == len(documents()) and all(0 <= s <= 1 for s in scores)


def test_one_more_document_hardly_moves_a_fit(spark):
    # Made-up vectors: a small source unlike the large one beside it grows by one row at a time.
    chance = np.random.default_rng(6)
    large = [("web", v.tolist()) for v in chance.normal(0, 1, (400, 6))]
    small = [("forum", v.tolist()) for v in chance.normal(4, 1, (400, 6))]

    def centre(n):
        fits = outliers.blended_fits(spark.createDataFrame(large + small[:n], "source string, vector array<double>"), ["source"])
        return np.mean(fits.filter("source = 'forum'").first().centre)

    few, below, above, many = map(centre, (1, 49, 51, 400))
    assert few < 1 < below < many and abs(above - below) < 0.5 and abs(many - 4) < 0.8
