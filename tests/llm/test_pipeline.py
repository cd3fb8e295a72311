import random

import corpus_pipeline
from .rows import documents, sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def test_stages_take_effect_on_odd_rows(spark, tmp_path):
    chance = random.Random(9)
    shared, item = sentence(chance, 60), sentence(chance, 20)
    rows = [(*r, "clash") for r in documents(count=40)]
    clean = " ".join(sentence(chance, 200))
    rows += [(i, t, "en", "web", len(t), None) for i, t in [
        (100, clean), (101, clean),
        (102, " ".join(sentence(chance, 100) + shared)), (103, " ".join(shared + sentence(chance, 100))),
        (104, " ".join(sentence(chance, 50) + item + sentence(chance, 50))), (105, "too short"),
    ]]
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, COLUMNS)
    left = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in result.schema]
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row"]
        if name == "repeated passages":
            texts = {r.doc_id: r for r in docs.collect()}
            assert texts[102].text == " ".join(rows[-4][1].split()[:100]) and texts[102].n_chars == len(texts[102].text)
            assert texts[100].text == clean
    quality, near, passages, decontaminated, packed = left
    assert quality & set(range(100, 106)) == {100, 101, 102, 103, 104}
    assert near & {100, 101} == {100} and 104 in passages
    assert decontaminated & set(range(100, 106)) == {100, 102, 103} == packed & set(range(100, 106))


def test_contaminated_documents_without_an_id_leave_the_clean_ones(spark, tmp_path):
    chance = random.Random(2)
    item = sentence(chance, 20)
    texts = [" ".join(sentence(chance, 60)) for _ in range(3)]
    leaked = " ".join(sentence(chance, 50) + item)
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, t, "en", "web", len(t), None) for i, t in [(None, texts[0]), (None, leaked), (7, texts[1]), (7, leaked), (8, texts[2])]]
    left = corpus_pipeline.decontaminate(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert sorted(r.text for r in left.collect()) == sorted(texts)


def test_copies_go_and_other_texts_stay_whatever_their_ids(spark, tmp_path):
    chance = random.Random(6)
    a, b, c, d = (" ".join(sentence(chance, 80)) for _ in range(4))
    rows = [(i, t, "en", "web", len(t), None) for i, t in [(None, a), (None, a), (None, b), (5, c), (5, d), (6, c), (None, d)]]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted([(a, None), (b, None), (c, 5), (d, 5)])


def test_columns_named_like_results_stay_as_they_are(spark, tmp_path):
    text = " ".join(sentence(random.Random(3), 80))
    docs = spark.createDataFrame([(1, text, "en", "web", len(text), "far", "yes")], COLUMNS.replace("row", "distance") + ", kept string")
    left = corpus_pipeline.quality_rules(spark, docs, str(tmp_path))
    assert left.schema == docs.schema and left.collect() == docs.collect()
