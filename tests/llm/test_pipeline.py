"""The whole way from documents to packed sequences, on small made-up tables."""

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"
TEXTS = ["The river bends near green hills.", "Old stone walls keep the wind away from our garden.", "日本語の文章です"]


def stored(spark, folder, docs):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_documents_without_language_labels_stay(spark, tmp_path):
    docs = [(i, t, None) for i, t in enumerate([*TEXTS, None, "", "12,5 ½ ²"])]
    packed = corpus_pipeline.run(spark, stored(spark, tmp_path, docs))
    assert {r["doc_id"] for r in packed.collect()} == {0, 1, 2}


def test_different_texts_stay_whatever_their_ids(spark, tmp_path):
    docs = [(None, TEXTS[0], None), (5, TEXTS[1], None), (5, TEXTS[2], None), (None, TEXTS[0], None), (7, TEXTS[1], None)]
    packed = corpus_pipeline.run(spark, stored(spark, tmp_path, docs))
    assert sorted(str(r["doc_id"]) for r in packed.where("start = 0").collect()) == ["5", "5", "None"]


def test_columns_of_any_name_and_very_long_texts_pass(spark, tmp_path):
    names = ["_row", "row", "doc", "_language", "component_id", "label"]
    long = " ".join(f"{TEXTS[i % 2]} {i}" for i in range(6000))
    docs = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate([(TEXTS[0], "en"), (TEXTS[2], "ja"), (long, "en"), (long, "en")] * 3)], DOCS)
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert set(rows) == {0, 1, 2} and rows[2]["text"] == long
    assert all(r[n] == f"{n}{i}" for i, r in rows.items() for n in names)
