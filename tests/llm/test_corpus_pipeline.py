"""The stored stages on the test tables and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_a_table_with_planted_cases(spark, sf001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    long_item = items.orderBy(F.length("text").desc()).first()["text"]
    # Rows made up for the test: an exact copy, a benchmark copy, one without letters, a null text.
    copied = " ".join(r["text"] for r in docs.where("lang = 'en'").orderBy("doc_id").limit(3).collect()).replace("\n", " ")
    planted = [(10**6, copied, "en", "x", 1), (10**6 + 1, copied, "en", "x", 1),
               (10**6 + 2, long_item, "en", "x", 1), (10**6 + 3, "?!? 123", "en", "x", 1), (10**6 + 4, None, "en", "x", 1)]
    docs = docs.union(spark.createDataFrame(planted, docs.schema))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    left = {r["doc_id"] for r in result.collect()}
    assert left & set(range(10**6 + 1, 10**6 + 5)) == set()
    assert len(left) > 0.5 * docs.count()


def test_stages_keep_the_columns_and_take_an_empty_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == 0


def test_near_duplicates_under_clashing_ids(spark, sf001):
    # Rows made up for the test: ids that clash, repeat or are missing.
    texts = {name: " ".join(f"{name}{i * i % 97}" for i in range(60)) for name in ("oak", "elm", "fir", "yew")}
    rows = [(1, "oak"), (5, "oak"), (5, "elm"), (5, "elm"), (None, "fir"), (None, "fir"), (None, "yew"), (9, "yew"), (8, "yew")]
    docs = spark.createDataFrame([(i, texts[name], "en", name, 1) for i, name in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001).collect()
    assert sorted(((r["source"], r["doc_id"]) for r in left), key=str) == [("elm", 5), ("fir", None), ("oak", 1), ("yew", 8)]
