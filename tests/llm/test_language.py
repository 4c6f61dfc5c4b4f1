"""Language identification on held-out rows and on odd ones."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from eventlens.llm import language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = language.document_languages(spark, sf001)
    held = found.where("held_out").join(docs, "doc_id")
    right, rows = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right / rows > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_rows_and_tables(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, "the cat and the dog", "en", "clash"), (2, "der Hund und die Katze", "de", None), (3, None, "en", None),
            (4, "12 !!", "en", None), (5, "the " * 100_000, None, None), (None, "", None, None)]
    docs = spark.createDataFrame(rows * 3, schema)
    found = language.predict_languages(docs, language.fit_languages(docs)).collect()
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert len(found) == 18 and by_id == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", None: "und"}
    empty = spark.createDataFrame([], schema)
    assert language.predict_languages(empty, language.fit_languages(empty)).count() == 0
    assert {r["lang_pred"] for r in language.predict_languages(docs, language.fit_languages(empty)).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts(spark):
    # Texts made up for the test: 60 different ones a language, and 20,000 copies of one more.
    rng = random.Random(5)
    vocabulary = {lang: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)] for lang in ("de", "en")}
    text = lambda lang: " ".join(rng.choices(vocabulary[lang], k=6))
    docs = spark.createDataFrame([(text(lang), lang) for lang in vocabulary for _ in range(60)], "text string, lang string")
    for lang in vocabulary:
        docs = docs.union(spark.range(20_000).selectExpr(f"'{text(lang)}'", f"'{lang}'"))
    model = language.fit_languages(docs, sample_per_language=60)
    unseen = spark.createDataFrame([(lang, text(lang)) for lang in vocabulary for _ in range(20)], "doc_id string, text string")
    found = language.predict_languages(unseen, model).collect()
    assert sum(r["lang_pred"] == r["doc_id"] for r in found) >= 38
