"""Prepares a document table for language-model training, in five stored stages.

Each stage takes (spark, docs, tables_dir) and works on every document that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import encode_texts
from eventlens.llm.columns import as_row, from_row
from eventlens.llm.decontaminate import find_passages, is_contaminated
from eventlens.llm.language import UNKNOWN, fit_languages, predict_languages
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.simhash import near_duplicate_groups
from eventlens.session import materialize


def set_apart(docs: DataFrame) -> DataFrame:
    """doc_id and text beside all other columns in one struct, which no stage can change."""
    return docs.select(as_row(docs, ("text",)), "doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, min_score: float = 0.5) -> DataFrame:
    """Documents whose language is told with a calibrated probability of at least ``min_score``.

    Documents without a letter go.  If no document has a language to learn
    from, none can be judged, and all with a letter stay.
    """
    model = fit_languages(docs)
    found = predict_languages(set_apart(docs).drop("doc_id"), model, keep=("row", "text"))
    if model.languages:
        found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    else:
        found = found.where(F.col("text").rlike(r"\p{L}"))
    return found.select(*from_row(docs.columns, text=F.col("text")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that several of them share; n_chars follows the new text."""
    return drop_shared_lines(set_apart(docs)).select(
        *from_row(docs.columns, text=F.col("text"), n_chars=F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The row with the smallest doc_id of each near-duplicate group.

    Every row is judged by its own text, whether or not others share its
    doc_id.  A row without a doc_id stays only if its whole group has none.
    """
    # Stored, because the numbers could differ each time they are worked out.
    rows = materialize(set_apart(docs).withColumn("number", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicate_groups(rows, doc_id="number").select(F.col("doc_id").alias("number"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = rows.select("number", "doc_id").join(groups, "number").groupBy("component_id").agg(first.alias("first")).select("first.number")
    return rows.join(kept.hint("shuffle_hash"), "number", "left_semi").select(*from_row(docs.columns, text=F.col("text")))


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_passages(set_apart(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(*from_row(docs.columns, text=F.col("text")))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, lang and source of every document with its token count and token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, tokenizer, keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", remove_benchmark_copies),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next one starts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
