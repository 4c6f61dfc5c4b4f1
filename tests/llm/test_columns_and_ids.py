"""Operators leave all other columns alone, whatever their names, and take text ids and missing ids."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import decontaminate, line_dedup, sharding, simhash, span_dedup, suffix_dedup

FOLDER = os.path.dirname(line_dedup.__file__)


def used_names():
    """Every short name that stands in quotes anywhere in the operators, so any that they could use for a column."""
    found = set()
    for name in os.listdir(FOLDER):
        if name.endswith(".py"):
            with open(os.path.join(FOLDER, name), encoding="utf-8") as file:
                found |= set(re.findall(r'"(\w{1,16})"', file.read()))
    return sorted({n.lower() for n in found} | {"_shard8", "_bytes8", "a.b", "number"})


def odd_documents(spark, columns):
    # Rows made up for the test: three share a long line and a long passage.
    shared = "a line that is long enough to be counted by all"
    texts = [f"{shared}\n{n} own words" for n in range(3)] + ["", None, "q " * 300]
    names = [c for c in columns if c not in ("doc_id", "text", "lang", "source", "n_chars")]
    docs = spark.createDataFrame([(i, t, "en", "s", 7) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names]), names


ADDED = {
    "lines": (line_dedup.drop_shared_lines, {"n_lines", "n_dropped"}),
    "strings": (suffix_dedup.drop_repeated_strings, {"n_bytes", "n_removed", "n_spans", "kept"}),
    "spans": (span_dedup.drop_repeated_spans, {"n_words", "n_removed", "n_spans", "kept"}),
    "shards": (lambda docs: sharding.assign_shards(docs, ["doc_id"], max_bytes=300), {"n_bytes", "shard", "shard_bytes", "fits"}),
    "passages": (lambda docs: decontaminate.find_passages(docs, docs.select(F.lit(1).alias("item_id"), "text").limit(1)), {"n_words", "n_hit", "items"}),
}


@pytest.mark.parametrize("name", ADDED)
def test_operators_keep_other_columns(spark, name):
    operator, added = ADDED[name]
    docs, names = odd_documents(spark, used_names())
    rows = operator(docs).collect()
    assert len(rows) == 6
    for row in rows:
        for column in set(names) - added:
            assert row[column] == f"{column}{row['doc_id']}", column


def test_stages_keep_other_columns(spark, sf001):
    docs, names = odd_documents(spark, used_names())
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        result = stage(spark, docs, sf001)
        assert result.schema.names == docs.schema.names
        rows = result.collect()
        assert rows
        for row in rows:
            assert all(row[c] == f"{c}{row['doc_id']}" for c in names)


def test_text_ids(spark):
    line = "a line that is long enough to be counted"
    ids = ["b", "aa", "ab", "é", None, "doc-00000001", "doc-00000002"]
    docs = spark.createDataFrame([(i, line) for i in ids], "doc_id string, text string")
    for batches in (1, 4):
        kept = [r["doc_id"] for r in line_dedup.drop_shared_lines(docs, batches=batches).collect() if r["text"]]
        assert sorted(kept, key=str) == [None, "é"]
    assert {r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()} == {"aa"}


def test_a_row_without_an_id_links_its_neighbours(spark):
    # Texts of one word each are chosen so that only the middle one is near both others.
    found = {}
    for n in range(3000):
        found.setdefault(simhash.fingerprint(" ".join(f"w{i}" if i != n % 60 else f"x{n}" for i in range(60)).encode(), 3, 42), n)
    codes = sorted(found)
    middle, left, right = next((m, a, b) for m in codes for a in codes for b in codes
                               if a < b and 0 < (m ^ a).bit_count() <= 3 and 0 < (m ^ b).bit_count() <= 3 and (a ^ b).bit_count() > 3)
    text = {code: " ".join(f"w{i}" if i != found[code] % 60 else f"x{found[code]}" for i in range(60)) for code in (middle, left, right)}
    docs = spark.createDataFrame([(9, text[left]), (None, text[middle]), (1, text[right])], "doc_id long, text string")
    assert [r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()] == [1, 1, 1]
