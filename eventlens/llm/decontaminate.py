"""Benchmark passages in documents, found by winnowing.

Of every window of words, only the least hash of its short word runs is kept as
a fingerprint.  Equal windows keep equal fingerprints, so a shared window always
shows up when the fingerprints of documents and benchmark are joined.  Each hit
is then extended to the whole windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.llm.columns import as_row, from_row
from eventlens.llm.flat import (BYTE_CODES, char_table, prefix_hash, range_hash, ranges, slices, sliding_argmin,
                                text_bytes, words)
from eventlens.session import materialize, ship_package

WORD_BYTES = char_table("[0-9A-Za-z]")
# Upper-case letters share the codes of the lower-case ones.
FOLDED_CODES = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
GRAM = 5


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, without regard to case, and each row's first word."""
    data, offsets = text_bytes(column)
    starts, ends, first = words(data, offsets, WORD_BYTES)
    return range_hash(prefix_hash(FOLDED_CODES[data]), starts, ends), first


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, row, fingerprint and whole hash of each window of ``size`` words inside a row."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    starts = ranges(first[:-1], counts)
    if not len(starts):
        return starts, starts, hashes[:0], hashes[:0]
    gram = min(GRAM, size)
    sums = prefix_hash(hashes)
    at = np.arange(len(hashes) - gram + 1)
    grams = range_hash(sums, at, at + gram)
    chosen = sliding_argmin(grams, size - gram + 1)[starts]
    return starts, np.repeat(np.arange(len(counts)), counts), grams[chosen], range_hash(sums, starts, starts + size)


def benchmark_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """(item, words, fingerprint, window) of every benchmark window; a shorter item is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = word_hashes(part.column("text"))
                length = np.diff(first)
                for n in np.unique(np.minimum(length[length > 0], size)).tolist():
                    _, row, fingerprint, window = windows(hashes, first, n)
                    keep = (length[row] == n) if n < size else np.ones(len(row), bool)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("item").take(pa.array(row[keep])), pa.array(np.full(keep.sum(), n)),
                         pa.array(fingerprint[keep].view(np.int64)), pa.array(window[keep].view(np.int64))],
                        names=["item", "words", "fingerprint", "window"])

    chosen = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    return chosen.mapInArrow(cut, "item string, words long, fingerprint long, window long")


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window_words: int = 13, block_windows: int = 500_000) -> DataFrame:
    """All columns of the documents with n_words, n_hit and items.

    A document word is hit if it lies in any window of ``window_words``
    successive words of a benchmark item; an item with fewer words is one
    window.  ``items`` lists the ids, as text, of the items with a hit.  Words
    are runs of ASCII letters, digits and any other characters beyond ASCII;
    case is ignored.  A null text has no words.  Earlier columns of the same
    names are replaced.

    The benchmark reaches the tasks in blocks of about ``block_windows`` windows.
    One usually holds it all; each further block is another pass over the documents,
    which adds to the hits of the passes before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = materialize(benchmark_windows(items, item_id, item_text, window_words), "benchmark-windows")
    blocks = max(1, -(-wanted.count() // block_windows))
    added = ["n_words", "n_hit", "items"]
    kept = [c for c in docs.columns if c not in added]
    found = docs.select(as_row(docs, (text,)), F.col(text).alias("_text"), F.lit(b"").alias("_marks"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).distinct().toPandas()
        found = _scan(found, part)
        if block + 1 < blocks:
            found = materialize(found, "passages").drop("n_words", "n_hit")
    return found.select(*from_row(kept, **{text: F.col("_text")}), *added)


def _scan(docs: DataFrame, wanted) -> DataFrame:
    """One pass over the documents that adds the hits of a block of benchmark windows."""
    tables = []
    for size, group in wanted.sort_values(["window", "item"]).groupby("words"):
        window = group["window"].to_numpy().view(np.uint64)
        order = np.argsort(window, kind="stable")
        tables.append((int(size), np.unique(group["fingerprint"].to_numpy().view(np.uint64)), window[order],
                       group["item"].to_numpy(object)[order]))
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_hit", LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                hashes, first = word_hashes(part.column("_text"))
                hit = np.zeros(len(hashes) + 1, np.int64)
                named: dict[int, set[str]] = {}
                for size, fingerprints, window, item in shared.value:
                    starts, row, fingerprint, whole = windows(hashes, first, size)
                    near = np.isin(fingerprint, fingerprints)
                    starts, row, whole = starts[near], row[near], whole[near]
                    low, high = np.searchsorted(window, whole, "left"), np.searchsorted(window, whole, "right")
                    same = high > low
                    np.add.at(hit, starts[same], 1)
                    np.add.at(hit, starts[same] + size, -1)
                    for r, a, b in set(zip(row[same].tolist(), low[same].tolist(), high[same].tolist())):
                        named.setdefault(r, set()).update(item[a:b])
                hit = np.cumsum(hit)[:-1] > 0
                marks, items = part.column("_marks").to_pylist(), part.column("items").to_pylist()
                for r in range(part.num_rows):
                    if marks[r]:
                        hit[first[r]:first[r + 1]] |= np.unpackbits(np.frombuffer(marks[r], np.uint8), count=first[r + 1] - first[r]).astype(bool)
                for r, names in named.items():
                    marks[r] = np.packbits(hit[first[r]:first[r + 1]]).tobytes()
                    items[r] = sorted(names.union(items[r]))
                total = np.concatenate([[0], np.cumsum(hit)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("_text"), pa.array(marks, pa.binary()), pa.array(items, pa.list_(pa.string())),
                     pa.array(np.diff(first)), pa.array(np.diff(total[first]))], names=schema.names)

    return docs.mapInArrow(scan, schema)


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words", share: int = 20):
    """Whether at least one word in ``share`` is part of a benchmark passage."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * share >= F.col(n_words))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether they make it contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
