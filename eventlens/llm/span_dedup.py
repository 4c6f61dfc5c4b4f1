"""Removal of long word sequences that occur more than once, with word windows as graph edges.

Every window of words is an edge from its first words but the last to its last
words but the first.  Edges that stand in several places are repeated text.
Texts are cut into pieces so that equal edges meet in one group, where they are
counted by their 64-bit hash.  Successive repeated edges make a path that ends where
the group's graph branches.  A Spark join takes each path back to all its places in
the sources, and paths that touch there make up the long repeated spans.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.flat import BYTE_CODES, char_table, prefix_hash, range_hash, ranges, words
from eventlens.llm.repeats import Units, remove_repeats

WORD_BYTES = char_table(r"[^\x20\x09-\x0D]")


def word_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    starts, ends, first = words(data, offsets, WORD_BYTES)
    return Units(range_hash(prefix_hash(BYTE_CODES[data]), starts, ends), starts, ends, first)


def distinct_partners(node: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """For each edge, how many different edges share its node."""
    pairs = np.unique(np.stack([node, edge]), axis=1)[0]
    nodes, degree = np.unique(pairs, return_counts=True)
    return degree[np.searchsorted(nodes, node)]


def compare_by_edges(window: int):
    """Comparer for word pieces: 1 for a repeated edge, 2 for one that begins a path, 0 for the rest."""
    def compare(data, offsets, size, copies):
        units = word_units(data, offsets)
        at = ranges(units.first[:-1], size)
        sums = prefix_hash(units.hashes)
        edge = range_hash(sums, at, at + window)
        _, index, times = np.unique(edge, return_inverse=True, return_counts=True)
        again = (times[index] > 1) | np.repeat(copies > 1, size)
        kept = np.flatnonzero(again)
        branching = np.zeros(len(at), bool)
        if len(kept):
            ways_out = distinct_partners(range_hash(sums, at[kept], at[kept] + window - 1), edge[kept]) > 1
            ways_in = distinct_partners(range_hash(sums, at[kept] + 1, at[kept] + window), edge[kept]) > 1
            branching[kept] = ways_out
            follows = kept[ways_in] + 1
            branching[follows[follows < len(at)]] = True
        return np.where(again, 1 + branching, 0)

    return compare


def drop_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """All columns but the text, with n_words, n_removed, n_spans and kept, the other words joined by blanks.

    Every word of a sequence of ``length`` words that also starts anywhere else,
    in the same text or another, is removed.  Words are runs of anything but
    ASCII white space and count unchanged.  Sequences are judged on the whole
    input and never run across texts.  A null text has no words; repeated rows
    are copies of each other.  ``kept`` holds UTF-8 bytes.
    """
    return remove_repeats(docs, text, doc_id, word_units, compare_by_edges(length), length, min(8, length), b" ",
                          ("n_words", "n_removed", "n_spans", "kept"))


def document_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
