"""Removal of long byte strings that occur more than once, with suffix arrays.

Pieces of text that may share a string are sorted together by two-stage suffix
sorting.  Only suffixes smaller than their successors are sorted directly; one
scan over the buckets of first bytes puts the others in order.  A string
occurs again if its suffix has a long enough common prefix with a neighbour.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.flat import BYTE_CODES, ranges
from eventlens.llm.repeats import Units, remove_repeats


def words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    view = np.ndarray((len(data) - 7,), ">u8", data.data, strides=(1,))
    return view[at].astype(np.uint64)


def direct_order(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Places in order of the ``depth`` bytes that follow; ``data`` must go on that far."""
    order = places[np.argsort(words_at(data, places))]
    key = words_at(data, order)
    same = np.concatenate([[False], key[1:] == key[:-1], [False]])
    tied = np.flatnonzero(same[1:] | same[:-1])
    group = np.cumsum(~same[:-1])[tied]
    for offset in range(8, depth, 8):
        if not len(tied):
            break
        key = words_at(data, order[tied] + offset)
        rank = np.lexsort((key, group))
        order[tied], key = order[tied][rank], key[rank]
        same = np.concatenate([[False], (key[1:] == key[:-1]) & (group[1:] == group[:-1]), [False]])
        keep = same[1:] | same[:-1]
        group = np.cumsum(~same[:-1])[keep]
        tied = tied[keep]
    return order


def suffix_order(data: np.ndarray, length: int, depth: int) -> np.ndarray:
    """All suffixes of the first ``length`` bytes, sorted by at least ``depth`` bytes.

    The bytes after ``length`` must be zero, at least ``depth`` + 8 of them.
    """
    text = data[:length]
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change] < text[change + 1], False)
    smaller = rises[np.searchsorted(change, np.arange(length))]
    direct = direct_order(data, np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    # The end of the text is smaller than everything and comes first.
    induced[text[length - 1]].append(np.array([length - 1]))
    ordered = []
    for byte in range(256):
        level = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        bucket = []
        while len(level):
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[text[level] == byte]
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for larger in np.flatnonzero(counts).tolist():
            induced[larger].append(before[ends[larger] - counts[larger]:ends[larger]])
    return np.concatenate(ordered)


def common_prefix_reaches(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the bytes from each pair of places on agree for ``length`` bytes."""
    alike = np.arange(len(a))
    for offset in [*range(0, length - 7, 8), length - 8]:
        alike = alike[words_at(data, a[alike] + offset) == words_at(data, b[alike] + offset)]
    found = np.zeros(len(a), bool)
    found[alike] = True
    return found


def compare_by_suffixes(window: int):
    """Comparer for byte pieces: which windows of at least eight bytes start in two places."""
    def compare(data, offsets, size, copies):
        again = np.repeat(copies > 1, size)
        lengths = np.diff(offsets)
        text = np.zeros(len(data) + len(size) + window + 8, np.uint8)
        begin = offsets[:-1] + np.arange(len(size))
        text[ranges(begin, lengths)] = data
        order = suffix_order(text, len(data) + len(size), window)
        # Only places at which a window starts count; the rest of a piece belongs to other pieces.
        number = np.full(len(text), -1)
        number[ranges(begin, size)] = np.arange(len(again))
        order = order[number[order] >= 0]
        pair = common_prefix_reaches(text, order[:-1], order[1:], window)
        again[number[order[:-1][pair]]] = True
        again[number[order[1:][pair]]] = True
        return again

    return compare


def byte_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    at = np.arange(len(data))
    return Units(BYTE_CODES[data], at, at + 1, offsets)


def drop_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """All columns but the text, with n_bytes, n_removed, n_spans and kept, the UTF-8 bytes that stay.

    Every byte of a string of ``length`` bytes that also starts anywhere else, in the
    same text or another, is removed.  Strings are judged on the whole input and
    never run across texts.  A null text is empty; repeated rows are copies of
    each other.
    """
    return remove_repeats(docs, text, doc_id, byte_units, compare_by_suffixes(length), length, min(32, length), b"",
                          ("n_bytes", "n_removed", "n_spans", "kept"))


def document_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes and spans, and a digest of the kept bytes of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
