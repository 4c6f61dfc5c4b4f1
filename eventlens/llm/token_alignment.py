"""Alignment of two tokenizations of the same text, for carrying token values from one vocabulary to another.

Both token sequences cover the same bytes, so their token ends are two sorted
lists, and merging them meets every pair of overlapping tokens.  Binary
searches along the diagonals of the merge cut it into pieces of equal work that
do not depend on each other.  All pieces walk side by side and emit the
overlaps.  A group of tokens closes where both sides end; groups that cross
the edge of a piece are stitched by counting the closings before it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.bpe import byte_symbols
from eventlens.llm.flat import slices
from eventlens.llm.token_counts import WORD_PATTERN
from eventlens.session import materialize, ship_package

PIECE = 128
SLICE_BYTES = 500_000
PAGE_BYTES = 4_000_000
# The fast encoder's word pattern cannot step back over longer runs of white space.
LONG_BLANK = re.compile(r"\s{2000}")


class ByteTokens:
    """Byte-level vocabulary file: token ids of a text, special strings taken as plain text, and the bytes of each token."""

    def __init__(self, spec: str):
        plain = {c: b for b, c in enumerate(byte_symbols())}
        vocab = json.loads(spec)["model"]["vocab"]
        special = {t["content"] for t in json.loads(spec)["added_tokens"]}
        ranks = {bytes(plain[c] for c in name): number for name, number in vocab.items() if name not in special}
        self.names = [b""] * (max(ranks.values()) + 1)
        for name, number in ranks.items():
            self.names[number] = name
        self.fast = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(spec)
        self.steady.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """Word-piece model: token ids of a text, before which it puts a space, and the bytes of each token."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.names = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def cut_merge(a: np.ndarray, b: np.ndarray, piece: int) -> np.ndarray:
    """How many ends of ``a`` lie among the first 0, piece, 2 * piece, ... ends of both lists; of equal ends, a's come first."""
    diagonal = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        later = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_] = np.where(later, middle + 1, low[open_])
        high[open_] = np.where(later, high[open_], middle)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens in order, and the number of each pair's group.

    ``a`` and ``b`` are the ends of tokens that cover the same bytes without gaps.
    """
    total = len(a) + len(b)
    i = cut_merge(a, b, piece)
    j = np.arange(0, total, piece) - i
    a_starts, b_starts = np.append(0, a), np.append(0, b)
    a, b = np.append(a, a[-1:] + 1), np.append(b, b[-1:] + 1)
    # One column for each piece; the last piece may run past the end, where nothing overlaps.
    left, right = np.zeros((piece, len(i)), np.int64), np.zeros((piece, len(i)), np.int64)
    linked, closes = np.zeros((piece, len(i)), bool), np.zeros((piece, len(i)), bool)
    for step in range(piece):
        left[step], right[step] = i, j
        a_end, b_end = a[i], b[j]
        linked[step] = (a_starts[i] < b_end) & (b_starts[j] < a_end) & (i < len(a) - 1) & (j < len(b) - 1)
        closes[step] = linked[step] & (a_end == b_end)
        take = a_end <= b_end
        i, j = np.minimum(i + take, len(a) - 1), np.minimum(j + ~take, len(b) - 1)
    inside = np.cumsum(closes, axis=0)
    before = np.cumsum(inside[-1]) - inside[-1]
    group = inside - closes + before
    return left.T[linked.T], right.T[linked.T], group.T[linked.T]


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, rows: np.ndarray,
                names: list[str]) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for the tokens of each row; ``rows`` holds where each row's tokens begin, both sides together."""
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    edges = np.arange(groups + 1)
    a_starts, b_starts = np.searchsorted(a_group, edges), np.searchsorted(b_group, edges)
    size = len(names) // 3
    marked = np.zeros(len(a_ids) + len(b_ids), np.int64)
    a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    a_last[a_starts[1:] - 1] = b_last[b_starts[1:] - 1] = True
    marked[np.arange(len(a_ids)) + b_starts[a_group]] = a_ids + size * a_last
    marked[np.arange(len(b_ids)) + a_starts[b_group + 1]] = b_ids + 2 * size * b_last
    text = [names[m] for m in marked.tolist()]
    return ["".join(text[start:end])[:-1] for start, end in zip(rows.tolist(), rows[1:].tolist())]


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, a_side: ByteTokens, b_side: PieceTokens):
        self.sides = a_side, b_side
        self.sizes = [np.fromiter(map(len, side.names), np.int64) for side in self.sides]
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.sizes)))]

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """n_a, n_b, n_groups, groups and links of each text."""
        (a_side, b_side), (a_sizes, b_sizes) = self.sides, self.sizes
        a_parts, b_parts = [], []
        for text in texts:
            a, b = (a_side.encode(" " + text), b_side.encode(text)) if text else ([], [])
            if a and not b" " + text.encode() == b"".join([a_side.names[i] for i in a]) == b"".join([b_side.names[i] for i in b]):
                a, b = [], []
            a_parts.append(np.array(a, np.int64))
            b_parts.append(np.array(b, np.int64))
        a_count, b_count = (np.cumsum([0, *map(len, parts)]) for parts in (a_parts, b_parts))
        a_ids, b_ids = np.concatenate(a_parts), np.concatenate(b_parts)
        left, right, group = overlaps(np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids]))
        a_group, b_group = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_group[left], b_group[right] = group, group
        groups = group_texts(a_ids, b_ids, a_group, b_group, a_count + b_count, self.names)
        starts = np.searchsorted(left, a_count) * 8
        closed = np.append(a_group, a_group[-1:] + 1)[a_count] if len(a_group) else a_count
        pairs = (a_ids[left] << 32 | b_ids[right]).astype("<i8").tobytes()
        return [*(pa.array(np.diff(n)) for n in (a_count, b_count, closed)), pa.array(groups, pa.string()),
                pa.array([pairs[s:e] for s, e in zip(starts, starts[1:])], pa.binary())]


@cache
def load_aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(ByteTokens(spec), PieceTokens(model))


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` with n_a, n_b, n_groups, groups and links of both tokenizations of the text after one space.

    ``groups`` lists the ids of both sides between common token ends, as
    ``a1,a2|b1;a3|b2,b3``.  ``links`` holds the id pair of each two overlapping
    tokens, as little-endian 64-bit numbers with a's id in the upper half.
    A null or empty text has no tokens, nor has one that a tokenizer does
    not give back byte by byte.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_tokenizer, encoding="utf-8") as file, open(piece_tokenizer, "rb") as model:
        spec, model = spark.sparkContext.broadcast(file.read()), spark.sparkContext.broadcast(model.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(spec.value, model.value)
        for batch in batches:
            for part in slices(batch, "_text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *aligner.align(part.column("_text").to_pylist())], names=schema.names)

    chosen = docs.select(*keep, F.col(text).alias("_text"))
    schema = chosen.drop("_text").schema
    for name, kind in (("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("groups", "string"), ("links", "binary")):
        schema = schema.add(name, kind)
    return chosen.mapInArrow(align, schema)


def weigh_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """All columns but ``links``, with n_links, n_best and count_sum.

    An id pair counts the rows that hold it.  ``count_sum`` adds up the counts of a
    row's links; ``n_best`` is how many of them have the highest count of
    their a id, ties included.

    Rows lie in pages.  A page lists each of its id pairs once, so only those
    lists are shuffled to be counted, however often a pair occurs.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    others = [c for c in aligned.columns if c != links]
    layout = "row struct<{}>, page long, places binary, pairs array<long>, holders array<long>"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "links", PAGE_BYTES):
                data = part.column("links").to_pylist()
                size = np.array([len(x or b"") // 8 for x in data])
                pairs, places = np.unique(np.frombuffer(b"".join(x or b"" for x in data), "<i8"), return_inverse=True)
                held = np.unique(np.repeat(np.arange(len(data)), size) * len(pairs) + places) % max(1, len(pairs))
                ends, places = np.cumsum(size) * 4, places.astype("<i4").tobytes()
                rest = [None] * (len(data) - 1)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), pa.array(np.full(len(data), page)), pa.array([places[e - 4 * n:e] for n, e in zip(size, ends)], pa.binary()),
                    pa.array([pairs.tolist(), *rest], pa.list_(pa.int64())),
                    pa.array([np.bincount(held, minlength=len(pairs)).tolist(), *rest], pa.list_(pa.int64()))],
                    names=["row", "page", "places", "pairs", "holders"])
                page += 1

    packed = aligned.select(F.struct(*[F.col(c) for c in others]).alias("row"), F.col(links).alias("links"))
    kind = packed.schema["row"].dataType.simpleString()
    pages = materialize(packed.mapInArrow(number, layout.replace("struct<{}>", kind)), "aligned-pages")
    listed = pages.where(F.col("pairs").isNotNull()).select("page", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "x")).select(
        F.col("page").alias("listed_in"), "place", F.col("x.pairs").alias("pair"), F.col("x.holders").alias("holders"))
    counts = materialize(listed.groupBy("pair").agg(F.sum("holders").alias("count")), "pair-counts").withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    def add_up(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(len(pairs) + 1, np.int64), np.zeros(len(pairs) + 1, np.int64)
        place = pairs.column("place").to_numpy()
        count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
        found = [np.frombuffer(x, "<i4") for x in rows.column("places").to_pylist()]
        return pa.table({"row": rows.column("row"), "n_links": pa.array([len(x) for x in found], pa.int64()),
                         "n_best": pa.array([int(best[x].sum()) for x in found], pa.int64()),
                         "count_sum": pa.array([int(count[x].sum()) for x in found], pa.int64())})

    weighed = pages.select("row", "page", "places").groupBy("page").cogroup(
        listed.join(known, "pair").select("listed_in", "place", "count", "best").groupBy("listed_in")).applyInArrow(
        add_up, f"row {kind}, n_links long, n_best long, count_sum long")
    return weighed.select("row.*", "n_links", "n_best", "count_sum")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece vocabulary match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                          os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
