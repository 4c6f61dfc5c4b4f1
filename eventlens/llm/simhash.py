"""Near-duplicate groups by SimHash fingerprints and a Gray-ordered index.

Fingerprints within three bits of each other agree in at least one of four
16-bit blocks, so each block's value names a group in which to search.  A crowded
group is split once more, by four parts of the other 48 bits.  Inside a group
the fingerprints are sorted by Gray rank, which puts similar ones side by side.  Upper nodes hold the bits that all fingerprints below them share; a
search adds up differences on the way down and drops a whole node as soon as
they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import smallest_reachable
from eventlens.llm.flat import group_starts, ranges, slices, text_bytes, whole_groups
from eventlens.session import materialize, ship_package

FANOUT = 8
SEARCH_PAIRS = 2_000_000
# A block value with more fingerprints than this is split by the other bits.
CROWDED = 50_000
# Fingerprints that a task searches at once, rounded up to whole groups.
SEARCH_ROWS = 200_000


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], edges[:-1]])
    size = min(shingle_words, len(words))
    begin, end = starts[:len(words) - size + 1].tolist(), (edges[size - 1:] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    bits = np.zeros(64, np.int64)
    for at in range(0, len(begin), 65536):
        values = np.array([hashed(joined[a:b], seed) for a, b in zip(begin[at:at + 65536], end[at:at + 65536])], np.uint64)
        bits += np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(begin), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle_words: int = 3,
                 seed: int = 42) -> DataFrame:
    """The columns in ``keep`` with the fingerprint as a signed 64-bit number; a null text has fingerprint 0."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                data, offsets = text_bytes(part.column("_text"))
                data = data.tobytes()
                found = np.array([fingerprint(data[a:b], shingle_words, seed) for a, b in zip(offsets, offsets[1:])], np.uint64)
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found.view(np.int64))], names=[*keep, "fingerprint"])

    chosen = docs.select(*keep, F.col(text).alias("_text"))
    return chosen.mapInArrow(compute, chosen.drop("_text").schema.add("fingerprint", "long"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_roots(group: np.ndarray, codes: np.ndarray, node: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the least node that it reaches inside its group over links of at most ``max_bits`` bits.

    The rows must be ordered by group and, inside a group, by Gray rank.
    """
    # Levels from the leaves up: first child, shared bits and pattern of each node.
    levels, owner, every, some = [], group, codes, codes
    while True:
        levels.append((owner, every, ~(every ^ some)))
        heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sizes = np.diff(np.append(heads, len(owner)))
        if sizes.max() == 1:
            break
        first = ranges(np.zeros(len(heads), np.int64), -(-sizes // FANOUT)) * FANOUT + np.repeat(heads, -(-sizes // FANOUT))
        levels[-1] += (first, np.append(first[1:], len(owner)))
        owner, every, some = owner[first], np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
    roots = np.arange(len(codes))
    top = np.searchsorted(levels[-1][0], group)
    step = max(1, SEARCH_PAIRS // FANOUT**2)
    pending = [(len(levels) - 1, np.arange(a, min(a + step, len(codes))), None, None) for a in range(0, len(codes), step)]
    while pending:
        depth, query, at, spent = pending.pop()
        if at is None:
            at, spent = top[query], np.zeros(len(query), np.int64)
            above = np.zeros(len(query), np.uint64)
        else:
            at, above = at
        if len(query) > SEARCH_PAIRS:
            half = len(query) // 2
            pending += [(depth, query[:half], (at[:half], above[:half]), spent[:half]), (depth, query[half:], (at[half:], above[half:]), spent[half:])]
            continue
        _, pattern, shared = levels[depth][:3]
        # Bits that an upper node shares were counted there.
        spent = spent + np.bitwise_count((codes[query] ^ pattern[at]) & shared[at] & ~above)
        near = spent <= max_bits
        query, at, spent = query[near], at[near], spent[near]
        if depth:
            first, last = levels[depth - 1][3:]
            counts = last[at] - first[at]
            pending.append((depth - 1, np.repeat(query, counts),
                            (ranges(first[at], counts), np.repeat(shared[at], counts)), np.repeat(spent, counts)))
        else:
            roots = tie(roots, query, at)
    least = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(least, roots, node)
    return least[roots]


def tie(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair; every row then names the first row of its set."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def equal_bit_groups(nodes: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """(block, value, part, rest, fingerprint): groups in which any two fingerprints within ``max_bits`` bits meet.

    One more block than bits may differ is cut from the 64 bits, so one block
    agrees.  If over ``crowded`` fingerprints share its value, the remaining bits are
    cut in the same way, and one of those parts agrees as well.
    """
    def bits(code: Column, a: int, b: int) -> Column:
        return code if b - a == 64 else F.shiftrightunsigned(code, a).bitwiseAND((1 << (b - a)) - 1)

    def edges(width: int) -> list[tuple[int, int]]:
        ends = [round(i * width / (max_bits + 1)) for i in range(max_bits + 2)]
        return list(zip(ends, ends[1:]))

    code, keys = F.col("fingerprint"), []
    for i, (a, b) in enumerate(edges(64)):
        others = bits(code, 0, a)
        if b < 64:
            others = others.bitwiseOR(F.shiftleft(F.shiftrightunsigned(code, b), a))
        parts = F.array(*[F.struct(F.lit(j).alias("part"), bits(others, c, d).alias("rest")) for j, (c, d) in enumerate(edges(64 - (b - a)))])
        keys.append(F.struct(F.lit(i).alias("block"), bits(code, a, b).alias("value"), parts.alias("parts")))
    cells = nodes.select(F.explode(F.array(*keys)).alias("key"), "fingerprint").select("key.*", "fingerprint")
    # Stored, so that Spark knows its size: few values are crowded.
    full = materialize(cells.groupBy("block", "value").count().where(F.col("count") > crowded).select("block", "value", F.lit(True).alias("full")),
                       "crowded-blocks")
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("rest")))
    return cells.join(full, ["block", "value"], "left").select(
        "block", "value", F.inline(F.when(F.col("full"), F.col("parts")).otherwise(whole)), "fingerprint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = 3, seed: int = 42, crowded: int = CROWDED) -> DataFrame:
    """Each row's doc_id, fingerprint and component_id, the smallest doc_id of its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and groups are the connected components.  Equal fingerprints meet first, so
    thousands of copies count once in the search.  Documents without words all
    have fingerprint 0 and form one group.  Ids may be numbers or text.  A row with
    a null doc_id links others like any row but never names a group; a
    group of such rows alone has a null component_id.
    """
    spark = docs.sparkSession
    found = materialize(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                     shingle_words=shingle_words, seed=seed), "fingerprints")
    nodes = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    ship_package(spark)
    keys = ["block", "value", "part", "rest"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, SEARCH_ROWS):
            node = table.column("fingerprint").to_numpy()
            code = node.view(np.uint64)
            group = np.cumsum(group_starts(table, keys)) - 1
            order = np.lexsort((gray_rank(code), group))
            code, node = code[order], node[order]
            root = linked_roots(group, code, node, max_bits)
            linked = root != node
            yield pa.record_batch({"a": node[linked], "b": root[linked]})

    links = (equal_bit_groups(nodes.select("fingerprint"), max_bits, crowded).repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(search, "a long, b long"))
    labels = smallest_reachable(links).withColumnRenamed("node", "fingerprint")
    groups = materialize(nodes.join(labels, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-roots")
    named = groups.join(groups.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("fingerprint", "component_id")
    # Stored first: Spark splits the tasks of a very common fingerprint only if both sides of the join are plain shuffles.
    return found.join(materialize(named, "fingerprint-groups"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
