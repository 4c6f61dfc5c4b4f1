"""Windows of a corpus that occur more than once, found piece by piece.

A text is a row of units, bytes or words.  All windows of successive units that
choose the same short run of units, the one with the least hash, form a piece.
Equal windows choose equal runs, so only pieces with a common run have to be
compared, and pieces whose run occurs nowhere else need not leave their task.
Equal pieces are counted first.  Only where different pieces share a run does
their text move; how it is compared is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.columns import as_row, from_row
from eventlens.llm.flat import prefix_hash, range_hash, ranges, slices, sliding_argmin, text_bytes
from eventlens.session import materialize, ship_package

# Bits of the tables that tell tasks which runs may occur elsewhere, and which of
# them in different pieces.  Their size is fixed; a fuller table lets more pieces
# and text through, and changes no result.
FILTER_BITS = 27
BATCH_BYTES = 1_500_000


@dataclass
class Units:
    """Units of several texts: hashes, first and last byte, and each text's first unit."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


Splitter = Callable[[np.ndarray, np.ndarray], Units]
# Takes the pieces' bytes, their offsets, window counts and copies; returns
# which of all their windows repeat, one piece after another: 0 for no, 1 for yes, 2 for yes and a new run.
Comparer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def pieces(units: Units, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Row, first unit, window count, run hash and content hash of each piece."""
    counts = np.maximum(np.diff(units.first) - window + 1, 0)
    starts = ranges(units.first[:-1], counts)
    if not len(starts):
        return starts, starts, starts, units.hashes[:0], units.hashes[:0]
    sums = prefix_hash(units.hashes)
    at = np.arange(len(units.hashes) - gram + 1)
    grams = range_hash(sums, at, at + gram)
    chosen = sliding_argmin(grams, window - gram + 1)[starts]
    row = np.repeat(np.arange(len(counts)), counts)
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
    size = np.diff(np.append(new, len(starts)))
    begin = starts[new]
    return row[new], begin, size, grams[chosen[new]], range_hash(sums, begin, begin + size - 1 + window)


def repeated_runs(docs: DataFrame, split: Splitter, compare: Comparer, window: int, gram: int) -> DataFrame:
    """(_id, _tag, at, runs): units at which repeated windows start, for rows of (_id, _tag, _text).

    ``runs`` holds pairs of 32-bit numbers, the offset from ``at`` and the number
    of successive repeated windows.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def runs_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                *_, grams, content = pieces(split(*text_bytes(part.column("_text"))), window, gram)
                order = np.argsort(grams)
                grams, content = grams[order].view(np.int64), content[order].view(np.int64)
                first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
                if len(first):
                    yield pa.record_batch({"gram": grams[first], "times": np.diff(np.append(first, len(grams))),
                                           "low": np.minimum.reduceat(content, first), "high": np.maximum.reduceat(content, first)})

    bit = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    marked = (docs.select("_text").mapInArrow(runs_seen, "gram long, times long, low long, high long")
              .groupBy("gram").agg(F.sum("times").alias("times"), F.min("low").alias("low"), F.max("high").alias("high")).where("times > 1")
              .select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("bit"), (F.col("low") != F.col("high")).alias("mixed"))
              .groupBy(F.shiftright("bit", 6).alias("word"))
              .agg(F.bit_or(bit).alias("common"), F.bit_or(F.when(F.col("mixed"), bit).otherwise(0)).alias("mixed")).toPandas())
    tables = np.zeros((2, 1 << (FILTER_BITS - 6)), np.uint64)
    tables[:, marked["word"]] = marked[["common", "mixed"]].to_numpy(np.int64).view(np.uint64).T
    shared = spark.sparkContext.broadcast(tables)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for batch in batches:
            for part in slices(batch, "_text"):
                data, offsets = text_bytes(part.column("_text"))
                units = split(data, offsets)
                row, at, size, grams, content = pieces(units, window, gram)
                bit = grams >> np.uint64(64 - FILTER_BITS)
                kept, mixed = (shared.value[:, (bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)) > 0
                row, at, size, grams, content, mixed = (x[kept] for x in (row, at, size, grams, content, mixed))
                low, high = units.starts[at], units.ends[at + size + window - 2]
                text = []
                raw = data.tobytes()
                # A task sends the first of equal pieces with its text and the second one bare; more tell nothing new.
                for key, a, b, needed in zip(content.tolist(), low.tolist(), high.tolist(), mixed.tolist()):
                    copies = sent.get(key, 0)
                    text.append(None if copies > 1 else raw[a:b] if needed and not copies else b"")
                    sent[key] = copies + 1
                if len(sent) > 500_000:
                    sent.clear()
                ids = [part.column(c).take(pa.array(row)) for c in ("_id", "_tag")]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array((at - units.first[row]).astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(grams.view(np.int64)), pa.array(content.view(np.int64)), pa.array(text, pa.binary())], names=schema.names)

    schema = StructType([*docs.select("_id", "_tag").schema]).add("at", "integer").add("size", "integer").add(
        "gram", "long").add("content", "long").add("piece", "binary")
    found = materialize(docs.select("_id", "_tag", "_text").mapInArrow(cut, schema), "pieces")

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, volume = [], 0
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            lengths = np.cumsum(np.diff(text_bytes(batch.column("piece"))[1]))
            done = 0
            # Only whole groups of one run can be compared.
            for edge in np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])).tolist():
                here = int(lengths[edge - 1]) if edge else 0
                before = int(lengths[done - 1]) if done else 0
                new_group = edge > 0 or not waiting or waiting[-1].column("gram")[-1].as_py() != grams[0]
                if new_group and volume + here - before >= BATCH_BYTES:
                    yield from _compared(pa.Table.from_batches([*waiting, batch.slice(done, edge - done)]), compare)
                    waiting, volume, done = [], 0, edge
            if done < batch.num_rows:
                waiting.append(batch.slice(done))
                volume += int(lengths[-1]) - (int(lengths[done - 1]) if done else 0)
        if waiting:
            yield from _compared(pa.Table.from_batches(waiting), compare)

    results = (found.where("piece IS NOT NULL").select("gram", "content", "size", "piece").repartition("gram")
               .sortWithinPartitions("gram", "content", F.desc(F.length("piece"))).mapInArrow(resolve, "gram long, content long, runs binary"))
    return found.select("_id", "_tag", "at", "gram", "content").join(results, ["gram", "content"]).select("_id", "_tag", "at", "runs")


def _compared(table: pa.Table, compare: Comparer) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each distinct piece, for whole groups in order of run and content."""
    table = table.combine_chunks()
    if not table.num_rows:
        return
    gram, content, size = (table.column(c).to_numpy() for c in ("gram", "content", "size"))
    new_group = np.concatenate([[True], gram[1:] != gram[:-1]])
    first = np.flatnonzero(new_group | np.concatenate([[True], content[1:] != content[:-1]]))
    copies = np.diff(np.append(first, len(gram)))
    size = size[first].astype(np.int64)
    again = np.repeat(copies > 1, size).astype(np.int8)
    group = np.cumsum(new_group)[first]
    mixed = np.flatnonzero(np.bincount(group)[group] > 1)
    if len(mixed):
        data, offsets = text_bytes(table.column("piece").take(pa.array(first[mixed])).combine_chunks())
        again[ranges((np.cumsum(size) - size)[mixed], size[mixed])] = compare(data, offsets, size[mixed], copies[mixed])
    # Runs of repeated windows; a blank between pieces keeps them apart.
    begin = np.cumsum(size + 1) - size
    line = np.zeros(int(size.sum()) + len(size) + 1, np.int8)
    line[ranges(begin, size)] = again
    up = np.flatnonzero((line[1:] == 2) | (line[1:] > 0) & (line[:-1] == 0)) + 1
    down = np.flatnonzero((line[:-1] > 0) & (line[1:] != 1)) + 1
    owner = np.searchsorted(begin, up, "right") - 1
    packed = np.stack([up - begin[owner], down - up], axis=1).astype(np.int32).tobytes()
    bounds = np.searchsorted(owner, np.arange(len(size) + 1))
    hit = np.flatnonzero(np.diff(bounds))
    yield pa.record_batch({"gram": gram[first[hit]], "content": content[first[hit]],
                           "runs": pa.array([packed[8 * bounds[i]:8 * bounds[i + 1]] for i in hit], pa.binary())})


def remove_repeats(docs: DataFrame, text: str, doc_id: str, split: Splitter, compare: Comparer, window: int, gram: int,
                   glue: bytes, added: tuple[str, str, str, str]) -> DataFrame:
    """All other columns with the number of units, removed units and removed spans, and the kept units.

    ``added`` names these four columns; earlier columns of the same names are replaced.
    """
    # The tag tells rows apart that share an id but not a text.
    rows = docs.select(as_row(docs, (text,)), F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_tag"),
                       F.col(text).alias("_text"))
    found = repeated_runs(rows.select("_id", "_tag", "_text"), split, compare, window, gram)
    marks = found.groupBy(F.struct("_id", "_tag").alias("_key")).agg(F.collect_list(F.struct("at", "runs")).alias("_runs"))
    joined = (rows.select("row", F.struct("_id", "_tag").alias("_key"), "_text").join(marks.hint("shuffle_hash"), "_key", "left")
              .select("row", "_text", "_runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                data, offsets = text_bytes(part.column("_text"))
                units = split(data, offsets)
                edges = np.zeros(len(units.hashes) + 1, np.int64)
                marks = part.column("_runs")
                lists, inner = marks.value_lengths().fill_null(0).to_numpy(), marks.flatten()
                if len(inner):
                    runs = [np.frombuffer(x, np.int32).reshape(-1, 2) for x in inner.field("runs").to_pylist()]
                    base = np.repeat(units.first[:-1], lists) + inner.field("at").to_numpy()
                    begin = np.concatenate(runs).astype(np.int64)
                    size = begin[:, 1] + window - 1
                    begin = begin[:, 0] + np.repeat(base, [len(x) for x in runs])
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + size, -1)
                gone = np.cumsum(edges)[:-1] > 0
                new = gone.copy()
                new[1:] &= ~gone[:-1]
                heads = units.first[:-1][np.diff(units.first) > 0]
                new[heads] = gone[heads]
                count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[units.first])
                kept = []
                raw = data.tobytes()
                for r, removed in enumerate(count(gone).tolist()):
                    a, b = units.first[r], units.first[r + 1]
                    if not glue and not removed:
                        kept.append(raw[offsets[r]:offsets[r + 1]])
                    elif not glue:
                        kept.append(data[a:b][~gone[a:b]].tobytes())
                    elif not removed:
                        kept.append(glue.join(raw[offsets[r]:offsets[r + 1]].split()))
                    else:
                        left = np.flatnonzero(~gone[a:b]) + a
                        kept.append(glue.join([raw[s:e] for s, e in zip(units.starts[left].tolist(), units.ends[left].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(np.diff(units.first)), pa.array(count(gone)),
                     pa.array(count(new)), pa.array(kept, pa.binary())], names=schema.names)

    schema = StructType([*joined.select("row").schema])
    for name, kind in zip(added, ("long", "long", "long", "binary")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(remove, schema).select(*from_row([c for c in docs.columns if c != text and c not in added]), *added)
