"""Numpy views of whole Arrow text batches, and hashes of any range in them.

Python operators of this package never loop over characters.  A slice of a
batch is one flat byte array with row offsets; words are found with one table
lookup per byte, and the hash of any range comes from one prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the polynomial hash, invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 2_000_000
SLICE_ROWS = 8192

_up = np.ones(1, np.uint64)
_down = np.ones(1, np.uint64)
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices of at most ``limit`` text bytes and SLICE_ROWS rows.

    A row longer than the limit is a slice of its own, so that work arrays
    stay small whatever number of rows Arrow puts into a batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first, before = 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        last = min(last, first + SLICE_ROWS)
        yield batch.slice(first, last - first)
        first, before = last, int(ends[last - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the row offsets; a null row is empty."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(kind)
    if column.null_count:
        column = pc.fill_null(column, b"" if kind == pa.large_binary() else "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def char_table(pattern: str) -> np.ndarray:
    """Which byte values a one-character ASCII class accepts; bytes of longer code points are accepted."""
    import re

    table = np.ones(256, bool)
    table[:128] = [bool(re.fullmatch(pattern, chr(c))) for c in range(128)]
    return table


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each maximal run of accepted bytes, and each row's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    start = inside[1:-1] & ~inside[:-2]
    start[cuts] = inside[1:-1][cuts]
    end = inside[1:-1] & ~inside[2:]
    end[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _up, _down
    if len(_up) < n:
        size = max(n, 1 << 16)
        for name, factor in (("_up", BASE), ("_down", pow(BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _up, _down


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums over 64-bit codes, for ``range_hash``."""
    up, _ = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], dtype=np.uint64, out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of codes: equal ranges hash alike wherever they stand."""
    _, down = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value in each run of ``width`` values; the first one wins a tie.

    The upper halves of the values are compared, so that equal runs choose
    the same place wherever they stand.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    keys = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    keys[:len(values)] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of several ranges, one after another."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """True for each row whose number keys differ from those of the row before, and for the first row."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Join sorted batches to tables of at least ``rows`` rows, the last one aside, that never cut a group of equal keys."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) > rows:
            table = pa.Table.from_batches(waiting)
            last = int(np.flatnonzero(group_starts(table, keys))[-1])
            if last:
                yield table.slice(0, last)
                waiting = table.slice(last).combine_chunks().to_batches()
    if sum(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting)
