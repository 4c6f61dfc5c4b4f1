"""Whole-number vectors in blocks, and the meetings of query blocks with row blocks.

Searches that compare a set of queries with every row work block by block.
Every query block meets every row block, and each pair is one piece of work of
bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import materialize

# Scaled components stay within this bound, so that products of vectors with up to 2,000 components fit 64 bits.
COMPONENT_LIMIT = 2**26
# Blocks are stored in no more parts than these.  Every part of the rows meets every part of the queries in a task of its
# own, so parts in proportion to the rows would give the driver tasks by the square of the rows.
ROW_PARTS, QUERY_PARTS = 256, 8


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, and held within COMPONENT_LIMIT."""
    bound = F.lit(float(COMPONENT_LIMIT))
    return F.transform(vector, lambda x: F.floor(F.greatest(-bound, F.least(bound, x * scale))).cast("int"))


def padded(vector: Column, width: int) -> Column:
    """The vector with zeros at its end up to ``width`` components."""
    return F.concat(vector, F.array_repeat(F.lit(0), F.lit(width) - F.size(vector)))


def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, width)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, exact in 64 bits."""
    reach = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if reach < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left.astype(np.int64) @ right.T.astype(np.int64)


def row_parts(count: int, block_rows: int) -> int:
    """Number of partitions in which to store the blocks of ``count`` rows."""
    return max(1, min(ROW_PARTS, -(-count // block_rows)))


def query_parts(count: int, block_rows: int) -> int:
    """Number of partitions in which to store the blocks of ``count`` queries."""
    return max(1, min(QUERY_PARTS, -(-count // block_rows)))


def store_blocks(rows: DataFrame, pack: Callable[[pa.RecordBatch], dict], schema: str, block_rows: int, purpose: str) -> DataFrame:
    """A stored table of blocks of at most ``block_rows`` rows, each with a number ``block``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                yield pa.record_batch({name: [value] for name, value in pack(batch.slice(at, block_rows)).items()})

    return materialize(rows.mapInArrow(cut, schema).withColumn("block", F.monotonically_increasing_id()), purpose)


def meetings(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Each row block with each query block; both are stored tables.

    A task reads one partition of either table, so no copies of the queries are
    shuffled, or gathered for a broadcast.
    """
    return blocks.crossJoin(queries.hint("shuffle_replicate_nl"))


def with_answers(queries: DataFrame, answers: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Query blocks with what an earlier search found for them, one row of ``answers`` for each block.

    Both sides grow with the queries, so neither is gathered in the driver for a broadcast.
    """
    return queries.join(answers.hint("merge"), key, how).repartition(QUERY_PARTS)


def best_rows(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores of each key with their ``rank``; ties go to the smaller vec_id.

    Spark cuts each key's rows to that number before the shuffle as well.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def top_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best entries of each group, in order; ties go to the smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]
