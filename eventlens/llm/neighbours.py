"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: a rotation learned on a bounded sample spreads
their variance evenly over the code's bits.  A code is split into substrings,
each with an index of its own.  Two codes within a Hamming radius differ in
some substring by no more than the radius divided by the number of substrings,
so probing the near values of each substring retrieves every code within the
radius.  Those are ranked by the exact cosine of the original vectors.

The index lies in blocks of rows.  Blocks of queries meet blocks of the index,
and each meeting returns only its nearest rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.vector_blocks import best_rows, meetings, query_parts, row_parts, store_blocks
from eventlens.session import ship_package

SUBSTRING_BITS = 8


@dataclass
class BinaryCoder:
    """Codes are the signs of the centred vectors times ``rotation``."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes, one byte for each substring."""
        return np.packbits(unit(vectors) @ self.rotation > self.centre @ self.rotation, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query, summed alike for equal rows."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def learn_coder(sample: np.ndarray, neighbours: int, recall: float, bits: int = 64, rounds: int = 30) -> BinaryCoder:
    """Learn the rotation, and the radius that holds the wanted share of true neighbours in the sample.

    Neighbours in a sample are farther away than in the whole table, so the
    radius is on the safe side.
    """
    data = unit(sample)
    centre = data.mean(axis=0)
    centred = data - centre
    rng = np.random.default_rng(0)
    # With more bits than dimensions, several rotations stand side by side.
    width = data.shape[1]
    rotations = []
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(centred @ turn > 0, 1.0, -1.0).T @ centred)
            turn = (left @ right).T
        rotations.append(turn)
    coder = BinaryCoder(centre, np.concatenate(rotations, axis=1)[:, :bits], bits)
    codes = coder.codes(sample)
    distances = []
    for i in rng.permutation(len(sample))[:500]:
        near = data @ data[i]
        near[i] = -np.inf
        best = np.argsort(-near)[:min(neighbours, len(near) - 1)]
        distances += np.bitwise_count(codes[best] ^ codes[i]).sum(axis=1).tolist()
    if distances:
        coder.radius = int(np.quantile(distances, recall, method="higher"))
    return coder


class SubstringIndex:
    """For each substring of the codes, the rows in order of its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(codes.T, self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        values = np.arange(256, dtype=np.uint8)
        for value, rows, bounds in zip(code, self.rows, self.bounds):
            for near in np.flatnonzero(np.bitwise_count(values ^ value) <= radius // len(code)):
                found[rows[bounds[near]:bounds[near + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


    def nearest(self, code: np.ndarray, radius: int, count: int) -> np.ndarray:
        """All rows within the radius, or within the next wider one that holds at least ``count`` rows.

        A radius grows by one bit for each substring, which are the steps at which more values are probed.
        """
        rows = self.within(code, radius)
        while len(rows) < min(count, len(self.codes)):
            radius += len(code)
            rows = self.within(code, radius)
        return rows


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & \
        F.exists(vector, lambda x: x != 0)


def _pack(rows: pa.RecordBatch) -> dict:
    return {"ids": rows.column("id").to_numpy().tobytes(), "vectors": rows.column("vector").flatten().to_numpy().tobytes()}


def nearest_neighbours(table: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", neighbours: int = 5,
                       recall: float = 0.97, sample_rows: int = 5000, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows by cosine, for each row chosen by ``is_query``.

    The coder is learned from about ``sample_rows`` rows; every row is indexed.
    Ties go to the smaller id.  Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do rows with a null id.  All vectors
    must have the same length; rows of another length than the most common one
    are left out.  A row id is expected once; rows that repeat it are
    neighbours of other rows, but not of each other.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("count"), F.count_if("is_query").alias("queries")).orderBy(
        F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == width["width"])
    share = min(1.0, sample_rows / width["count"])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").distinct().toPandas()["vector"]
    if len(sample) < 2:
        sample = pd.Series([np.eye(1, width["width"])[0], -np.eye(1, width["width"])[0]])
    coder = spark.sparkContext.broadcast(learn_coder(np.stack(sample), neighbours, recall))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder_here = coder.value
        last, index = None, None
        for batch in batches:
            for r in range(batch.num_rows):
                block, ids, vectors, query_ids, query_vectors = (batch.column(i)[r].as_py() for i in range(5))
                if block != last:
                    ids, vectors = np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, width["width"])
                    last, index, kept = block, SubstringIndex(coder_here.codes(vectors)), (ids, vectors)
                ids, vectors = kept
                query_ids, query_vectors = np.frombuffer(query_ids, np.int64), np.frombuffer(query_vectors).reshape(-1, width["width"])
                found = []
                for query, own, code in zip(query_ids, query_vectors, coder_here.codes(query_vectors)):
                    near = index.nearest(code, coder_here.radius, neighbours + int((ids == query).sum()))
                    near = near[ids[near] != query]
                    score = cosines(vectors[near], own)
                    best = np.lexsort((ids[near], -score))[:neighbours]
                    found.append((np.full(len(best), query), ids[near][best], score[best]))
                yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def stored(some: DataFrame, parts: int, purpose: str) -> DataFrame:
        return store_blocks(some.select("id", "vector").repartition(parts), _pack, "ids binary, vectors binary", block_rows, purpose)

    index = stored(rows, row_parts(width["count"], block_rows), "vector-blocks")
    asked = stored(rows.where("is_query"), query_parts(width["queries"], block_rows), "query-blocks")
    found = meetings(index.select("block", "ids", "vectors"), asked.select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))).mapInArrow(search, "query_id long, vec_id long, score double")
    return best_rows(found, ["query_id"], neighbours).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector id."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
