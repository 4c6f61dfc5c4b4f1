"""Exact top-k inner products in three phases with one uniform threshold.

The components of all vectors are divided among several lists; each list knows
only its own part of every score.

1. Gather: each list sends its best partial scores.  Their whole scores give
   a cutoff for each query: its k-th best row scores at least that much.
2. Collect: a row that reaches the cutoff has, in at least one of m lists, a
   part of a m-th of it or more.  Each list gets the cutoffs and sends all such
   entries.
3. Resolve: entries that may still reach the cutoff get their missing parts,
   and the best k of them are exact.

The lists are stored block by block.  Where a block of queries meets a block of
rows, all lists send their entries for this pair, and these are resolved on
the spot.  Only each query's best rows and its cutoff are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.vector_blocks import best_rows, finite, matrix, meetings, padded, products, query_parts, row_parts, store_blocks
from eventlens.llm.vector_blocks import top_of_each, whole_numbers, with_answers
from eventlens.session import materialize, ship_package

LOWEST = np.iinfo(np.int64).min
QUERY_BLOCK_ROWS = 512
RESULT = "query_id long, rank int, vec_id long, score long"


def partial_entries(query_ids: np.ndarray, query_part: np.ndarray, ids: np.ndarray, part: np.ndarray, count: int,
                    thresholds: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (query, row, partial score) of one list: the best ``count`` of each query, or all from its threshold on."""
    scores = products(query_part, part)
    allowed = query_ids[:, None] != ids
    if thresholds is None:
        if scores.shape[1] > count:
            best = np.argpartition(-np.where(allowed, scores, LOWEST + 1), count - 1, axis=1)[:, :count]
            chosen = np.zeros(scores.shape, bool)
            np.put_along_axis(chosen, best, True, axis=1)
            allowed &= chosen
    else:
        allowed &= scores >= thresholds[:, None]
    query, row = np.nonzero(allowed)
    return query.astype(np.int32), row.astype(np.int32), scores[query, row]


def resolve(entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]], queries: list[np.ndarray], rows: list[np.ndarray],
            cutoffs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole scores (query, row, score) of all entries that may reach the cutoff of their query."""
    width = len(rows[0])
    key = np.concatenate([q.astype(np.int64) * width + r for q, r, _ in entries])
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    seen = np.diff(np.append(starts, len(key)))
    score = np.add.reduceat(np.concatenate([s for _, _, s in entries])[order], starts)
    query, row = np.divmod(key[order][starts], width)
    missing = len(queries) - seen
    if cutoffs is not None:
        # A list that did not send an entry holds less than the threshold for it.
        cutoff = cutoffs[query]
        open_ = (missing == 0) | (cutoff == LOWEST) | (score + missing * (-(-cutoff // len(queries)) - 1) >= cutoff)
        query, row, score, missing = query[open_], row[open_], score[open_], missing[open_]
    todo = np.flatnonzero(missing)
    for at in range(0, len(todo), 1 << 15):
        some = todo[at:at + (1 << 15)]
        score[some] = sum(np.einsum("ij,ij->i", q[query[some]].astype(np.int64), r[row[some]].astype(np.int64))
                          for q, r in zip(queries, rows))
    return query, row, score


def highest_products(table: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", count: int = 5,
                     scale: int = 256, lists: int = 2, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the rows with the highest inner products, for each row chosen by ``is_query``.

    Components are multiplied by ``scale`` and rounded down first, so scores are
    whole numbers and exact.  Ties go to the smaller id.  Rows without an id,
    and vectors that are null or hold a null or non-finite component, take no
    part.  A shorter vector counts as if zeros followed it.  Rows with the
    query's own id are not among its results; any other id that repeats
    may stand there once for each of its rows, and a repeated query is answered
    for each of its rows.  An empty table gives no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("id").isNotNull() & finite(F.col("vector")))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    if not size["queries"]:
        return spark.createDataFrame([], RESULT)
    width = max(1, size["width"])
    parts = np.array_split(np.arange(width), min(lists, width))
    rows = rows.select("id", "is_query", padded(whole_numbers(F.col("vector"), scale), width).alias("vector"))

    def pack(batch: pa.RecordBatch) -> dict:
        values = matrix(batch, "vector", width)
        return {"ids": batch.column("id").to_numpy().tobytes(), "parts": [np.ascontiguousarray(values[:, p]).tobytes() for p in parts]}

    layout = "ids binary, parts array<binary>"
    blocks = store_blocks(rows.select("id", "vector").repartition(row_parts(size["rows"], block_rows)), pack, layout, block_rows, "vector-blocks")
    queries = store_blocks(rows.where("is_query").select("id", "vector").repartition(query_parts(size["queries"], QUERY_BLOCK_ROWS)), pack, layout,
                           QUERY_BLOCK_ROWS, "query-blocks").select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts"))

    def ints(data: bytes, columns: np.ndarray) -> np.ndarray:
        return np.frombuffer(data, np.int32).reshape(-1, len(columns))

    def dense(cutoffs: list[dict], size: int) -> np.ndarray:
        found = np.full(size, LOWEST)
        for c in cutoffs:
            found[c["at"]] = c["score"]
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                asked, held = ([ints(d, p) for d, p in zip(row[name], parts)] for name in ("query_parts", "parts"))
                cutoffs = thresholds = None
                if row["cutoffs"] is not None:
                    cutoffs = dense(row["cutoffs"], len(query_ids))
                    thresholds = np.where(cutoffs == LOWEST, LOWEST, -(-cutoffs // len(parts)))
                entries = [partial_entries(query_ids, q, ids, r, count, thresholds) for q, r in zip(asked, held)]
                if not sum(len(q) for q, _, _ in entries):
                    continue
                query, found, score = resolve(entries, asked, held, cutoffs)
                best = top_of_each(query, score, ids[found], count)
                yield pa.record_batch({"query_block": np.full(len(best), row["query_block"]), "at": query[best].astype(np.int32),
                                       "query_id": query_ids[query[best]], "vec_id": ids[found[best]], "score": score[best]})

    def phase(queries: DataFrame) -> DataFrame:
        """Whole scores of the entries that the lists send: the best ones, or all that the cutoffs ask for."""
        whole = meetings(blocks, queries).mapInArrow(search, "query_block long, at int, query_id long, vec_id long, score long")
        return best_rows(whole, ["query_block", "at"], count)

    no_cutoff = F.lit(None).cast("array<struct<at:int,score:long>>")
    cutoffs = phase(queries.withColumn("cutoffs", no_cutoff)).where(F.col("rank") == count).groupBy("query_block").agg(
        F.collect_list(F.struct("at", "score")).alias("cutoffs"))
    asked = materialize(with_answers(queries, cutoffs, "query_block", "left").withColumn(
        "cutoffs", F.coalesce("cutoffs", F.array().cast("array<struct<at:int,score:long>>"))), "query-cutoffs")
    return phase(asked).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector id with all other vectors."""
    return highest_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
