"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Rows are sorted and tiled into boxes, and boxes into larger boxes, one tree for
each block of rows.  The corners of a box bound every component, and so the
inner product of an anchor with anything inside.  A best-first queue opens the
box with the highest bound, and drops boxes that lie outside all score
windows or strictly below the scores already found.

A first search finds each anchor's positives, whose scores set the windows of
the second search.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vector_blocks import best_rows, finite, matrix, meetings, padded, products, query_parts, row_parts, store_blocks
from eventlens.llm.vector_blocks import whole_numbers, with_answers
from eventlens.session import materialize, ship_package

ANCHOR_BLOCK_ROWS = 512
ENDLESS = np.iinfo(np.int64).max
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def tiled_order(values: np.ndarray, labels: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Rows by label, and within a label cut into slabs by one component after another until a slab fits a leaf."""
    slabs = np.split(np.argsort(labels, kind="stable"), np.flatnonzero(np.diff(np.sort(labels))) + 1)
    for component in range(values.shape[1]):
        if max(map(len, slabs)) <= leaf_rows:
            break
        left = values.shape[1] - component
        cut = []
        for rows in slabs:
            leaves = -(-len(rows) // leaf_rows)
            pieces = min(leaves, max(2, round(leaves ** (1 / left))))
            cut += np.array_split(rows[np.argsort(values[rows, component], kind="stable")], pieces)
        slabs = cut
    return np.concatenate(slabs)


class BoxTree:
    """Boxes around runs of rows that lie in tiled order, with larger boxes above them."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, labels: np.ndarray, leaf_rows: int, fanout: int = 8):
        self.ids, self.values, self.labels = ids, values.astype(np.int64), labels
        self.leaf_rows, self.fanout = leaf_rows, fanout
        low = high = self.values
        first = last = labels
        self.levels, step = [], leaf_rows
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            first, last = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
            self.levels.append((low, high, first, last))
            step = fanout

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest possible inner product of each anchor with the rows of each box, level by level."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(products(up, low) + products(down, high), products(up, high) + products(down, low)) for low, high, _, _ in self.levels]

    def search(self, anchor: np.ndarray, own_id: int, label: int, same_label: bool, bounds: list[tuple[np.ndarray, np.ndarray]],
               windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ids and scores of its ``count`` highest rows with, or without, the label."""
        floor, ceiling = [low for low, _ in windows], [high for _, high in windows]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)

        def wanted(level: int, box: int) -> bool:
            first, last = self.levels[level][2][box], self.levels[level][3][box]
            if not (first <= label <= last if same_label else first != label or last != label):
                return False
            least, most = bounds[level][0][box], bounds[level][1][box]
            return any(most >= f and least <= c for f, c in zip(floor, ceiling))

        top = len(self.levels) - 1
        queue = [(-bounds[top][1][0], top, 0)]
        while queue:
            _, level, box = heappop(queue)
            if not wanted(level, box):
                continue
            if level:
                for inner in range(box * self.fanout, min((box + 1) * self.fanout, len(self.levels[level - 1][0]))):
                    if wanted(level - 1, inner):
                        heappush(queue, (-bounds[level - 1][1][inner], level - 1, inner))
                continue
            rows = slice(box * self.leaf_rows, (box + 1) * self.leaf_rows)
            ids, scores = self.ids[rows], self.values[rows] @ anchor
            allowed = ((self.labels[rows] == label) == same_label) & (ids != own_id)
            for w, (low, high) in enumerate(zip(floor, ceiling)):
                hit = allowed & (scores >= low) & (scores <= high)
                if hit.any():
                    near, score = np.concatenate([found[w][0], ids[hit]]), np.concatenate([found[w][1], scores[hit]])
                    best = np.lexsort((near, -score))[:count]
                    found[w] = near[best], score[best]
                    if len(best) == count:
                        floor[w] = max(low, int(score[best[-1]]))
        return found


def mine_hard_negatives(table: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, scale: int = 256,
                        block_rows: int = 4096, leaf_rows: int = 128) -> DataFrame:
    """For each anchor and each of its positives, the highest rows of other labels within a window of the positive's score.

    An anchor's positives are the ``positives`` highest other rows of its label.
    A negative scores from ``least_percent`` to ``most_percent`` of the positive's
    score; ``rank`` counts from 1 among those returned.  Scores are inner products
    of the components times ``scale``, rounded down, so they are exact; ties go to
    the smaller id.  Rows without an id or label, and vectors that are null or
    hold a null or non-finite component, take no part.  A shorter vector
    counts as if zeros followed it.  Rows with the anchor's own id are neither its
    positives nor its negatives; an anchor id that repeats is answered for each of
    its rows.  A positive without any negative, and an empty table, give no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        F.col(label).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    if not size["anchors"]:
        return spark.createDataFrame([], RESULT)
    width = max(1, size["width"])
    rows = rows.select("id", "is_anchor", "label", padded(whole_numbers(F.col("vector"), scale), width).alias("vector"))

    def pack(batch: pa.RecordBatch) -> dict:
        values, labels = matrix(batch, "vector", width), np.array(batch.column("label").to_pylist(), object)
        order = tiled_order(values, np.unique(labels, return_inverse=True)[1], leaf_rows)
        return {"ids": batch.column("id").to_numpy()[order].tobytes(), "labels": labels[order].tolist(), "vectors": values[order].tobytes()}

    layout = "ids binary, labels array<string>, vectors binary"
    # The first cuts are made between blocks: by label, then by the first component.
    tiling = ["label", F.col("vector")[0], "id"]
    tiles = rows.select("id", "label", "vector").repartitionByRange(row_parts(size["rows"], block_rows), *tiling).sortWithinPartitions(*tiling)
    trees = store_blocks(tiles, pack, layout, block_rows, "vector-trees")
    anchors = store_blocks(rows.where("is_anchor").select("id", "label", "vector").repartition(query_parts(size["anchors"], ANCHOR_BLOCK_ROWS)), pack,
                           layout, ANCHOR_BLOCK_ROWS, "anchor-blocks").select(
        F.col("block").alias("anchor_block"), F.col("ids").alias("anchor_ids"), F.col("labels").alias("anchor_labels"),
        F.col("vectors").alias("anchor_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                ids, anchor_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["anchor_ids"], np.int64)
                names, labels = np.unique(np.array(row["labels"], object), return_inverse=True)
                codes = {name: code for code, name in enumerate(names)}
                tree = BoxTree(ids, np.frombuffer(row["vectors"], np.int32).reshape(-1, width), labels, leaf_rows)
                vectors = np.frombuffer(row["anchor_vectors"], np.int32).reshape(-1, width).astype(np.int64)
                bounds = tree.bounds(vectors)
                asked: dict[int, list[dict]] = {}
                for p in row["positives"] or []:
                    asked.setdefault(p["at"], []).append(p)
                found = []
                for i in range(len(vectors)) if row["positives"] is None else asked:
                    wanted = asked.get(i, [{"rank": None, "positive_id": None, "score": None}])
                    windows = [(-ENDLESS, ENDLESS) if p["score"] is None else
                               (-(-p["score"] * least_percent // 100), p["score"] * most_percent // 100) for p in wanted]
                    best = tree.search(vectors[i], anchor_ids[i], codes.get(row["anchor_labels"][i], -1), row["positives"] is None,
                                       [(least[i], most[i]) for least, most in bounds], windows,
                                       positives if row["positives"] is None else negatives)
                    found += [(row["anchor_block"], i, int(anchor_ids[i]), p["rank"], p["positive_id"], p["score"], near, score)
                              for p, (nears, scores) in zip(wanted, best) for near, score in zip(nears.tolist(), scores.tolist())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names=fields)

    columns = {"anchor_block": "long", "at": "int", "anchor_id": "long", "positive_rank": "int", "positive_id": "long",
               "positive_score": "long", "vec_id": "long", "score": "long"}
    fields, kinds = list(columns), [pa.int32() if kind == "int" else pa.int64() for kind in columns.values()]

    def meet(anchors: DataFrame) -> DataFrame:
        """What each anchor finds in each tree: positives, or negatives of the positives that come with it."""
        return meetings(trees, anchors).mapInArrow(search, ", ".join(f"{c} {kind}" for c, kind in columns.items()))

    kind = "array<struct<at:int,rank:int,positive_id:long,score:long>>"
    nearest = best_rows(meet(anchors.withColumn("positives", F.lit(None).cast(kind))), ["anchor_block", "at"], positives)
    asked = nearest.groupBy("anchor_block").agg(F.collect_list(F.struct("at", "rank", F.col("vec_id").alias("positive_id"), "score")).alias("positives"))
    asked = materialize(with_answers(anchors, asked, "anchor_block"), "anchor-positives")
    return best_rows(meet(asked), ["anchor_block", "at", "positive_rank"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
