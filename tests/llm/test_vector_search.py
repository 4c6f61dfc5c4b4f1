"""Exact product search and hard negatives against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import exact_top_k, hard_negatives, neighbours, vector_blocks

SCHEMA = "vec_id long, embedding array<double>, label string, block string, rank string, score string"


def made_up_vectors(seed: int, rows: int, width: int, levels: int):
    """Vectors made up for the test, with many ties, one very common vector and a few odd ones."""
    rng = random.Random(seed)
    common = [rng.randint(-levels, levels) / 8 for _ in range(width)]
    found = [(i, common if i % 3 == 0 else [rng.randint(-levels, levels) / 8 for _ in range(width)], f"l{rng.randint(0, 3)}") for i in range(rows)]
    odd = [(None, common, "l1"), (rows, None, "l1"), (rows + 1, [math.nan] * width, "l1"), (rows + 2, [math.inf] * width, "l1"),
           (rows + 3, [None] * width, "l1"), (rows + 4, [0.0] * width, "l2"), (rows + 5, [-3.7] * width, None)]
    return found + odd


def usable(rows):
    return [(i, np.array([math.floor(256 * x) for x in v], object), label) for i, v, label in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]


def table_of(spark, rows):
    return spark.createDataFrame([(*r, "clash", None, "x") for r in rows], SCHEMA)


@pytest.mark.parametrize("seed,width,levels,block_rows,lists", [(1, 9, 3, 64, 2), (2, 5, 900, 100, 3), (3, 1, 2, 4096, 2), (4, 6, 10**6, 50, 2)])
def test_highest_products_equal_brute_force(spark, seed, width, levels, block_rows, lists):
    rows = made_up_vectors(seed, 300, width, levels)
    got = exact_top_k.highest_products(table_of(spark, rows), F.col("vec_id") % 50 == 0, lists=lists, block_rows=block_rows)
    want = []
    good = usable(rows)
    for i, v, _ in good:
        if i % 50 == 0:
            best = sorted((-int((v * w).sum()), j) for j, w, _ in good if j != i)[:5]
            want += [(i, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_rows_repeated_ids_and_unequal_lengths(spark):
    rows = [(0, [1.0, 1.0], "a"), (0, [5.0], "a"), (7, [2.0], "a"), (7, [2.0], "a"), (8, [], "a")]
    got = exact_top_k.highest_products(table_of(spark, rows), F.col("vec_id") == 0, scale=1).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 7, 2), (0, 1, 7, 10), (0, 2, 7, 2), (0, 2, 7, 10), (0, 3, 8, 0), (0, 3, 8, 0)]
    assert exact_top_k.highest_products(table_of(spark, rows).limit(0), F.lit(True)).count() == 0
    assert exact_top_k.highest_products(table_of(spark, rows), F.lit(None)).count() == 0


@pytest.mark.parametrize("seed,width,levels,block_rows,leaf_rows", [(1, 9, 3, 64, 8), (2, 2, 900, 4096, 16), (3, 1, 2, 100, 5), (4, 6, 10**6, 50, 128)])
def test_hard_negatives_equal_brute_force(spark, seed, width, levels, block_rows, leaf_rows):
    rows = made_up_vectors(seed, 300, width, levels)
    got = hard_negatives.mine_hard_negatives(table_of(spark, rows), F.col("vec_id") % 50 == 0, block_rows=block_rows, leaf_rows=leaf_rows)
    want = []
    good = [r for r in usable(rows) if r[2] is not None]
    for i, v, label in good:
        if i % 50 == 0:
            scored = sorted((-int((v * w).sum()), j, other == label) for j, w, other in good if j != i)
            for s, positive, _ in [x for x in scored if x[2]][:5]:
                near = [(n, j) for n, j, same in scored if not same and -50 * s <= -100 * n <= -95 * s][:3]
                want += [(i, positive, rank, j, -s, -n) for rank, (n, j) in enumerate(near, 1)]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_of_tables_without_pairs(spark):
    rows = [(0, [1.0], "a"), (0, [1.0], "a"), (1, [1.0], None), (2, [1.0, 2.0], "b")]
    table = table_of(spark, rows)
    for part in (table, table.limit(0)):
        assert hard_negatives.mine_hard_negatives(part, F.col("vec_id") == 0).count() == 0


def meets_without_copies(found):
    """Copies of the queries for every block would be gathered for a broadcast, as Spark does not see how many there are."""
    plan = found._jdf.queryExecution().sparkPlan().toString()
    return "CartesianProduct" in plan and "explode" not in plan


def test_anchors_meet_all_rows_without_copies(spark):
    rows = made_up_vectors(5, 60, 4, 3)
    assert meets_without_copies(hard_negatives.mine_hard_negatives(table_of(spark, rows), F.col("vec_id") % 5 == 0, block_rows=20))


def test_product_queries_meet_all_rows_without_copies(spark):
    rows = made_up_vectors(6, 60, 4, 3)
    assert meets_without_copies(exact_top_k.highest_products(table_of(spark, rows), F.col("vec_id") % 5 == 0, block_rows=20))


@pytest.mark.parametrize("search", [hard_negatives.mine_hard_negatives, exact_top_k.highest_products, neighbours.nearest_neighbours])
def test_stored_parts_do_not_grow_with_the_rows(spark, monkeypatch, search):
    """Each pair of parts is a task that the driver keeps, so more blocks must not mean more parts."""
    monkeypatch.setattr(vector_blocks, "ROW_PARTS", 3, raising=False)
    monkeypatch.setattr(vector_blocks, "QUERY_PARTS", 2, raising=False)
    table = table_of(spark, made_up_vectors(7, 120, 4, 3))
    found = search(table, F.col("vec_id") % 5 == 0, block_rows=10)
    assert len(found.inputFiles()) <= 3 + 2
    if search is not neighbours.nearest_neighbours:
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, search(table, F.col("vec_id") % 5 == 0).collect()))


def test_entries_of_the_lists_are_resolved_where_blocks_meet(spark):
    found = exact_top_k.highest_products(table_of(spark, made_up_vectors(8, 60, 4, 3)), F.col("vec_id") % 5 == 0, block_rows=20)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("CartesianProduct") == 1


def test_answers_are_not_gathered_for_a_broadcast(spark):
    queries, answers = spark.createDataFrame([(1, "a"), (2, "b")], "block long, name string"), spark.createDataFrame([(1, 5)], "block long, score int")
    found = vector_blocks.with_answers(queries, answers, "block", "left")
    assert "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, "a", 5), (2, "b", None)]
