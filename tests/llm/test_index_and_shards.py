"""Neighbour search against brute force, and shard limits."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import neighbours, sharding


def test_recall_on_stored_vectors(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).toPandas().sort_values("vec_id")
    vectors, ids = np.stack(table["embedding"]).astype(float), table["vec_id"].to_numpy()
    got = neighbours.embedding_neighbours(spark, sf001).toPandas()
    hits = total = 0
    for query in ids[ids % 50 == 0]:
        score = neighbours.cosines(vectors, vectors[ids == query][0])
        score[ids == query] = -2
        want = ids[np.lexsort((ids, -score))[:5]]
        mine = got[got["query_id"] == query].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and (np.diff(mine["score"]) <= 0).all()
        hits, total = hits + len(set(want) & set(mine["vec_id"])), total + 5
    assert hits / total >= 0.9


def test_every_code_within_the_radius_is_found():
    codes = np.random.default_rng(2).integers(0, 256, (3000, 8), dtype=np.uint8) & 0x3B
    index = neighbours.SubstringIndex(codes)
    for code in codes[:40]:
        for radius in (0, 7, 8, 20):
            want = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius)
            assert index.within(code, radius).tolist() == want.tolist()
            for count in (1, 50, 5000):
                wider = next(r for r in range(radius, 100, 8) if (np.bitwise_count(codes ^ code).sum(axis=1) <= r).sum() >= min(count, 3000))
                want = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= wider)
                assert index.nearest(code, radius, count).tolist() == want.tolist()


def test_ties_odd_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1.0, 0.0]), (1, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [math.nan, 1.0]),
            (7, [None, 1.0]), (8, [math.inf, 1.0]), (None, [1.0, 1.0]), (9, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 1.0), (3, 1.0), (1, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_shards_fit_and_split_only_when_needed(spark, tmp_path):
    rows = [(i % 700, "x" * (i % 90), "clash") for i in range(6000)] + [(1, None, None), (2, "", None), (3, "y" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").select("*", F.lit(1).alias("_more"))
    for limit in (10**7, 20_000, 700):
        got = sharding.assign_shards(docs, ["doc_id"], max_bytes=limit).toPandas()
        assert len(got) == len(rows)
        sizes = got.groupby("shard")["n_bytes"].sum()
        assert (got["shard_bytes"] == got["shard"].map(sizes)).all()
        assert (got["fits"] == (got["shard_bytes"] <= limit)).all()
        assert set(got.loc[~got["fits"], "n_bytes"]) <= {5000}
        names = sorted(sizes.index)
        assert all(not b.startswith(a) for a, b in zip(names, names[1:]))
        for name in names:
            if name:
                assert sizes[[n.startswith(name[:-1]) for n in sizes.index]].sum() > limit
    sharding.write_shards(sharding.assign_shards(docs, ["doc_id"], max_bytes=20_000), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert sharding.assign_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_neighbour_queries_meet_all_rows_without_copies(spark, sf001):
    """Copies of the queries for every block would be gathered for a broadcast, as Spark does not see how many there are."""
    plan = neighbours.embedding_neighbours(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and "explode" not in plan
