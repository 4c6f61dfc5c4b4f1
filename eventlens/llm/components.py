"""Connected components of a link table, as joins of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node it can reach.

    Each round first ties the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, until every component is a star around
    its smallest node.  A round's links are a table in the shared folder, so a
    lost executor costs no earlier round.  Neighbours are never gathered: only
    the least one is kept for each node, and it is combined before the shuffle.
    Both sides of each join are stored tables, so that Spark can split the tasks
    of a node with very many links.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    down = materialize(down, "links")
    while True:
        both = down.union(down.select("b", "a")).toDF("a", "b")
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "least-neighbours")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        larger = materialize(larger.distinct(), "larger-neighbours")
        least = materialize(larger.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        after = materialize(smaller.select("x.*").where("a <> b").distinct(), "links")
        same = [(r["n"], r["h"]) for r in (t.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
                                           for t in (down, after))]
        down = after
        if same[0] == same[1]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
