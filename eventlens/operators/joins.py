"""Equi-join of two keyed feeds over their whole history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_feeds(left: DataFrame, right: DataFrame, key: str = "key", ts: str = "ts_ms",
               hot_keys: Sequence[str] = (), salts: int = 16) -> DataFrame:
    """Every pair of a left row and a right row with equal key.

    Output rows are ``(key, left_ts, right_ts)``; the result is a multiset,
    so a key with ``a`` rows on the left and ``b`` on the right gives ``a*b``
    rows.  Both sides are projected to two columns before the shuffle.

    In batch, adaptive execution splits a join partition that a hot key
    overloads.  Streams have no such splitting, so keys listed in
    ``hot_keys`` are salted exactly: each of their left rows goes to one of
    ``salts`` sub-keys (from a hash of the row) and each of their right rows
    is copied to all of them.  Every left-right pair still meets exactly
    once, while the key's work and join state spread over ``salts`` tasks.
    The listed keys form a fixed, caller-given set, so the copies are bounded
    by ``salts`` times that key's right rows.
    """
    lhs = left.select(F.col(key), F.col(ts).alias("left_ts"))
    rhs = right.select(F.col(key), F.col(ts).alias("right_ts"))
    if not hot_keys:
        return lhs.join(rhs, key, "inner").select(key, "left_ts", "right_ts")
    hot = F.col(key).isin(list(hot_keys))
    lhs = lhs.withColumn("_salt", F.when(
        hot, F.pmod(F.xxhash64(key, "left_ts"), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int"))
    rhs = rhs.withColumn("_salt", F.explode(F.when(
        hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return lhs.join(rhs, [key, "_salt"], "inner").select(key, "left_ts", "right_ts")


def reconcile_feeds(left: DataFrame, right: DataFrame, key: str = "key", ts: str = "ts_ms") -> DataFrame:
    """One row per key of either feed: its rows and first time on each side, and how long the right side took.

    Both feeds are counted in one aggregation over their union, which combines
    rows before the shuffle, so a key with very many rows costs no more than others.
    """
    both = left.select(F.col(key), F.lit(True).alias("is_left"), ts).unionByName(right.select(F.col(key), F.lit(False).alias("is_left"), ts))
    left_ts, right_ts = F.when(F.col("is_left"), F.col(ts)), F.when(~F.col("is_left"), F.col(ts))
    counts = both.groupBy(key).agg(
        F.count_if("is_left").alias("left_rows"), F.count_if(~F.col("is_left")).alias("right_rows"),
        F.min(left_ts).alias("first_left_ms"), F.min(right_ts).alias("first_right_ms"))
    status = F.when(F.col("right_rows") == 0, "left_only").when(F.col("left_rows") == 0, "right_only").otherwise("matched")
    return counts.select(key, status.alias("status"), "left_rows", "right_rows", "first_left_ms", "first_right_ms",
                         (F.col("first_right_ms") - F.col("first_left_ms")).alias("wait_ms"))
