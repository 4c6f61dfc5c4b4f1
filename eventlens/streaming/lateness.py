"""Exact late-data handling for a stream of clicks, one micro-batch at a time.

Spark's watermark moves only between micro-batches and its late rows vanish.
This processor reproduces the row-by-row rule of
:mod:`eventlens.operators.lateness` inside ``foreachBatch``: the highest
event time seen so far and the counts of the windows that can still receive
rows are carried from batch to batch as small tables stored under the batch
id, so a retried or restarted batch reads exactly the state it read before.

Layout under ``path``: ``fires/`` (window firings), ``side/`` (expired rows),
``state/`` (carried maximum and open windows), each split by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.lateness import DROPPED, LATE, ON_TIME, classify_lateness
from eventlens.operators.prefix import Running, running
from eventlens.sinks.files import BATCH_COL, read_batch, read_batches, write_batch

WINDOW_STATE = "url string, window_start long, window_end long, on_time long, late long"


def _latest_state(spark: SparkSession, path: str, before: int):
    """(highest event time, open windows) stored by the batch before ``before``."""
    if before == 0:
        return None, spark.createDataFrame([], WINDOW_STATE)
    stored = read_batch(spark, f"{path}/state", before - 1)
    seen = stored.where(F.col("kind") == "max").first()
    windows = stored.where(F.col("kind") == "window").select(*[c.split()[0] for c in
                                                               WINDOW_STATE.split(", ")])
    return seen["window_start"], windows


def late_data_writer(path: str, size_ms: int = 10000, delay_ms: int = 2000,
                     lateness_ms: int = 60000):
    """A ``foreachBatch`` function writing window firings and expired rows exactly."""
    horizon = delay_ms + lateness_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, windows = _latest_state(spark, path, batch_id)
        rows = batch.where(F.col("url").isNotNull())
        classified = classify_lateness(rows, size_ms, delay_ms, lateness_ms,
                                       seen_max=seen).persist()
        try:
            high = classified.agg(F.max("ts_ms")).first()[0]
            known = [v for v in (seen, high) if v is not None]
            now = max(known) if known else None
            keys = ["url", "window_start", "window_end"]
            counts = classified.where(F.col("lateness_class") != DROPPED).groupBy(*keys).agg(
                F.count(F.when(F.col("lateness_class") == ON_TIME, 1)).alias("on_time"),
                F.count(F.when(F.col("lateness_class") == LATE, 1)).alias("late"))
            merged = windows.unionByName(counts).groupBy(*keys).agg(
                F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
            before = windows.select(*keys, F.col("on_time").alias("_on0"),
                                    F.col("late").alias("_late0"))
            late = classified.where(F.col("lateness_class") == LATE)
            numbered = running(late.select("seq", *keys), ["url", "window_start"], ["seq"],
                               {"_rank": Running("count", F.lit(1))})
            totals = merged.select(*keys, F.col("on_time").alias("_on"))
            fires_late = (numbered.join(totals, keys, "left").join(before, keys, "left")
                          .select(*keys, (F.coalesce("_late0", F.lit(0)) + F.col("_rank"))
                                  .cast("int").alias("firing"),
                                  (F.coalesce("_on", F.lit(0)) + F.coalesce("_late0", F.lit(0))
                                   + F.col("_rank")).cast("bigint").alias("views")))
            closes = F.col("window_end") + F.lit(delay_ms)
            newly_closed = (closes <= F.lit(now)) & (F.lit(seen).isNull() | (closes > F.lit(seen)))
            fires_first = merged.where((F.col("on_time") > 0) & newly_closed).select(
                *keys, F.lit(0).alias("firing"), F.col("on_time").cast("bigint").alias("views"))
            fires = fires_first.unionByName(fires_late)
            write_batch(fires, f"{path}/fires", batch_id)
            write_batch(classified.where(F.col("lateness_class") == DROPPED)
                        .select("seq", "user_id", "url", "ts_ms"), f"{path}/side", batch_id)
            still_open = merged.where(F.col("window_end") + F.lit(horizon) > F.lit(now))
            carry = spark.createDataFrame([("max", None, now, None, None, None)],
                                          "kind string, url string, window_start long, "
                                          "window_end long, on_time long, late long")
            write_batch(carry.unionByName(still_open.select(F.lit("window").alias("kind"), *keys,
                                                            "on_time", "late")),
                        f"{path}/state", batch_id)
        finally:
            classified.unpersist()

    return write


def read_firings(spark: SparkSession, path: str, delay_ms: int = 2000,
                 flush: bool = True) -> DataFrame:
    """Every firing written so far; with ``flush``, also the first firing of
    windows still open, as if the input had ended (end of input closes all)."""
    fires = read_batches(spark, f"{path}/fires").drop(BATCH_COL)
    if not flush:
        return fires
    states = read_batches(spark, f"{path}/state")
    last = states.agg(F.max(BATCH_COL)).first()[0]
    stored = states.where(F.col(BATCH_COL) == last)
    seen = stored.where(F.col("kind") == "max").first()["window_start"]
    pending = stored.where((F.col("kind") == "window") & (F.col("on_time") > 0)
                           & (F.col("window_end") + F.lit(delay_ms) > F.lit(seen)))
    return fires.unionByName(pending.select("url", "window_start", "window_end",
                                            F.lit(0).alias("firing"),
                                            F.col("on_time").cast("bigint").alias("views")))


def closed_window_writer(path: str, size_ms: int = 10000, delay_ms: int = 2000):
    """A ``foreachBatch`` function counting windows that a bounded-delay watermark closes.

    A row that arrives after its window closed is left out, also when both
    happen within one micro-batch.  Read the counts with :func:`read_closed_windows`.
    """
    return late_data_writer(path, size_ms, delay_ms, lateness_ms=0)


def read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    """Views per url of every window closed so far."""
    return read_firings(spark, path, flush=False).drop("firing")


def read_expired(spark: SparkSession, path: str) -> DataFrame:
    """Every expired row routed to the side output."""
    return read_batches(spark, f"{path}/side").drop(BATCH_COL)
