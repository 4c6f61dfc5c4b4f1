"""Event-time windows on streams, released from the state once they close.

Rows are counted by window and key in append mode.  When the watermark passes
the end of a window, all its counts leave the state together, in one
micro-batch.  So whatever needs the whole window, such as a ranking or the number of
visitors, is worked out from that micro-batch alone and keeps no state of its own:
pass it as ``finish`` to :func:`eventlens.streaming.runner.start`.

``delay_ms`` is how late rows may arrive; later ones are dropped by Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from eventlens.functions.text import millis_timestamp
from eventlens.operators.windows import rank_keys, tumble_start
from eventlens.session import ship_package


def _timed(rows: DataFrame, ts: str, delay_ms: int) -> DataFrame:
    return rows.withColumn("event_time", millis_timestamp(ts)).withWatermark("event_time", f"{int(delay_ms)} milliseconds")


def closed_counts(rows: DataFrame, keys: Sequence[str], size_ms: int, delay_ms: int, slide_ms: int | None = None,
                  ts: str = "ts_ms", count_name: str = "count") -> DataFrame:
    """Rows per key and window, once per window after it has closed; windows slide if ``slide_ms`` is given."""
    step = f"{int(slide_ms or size_ms)} milliseconds"
    counts = _timed(rows.select(*keys, ts), ts, delay_ms).groupBy(
        F.window("event_time", f"{int(size_ms)} milliseconds", step), *keys).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(*keys, F.unix_millis("window.start").alias("window_start"), F.unix_millis("window.end").alias("window_end"), count_name)


def top_keys(n: int = 2, key: str = "url") -> Callable[[DataFrame], DataFrame]:
    """Finishes ``closed_counts`` by that key with count ``views``: the ``n`` most frequent keys of every closed window."""
    return lambda counts: rank_keys(counts.where(F.col(key).isNotNull()), n, key)


def unique_visitors(counts: DataFrame) -> DataFrame:
    """Finishes ``closed_counts`` by visitor: rows, distinct visitors and rows per visitor of every closed window."""
    totals = counts.groupBy("window_start", "window_end").agg(F.sum("count").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return totals.withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv"))


def closed_sessions(readings: DataFrame, delay_ms: int, gap_ms: int = 60000, key: str = "id", ts: str = "ts_ms") -> DataFrame:
    """Rows per session, once it has closed.  Times exactly ``gap_ms`` apart share a session."""
    window = F.session_window("event_time", f"{int(gap_ms) + 1} milliseconds")
    counts = _timed(readings.select(key, ts), ts, delay_ms).groupBy(window, key).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(key, F.unix_millis("session_window.start").alias("session_start"),
                         (F.unix_millis("session_window.end") - 1).alias("session_end"), "count")


class WholeWindow(StatefulProcessor):
    """Collects the rows of a key's window and hands them to a function when the watermark passes its end."""

    def __init__(self, fn: Callable[[pd.DataFrame], pd.DataFrame | list[tuple]], row_schema: str, columns: list[str], result: list[str], size_ms: int):
        self.fn, self.row_schema, self.columns, self.result, self.size_ms = fn, row_schema, columns, result, size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", self.row_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for chunk in rows:
            self.rows.appendList(list(chunk[self.columns].itertuples(index=False, name=None)))
        self.handle.registerTimer(int(key[1]) + self.size_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        group = pd.DataFrame(list(self.rows.get()), columns=self.columns)
        self.rows.clear()
        group["window_start"], group["window_end"] = int(key[1]), int(key[1]) + self.size_ms
        found = self.fn(group)
        yield found if isinstance(found, pd.DataFrame) else pd.DataFrame.from_records(found, columns=self.result)

    def close(self) -> None:
        pass


def apply_closed_window(readings: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame | list[tuple]], schema: str, delay_ms: int,
                        size_ms: int = 15000, key: str = "id", ts: str = "ts_ms") -> DataFrame:
    """Call ``fn`` once for each key and tumbling window, with all its rows, after the window has closed.

    ``fn`` is the same as for :func:`eventlens.operators.windows.apply_full_window`.
    A window's rows wait in the state; rows of one window must fit a worker's memory.
    """
    ship_package(readings.sparkSession)
    # Spark also starts the processor in a process that cannot import shipped packages.
    for part in (WholeWindow, fn):
        if part.__module__ != "__main__":
            cloudpickle.register_pickle_by_value(sys.modules[part.__module__])
    columns = readings.columns
    row_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in readings.schema)
    processor = WholeWindow(fn, row_schema, columns, StructType.fromDDL(schema).fieldNames(), int(size_ms))
    return _timed(readings, ts, delay_ms).withColumn("window_start", tumble_start(ts, size_ms)).groupBy(key, "window_start").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode="EventTime")
