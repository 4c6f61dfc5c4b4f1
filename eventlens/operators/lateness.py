"""Late-data handling for event-time windows over an arrival-ordered log.

The watermark after a row is the highest event time seen so far.  A row is
classified by its window ``[start, end)`` and by ``M``, the highest event
time of all rows that arrived before it (across all keys):

* ``on_time``: no earlier row, or ``M < end + delay``;
* ``late``:    ``end + delay <= M < end + delay + lateness``;
* ``dropped``: ``M >= end + delay + lateness``.

``M`` is a global running maximum; it is computed with the bucketed prefix
scan, so the classification never orders the whole log in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.prefix import DEFAULT_SPAN, Running, running
from eventlens.operators.windows import tumble_start
from eventlens.session import materialize
from eventlens.sinks.files import publish

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def classify_lateness(clicks: DataFrame, size_ms: int = 10000, delay_ms: int = 2000,
                      lateness_ms: int = 60000, ts: str = "ts_ms", order: str = "seq",
                      span: int = DEFAULT_SPAN, seen_max: int | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``lateness_class`` per row.

    ``seen_max`` is the highest event time of rows that arrived before this
    input (a stream's earlier batches), or None at the start of the log.
    """
    with_m = running(clicks, [], [order], {"__m": Running("max", F.col(ts), inclusive=False)},
                     span=span)
    start = tumble_start(ts, size_ms)
    end = start + F.lit(int(size_ms))
    m = F.col("__m") if seen_max is None else F.greatest(F.col("__m"), F.lit(int(seen_max)))
    cls = (F.when(m.isNull() | (m < end + F.lit(int(delay_ms))), F.lit(ON_TIME))
           .when(m < end + F.lit(int(delay_ms + lateness_ms)), F.lit(LATE))
           .otherwise(F.lit(DROPPED)))
    return (with_m.withColumn("window_start", start).withColumn("window_end", end)
            .withColumn("lateness_class", cls).drop("__m"))


def late_window_updates(classified: DataFrame, key: str = "url", order: str = "seq",
                        span: int = DEFAULT_SPAN) -> DataFrame:
    """Window firings: the on-time count, then one corrected count per late row.

    Firing 0 carries the count of on-time rows (if any); the i-th late row of
    a window gives firing i with the count of all on-time and late rows up to
    it.  Because the watermark never falls, all on-time rows of a window
    arrive before its first late row, so that count is the window's on-time
    total plus i.  One bucketed scan per ``(key, window)`` gives both the
    on-time total and the late numbering, so a hot url inside one window is
    still spread over tasks.
    """
    kept = classified.where(F.col("lateness_class") != DROPPED).select(
        order, key, "window_start", "window_end", "lateness_class")
    on_time = (F.col("lateness_class") == ON_TIME).cast("long")
    late = F.when(F.col("lateness_class") == LATE, F.lit(1))
    scanned = running(kept, [key, "window_start"], [order], {
        "_on_total": Running("total", on_time),
        "_on_no": Running("count", F.when(on_time == 1, F.lit(1))),
        "_late_no": Running("count", late)}, span=span)
    first_on_time = (F.col("lateness_class") == ON_TIME) & (F.col("_on_no") == 1)
    fires = scanned.where(first_on_time | (F.col("lateness_class") == LATE))
    return fires.select(
        key, "window_start", "window_end",
        F.when(F.col("lateness_class") == ON_TIME, F.lit(0))
        .otherwise(F.col("_late_no")).cast("int").alias("firing"),
        (F.col("_on_total") + F.when(F.col("lateness_class") == LATE, F.col("_late_no"))
         .otherwise(F.lit(0))).cast("bigint").alias("views"))


def dropped_rows(classified: DataFrame) -> DataFrame:
    """The side output: rows whose window had expired when they arrived, as they came."""
    return (classified.where(F.col("lateness_class") == DROPPED)
            .drop("window_start", "window_end", "lateness_class"))


def lateness_audit(classified: DataFrame, key: str = "url") -> DataFrame:
    """Per key and window: rows on time, late but accepted, and dropped."""
    def n(name: str):
        return F.count(F.when(F.col("lateness_class") == name, F.lit(1))).alias(name)
    return classified.groupBy(key, "window_start", "window_end").agg(
        n(ON_TIME), n(LATE), n(DROPPED))


def closed_window_counts(clicks: DataFrame, size_ms: int = 10000, delay_ms: int = 2000,
                         key: str = "url", ts: str = "ts_ms", order: str = "seq",
                         span: int = DEFAULT_SPAN) -> DataFrame:
    """Counts of windows closed by a bounded-delay watermark, on-time rows only.

    A row counts when it arrived before the watermark passed its window's end
    plus ``delay_ms``; a window is emitted once the highest event time of the
    whole input reaches ``end + delay_ms``.
    """
    classified = classify_lateness(clicks, size_ms, delay_ms, 0, ts, order, span)
    high = clicks.select(F.max(ts)).scalar()
    counted = classified.where((F.col("lateness_class") == ON_TIME)
                               & (F.col("window_end") + F.lit(int(delay_ms)) <= high))
    return counted.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("views"))


def write_late_outputs(classified: DataFrame, counts_path: str, side_path: str,
                       key: str = "url") -> None:
    """Publish the window firings and the side output of expired rows apart.

    The classified rows are first written once to a new table in the shared
    folder, which cuts the lineage: both outputs read that table instead of
    classifying the log twice.
    """
    stored = materialize(classified, "classified-clicks")
    publish(late_window_updates(stored, key), counts_path)
    publish(dropped_rows(stored), side_path)
