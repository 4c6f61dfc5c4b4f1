"""Event-time window aggregates over epoch-millisecond columns.

Windows are ``[start, end)`` aligned to the epoch, bounds in epoch ms, and
empty windows produce nothing.  Window starts are plain arithmetic on the
millisecond column, so results never depend on the session time zone; a
sliding window is a ``sequence`` of starts exploded per row (the same fan-out
Spark's ``window`` produces).  Distinct counts first combine the rows of each
user and time slot, so no window ever gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.session import ship_package


def tumble_start(ts: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t - F.pmod(t, F.lit(int(size_ms)))


def slide_starts(ts: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Starts (multiples of ``slide_ms``) of every sliding window holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    last = t - F.pmod(t, F.lit(int(slide_ms)))
    low = t - F.lit(int(size_ms))
    first = low - F.pmod(low, F.lit(int(slide_ms))) + F.lit(int(slide_ms))
    return F.sequence(first, last, F.lit(int(slide_ms)).cast("bigint"))


def _with_tumble(df: DataFrame, ts: str, size_ms: int) -> DataFrame:
    return df.withColumn("window_start", tumble_start(ts, size_ms)) \
             .withColumn("window_end", F.col("window_start") + F.lit(int(size_ms)))


def _with_slide(df: DataFrame, ts: str, size_ms: int, slide_ms: int) -> DataFrame:
    return df.withColumn("window_start", F.explode(slide_starts(ts, size_ms, slide_ms))) \
             .withColumn("window_end", F.col("window_start") + F.lit(int(size_ms)))


def tumble_count(df: DataFrame, keys: Sequence[str], size_ms: int, ts: str = "ts_ms",
                 count_name: str = "count") -> DataFrame:
    """Rows per key and tumbling window."""
    w = _with_tumble(df.select(*keys, ts), ts, size_ms)
    return (w.groupBy(*keys, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias(count_name)))


def tumble_stats(readings: DataFrame, size_ms: int = 15000, key: str = "id",
                 value: str = "temperature", ts: str = "ts_ms") -> DataFrame:
    """Per key and tumbling window: count, mean, lowest and highest value."""
    w = _with_tumble(readings.select(key, ts, value), ts, size_ms)
    return w.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("avg_temp"),
        F.min(value).alias("min_temp"), F.max(value).alias("max_temp"))


def _slot_counts(clicks: DataFrame, user: str, ts: str, size_ms: int, slide_ms: int
                 ) -> DataFrame:
    """Rows per (slide slot, user), fanned out to the windows holding the slot.

    Every window is a union of whole slots, so counting per slot first
    (a partial aggregate) shrinks the data before the fan-out of
    ``size / slide`` windows per slot.
    """
    slot = tumble_start(ts, slide_ms)
    per_slot = clicks.groupBy(slot.alias("_slot"), F.col(user)).agg(
        F.count(F.lit(1)).alias("_n"))
    return _with_slide(per_slot, "_slot", size_ms, slide_ms)


def _slide_traffic(clicks: DataFrame, size_ms: int, slide_ms: int, user: str, ts: str) -> DataFrame:
    """Rows (``pv``) and exact distinct users (``uv``) per sliding window.

    A user is new in a window if the window starts after the last slot that
    saw the user before.  Rows are counted per slot and such earlier slot,
    and only these few counts are copied to the windows, not the users.

    Each user's rows are put in order one stretch of ten window lengths at a
    time, so a user who is always there fills no task.  Rows that share
    a window with the next stretch also go there, only to be seen as earlier ones.
    They are not combined before the shuffle: few users come twice in a slot, and a
    table of all users and slots of a file would have to fit one task.
    """
    length = 10 * size_ms
    stretches = F.sequence(tumble_start("_slot", length), tumble_start(F.col("_slot") + (size_ms - 1), length), F.lit(length).cast("bigint"))
    rows = clicks.select(F.col(user).alias("_user"), tumble_start(ts, slide_ms).alias("_slot")).withColumn("_stretch", F.explode(stretches))
    before = F.lag("_slot").over(Window.partitionBy("_user", "_stretch").orderBy("_slot"))
    seen = rows.withColumn("_before", before).where(F.col("_stretch") == tumble_start("_slot", length))
    # Slots further back than a window's length share no window with this one.
    seen = seen.withColumn("_before", F.when(F.col("_before") > F.col("_slot") - size_ms, F.col("_before")))
    counts = seen.groupBy("_slot", "_before").agg(F.count(F.lit(1)).alias("_n"), F.count("_user").alias("_users"))
    new = F.when(F.col("_before").isNull() | (F.col("window_start") > F.col("_before")), F.col("_users")).otherwise(0)
    return _with_slide(counts, "_slot", size_ms, slide_ms).groupBy("window_start", "window_end").agg(
        F.sum("_n").alias("pv"), F.sum(new).alias("uv"))


def slide_unique(clicks: DataFrame, size_ms: int = 10000, slide_ms: int = 2000,
                 user: str = "user_id", ts: str = "ts_ms") -> DataFrame:
    """Exact distinct users per sliding window."""
    return _slide_traffic(clicks, size_ms, slide_ms, user, ts).drop("pv")


def slide_views_per_visitor(clicks: DataFrame, size_ms: int = 10000, slide_ms: int = 2000,
                            user: str = "user_id", ts: str = "ts_ms") -> DataFrame:
    """Per sliding window: rows, distinct users and rows per user."""
    out = _slide_traffic(clicks, size_ms, slide_ms, user, ts)
    return out.withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv"))


def slide_unique_estimate(clicks: DataFrame, size_ms: int = 10000, slide_ms: int = 2000,
                          user: str = "user_id", ts: str = "ts_ms",
                          lg_config_k: int = 14) -> DataFrame:
    """Per sliding window: exact rows and a HyperLogLog distinct estimate.

    The sketch (Apache DataSketches HLL, 2^lg_config_k buckets) is a
    mergeable aggregate of bounded size, so memory per window does not grow
    with the number of users, and partial sketches combine before the
    shuffle.  Small windows stay in the sketch's coupon-list mode, which is
    practically exact; large ones have a relative standard error of about
    1.04 / 2^(lg_config_k / 2), 0.8% at the default.  The estimate is kept
    within ``[1, rows]``, which always holds for the true value.
    """
    w = _slot_counts(clicks, user, ts, size_ms, slide_ms)
    out = w.groupBy("window_start", "window_end").agg(
        F.sum("_n").cast("bigint").alias("pv"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_config_k)).alias("_est"))
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("pv")).cast("double")
    return out.select("window_start", "window_end", "pv", est.alias("uv_est"))


def top_n_per_window(clicks: DataFrame, size_ms: int = 10000, slide_ms: int = 5000,
                     n: int = 2, key: str = "url", ts: str = "ts_ms") -> DataFrame:
    """The ``n`` most frequent keys of every sliding window.

    Ties go to the lower key by code point.  Spark limits each window's
    ranking before the final shuffle, so only candidates travel.
    """
    w = _with_slide(clicks.where(F.col(key).isNotNull()).select(key, ts), ts, size_ms, slide_ms)
    counts = w.groupBy("window_start", "window_end", key).agg(F.count(F.lit(1)).alias("views"))
    return rank_keys(counts, n, key)


def rank_keys(counts: DataFrame, n: int, key: str) -> DataFrame:
    """The ``n`` keys with most ``views`` of each window, from one count per window and key."""
    rank = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(rank))
    return ranked.where(F.col("rank") <= n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), key, "views")


def traffic_summary(clicks: DataFrame, size_ms: int = 10000, user: str = "user_id",
                    url: str = "url", ts: str = "ts_ms") -> DataFrame:
    """One row per tumbling window: pv, uv, pv per uv, most visited url.

    The top url is the non-null url with most rows, ties to the lowest url;
    null with ``top_views`` 0 when the window has only null urls.
    """
    w = _with_tumble(clicks.select(user, url, ts), ts, size_ms)
    per_url = w.groupBy("window_start", "window_end", url).agg(
        F.count(F.lit(1)).alias("__views"))
    best = F.min(F.when(F.col(url).isNotNull(),
                        F.struct((-F.col("__views")).alias("neg"), F.col(url).alias("url"))))
    traffic = per_url.groupBy("window_start", "window_end").agg(
        F.sum("__views").alias("pv"), best.alias("__best"))
    visitors = w.groupBy("window_start").agg(F.count_distinct(user).alias("uv"))
    out = traffic.join(visitors, "window_start")
    return out.select(
        "window_start", "window_end", "pv", "uv",
        (F.col("pv").cast("double") / F.col("uv")).alias("pv_per_uv"),
        F.col("__best.url").alias("top_url"),
        F.coalesce(-F.col("__best.neg"), F.lit(0)).cast("bigint").alias("top_views"))


def session_count(readings: DataFrame, gap_ms: int = 60000, key: str = "id",
                  ts: str = "ts_ms") -> DataFrame:
    """Rows per session, a session ending after ``gap_ms`` without rows.

    Each row opens ``[ts, ts + gap)``; overlapping or touching intervals of a
    key merge.  Two rows in one time slot of the gap's length always share a
    session, so rows are first combined per slot (before the shuffle), and
    the ordered steps see slots: their number per key depends on the time
    covered, not on the number of rows.
    """
    slots = readings.groupBy(key, tumble_start(ts, gap_ms).alias("_slot")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_rows"))
    by_time = Window.partitionBy(key).orderBy("_slot")
    before = F.lag("_last").over(by_time)
    opens = before.isNull() | (F.col("_first") - before > F.lit(int(gap_ms)))
    sessions = slots.withColumn("_opened", F.when(opens, F.col("_first"))).withColumn(
        "session_start", F.max("_opened").over(by_time))
    return sessions.groupBy(key, "session_start").agg(
        (F.max("_last") + F.lit(int(gap_ms))).alias("session_end"),
        F.sum("_rows").alias("count"))


def apply_full_window(readings: DataFrame, fn: Callable[[pd.DataFrame | dict[str, np.ndarray]], pd.DataFrame | list[tuple]],
                      schema: StructType | str, size_ms: int = 15000, key: str = "id",
                      ts: str = "ts_ms", as_arrays: bool = False) -> DataFrame:
    """Hand all rows of each (key, tumbling window) to one call of ``fn``.

    ``fn`` receives a pandas DataFrame with the group's rows plus
    ``window_start`` and ``window_end`` and returns rows of ``schema``: a
    pandas DataFrame, or a list of tuples in schema order (cheaper: the rows
    of a whole Arrow batch become one DataFrame).
    With ``as_arrays`` it receives the same rows as a dict of one NumPy array per
    column.  This suits windows of few rows, where building a DataFrame for
    each costs far more than the function itself.
    Rows are hash-partitioned by group and sorted inside each partition, so
    a group's rows are contiguous; Arrow batches stream through one Python
    worker per partition, which cuts them into whole groups.  Only one group
    (plus one batch) is held at a time, and there is no per-group round trip
    between the JVM and Python.
    """
    spark = readings.sparkSession
    ship_package(spark)
    groups = [key, "window_start"]
    # A fixed partition count keeps every core busy with Python work; adaptive
    # coalescing would merge small partitions by bytes into a few tasks.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    arranged = (_with_tumble(readings, ts, size_ms)
                .repartition(parts, *groups).sortWithinPartitions(*groups))

    def group_starts(frame: pd.DataFrame) -> np.ndarray:
        change = np.zeros(len(frame), dtype=bool)
        change[0] = True
        for col in groups:
            codes, _ = pd.factorize(frame[col], use_na_sentinel=False)
            change[1:] |= codes[1:] != codes[:-1]
        return np.flatnonzero(change)

    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    columns = struct.fieldNames()

    def as_frame(results: list) -> pd.DataFrame:
        frames, rows = [], []
        for r in results:
            if isinstance(r, pd.DataFrame):
                frames.append(r)
            else:
                rows.extend(r)
        if rows:
            frames.append(pd.DataFrame.from_records(rows, columns=columns))
        return pd.concat(frames, ignore_index=True) if len(frames) != 1 else frames[0]

    def in_groups(frame: pd.DataFrame, bounds: list[int]):
        cuts = zip(bounds, bounds[1:])
        if not as_arrays:
            return (frame.iloc[a:b] for a, b in cuts)
        arrays = {c: frame[c].to_numpy() for c in frame}
        return ({c: values[a:b] for c, values in arrays.items()} for a, b in cuts)

    def per_partition(batches):
        pending = None
        for batch in batches:
            frame = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if not len(frame):
                continue
            starts = group_starts(frame)
            pending = frame.iloc[starts[-1]:]
            done = [fn(group) for group in in_groups(frame, starts.tolist())]
            if done:
                yield as_frame(done)
        if pending is not None and len(pending):
            yield as_frame([fn(group) for group in in_groups(pending, [0, len(pending)])])

    return arranged.mapInPandas(per_partition, schema)


def window_row_count(group: pd.DataFrame | dict[str, np.ndarray]) -> list[tuple]:
    """Example full-window function: (id, window_end, number of rows)."""
    ids, ends = np.asarray(group["id"]), np.asarray(group["window_end"])
    return [(ids[0], int(ends[0]), len(ids))]


def silences(readings: DataFrame, threshold_ms: int = 60000, key: str = "id", ts: str = "ts_ms") -> DataFrame:
    """Periods of more than ``threshold_ms`` between two neighbouring times of a key.

    Two times in one slot of the threshold's length are never that far apart, so
    only the first and last time of each slot matter.  They are combined
    before the shuffle, and the ordered step sees slots, not readings.
    """
    slots = readings.groupBy(key, F.floor(F.col(ts) / threshold_ms).alias("_slot")).agg(
        F.min(ts).alias("gap_end"), F.max(ts).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(key).orderBy("_slot"))
    gaps = slots.select(key, before.alias("gap_start"), "gap_end")
    return gaps.withColumn("silent_ms", F.col("gap_end") - F.col("gap_start")).where(F.col("silent_ms") > threshold_ms)


def even_series(readings: DataFrame, step_ms: int = 60000, stale_ms: int = 300000) -> DataFrame:
    """Each id's latest temperature at every multiple of ``step_ms``, unless it is ``stale_ms`` old or older.

    Of readings with equal id and time the one with the highest seq counts.  Only
    the last reading before each multiple matters for it and those after, so rows are
    reduced to one per id and step before they are copied to the next few steps.
    """
    first = F.col("ts_ms") + F.pmod(-F.col("ts_ms"), F.lit(int(step_ms)).cast("bigint"))
    latest = readings.groupBy("id", first.alias("first")).agg(F.max(F.struct("ts_ms", "seq", "temperature")).alias("reading"))
    end = F.col("reading.ts_ms") + (int(stale_ms) - 1)
    steps = latest.where(F.col("first") <= end).select(
        "id", "reading", F.explode(F.sequence("first", end, F.lit(int(step_ms)).cast("bigint"))).alias("minute_ms"))
    return steps.groupBy("id", "minute_ms").agg(F.max("reading").alias("reading")).select(
        "id", "minute_ms", "reading.temperature", (F.col("minute_ms") - F.col("reading.ts_ms")).alias("age_ms"))
