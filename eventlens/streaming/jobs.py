"""Streaming forms of the operators.

Each function takes a streaming DataFrame and returns a streaming DataFrame;
write it with :mod:`eventlens.streaming.runner`.  Where Spark's streaming
engine has the operator (aggregation with state, watermarked windows,
de-duplication, stream-stream joins) it is used directly; per-key ordered
folds use ``applyInPandasWithState``.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.functions.text import java_split, millis_timestamp
from eventlens.operators.timers import DOUBLE_MIN_VALUE
from eventlens.session import ship_package
from eventlens.sinks.files import read_batch, write_batch


def word_totals(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Live total per token; write in ``update`` mode and read the latest row per word."""
    words = lines.select(F.explode(java_split("line", sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


RECORD_OUTPUT = "kafka_partition int, msg_offset long, msg_ts timestamp, value string"


def _unseen_records(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
                    ) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else -1
    rows = pd.concat(list(chunks), ignore_index=True)
    state.update((max(seen, int(rows["msg_offset"].max())),))
    yield rows[rows["msg_offset"] > seen].drop_duplicates("msg_offset")


def distinct_records(messages: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` once each.

    Offsets of a partition rise, so a record at or below the highest offset
    of earlier batches is one delivered again.  The state is that one number
    per partition, however long the stream runs.
    """
    ship_package(messages.sparkSession)
    records = messages.where(F.col("topic") == topic).select("kafka_partition", "msg_offset", "msg_ts", "value")
    return records.groupBy("kafka_partition").applyInPandasWithState(
        _unseen_records, RECORD_OUTPUT, "highest long", "append", GroupStateTimeout.NoTimeout)


RUNNING_OUTPUT = "seq long, id string, n long, previous_temp double, alert boolean"
RUNNING_STATE = "count long, last_temp double"


def _fold_readings(threshold: float):
    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
             ) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
        count, last = state.get if state.exists else (0, None)
        seqs, ns, prevs, alerts = [], [], [], []
        for seq, temp in zip(rows["seq"].tolist(), rows["temperature"].tolist()):
            count += 1
            seqs.append(seq)
            ns.append(count)
            prevs.append(last)
            alerts.append(last is not None and abs(temp - last) >= threshold)
            last = temp
        state.update((count, last))
        yield pd.DataFrame({"seq": seqs, "id": key[0], "n": ns, "previous_temp": prevs,
                            "alert": alerts})
    return fold


def keyed_readings_fold(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per reading: its number within the sensor and the jump check.

    State per sensor is the count so far and the last temperature.  Rows of a
    sensor within a micro-batch are ordered by ``seq``; the source must
    deliver each sensor's rows in ``seq`` order across batches (files written
    in arrival order do).
    """
    ship_package(readings.sparkSession)
    return (readings.select("seq", "id", "temperature").groupBy("id")
            .applyInPandasWithState(_fold_readings(threshold), RUNNING_OUTPUT, RUNNING_STATE,
                                    "append", GroupStateTimeout.NoTimeout))


READING_FOLD_OUTPUT = (
    "seq long, id string, ts_ms long, temperature double, n long, max_temp double, "
    "first_ts long, best_seq long, best_ts long, best_temp double, prev_temp double, "
    "last_avg double, mean_changed boolean, old_mean double, new_mean double")
READING_FOLD_STATE = (
    "n long, max_temp double, first_ts long, best_seq long, best_ts long, best_temp double, "
    "last_temp double, recent array<double>, total string")


# Enough digits for exact sums of doubles of any size.
EXACT = Context(prec=800, Emin=-2000, Emax=2000)


def _fold_all_readings(window: int):
    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
             ) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
        if state.exists:
            n, mx, first, bseq, bts, btemp, last, recent, total = state.get
            recent, total = list(recent), Decimal(total)
        else:
            n, mx, first, bseq, bts, btemp, last, recent, total = (
                0, None, None, None, None, None, None, [], Decimal(0))
        out = []
        for seq, ts, temp in zip(rows["seq"].tolist(), rows["ts_ms"].tolist(),
                                 rows["temperature"].tolist()):
            exact = Decimal(repr(temp))
            old_total, n = total, n + 1
            total = EXACT.add(total, exact)
            if n == 1:
                first = ts
            if mx is None or temp > mx:
                mx = temp
            if btemp is None or temp > btemp:
                bseq, bts, btemp = seq, ts, temp
            recent = (recent + [temp])[-window:]
            changed = n > 1 and EXACT.multiply(exact, Decimal(n - 1)) != old_total
            out.append((seq, key[0], ts, temp, n, mx, first, bseq, bts, btemp, last,
                        sum(recent) / len(recent), changed,
                        float(old_total) / (n - 1) if n > 1 else None, float(total) / n))
            last = temp
        state.update((n, mx, first, bseq, bts, btemp, last, recent, str(total)))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in
                                         READING_FOLD_OUTPUT.split(", ")])
    return fold


def reading_folds(readings: DataFrame, window: int = 10) -> DataFrame:
    """Every per-sensor running value of a reading, from one stateful fold.

    Per reading: its number ``n``, running maximum, the first reading's time,
    the hottest record so far (earliest wins a tie), the previous
    temperature, the mean of the last ``window`` readings, and whether the
    exact running mean changed (with the old and new means).  The ordered
    operators select from these columns, so one state store serves them all.
    Within a micro-batch rows are ordered by ``seq``; the source must deliver
    each sensor's rows in ``seq`` order across batches.
    """
    ship_package(readings.sparkSession)
    return (readings.select("seq", "id", "ts_ms", "temperature").groupBy("id")
            .applyInPandasWithState(_fold_all_readings(window), READING_FOLD_OUTPUT,
                                    READING_FOLD_STATE, "append", GroupStateTimeout.NoTimeout))


def hottest_so_far(folds: DataFrame) -> DataFrame:
    return folds.select("seq", "id", F.col("best_seq").alias("max_seq"),
                        F.col("best_ts").alias("max_ts_ms"),
                        F.col("best_temp").alias("max_temperature"))


def running_max_first_time(folds: DataFrame) -> DataFrame:
    return folds.select("seq", "id", F.col("first_ts").alias("ts_ms"),
                        F.col("max_temp").alias("temperature"))


def running_max_own_time(folds: DataFrame) -> DataFrame:
    return folds.select("seq", "id", "ts_ms", F.col("max_temp").alias("temperature"))


def count_window_means(folds: DataFrame, slide: int = 2) -> DataFrame:
    return folds.where(F.pmod("n", F.lit(slide)) == 0).select(
        "seq", "id", "n", F.col("last_avg").alias("avg_temp"))


def mean_changes(folds: DataFrame) -> DataFrame:
    change = F.struct
    changes = (F.when(F.col("n") == 1, F.array(change(
        F.lit(0).alias("step"), F.lit(True).alias("is_add"), F.col("new_mean").alias("v"))))
        .when(F.col("mean_changed"), F.array(
            change(F.lit(0).alias("step"), F.lit(False).alias("is_add"),
                   F.col("old_mean").alias("v")),
            change(F.lit(1).alias("step"), F.lit(True).alias("is_add"),
                   F.col("new_mean").alias("v")))))
    out = folds.select("seq", "id", F.explode(changes).alias("c"))
    return out.select("seq", F.col("c.step").alias("step"), F.col("c.is_add").alias("is_add"),
                      "id", F.col("c.v").alias("avg_temp"))


CLICK_FOLD_OUTPUT = ("seq long, user_id string, k long, counted boolean, total long, "
                     "mean_ts long, block_mean long")
CLICK_FOLD_STATE = "k long, total long, ts_sum string, recent array<long>"


def _fold_clicks(n_every: int):
    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
             ) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
        k, total, ts_sum, recent = state.get if state.exists else (0, 0, "0", [])
        ts_sum, recent = int(ts_sum), list(recent)
        out = []
        for seq, url, ts in zip(rows["seq"].tolist(), rows["url"].tolist(),
                                rows["ts_ms"].tolist()):
            k += 1
            counted = url is not None and url == url
            total += int(counted)
            ts_sum += int(ts)
            recent = (recent + [int(ts)])[-n_every:]
            out.append((seq, key[0], k, counted, total, ts_sum // k,
                        sum(recent) // len(recent)))
        state.update((k, total, str(ts_sum), recent))
        yield pd.DataFrame(out, columns=["seq", "user_id", "k", "counted", "total", "mean_ts",
                                         "block_mean"])
    return fold


def click_folds(clicks: DataFrame, n_every: int = 5) -> DataFrame:
    """Per click: the user's click number, url count so far, exact mean time so
    far and mean time of the last ``n_every`` clicks, from one stateful fold."""
    ship_package(clicks.sparkSession)
    return (clicks.select("seq", "user_id", "url", "ts_ms").groupBy("user_id")
            .applyInPandasWithState(_fold_clicks(n_every), CLICK_FOLD_OUTPUT, CLICK_FOLD_STATE,
                                    "append", GroupStateTimeout.NoTimeout))


def every_nth_mean(folds: DataFrame, n: int = 5, reset: bool = False) -> DataFrame:
    value = "block_mean" if reset else "mean_ts"
    return folds.where(F.pmod("k", F.lit(n)) == 0).select(
        "seq", "user_id", "k", F.col(value).alias("avg_ts_ms"))


def url_count_changes(folds: DataFrame) -> DataFrame:
    """Changelog of the per-user url count from the click folds."""
    change = F.struct
    changes = (F.when(F.col("k") == 1, F.array(change(
        F.lit(0).alias("step"), F.lit("+I").alias("kind"), F.col("total").alias("t"))))
        .when(F.col("counted"), F.array(
            change(F.lit(0).alias("step"), F.lit("-U").alias("kind"),
                   (F.col("total") - 1).alias("t")),
            change(F.lit(1).alias("step"), F.lit("+U").alias("kind"), F.col("total").alias("t")))))
    out = folds.select("seq", "user_id", F.explode(changes).alias("c"))
    return out.select("seq", F.col("c.step").alias("step"), F.col("c.kind").alias("kind"),
                      "user_id", F.col("c.t").alias("total"))


WORD_FOLD_OUTPUT = "seq long, pos int, word string, count long"


def _fold_words(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
                ) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks), ignore_index=True).sort_values(["seq", "pos"], kind="stable")
    start = state.get[0] if state.exists else 0
    counts = range(start + 1, start + len(rows) + 1)
    state.update((start + len(rows),))
    yield pd.DataFrame({"seq": rows["seq"].to_numpy(), "pos": rows["pos"].to_numpy(),
                        "word": key[0], "count": list(counts)})


def running_word_counts(lines: DataFrame, sep: str = " ") -> DataFrame:
    """At each token occurrence, the count of that word so far, as a stream.

    State per word is its count; tokens of a word within a micro-batch are
    ordered by ``(seq, pos)``, and batches must arrive in ``seq`` order.
    """
    ship_package(lines.sparkSession)
    tokens = lines.select("seq", F.posexplode(java_split("line", sep)).alias("pos", "word"))
    return (tokens.groupBy("word")
            .applyInPandasWithState(_fold_words, WORD_FOLD_OUTPUT, "count long", "append",
                                    GroupStateTimeout.NoTimeout))


def global_numbering_writer(path: str, order: str = "seq"):
    """A ``foreachBatch`` function numbering all rows 1, 2, 3 across batches.

    Every batch stores the number it reached under ``path/reached``, and the
    next one continues from there, so a restart or a retried batch continues
    exactly; inside the batch, rows are numbered by ``order`` with the
    bucketed global count.  Batches must arrive in ``order``.
    """
    from eventlens.operators.rolling import global_running_count

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        offset = read_batch(spark, f"{path}/reached", batch_id - 1).first()["n"] if batch_id else 0
        numbered = global_running_count(batch.select(order), order)
        write_batch(numbered.select(order, (F.col("n") + F.lit(offset)).alias("n")), path,
                    batch_id)
        write_batch(batch.agg((F.count(F.lit(1)) + F.lit(offset)).alias("n")), f"{path}/reached",
                    batch_id)
    return write


def _event_time_stream(rows: DataFrame, key: str, processor: StatefulProcessor, output: str,
                       watermark_delay_ms: int) -> DataFrame:
    """Run ``processor`` per key on event time, the watermark trailing by the delay.

    The processor travels by value: Spark also starts it in a process of its
    own that has no access to packages shipped to executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    timed = rows.withColumn("event_time", millis_timestamp("ts_ms")).withWatermark(
        "event_time", f"{int(watermark_delay_ms)} milliseconds")
    return timed.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output, outputMode="Append",
        timeMode="EventTime")


TIMER_OUTPUT = "kind string, seq long, id string, at_ms long, value int"


class FollowUpTimers(StatefulProcessor):
    """Per reading: a row with the id's UTF-16 length, and a follow-up timer.

    Every reading registers an event-time timer at ``ts_ms + delay_ms``; a
    key's timers due at the same time are one timer.  When the watermark
    passes a due time, one ``timer`` row is emitted.
    """

    def __init__(self, delay_ms: int):
        self.delay_ms = int(delay_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for chunk in rows:
            for ts in chunk["ts_ms"].tolist():
                self.handle.registerTimer(int(ts) + self.delay_ms)
            yield pd.DataFrame({
                "kind": "row", "seq": chunk["seq"].to_numpy(), "id": key[0],
                "at_ms": chunk["ts_ms"].to_numpy(),
                "value": [len(s.encode("utf-16-be")) // 2 for s in chunk["id"].tolist()]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        yield pd.DataFrame({"kind": ["timer"], "seq": [None], "id": [key[0]], "at_ms": [due],
                            "value": [None]})

    def close(self) -> None:
        pass


def follow_up_timers(readings: DataFrame, delay_ms: int = 10000,
                     watermark_delay_ms: int = 1) -> DataFrame:
    """Streaming keyed timers in event time (see :class:`FollowUpTimers`).

    The watermark trails the highest event time by ``watermark_delay_ms``; a
    1 ms delay fires exactly the timers due before the highest time seen.
    Rows older than the watermark are dropped by the engine, so the delay
    must cover the input's lateness for complete results.
    """
    return _event_time_stream(readings, "id", FollowUpTimers(delay_ms), TIMER_OUTPUT,
                              watermark_delay_ms)


class InTimeOrder(StatefulProcessor):
    """Holds a key's rows until the watermark has passed them, then walks them by ``(ts, seq)``.

    Rows arrive out of order; once the watermark is past a time, no earlier
    row can follow.  Subclasses say in ``advance`` what the walk does.  State
    per key is the rows within the watermark's delay and ``memory``.
    """

    memory = ""
    value = None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "ts long, seq long, value double")
        self.state = handle.getValueState("memory", self.memory)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for chunk in rows:
            times = chunk["ts_ms"].tolist()
            values = chunk[self.value].tolist() if self.value else [None] * len(times)
            self.waiting.appendList(list(zip(times, chunk["seq"].tolist(), values)))
            first = min(times) if first is None else min(first, *times)
        self.handle.registerTimer(first)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        rows = sorted(self.waiting.get(), key=lambda row: row[:2])
        passed = bisect_right(rows, now, key=lambda row: row[0])
        if passed == len(rows):
            self.waiting.clear()
        elif passed:
            self.waiting.put(rows[passed:])
        if passed < len(rows):
            self.handle.registerTimer(rows[passed][0])
        found = self.advance(key[0], rows[:passed], now)
        if len(found):
            yield found

    def advance(self, key, rows: list[tuple], now: int) -> pd.DataFrame:
        """Apply ``rows``, the last ones up to time ``now``, and return what is due by then."""
        raise NotImplementedError

    def close(self) -> None:
        pass


RISING_OUTPUT = "id string, alert_ms long"


class RisingAlerts(InTimeOrder):
    """Alert when ``interval_ms`` passes after a rise with no fall.

    Remembers the previous temperature and the pending deadline.  A fall at
    exactly the deadline still cancels it.
    """

    memory = "prev double, pending long"
    value = "temperature"

    def __init__(self, interval_ms: int):
        self.interval_ms = int(interval_ms)

    def advance(self, key, rows: list[tuple], now: int) -> pd.DataFrame:
        prev, pending = self.state.get() if self.state.exists() else (DOUBLE_MIN_VALUE, None)
        alerts = []
        for ts, _, temp in rows:
            if pending is not None and ts > pending:
                alerts.append(pending)
                pending = None
            if temp > prev and pending is None:
                pending = ts + self.interval_ms
            elif temp < prev:
                pending = None
            prev = temp
        if pending is not None and pending <= now:
            alerts.append(pending)
            pending = None
        if pending is not None:
            self.handle.registerTimer(pending)
        self.state.update((prev, pending))
        return pd.DataFrame({"id": key, "alert_ms": alerts})


def rising_alert_stream(readings: DataFrame, interval_ms: int = 10000,
                        watermark_delay_ms: int = 1) -> DataFrame:
    """Streaming rising-temperature alerts in event time (see :class:`RisingAlerts`).

    The delay must cover how late readings arrive; later ones are dropped.
    """
    return _event_time_stream(readings, "id", RisingAlerts(interval_ms), RISING_OUTPUT,
                              watermark_delay_ms)


PERIODIC_OUTPUT = "user_id string, tick_ms long, views long"


class PeriodicViews(InTimeOrder):
    """Each user's cumulative views every ``period_ms`` from their first event.

    Remembers the next tick and the views so far.  A view at exactly a tick
    counts toward it.
    """

    memory = "next_tick long, views long"

    def __init__(self, period_ms: int):
        self.period_ms = int(period_ms)

    def advance(self, key, rows: list[tuple], now: int) -> pd.DataFrame:
        if self.state.exists():
            tick, views = self.state.get()
        elif rows:
            tick, views = rows[0][0] + self.period_ms, 0
        else:
            return pd.DataFrame()
        found = []
        for before, views_at in [(ts, 1) for ts, _, _ in rows] + [(now + 1, 0)]:
            due = range(tick, before, self.period_ms)
            found.extend((key, t, views) for t in due)
            tick += len(due) * self.period_ms
            views += views_at
        self.handle.registerTimer(tick)
        self.state.update((tick, views))
        return pd.DataFrame(found, columns=["user_id", "tick_ms", "views"])


def periodic_views_stream(clicks: DataFrame, period_ms: int = 10000,
                          watermark_delay_ms: int = 1) -> DataFrame:
    """Streaming periodic cumulative views in event time (see :class:`PeriodicViews`).

    The delay must cover how late views arrive; later ones are dropped.
    """
    return _event_time_stream(clicks, "user_id", PeriodicViews(period_ms), PERIODIC_OUTPUT,
                              watermark_delay_ms)


def arrival_window_counts(readings: DataFrame, size: str = "15 seconds") -> DataFrame:
    """Readings per sensor per window of processing (arrival) time.

    Each micro-batch is stamped with the time it is processed; write in
    ``update`` mode.  Results depend on when rows arrive, by design.
    """
    stamped = readings.withColumn("arrival", F.current_timestamp())
    counts = stamped.groupBy(F.window("arrival", size), "id").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select("id", F.unix_millis("window.start").alias("window_start"),
                         F.unix_millis("window.end").alias("window_end"), "count")
