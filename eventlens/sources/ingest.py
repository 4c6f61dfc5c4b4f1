"""Ingestion of raw text records into typed tables with a quarantine.

Each ingest function takes a DataFrame of ``(seq, line)`` rows, batch or
streaming, and returns a :class:`Parsed` pair: typed valid rows and the
quarantine of lines that did not parse, with a reason.  Both come from one
projection of the input, and :func:`write_parsed` stores them in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parse import (BAD_TIMESTAMP, is_blank_line, parse_click_csv_lines,
                                       parse_click_lines, parse_sensor_lines)
from eventlens.functions.text import millis_timestamp, seconds_floor_timestamp
from eventlens.operators.prefix import Running, running
from eventlens.operators.windows import tumble_start
from eventlens.sinks.files import publish


@dataclass(frozen=True)
class Parsed:
    """Typed rows and quarantined lines of one ingest."""

    parsed: DataFrame
    value_columns: tuple[str, ...]

    @property
    def valid(self) -> DataFrame:
        return (self.parsed.where(F.col("reason").isNull())
                .select("seq", *self.value_columns))

    @property
    def quarantine(self) -> DataFrame:
        return (self.parsed.where(F.col("reason").isNotNull())
                .select("seq", "line", "reason"))


def ingest_sensor_lines(lines: DataFrame, unit: str = "ms") -> Parsed:
    """Comma-separated ``id,timestamp,temperature`` lines into readings.

    ``unit`` is the unit of the timestamp field, ``ms`` or ``s``; output
    times are always epoch milliseconds.
    """
    parsed = parse_sensor_lines(lines.select("seq", "line"), unit=unit)
    return Parsed(parsed, ("id", "ts_ms", "temperature"))


def ingest_click_lines(lines: DataFrame) -> Parsed:
    """Space-separated ``user url timestamp`` lines into page views."""
    parsed = parse_click_lines(lines.select("seq", "line"))
    parsed = parsed.withColumn("event_time", millis_timestamp("ts_ms"))
    return Parsed(parsed, ("user_id", "url", "ts_ms", "event_time"))


def scan_click_csv(lines: DataFrame) -> Parsed:
    """Headerless CSV click records ``user,url,ts`` into a typed click table.

    Blank lines hold no record and are dropped; every other line either
    parses into exactly three fields or goes to the quarantine.  The event
    time is the epoch time truncated to whole seconds.
    """
    kept = lines.where(~is_blank_line(F.col("line")) | F.col("line").isNull())
    parsed = parse_click_csv_lines(kept.select("seq", "line"))
    parsed = parsed.withColumn("event_time", seconds_floor_timestamp("ts_ms"))
    return Parsed(parsed, ("user_id", "url", "ts_ms", "event_time"))


def failed_clicks(lines: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Click lines and CSV records that do not parse: ``source, seq, line, reason, after_ms``.

    ``reason`` is the first that applies: ``blank`` (a space-separated line
    without text), ``fields`` (too few, or for CSV not exactly three) or
    ``time``.  A failing line has no reliable time, so ``after_ms`` is that of
    the nearest valid line before it in the same source, or null.
    """
    reason = (F.when(F.col("reason") == BAD_TIMESTAMP, F.lit("time"))
              .when(F.col("reason").isNotNull(), F.lit("fields")))
    blank = F.coalesce(is_blank_line("line"), F.lit(True))
    both = ingest_click_lines(lines).parsed.select(
        F.lit("lines").alias("source"), "seq", "line", "ts_ms",
        F.when(blank, F.lit("blank")).otherwise(reason).alias("reason")).unionByName(
        scan_click_csv(csv_lines).parsed.select(
            F.lit("csv").alias("source"), "seq", "line", "ts_ms", reason.alias("reason")))
    slim = both.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    valid = F.when(F.col("reason").isNull(), F.struct("seq", "ts_ms"))
    placed = running(slim, ["source"], ["seq"], {"_valid": Running("max", valid)})
    return placed.where(F.col("reason").isNotNull()).select(
        "source", "seq", "line", "reason", F.col("_valid.ts_ms").alias("after_ms"))


def failures_per_hour(failed: DataFrame) -> DataFrame:
    """Failing lines per source, UTC hour and reason."""
    return failed.groupBy("source", tumble_start("after_ms", 3600000).alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("lines"))


def register_click_table(clicks: DataFrame, name: str = "clickTable",
                         watermark_delay: str = "1 second") -> DataFrame:
    """Register typed clicks as a SQL view with a watermark on event time.

    The watermark matters only to streaming queries over the view; batch
    queries see every row.
    """
    table = clicks.withWatermark("event_time", watermark_delay) if clicks.isStreaming else clicks
    table.createOrReplaceTempView(name)
    return table


def classified_rows(result: Parsed) -> DataFrame:
    """All input lines with a ``status``: ``valid`` with typed columns, or ``quarantine`` with the raw line and reason.

    Stored as one table, a batch's valid rows and its quarantine are committed
    together.  On a stream, write it with :mod:`eventlens.streaming.runner`.
    """
    return result.parsed.select(
        "seq", *result.value_columns,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
        .alias("status"))


def write_parsed(result: Parsed, path: str, fmt: str = "parquet") -> str:
    """Publish valid rows and the quarantine in one pass over the input.

    Rows land under ``status=valid`` and ``status=quarantine``; a valid row
    does not keep its raw line.
    """
    return publish(classified_rows(result), path, fmt, partition_by=["status"])
