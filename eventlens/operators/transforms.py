"""Row-wise operators: maps, flat maps, filters, routes, projections, merges.

None of these needs a shuffle; they compile into the scan's code-generated
stage, and their filters and projections reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import (java_double_text, java_split, java_timestamp_text, java_trim,
                                      seconds_floor_timestamp, utf16_length)
from eventlens.sinks.files import publish


def line_lengths(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per line: its length in UTF-16 code units."""
    return lines.select("seq", utf16_length(column).alias("length"))


def split_fields(lines: DataFrame, sep: str = ",", column: str = "line") -> DataFrame:
    """One row per separated field of each line, with its 0-based position."""
    return lines.select("seq", F.posexplode(java_split(column, sep)).alias("pos", "field"))


def keep_prefix(lines: DataFrame, prefix: str = "sensor_1", column: str = "line") -> DataFrame:
    """Rows whose text starts with ``prefix`` exactly (case-sensitive, untrimmed)."""
    return lines.where(F.col(column).startswith(prefix))


def project_rename(df: DataFrame, pairs: Sequence[tuple[str, str]],
                   key: str | None = "seq") -> DataFrame:
    """Choose and rename columns: ``pairs`` of (source column, output name)."""
    cols = [F.col(src).alias(dst) for src, dst in pairs]
    return df.select(*([F.col(key)] if key else []), *cols)


def select_equal(df: DataFrame, column: str, value, columns: Sequence[str]) -> DataFrame:
    """Projection plus an exact equality filter (pushed down to the scan)."""
    return df.where(F.col(column) == F.lit(value)).select(*columns)


def derive_event_time(df: DataFrame, ts_col: str = "ts_ms",
                      out_col: str = "event_time") -> DataFrame:
    """Add a UTC event time from epoch milliseconds truncated to whole seconds."""
    return df.withColumn(out_col, seconds_floor_timestamp(ts_col))


def route_by_threshold(readings: DataFrame, threshold: float = 30.0,
                       value_col: str = "temperature") -> DataFrame:
    """Tag each row ``high`` when its value exceeds ``threshold``, else ``low``.

    Every row lands in exactly one route; a null value is ``low``.
    """
    high = F.col(value_col) > F.lit(float(threshold))
    return readings.withColumn(
        "route", F.when(high, F.lit("high")).otherwise(F.lit("low")))


def write_routes(routed: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Publish each route as its own output folder (``route=high``, ``route=low``)."""
    return publish(routed, path, fmt, partition_by=["route"])


def merge_high_low(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Split readings at ``threshold``, reshape each side, and merge them.

    The high side is reduced to ``(id, temperature)``; the low side keeps
    whole readings; both are mapped to ``(id, temperature, label)`` and
    united, keeping duplicates.
    """
    high = (readings.where(F.col("temperature") > F.lit(float(threshold)))
            .select("seq", "id", "temperature"))
    low = readings.where(~(F.col("temperature") > F.lit(float(threshold))))
    high_out = high.select("seq", "id", "temperature", F.lit("high").alias("label"))
    low_out = low.select("seq", "id", "temperature", F.lit("low").alias("label"))
    return high_out.unionByName(low_out)


def lateral_pieces(df: DataFrame, column: str = "id", sep: str = "_",
                   keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Inner lateral join of each row with the pieces of one string column.

    Pieces follow Java's split (trailing empty pieces dropped); a row with no
    pieces has no output.  Each piece carries its position and UTF-16 length.
    """
    exploded = df.select(*keep, F.posexplode(java_split(column, sep)).alias("pos", "word"))
    return exploded.withColumn("length", utf16_length("word"))


def reading_records(readings: DataFrame) -> DataFrame:
    """``SensorReading:{id:..., timestamp:..., temperature:...}`` per reading."""
    record = F.concat(F.lit("SensorReading:{id:"), F.coalesce(F.col("id"), F.lit("null")),
                      F.lit(", timestamp:"), F.col("ts_ms").cast("string"),
                      F.lit(", temperature:"), java_double_text("temperature"), F.lit("}"))
    return readings.select(F.lit("reading").alias("kind"), "seq", record.alias("record"))


def click_records(clicks: DataFrame) -> DataFrame:
    """``Event{user='...', url='...', timestamp=...}`` per click (UTC time)."""
    record = F.concat(F.lit("Event{user='"), F.coalesce(F.col("user_id"), F.lit("null")),
                      F.lit("', url='"), F.coalesce(F.col("url"), F.lit("null")),
                      F.lit("', timestamp="), java_timestamp_text("ts_ms"), F.lit("}"))
    return clicks.select(F.lit("click").alias("kind"), "seq", record.alias("record"))


def write_text_records(records: DataFrame, path: str) -> str:
    """Publish one record per line as text files, one folder per kind."""
    return publish(records.select("kind", "record"), path, "text", partition_by=["kind"])


def merged_clicks(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct event of several click tables, with its number of records in each as a column of that name.

    User and url lose blanks and control characters at both ends, and an empty one is
    null.  Events are equal if user, url and time are; null equals null.
    """
    trimmed = {c: F.nullif(java_trim(F.col(c)), F.lit("")).alias(c) for c in ("user_id", "url")}
    parts = [clicks.select(*trimmed.values(), "ts_ms", F.lit(name).alias("source")) for name, clicks in sources.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("user_id", "url", "ts_ms").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in sources])
