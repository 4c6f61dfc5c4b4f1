"""Jobs over sensor readings and raw sensor files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.sql import register_split_pieces, register_string_hash
from eventlens.functions.text import java_string_hash
from eventlens.operators import rolling, timers, transforms, windows
from eventlens.operators.aggregates import count_and_mean
from eventlens.operators.changelog import mean_retractions
from eventlens.operators.udfs import ProjectingResource, map_with_resource, mean_by_key_udaf
from eventlens.session import materialize, new_work_path
from eventlens.sinks.files import publish, read_published
from eventlens.sources.ingest import classified_rows, ingest_sensor_lines
from eventlens.sources.tables import read_table
from eventlens.streaming import jobs, runner


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_lines")


def ingest_sensor_file(spark: SparkSession, base_dir: str, unit: str = "ms") -> DataFrame:
    """Typed readings parsed from the raw sensor file (valid lines only)."""
    return ingest_sensor_lines(sensor_lines(spark, base_dir), unit).valid


def sensor_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sensor lines that did not parse, with the reason."""
    return ingest_sensor_lines(sensor_lines(spark, base_dir)).quarantine


def event_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.derive_event_time(readings(spark, base_dir))


def project_rename_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.project_rename(
        readings(spark, base_dir), [("id", "id"), ("ts_ms", "ts"), ("temperature", "temperature")])


def filter_sensor_job(spark: SparkSession, base_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """One sensor's readings through SQL; same rows as the DataFrame form."""
    readings(spark, base_dir).createOrReplaceTempView("sensor_readings")
    return spark.sql("SELECT seq, id, temperature FROM sensor_readings WHERE id = :sensor",
                     args={"sensor": sensor})


def filter_sensor_api_job(spark: SparkSession, base_dir: str,
                          sensor: str = "sensor_1") -> DataFrame:
    return transforms.select_equal(readings(spark, base_dir), "id", sensor,
                                   ["seq", "id", "temperature"])


def route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.route_by_threshold(readings(spark, base_dir))


def merge_high_low_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.merge_high_low(readings(spark, base_dir))


def prefix_filter_job(spark: SparkSession, base_dir: str, prefix: str = "sensor_1") -> DataFrame:
    return transforms.keep_prefix(sensor_lines(spark, base_dir), prefix)


def field_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.split_fields(sensor_lines(spark, base_dir), ",")


def lateral_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = transforms.lateral_pieces(readings(spark, base_dir), "id", "_",
                                    keep=("seq", "id", "ts_ms"))
    return out.select("seq", "pos", "id", "ts_ms", "word", "length")


def split_function_job(spark: SparkSession, base_dir: str, sep: str = "_") -> DataFrame:
    """Pieces of every id through the registered SQL table function."""
    name = register_split_pieces(spark)
    readings(spark, base_dir).createOrReplaceTempView("sensor_readings")
    return spark.sql(f"SELECT r.seq, p.pos, r.id, p.word, p.length FROM sensor_readings r, "
                     f"LATERAL {name}(r.id, :sep) p", args={"sep": sep})


def string_hash_job(spark: SparkSession, base_dir: str, factor: int = 33) -> DataFrame:
    """Readings with the id fingerprint, through the registered SQL function."""
    name = register_string_hash(spark)
    readings(spark, base_dir).createOrReplaceTempView("sensor_readings")
    return spark.sql(f"SELECT seq, id, ts_ms AS ts, temperature, {name}(id, :factor) AS code "
                     f"FROM sensor_readings", args={"factor": int(factor)})


def string_hash_api_job(spark: SparkSession, base_dir: str, factor: int = 33) -> DataFrame:
    r = readings(spark, base_dir)
    return r.select("seq", "id", F.col("ts_ms").alias("ts"), "temperature",
                    java_string_hash("id", factor).alias("code"))


def count_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_and_mean(readings(spark, base_dir))


def udaf_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_by_key_udaf(spark, readings(spark, base_dir))


def mean_retraction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_retractions(readings(spark, base_dir))


def resource_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["seq", "id", "temperature"]
    src = readings(spark, base_dir).select(*cols)
    return map_with_resource(src, lambda: ProjectingResource(cols),
                             "seq bigint, id string, temperature double")


def rolling_max_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling.rolling_max_by(readings(spark, base_dir))


def rolling_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling.rolling_max(readings(spark, base_dir))


def rolling_reduce_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling.rolling_reduce(readings(spark, base_dir))


def count_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling.count_window_avg(readings(spark, base_dir), size=10, slide=2)


def keyed_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling.keyed_running_count(readings(spark, base_dir))


def global_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling.global_running_count(readings(spark, base_dir).select("seq"))


def jump_alert_job(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    return rolling.jump_alert(readings(spark, base_dir), threshold)


def rising_alert_job(spark: SparkSession, base_dir: str, interval_ms: int = 10000) -> DataFrame:
    return timers.rising_alerts(readings(spark, base_dir), interval_ms)


def jump_rows(jumps: DataFrame) -> DataFrame:
    """Jump alerts in the columns of the alert table."""
    return jumps.select(F.lit("jump").alias("kind"), "seq", "id", F.col("ts_ms").alias("at_ms"),
                        "previous_temp", "current_temp")


def rising_rows(rising: DataFrame) -> DataFrame:
    """Rising-temperature alerts in the columns of the alert table."""
    none = F.lit(None)
    return rising.select(F.lit("rising").alias("kind"), none.cast("bigint").alias("seq"), "id",
                         F.col("alert_ms").alias("at_ms"), none.cast("double").alias("previous_temp"),
                         none.cast("double").alias("current_temp"))


def alert_feed_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Jump alerts and rising-temperature alerts in one table, written to ``out_path``."""
    r = readings(spark, base_dir)
    alerts = jump_rows(rolling.jump_alert(r, 10.0, keep=("ts_ms",))).unionByName(
        rising_rows(timers.rising_alerts(r, 10000)))
    return read_published(spark, publish(alerts, out_path or new_work_path(spark, "alerts")))


def extend_alert_feed(stream: DataFrame, path: str, checkpoint: str, delay_ms: int,
                      threshold: float = 10.0, interval_ms: int = 10000) -> DataFrame:
    """Add the alerts of all readings that have arrived since the last call, and return the whole alert table.

    Each kind of alert has a checkpoint of its own, from which the next call goes
    on.  ``delay_ms`` is how late readings may arrive to count for rising alerts.
    """
    folds = jobs.reading_folds(stream)
    jumps = folds.where(F.abs(F.col("temperature") - F.col("prev_temp")) >= threshold).select(
        "seq", "id", "ts_ms", F.col("prev_temp").alias("previous_temp"), F.col("temperature").alias("current_temp"))
    rising = jobs.rising_alert_stream(stream, interval_ms, delay_ms)
    runner.run_to_end(jump_rows(jumps), f"{path}/jump", f"{checkpoint}/jump")
    runner.run_to_end(rising_rows(rising), f"{path}/rising", f"{checkpoint}/rising")
    spark = stream.sparkSession
    return runner.read_appended(spark, f"{path}/jump").unionByName(runner.read_appended(spark, f"{path}/rising"))


def minute_series_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One temperature per sensor and minute from the raw sensor file.

    Under ``out_path`` it writes ``series``, and the lines that do not parse as
    ``quarantine``, each in place of the earlier one.
    """
    path = out_path or new_work_path(spark, "minute-series")
    rows = materialize(classified_rows(ingest_sensor_lines(sensor_lines(spark, base_dir))), "sensor-rows")
    publish(rows.where("status = 'quarantine'").select("seq", "line", "reason"), f"{path}/quarantine")
    series = windows.even_series(rows.where("status = 'valid'"))
    return read_published(spark, publish(series, f"{path}/series"))


def keyed_timer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return timers.keyed_timer_rows(readings(spark, base_dir), 10000)


def tumble_sensor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.tumble_count(readings(spark, base_dir), ["id"], 15000)


def full_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = readings(spark, base_dir).select("id", "ts_ms", "temperature")
    return windows.apply_full_window(src, windows.window_row_count,
                                     "id string, window_end bigint, count bigint", 15000, as_arrays=True)


def session_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.session_count(readings(spark, base_dir), 60000)


def sensor_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.tumble_stats(readings(spark, base_dir), 15000)


def silence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences of more than a minute, per sensor."""
    return windows.silences(readings(spark, base_dir))
