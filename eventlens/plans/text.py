"""Jobs over prose files: line scans, lengths and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.aggregates import word_count, write_word_counts
from eventlens.operators.rolling import word_count_running
from eventlens.operators.transforms import line_lengths
from eventlens.session import new_work_path
from eventlens.sinks.files import read_published
from eventlens.sources.tables import REPLAY_BYTES, read_table, stream_stored_table
from eventlens.streaming import jobs as stream_jobs
from eventlens.streaming import runner


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored line, byte for byte, keyed by its offset."""
    return read_table(spark, base_dir, "text_lines").select("seq", "line")


def line_length_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-16 length of every line."""
    return line_lengths(text_lines(spark, base_dir))


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every token over all lines."""
    return word_count(text_lines(spark, base_dir))


def running_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of each word at each of its occurrences."""
    return word_count_running(text_lines(spark, base_dir))


def word_count_file_job(spark: SparkSession, base_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Write the word counts as a result folder and read the folder back."""
    path = out_path or new_work_path(spark, "word-counts")
    write_word_counts(word_count(text_lines(spark, base_dir)), path)
    return read_published(spark, path)


def live_word_count_job(spark: SparkSession, base_dir: str, max_bytes_per_trigger: int = REPLAY_BYTES) -> DataFrame:
    """Word totals maintained by a streaming query over the stored lines.

    The stream runs to the end of the available input with its own checkpoint
    under the shared folder, writing updated totals per micro-batch of about
    ``max_bytes_per_trigger``; the result is the latest total of every word.
    """
    lines = stream_stored_table(spark, base_dir, "text_lines", max_bytes_per_trigger=max_bytes_per_trigger)
    out, _ = runner.run_to_end(stream_jobs.word_totals(lines), output_mode="update")
    return runner.read_latest(spark, out, ["word"])
