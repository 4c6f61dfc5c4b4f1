"""Schemas of the raw inputs and readers for stored tables.

Every read names its schema explicitly: text-derived tables are never
inferred, and a wrong file fails at read time instead of producing silently
mistyped columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# What a replayed table gives to one micro-batch.
REPLAY_BYTES = 256 * 2**20

SCHEMAS: dict[str, StructType] = {
    "page_views": _schema(("seq", LongType()), ("user_id", StringType()),
                          ("url", StringType()), ("ts_ms", LongType())),
    "sensor_readings": _schema(("seq", LongType()), ("id", StringType()),
                               ("ts_ms", LongType()), ("temperature", DoubleType())),
    "text_lines": _schema(("seq", LongType()), ("line", StringType())),
    "sensor_lines": _schema(("seq", LongType()), ("line", StringType())),
    "click_lines": _schema(("seq", LongType()), ("line", StringType())),
    "click_csv_lines": _schema(("seq", LongType()), ("line", StringType())),
    "queue_messages": _schema(("topic", StringType()), ("kafka_partition", IntegerType()),
                              ("msg_offset", LongType()), ("msg_ts", TimestampType()),
                              ("msg_key", StringType()), ("value", StringType())),
    "left_feed": _schema(("key", StringType()), ("tag", StringType()), ("ts_ms", LongType())),
    "right_feed": _schema(("key", StringType()), ("tag", StringType()), ("ts_ms", LongType())),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table: one Parquet file or folder per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def _bounded(spark: SparkSession, name: str, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """A stream reader for one table whose micro-batches have so many files, or so many bytes, at most."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    return reader


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a growing folder of Parquet files of one table as a stream.

    Files are picked up in modification order; ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` (one of them) bounds the input of each micro-batch.
    A bound by bytes suits tables of many small files, as every micro-batch
    has a fixed cost; a larger file is still read whole.  Offsets live in the query's
    checkpoint, so a restarted query continues where it stopped.
    """
    return _bounded(spark, name, max_files_per_trigger, max_bytes_per_trigger).parquet(path)


def stream_stored_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table, whether it is one Parquet file or a folder of them.

    A single file is picked out of ``base_dir`` with a file-name filter; a
    folder is streamed as it grows.
    """
    path = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return stream_table(spark, path, name, max_files_per_trigger, max_bytes_per_trigger)
    reader = _bounded(spark, name, max_files_per_trigger, max_bytes_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
