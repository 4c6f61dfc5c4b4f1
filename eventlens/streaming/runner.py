"""Running streaming queries to completion and storing their output exactly once.

Streaming jobs here read a folder of files (or a queue), keep offsets and
state in a checkpoint under the shared folder, and write each micro-batch to
its own folder named by batch id and attempt.  Readers keep one committed
attempt per batch, so the stored output is exactly once even though the sink
is plain files and nothing is ever deleted; they take the union of all
batches, or the latest row per key for aggregates written in update mode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import new_work_path
from eventlens.sinks.files import BATCH_COL, read_batches, write_batch


def batch_folder_writer(path: str, fmt: str = "parquet", finish: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing batch ``n``, or what ``finish`` makes of it, under ``path/batch_id=n``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(finish(batch) if finish else batch, path, batch_id, fmt)
    return write


def start(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None,
          finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start ``stream`` writing batch folders under ``path``, each micro-batch put through ``finish`` first."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_folder_writer(path, finish=finish)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(stream: DataFrame, path: str | None = None, checkpoint: str | None = None,
               output_mode: str = "append", finish: Callable[[DataFrame], DataFrame] | None = None) -> tuple[str, str]:
    """Process everything available now, then stop; returns (output, checkpoint)."""
    spark = stream.sparkSession
    path = path or new_work_path(spark, "stream-out")
    checkpoint = checkpoint or new_work_path(spark, "stream-checkpoint")
    query = start(stream, path, checkpoint, output_mode, finish=finish)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return path, checkpoint


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Every row written by an append-mode stream, each batch once."""
    return read_batches(spark, path).drop(BATCH_COL)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest row per key written by an update-mode stream (highest batch id)."""
    rows = read_batches(spark, path)
    rank = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (rows.withColumn("_rank", F.row_number().over(rank))
            .where(F.col("_rank") == 1).drop("_rank", BATCH_COL))
