"""Shards of bounded size by extendible hashing.

A shard is named by the leading bits of its rows' hashes.  A bucket that
exceeds the byte limit is split on one more bit, and only such a bucket is.
Sizes are summed before the shuffle, and the directory grows with the number
of shards, not of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import as_row, from_row
from eventlens.session import materialize

STEP_BITS = 8


def leading_bits(count: int) -> Column:
    """The first bits of ``_h`` as text."""
    return F.substring(F.lpad(F.bin("_h"), 64, "0"), 1, count)


def split_buckets(cells: DataFrame, depth: int, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Shards found below oversized buckets of ``depth`` bits, and the buckets still too large.

    ``cells`` has (bits, bytes) at the depth after this step.
    """
    last = depth + STEP_BITS
    nodes = (cells.select(F.explode(F.sequence(F.lit(depth + (depth > 0)), F.lit(last))).alias("depth"), "bits", "bytes")
             .groupBy(F.expr("substring(bits, 1, depth)").alias("shard")).agg(F.sum("bytes").alias("shard_bytes")))
    nodes = materialize(nodes, "shard-sizes")
    above = nodes.select(F.col("shard").alias("_above"), (F.col("shard_bytes") > max_bytes).alias("_split"))
    at = F.length("shard")
    reached = nodes.withColumn("_above", F.when(at > 0, F.expr("substring(shard, 1, length(shard) - 1)"))).join(above, "_above", "left")
    # A bucket without a stored parent stands directly below one that was split before.
    reached = reached.where(F.coalesce("_split", F.lit(True)))
    fits = (F.col("shard_bytes") <= max_bytes) | (at >= 64)
    return reached.where(fits).select("shard", "shard_bytes"), reached.where(~fits & (at == last)).select(F.col("shard").alias("_open"))


def assign_shards(docs: DataFrame, key: list[str], text: str = "text", max_bytes: int = 64 << 20) -> DataFrame:
    """All columns of the table with n_bytes, shard, shard_bytes and fits.

    Rows go by a hash of the ``key`` columns and of the text, so a key with
    many texts is spread over shards.  ``shard`` is the text of the hash's leading
    bits; a table that fits as a whole is one shard with an empty name.  Only rows that
    are equal in key and text cannot be split: if they alone exceed the limit,
    or one text does, ``fits`` is false.  A null text has 0 bytes.  Columns of the same
    names are replaced.
    """
    added = ["n_bytes", "shard", "shard_bytes", "fits"]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(as_row(docs), F.xxhash64(*key, text).alias("_h"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    waiting, depth, found = rows.select("_h", "n_bytes"), 0, []
    while depth < 64:
        cells = waiting.groupBy(leading_bits(depth + STEP_BITS).alias("bits")).agg(F.sum("n_bytes").alias("bytes"))
        shards, oversized = split_buckets(cells, depth, max_bytes)
        found.append(shards)
        depth += STEP_BITS
        if oversized.isEmpty():
            break
        waiting = waiting.withColumn("_open", leading_bits(depth)).join(oversized, "_open", "left_semi").drop("_open")
    directory = materialize(reduce(DataFrame.union, found), "shard-directory")
    # Every shard stands in the directory once for each cell of the last step that decided it.
    for step in range(STEP_BITS, depth + 1, STEP_BITS):
        low = step - STEP_BITS + (step > STEP_BITS)
        part = directory.where(F.length("shard").between(low, step))
        spread = part.select("shard", "shard_bytes", F.expr(
            f"explode(sequence(0, shiftleft(1, {step} - length(shard)) - 1))").alias("_rest"))
        cells = spread.select(F.concat("shard", F.expr(f"right(lpad(bin(_rest), {step}, '0'), {step} - length(shard))")).alias("_cell"),
                              F.col("shard").alias(f"_shard{step}"), F.col("shard_bytes").alias(f"_bytes{step}"))
        rows = rows.withColumn("_cell", leading_bits(step)).join(cells, "_cell", "left").drop("_cell")
    steps = range(STEP_BITS, depth + 1, STEP_BITS)
    size = F.coalesce(*[f"_bytes{s}" for s in steps])
    return rows.select(*from_row(kept), "n_bytes", F.coalesce(*[f"_shard{s}" for s in steps]).alias("shard"),
                       size.alias("shard_bytes"), (size <= max_bytes).alias("fits"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one file in a folder of its own."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by its text's bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, ["doc_id"]).drop("text")
