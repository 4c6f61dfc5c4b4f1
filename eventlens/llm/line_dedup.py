"""Removal of lines that many documents share, with levelled runs of line hashes.

Lines are taken in batches, from the documents with the largest ids down.  A
batch is first anti-joined with the stored runs: a line already known from
enough documents is settled, since its keeper has been seen.  The rest becomes
a run of its own, sorted by hash.  When a level is full, its runs are merged into
one run of the next level, which adds up their document counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from eventlens.llm.columns import as_row, from_row
from eventlens.session import materialize, new_work_path

BLANKS = " \t\n\x0b\f\r"
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, and with A to Z in lower case."""
    bare = F.trim(line, F.lit(BLANKS))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, letters, letters.lower()))


def id_number(table: DataFrame, doc_id: str) -> Column:
    """A number that never falls where the id rises: the id itself, or the first seven bytes of a text id."""
    if isinstance(table.schema[doc_id].dataType, NumericType):
        return F.col(doc_id)
    start = F.substring(F.col(doc_id).cast("string").cast("binary"), 1, 7)
    return F.conv(F.rpad(F.hex(start), 14, "0"), 16, 10).cast("bigint")


class LineRuns:
    """Sorted runs of (line hash, documents, keeper) in levels of at most ``fanout`` runs."""

    def __init__(self, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Store a batch of (h1, h2, docs, keeper) whose keepers are smaller than all stored ones."""
        for run in self.runs():
            lines = lines.join(run.where(F.col("docs") >= self.min_docs), HASH, "left_anti")
        self.levels[0].append(materialize(lines.repartition(*HASH).sortWithinPartitions(*HASH), "line-run"))
        for depth, level in enumerate(self.levels):
            if len(level) > self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(materialize(merged(level).sortWithinPartitions(*HASH), "line-run"))
                level.clear()

    def settled(self) -> DataFrame | None:
        """Lines of at least ``min_docs`` documents, each with the largest document id holding it."""
        return merged(self.runs()).where(F.col("docs") >= self.min_docs) if self.runs() else None


def merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, runs).groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20,
                      min_docs: int = 3, batches: int = 4) -> DataFrame:
    """All columns of the table, with shared lines removed from the text, and n_lines and n_dropped.

    A line counts by its ``line_key``.  A key of at least ``min_chars``
    characters that is found in at least ``min_docs`` documents stays only in
    the document with the largest id; text ids compare by their bytes.  Other lines stay in their order.  A null
    text is one empty line.  Rows that share a doc_id count as one document;
    rows without a doc_id do not count and keep their lines.  Columns named
    n_lines or n_dropped are replaced.
    """
    spark = docs.sparkSession
    columns, number = [c for c in docs.columns if c not in ("n_lines", "n_dropped")], id_number(docs, doc_id)
    rows = docs.select(as_row(docs, (text,)), F.col(text).alias("text"), F.col(doc_id).alias("_id"), number.alias("_number"),
                       F.xxhash64(text).alias("_hash"), F.coalesce(text, F.lit("")).alias("_text"))
    bounds = docs.agg(F.percentile_approx(number, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = reduce(lambda a, b: a + b, [(F.col("_number") <= F.lit(b)).cast("int") for b in sorted(set(bounds))], F.lit(0))
    lines = (rows.where("_id IS NOT NULL").select("_id", "_number", "_hash", F.posexplode(F.split("_text", "\n")).alias("at", "line"))
             .select("_id", "_number", "_hash", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
             .select(batch.alias("batch"), "_id", "_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    path = new_work_path(spark, "lines")
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.select("_id", "_hash", "at", *HASH, "batch").schema).parquet(path)
    runs = LineRuns(min_docs)
    for i in range(len(set(bounds)) + 1):
        runs.add(lines.where(F.col("batch") == i).groupBy(*HASH).agg(
            F.count_distinct("_id").alias("docs"), F.max("_id").alias("keeper")))
    # Stored first: Spark splits the tasks of a very common line only if both sides of the join are plain shuffles.
    settled = materialize(runs.settled(), "shared-lines")
    marks = (lines.join(settled, HASH).where("_id < keeper").groupBy("_id", "_hash")
             .agg(F.collect_set("at").alias("_gone")))
    joined = rows.join(marks.hint("shuffle_hash"), ["_id", "_hash"], "left")
    # The one-element array makes Spark split the text once, not once per line.
    rest = F.transform(F.array(F.split("_text", "\n")), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_gone"), lambda i: parts[i]), "\n"))[0]
    n_lines = F.length("_text") - F.length(F.replace("_text", F.lit("\n"), F.lit(""))) + 1
    return joined.select(*from_row(columns, **{text: F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)}),
                         n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, removed lines and a digest of the kept text of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
