"""Per-key running operators in arrival order.

Each emits one row per input row (or per n-th row), in batch exactly as a
keyed streaming fold would.  Running values come from
:func:`eventlens.operators.prefix.running`, so a hot key is spread over many
tasks instead of being ordered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import java_split
from eventlens.operators.prefix import DEFAULT_SPAN, Running, running, seq_bucket


def keyed_running_count(df: DataFrame, key: str = "id", order: str = "seq",
                        span: int = DEFAULT_SPAN) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in arrival order."""
    out = running(df, [key], [order], {"n": Running("count", F.lit(1))}, span=span)
    return out.select(order, key, "n")


def global_running_count(df: DataFrame, order: str = "seq",
                         span: int = DEFAULT_SPAN) -> DataFrame:
    """Number all rows 1..N in arrival order, without a single-task window."""
    out = running(df, [], [order], {"n": Running("count", F.lit(1))}, span=span)
    return out.select(order, "n")


def rolling_max_by(readings: DataFrame, key: str = "id", value: str = "temperature",
                   span: int = DEFAULT_SPAN) -> DataFrame:
    """At each reading, the whole record of the key's highest value so far.

    Among equal values the earliest record (lowest seq) wins.
    """
    best = F.struct(F.col(value).alias("v"), (-F.col("seq")).alias("neg_seq"),
                    F.col("ts_ms").alias("ts"))
    out = running(readings, [key], ["seq"], {"__best": Running("max", best)}, span=span)
    return out.select("seq", key,
                      (-F.col("__best.neg_seq")).alias("max_seq"),
                      F.col("__best.ts").alias("max_ts_ms"),
                      F.col("__best.v").alias("max_temperature"))


def rolling_max(readings: DataFrame, key: str = "id", value: str = "temperature",
                span: int = DEFAULT_SPAN) -> DataFrame:
    """Running maximum of ``value``; other fields are those of the key's first row."""
    out = running(readings, [key], ["seq"],
                  {"__max": Running("max", F.col(value)),
                   "__first_ts": Running("first", F.col("ts_ms"))}, span=span)
    return out.select("seq", key, F.col("__first_ts").alias("ts_ms"),
                      F.col("__max").alias(value))


def rolling_reduce(readings: DataFrame, key: str = "id", value: str = "temperature",
                   span: int = DEFAULT_SPAN) -> DataFrame:
    """Running maximum of ``value`` beside the current row's own timestamp."""
    out = running(readings, [key], ["seq"], {"__max": Running("max", F.col(value))}, span=span)
    return out.select("seq", key, "ts_ms", F.col("__max").alias(value))


def jump_alert(readings: DataFrame, threshold: float = 10.0, key: str = "id",
               value: str = "temperature", span: int = DEFAULT_SPAN,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose value differs from the key's previous value by >= ``threshold``.

    Every reading becomes the next baseline, alert or not; the first reading
    of a key never alerts.  ``keep`` names extra input columns to carry.
    """
    out = running(readings, [key], ["seq"], {"__prev": Running("prev", F.col(value))},
                  span=span)
    alert = F.abs(F.col(value) - F.col("__prev")) >= F.lit(float(threshold))
    return (out.where(F.col("__prev").isNotNull() & alert)
            .select("seq", key, *keep, F.col("__prev").alias("previous_temp"),
                    F.col(value).alias("current_temp")))


def count_window_avg(readings: DataFrame, size: int = 10, slide: int = 2, key: str = "id",
                     value: str = "temperature", span: int = DEFAULT_SPAN) -> DataFrame:
    """At every ``slide``-th reading of a key, the mean of its last ``size``.

    Readings are numbered per key (n = 1, 2, ...).  The count window of the
    n-th reading covers readings max(1, n-size+1)..n.  Rows are cut into
    blocks of ``span`` numbers per key; the last ``size-1`` rows of a block
    are copied into the next block as context, so every frame is complete
    while no task orders more than one block of a key.
    """
    if span < size:
        raise ValueError("span must be at least the window size")
    numbered = running(readings, [key], ["seq"], {"n": Running("count", F.lit(1))}, span=span)
    offset = F.pmod(F.col("n") - 1, F.lit(span))
    block = F.col("n") - 1 - offset
    homes = F.when(offset >= F.lit(span - (size - 1)), F.array(block, block + span)) \
        .otherwise(F.array(block))
    spread = numbered.select("seq", key, "n", value, block.alias("home"),
                             F.explode(homes).alias("block"))
    frame = (Window.partitionBy(key, "block").orderBy("n")
             .rowsBetween(-(size - 1), Window.currentRow))
    averaged = spread.select("seq", key, "n", "home", "block",
                             F.avg(value).over(frame).alias("avg_temp"))
    return (averaged.where((F.col("home") == F.col("block"))
                           & (F.pmod(F.col("n"), F.lit(slide)) == 0))
            .select("seq", key, "n", "avg_temp"))


def every_n_avg(clicks: DataFrame, n: int = 5, reset: bool = False, key: str = "user_id",
                value: str = "ts_ms", span: int = DEFAULT_SPAN) -> DataFrame:
    """At every n-th row of a key, the integer mean of its values so far.

    Sums are exact decimals, so current epoch milliseconds never overflow.
    With ``reset`` the mean covers only the last block of n rows, which is a
    plain grouped aggregate over blocks.
    """
    exact = F.col(value).cast("decimal(38,0)")
    if reset:
        numbered = running(clicks, [key], ["seq"], {"k": Running("count", F.lit(1))},
                           span=span)
        blocks = numbered.withColumn("__block", F.col("k") - 1 - F.pmod(F.col("k") - 1, F.lit(n)))
        agg = blocks.groupBy(key, "__block").agg(
            F.count(F.lit(1)).alias("__rows"), F.sum(exact).alias("__sum"),
            F.max(F.struct("k", "seq")).alias("__last"))
        return (agg.where(F.col("__rows") == n)
                .select(F.col("__last.seq").alias("seq"), key,
                        F.col("__last.k").alias("k"),
                        floor_div(F.col("__sum"), F.lit(n)).alias("avg_ts_ms")))
    out = running(clicks, [key], ["seq"],
                  {"k": Running("count", F.lit(1)), "__sum": Running("sum", exact)}, span=span)
    return (out.where(F.pmod(F.col("k"), F.lit(n)) == 0)
            .select("seq", key, "k", floor_div(F.col("__sum"), F.col("k")).alias("avg_ts_ms")))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division rounded down (``b`` positive).

    Subtracting the non-negative remainder first makes the division exact,
    so no decimal rounding can push the quotient up.
    """
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def word_count_running(lines: DataFrame, sep: str = " ", span: int = DEFAULT_SPAN,
                       block: int = 1024) -> DataFrame:
    """At each token occurrence, the count of that word so far.

    Order is (seq, position in line).  Frequent words are the hot keys here;
    the bucketed running count splits them across tasks.  A bucket is a
    stretch of blocks of ``block`` lines that holds about ``span`` tokens, so
    long lines do not make it larger.
    """
    in_block = seq_bucket("seq", block).alias("_block")
    pieces = java_split("line", sep)
    sizes = lines.groupBy(in_block).agg(F.sum(F.greatest(F.size(pieces), F.lit(0))).alias("_tokens"))
    offsets = running(sizes, [], ["_block"],
                      {"_before": Running("sum", F.col("_tokens"), inclusive=False)})
    before = F.coalesce(F.col("_before"), F.lit(0))
    buckets = offsets.select("_block", (before - F.pmod(before, F.lit(int(span)))).alias("_bucket"))
    words = lines.select("seq", "line", in_block).join(buckets, "_block").select(
        "seq", "_bucket", F.posexplode(pieces).alias("pos", "word"))
    out = running(words, ["word"], ["seq", "pos"], {"count": Running("count", F.lit(1))},
                  bucket=F.col("_bucket"))
    return out.select("seq", "pos", "word", "count")
