"""Changelog and retraction streams of running aggregates.

A continuously updated aggregate is published as explicit change rows:
``+I`` (insert), ``-U`` / ``+U`` (update before / after), or
``(is_add, value)`` retraction pairs.  Each change row carries the ``seq`` of
the input row that caused it and a ``step`` (0 or 1), so replaying the rows
of a key in ``(seq, step)`` order rebuilds the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.exact import is_zero, part_range, to_double, with_parts
from eventlens.operators.prefix import DEFAULT_SPAN, Running, running

_CHANGE = "__change"


def count_changelog(clicks: DataFrame, key: str = "user_id", value: str = "url",
                    span: int = DEFAULT_SPAN) -> DataFrame:
    """Changes of the per-key count of non-null ``value``.

    The first row of a key inserts its count; a later row that changes the
    count retracts the old value and inserts the new one; a row that leaves
    it unchanged (null value) emits nothing.
    """
    counted = running(clicks, [key], ["seq"],
                      {"__rows": Running("count", F.lit(1)),
                       "total": Running("count", F.col(value))}, span=span)
    change = F.struct
    changes = (F.when(F.col("__rows") == 1,
                      F.array(change(F.lit(0).alias("step"), F.lit("+I").alias("kind"),
                                     F.col("total").alias("total"))))
               .when(F.col(value).isNotNull(),
                     F.array(change(F.lit(0).alias("step"), F.lit("-U").alias("kind"),
                                    (F.col("total") - 1).alias("total")),
                             change(F.lit(1).alias("step"), F.lit("+U").alias("kind"),
                                    F.col("total").alias("total")))))
    exploded = counted.select("seq", key, F.explode(changes).alias(_CHANGE))
    return exploded.select("seq", F.col(f"{_CHANGE}.step").alias("step"),
                           F.col(f"{_CHANGE}.kind").alias("kind"), key,
                           F.col(f"{_CHANGE}.total").alias("total"))


def mean_retractions(readings: DataFrame, key: str = "id", value: str = "temperature",
                     span: int = DEFAULT_SPAN) -> DataFrame:
    """Retraction stream of the per-key mean of ``value``.

    The first reading gives ``(true, mean)``; a later reading that changes
    the mean gives ``(false, old)`` then ``(true, new)``; an unchanged mean
    emits nothing.  Sums are exact for doubles of any size, whatever the
    order of summation: the mean stays put exactly when the new value equals
    the old mean, i.e. ``value * (n - 1) == old_sum``.
    """
    parts = part_range(readings, value)
    own = {part: f"__part{n}" for n, part in enumerate(parts)}
    acc = running(with_parts(readings.select("seq", key, value), value, own), [key], ["seq"],
                  {"__n": Running("count", F.lit(1))}
                  | {f"{name}_sum": Running("sum", F.col(name)) for name in own.values()}, span=span)
    n = F.col("__n")
    totals = [F.col(f"{name}_sum") for name in own.values()]
    old = [F.col(f"{name}_sum") - F.col(name) for name in own.values()]
    unchanged = is_zero([F.col(name) * (n - 1) - before for name, before in zip(own.values(), old)])
    # A generator's output is not worked out again for each place that reads it.
    means = acc.select(F.inline(F.array(F.struct(
        "seq", key, "__n", unchanged.alias("__unchanged"), (to_double(totals, parts[0]) / n).alias("__new"),
        F.when(n > 1, to_double(old, parts[0]) / (n - 1)).alias("__old")))))
    change = F.struct
    changes = (F.when(n == 1,
                      F.array(change(F.lit(0).alias("step"), F.lit(True).alias("is_add"),
                                     F.col("__new").alias("avg_temp"))))
               .when(~F.col("__unchanged"),
                     F.array(change(F.lit(0).alias("step"), F.lit(False).alias("is_add"),
                                    F.col("__old").alias("avg_temp")),
                             change(F.lit(1).alias("step"), F.lit(True).alias("is_add"),
                                    F.col("__new").alias("avg_temp")))))
    exploded = means.select("seq", key, F.explode(changes).alias(_CHANGE))
    return exploded.select("seq", F.col(f"{_CHANGE}.step").alias("step"),
                           F.col(f"{_CHANGE}.is_add").alias("is_add"), key,
                           F.col(f"{_CHANGE}.avg_temp").alias("avg_temp"))
