"""Skew-safe running aggregates in arrival order.

A running value per key ("count so far", "hottest reading so far", "highest
time of all earlier rows") is naturally a window over ``partitionBy(key)``,
but that puts every row of a key into one task, and a global running value
(no key) puts the whole table into one task.  One key may hold a third of all
rows, so this module computes every running value in two levels instead:

1. Rows are cut into buckets of the ordering column (``seq div span``).  A
   window over ``(key, bucket)`` gives the running value inside the bucket;
   no task ever holds more than one bucket of one key.
2. Each ``(key, bucket)`` is folded to one total (a partial aggregate that
   combines map-side), and an exclusive running value over the buckets of a
   key gives what precedes each bucket.  That table has one row per bucket,
   ``span`` times smaller than the input.
3. The bucket prefix is joined back on ``(key, bucket)``, which the window
   already partitioned by, and combined with the in-bucket value.

Only associative folds are offered (sum, count, max, min, first), the value
of the previous row, and the whole-key total on every row, which covers every
ordered operator here.  Buckets are computed from the rows' own values, so both
reads of the input agree on them whatever the partitioning.  For an order by
event time, ``span`` is a length of time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width on a unique arrival offset: at most this many rows of
# one key are ever ordered inside a single task.
DEFAULT_SPAN = 1 << 20

_BUCKET = "_rp_bucket"
_GROUP = "_rp_group"
_RN = "_rp_row"


@dataclass(frozen=True)
class Running:
    """One running value.

    kind: ``sum``, ``count``, ``max``, ``min``, ``first`` (value of the
    key's first row), ``prev`` (value of the preceding row, null on the
    first row) or ``total`` (sum over all rows of the key, on every row).
    ``inclusive=False`` makes sum/count/max/min cover only the rows strictly
    before the current one.
    """

    kind: str
    expr: Column
    inclusive: bool = True


def seq_bucket(order_col: str, span: int) -> Column:
    """Bucket of an integer ordering column: its floor to a multiple of ``span``.

    Exact integer arithmetic (no division), increasing with the column.
    """
    c = F.col(order_col).cast("bigint")
    return c - F.pmod(c, F.lit(int(span)).cast("bigint"))


def running(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Running],
            bucket: Column | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add one column per entry of ``values``: its running value per key.

    ``order`` must be a total order within each key (it ends with a unique
    column).  ``bucket`` must not decrease along ``order``; by default it is
    the first ordering column divided by ``span``.
    """
    if bucket is None:
        bucket = seq_bucket(order[0], span)
    d = df.withColumn(_BUCKET, bucket)
    group_cols: list[str] = []
    if keys:
        d = d.withColumn(_GROUP, F.struct(*[F.col(k) for k in keys]))
        group_cols = [_GROUP]
    order_cols = [F.col(c) for c in order]

    inside = Window.partitionBy(*group_cols, _BUCKET).orderBy(*order_cols)
    upto_here = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_here = inside.rowsBetween(Window.unboundedPreceding, -1)
    # Without a key the bucket table (one row per bucket) is ordered whole.
    across = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy(_BUCKET)
    before_bucket = across.rowsBetween(Window.unboundedPreceding, -1)

    inner_cols, total_aggs, prefix_cols = [], [], []
    needs_row_number = False
    for name, spec in values.items():
        kind, e = spec.kind, spec.expr
        frame = upto_here if spec.inclusive else before_here
        tot, pre = f"_rp_{name}_tot", f"_rp_{name}_pre"
        if kind in ("sum", "count"):
            fold = F.sum if kind == "sum" else F.count
            inner_cols.append(fold(e).over(frame).alias(f"_rp_{name}_in"))
            total_aggs.append(fold(e).alias(tot))
            prefix_cols.append(F.sum(tot).over(before_bucket).alias(pre))
        elif kind in ("max", "min"):
            fold = F.max if kind == "max" else F.min
            inner_cols.append(fold(e).over(frame).alias(f"_rp_{name}_in"))
            total_aggs.append(fold(e).alias(tot))
            prefix_cols.append(fold(tot).over(before_bucket).alias(pre))
        elif kind == "first":
            inner_cols.append(F.first(e).over(upto_here).alias(f"_rp_{name}_in"))
            total_aggs.append(F.min_by(e, F.struct(*order_cols)).alias(tot))
            prefix_cols.append(F.first(tot).over(before_bucket).alias(pre))
        elif kind == "total":
            if not group_cols:
                raise ValueError("a total needs a key")
            total_aggs.append(F.sum(e).alias(tot))
            prefix_cols.append(F.sum(tot).over(Window.partitionBy(*group_cols)).alias(pre))
        elif kind == "prev":
            needs_row_number = True
            inner_cols.append(F.lag(e).over(inside).alias(f"_rp_{name}_in"))
            total_aggs.append(F.max_by(e, F.struct(*order_cols)).alias(tot))
            prefix_cols.append(F.lag(tot).over(across).alias(pre))
        else:
            raise ValueError(f"unknown running kind {kind!r}")
    if needs_row_number:
        inner_cols.append(F.row_number().over(inside).alias(_RN))

    inner = d.select("*", *inner_cols)
    totals = d.groupBy(*group_cols, _BUCKET).agg(*total_aggs)
    prefix = totals.select(*group_cols, _BUCKET, *prefix_cols)
    joined = inner.join(prefix, on=[*group_cols, _BUCKET], how="left")

    out = joined
    for name, spec in values.items():
        i, p = F.col(f"_rp_{name}_in"), F.col(f"_rp_{name}_pre")
        if spec.kind == "count":
            value = F.coalesce(p, F.lit(0)).cast("long") + F.coalesce(i, F.lit(0)).cast("long")
        elif spec.kind == "sum":
            value = _add_nullable(p, i)
        elif spec.kind == "max":
            value = F.greatest(p, i)
        elif spec.kind == "min":
            value = F.least(p, i)
        elif spec.kind == "first":
            value = F.coalesce(p, i)
        elif spec.kind == "total":
            value = p
        else:
            value = F.when(F.col(_RN) == 1, p).otherwise(i)
        out = out.withColumn(name, value)
    helper = [c for c in out.columns if c.startswith("_rp_")]
    return out.drop(*helper)


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where a missing side counts as nothing (null only if both are)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
