"""One-to-one matching of two feeds in order of time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.prefix import Running, running, seq_bucket
from eventlens.session import materialize, ship_package

FAR = 1 << 62


def bounds_before(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``least`` and ``most``: what all earlier rows of the group do together to a carried number.

    Each row raises the number to its ``low`` and then cuts it to its ``high``.  Any
    chain of such steps is again one raise and one cut.  ``opens`` marks the
    first row of each group.
    """
    ship_package(rows.sparkSession)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, most = -FAR, FAR
        for batch in batches:
            found = []
            for opens, low, high in zip(*(batch.column(c).to_pylist() for c in ("opens", "low", "high"))):
                if opens:
                    least, most = -FAR, FAR
                found.append((least, most))
                least, most = min(max(least, low), high), min(max(most, low), high)
            columns = [pa.array(side, pa.int64()) for side in zip(*found)] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "least", "most"])

    schema = rows.select("*", F.lit(0).cast("long").alias("least"), F.lit(0).cast("long").alias("most")).schema
    return rows.repartition(*group).sortWithinPartitions(*group, order).mapInArrow(walk, schema)


def pair_in_order(left: DataFrame, right: DataFrame, limit_ms: int = 3600000, key: str = "key", ts: str = "ts_ms",
                  slot_ms: int = 600000, span: int = 1 << 16) -> DataFrame:
    """(key, status, left_ts, right_ts): each right row takes the earliest free left row of its key.

    The left row must not be later than the right one, nor more than ``limit_ms``
    older.  Rows without a partner are ``left_open`` or ``right_open``, so that every
    input row appears exactly once.  Repeated rows are separate events.

    Left and right rows are numbered by time.  After a right row, the number of the
    last left row used up is at least that of the rows too old by then, at
    most that of the rows seen so far, and otherwise one more than before.  Those
    bounds are combined for ``span`` right rows at a time, so a key with
    very many rows is spread over tasks.
    """
    owner = F.struct(F.col(key).alias("key")).alias("owner")
    at = F.col(ts).cast("long")
    # Kind 0 is a left row, 1 a right row, 2 the moment after which a left row is too old.
    events = left.select(owner, F.inline(F.array(F.struct(at.alias("at"), F.lit(0).alias("kind")), F.struct((at + limit_ms).alias("at"), F.lit(2).alias("kind")))))
    events = events.unionByName(right.select(owner, at.alias("at"), F.lit(1).alias("kind")))
    counts = {name: Running("count", F.when(F.col("kind") == kind, 1)) for kind, name in enumerate(("lefts", "rights", "expired"))}
    numbered = materialize(running(events, ["owner"], ["at", "kind"], counts, bucket=seq_bucket("at", slot_ms)).where("kind < 2"), "numbered-events")

    place = F.col("rights") - 1
    rights = numbered.where("kind = 1").select(
        "owner", "at", "rights", (place - F.pmod(place, F.lit(span))).alias("slot"), (F.pmod(place, F.lit(span)) == 0).alias("opens"),
        (F.col("expired") - place).alias("low"), (F.col("lefts") - F.col("rights")).alias("high"))
    inside = materialize(bounds_before(rights, ["owner", "slot"], "rights"), "matching-rows")
    after = [F.least(F.greatest(side, "low"), "high").alias(name) for side, name in (("least", "low"), ("most", "high"))]
    slots = inside.groupBy("owner", "slot").agg(F.max_by(F.struct(*after), "rights").alias("all")).select(
        "owner", "slot", (F.col("slot") == 0).alias("opens"), "all.*")
    starts = materialize(bounds_before(slots, ["owner"], "slot").select(
        "owner", "slot", F.least(F.greatest(F.lit(0), "least"), "most").alias("start")), "matching-slots")

    carried = F.greatest(F.least(F.greatest("start", "least"), "most"), "low")
    taken = inside.join(starts, ["owner", "slot"]).select(
        "owner", F.when(carried <= F.col("high"), carried + F.col("rights")).alias("number"), F.col("at").alias("right_ts"))
    lefts = numbered.where("kind = 0").select("owner", F.col("lefts").alias("number"), F.col("at").alias("left_ts"))
    status = F.when(F.col("right_ts").isNull(), "left_open").when(F.col("left_ts").isNull(), "right_open").otherwise("paired")
    return lefts.join(taken, ["owner", "number"], "full").select(F.col("owner.key").alias(key), status.alias("status"), "left_ts", "right_ts")
