"""Upsert of a keyed DataFrame into a relational table.

The rows are bulk-written by Spark's JDBC writer (one connection per
partition, batched inserts) into a staging table made for this write, then a
single set-based statement merges the staging table into the target and the
staging table is dropped.  The statement runs once, on the driver, and moves
no data through it.  Re-running the same write leaves the target unchanged,
and rows of keys absent from the input stay as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _newer(order: Sequence[str], new: str, old: str) -> str:
    """SQL for: row ``new`` comes after row ``old`` in the order of ``order``."""
    terms = []
    for i, col in enumerate(order):
        same = [f"{new}.{_q(c)} = {old}.{_q(c)}" for c in order[:i]]
        terms.append("(" + " AND ".join([*same, f"{new}.{_q(col)} > {old}.{_q(col)}"]) + ")")
    return "(" + " OR ".join(terms) + ")"


def merge_statement(target: str, staging: str, keys: Sequence[str], values: Sequence[str],
                    dialect: str = "merge", newer_by: Sequence[str] = ()) -> str:
    """The upsert statement moving ``staging`` rows into ``target``.

    ``merge`` is standard SQL MERGE (Derby, H2, Oracle, SQL Server,
    PostgreSQL 15+); ``postgres`` uses INSERT ... ON CONFLICT; ``mysql``
    uses INSERT ... ON DUPLICATE KEY UPDATE with backtick quoting.  With
    ``newer_by`` (MERGE only), an existing row is replaced only by a row that
    comes after it in that column order, so replaying older input never
    moves the table backwards.
    """
    cols = [*keys, *values]
    if newer_by and dialect != "merge":
        raise ValueError("newer_by needs the merge dialect")
    if dialect == "mysql":
        q = (lambda n: "`" + n.replace("`", "``") + "`")
        return (f"INSERT INTO {target} ({', '.join(map(q, cols))}) "
                f"SELECT {', '.join(map(q, cols))} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE " + ", ".join(f"{q(v)} = VALUES({q(v)})" for v in values))
    if dialect == "postgres":
        return (f"INSERT INTO {target} ({', '.join(map(_q, cols))}) "
                f"SELECT {', '.join(map(_q, cols))} FROM {staging} "
                f"ON CONFLICT ({', '.join(map(_q, keys))}) DO UPDATE SET "
                + ", ".join(f"{_q(v)} = EXCLUDED.{_q(v)}" for v in values))
    if dialect != "merge":
        raise ValueError(f"unknown dialect {dialect!r}")
    on = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in keys)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED{' AND ' + _newer(newer_by, 's', 't') if newer_by else ''} "
            f"THEN UPDATE SET " + ", ".join(f"{_q(v)} = s.{_q(v)}" for v in values)
            + f" WHEN NOT MATCHED THEN INSERT ({', '.join(map(_q, cols))}) "
            f"VALUES ({', '.join('s.' + _q(c) for c in cols)})")


def _execute(spark, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
        stmt.close()
    finally:
        conn.close()


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: dict[str, str] | None = None, dialect: str = "merge",
                staging: str | None = None, staging_column_types: str | None = None,
                newer_by: Sequence[str] = ()) -> None:
    """Upsert ``df`` into ``table`` keyed by ``keys``; other columns are values.

    ``df`` must hold at most one row per key (for example the latest value
    per key); the target table must exist with a unique key on ``keys``.
    ``staging_column_types`` overrides column types of the staging table
    (for example ``"id VARCHAR(200)"`` where the database's default text type
    cannot be compared with the target's key type).
    """
    properties = dict(properties or {})
    values = [c for c in df.columns if c not in keys]
    stage = staging or f"{table}_stage_{uuid.uuid4().hex[:12]}"
    writer = df.write.format("jdbc").mode("overwrite").option("url", url) \
        .option("dbtable", stage).options(**properties)
    if staging_column_types:
        writer = writer.option("createTableColumnTypes", staging_column_types)
    writer.save()
    _execute(df.sparkSession, url, properties,
             [merge_statement(table, stage, keys, values, dialect, newer_by),
              f"DROP TABLE {stage}"])


def jdbc_upsert_writer(url: str, table: str, keys: Sequence[str], order: Sequence[str],
                       properties: dict[str, str] | None = None,
                       staging_column_types: str | None = None):
    """A ``foreachBatch`` function keeping the latest row per key in ``table``.

    Each micro-batch is reduced to its greatest row per key in ``order`` (a
    partial aggregate), then merged so that a stored row is replaced only by
    a greater one.  A replayed batch therefore leaves the table unchanged.
    """
    from eventlens.operators.aggregates import latest_per_key

    def write(batch: DataFrame, batch_id: int) -> None:
        values = [c for c in batch.columns if c not in keys]
        latest = latest_per_key(batch, list(keys), values, list(order))
        upsert_jdbc(latest, url, table, keys, properties,
                    staging=f"{table}_b{batch_id}_{uuid.uuid4().hex[:8]}",
                    staging_column_types=staging_column_types, newer_by=order)

    return write


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None
              ) -> DataFrame:
    """Read a relational table (for checks and downstream jobs)."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
