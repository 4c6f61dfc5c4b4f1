"""Keeps a caller's columns apart from those that an operator works with, so that no name can clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def as_row(table: DataFrame, leave_out: tuple[str, ...] = ()) -> Column:
    """One struct ``row`` of all columns of a table but those left out."""
    return F.struct(*[F.col(quoted(c)) for c in table.columns if c not in leave_out]).alias("row")


def from_row(columns: list[str], **replaced: Column) -> list[Column]:
    """The columns of a table again, out of ``row`` or, where given, from elsewhere."""
    return [(replaced[c] if c in replaced else F.col("row").getField(c)).alias(c) for c in columns]
