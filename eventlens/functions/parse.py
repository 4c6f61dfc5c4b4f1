"""Parsers for raw text records, as native column expressions.

A parser is a list of projection stages.  Each stage refers only to columns
made by the stage before, so Spark evaluates every expensive expression (the
split, the regular expressions, the casts) once per row: if the stages were
one nested expression, the optimizer would inline the split into every field
and every validity check.  The last stage leaves the typed fields and a
``reason`` column that is null for a valid record; callers separate valid
rows from the quarantine with one filter each, so a malformed line never
fails the job and never vanishes silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import java_split, java_trim

INTEGER_PATTERN = "\\A-?[0-9]+\\z"
DECIMAL_PATTERN = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# Reasons a raw record lands in the quarantine.
TOO_FEW_FIELDS = "too_few_fields"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"
NULL_LINE = "null_line"

_PARTS = "_parts"


def integer_or_null(text: Column) -> Column:
    """bigint of text that is an optional '-' and ASCII digits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def finite_decimal_or_null(text: Column) -> Column:
    """double of a finite decimal number (sign, fraction, exponent), else null."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)


def _stages(df: DataFrame, keep: list[str], stages: list[dict[str, Column]]) -> DataFrame:
    """Apply projection stages, then fence the result with a one-row ``inline``.

    A filter on the parsed columns (``reason IS NULL``) would otherwise be
    pushed below the projections with every expression inlined into it; a
    predicate on a generator's output stays above the generator.
    """
    cols = list(keep)
    out = df
    for stage in stages:
        carried = [c for c in cols if c not in stage]
        out = out.select(*carried, *[e.alias(n) for n, e in stage.items()])
        cols = carried + list(stage)
    return out.select(F.inline(F.array(F.struct(*cols))))


def parse_sensor_lines(df: DataFrame, line: str = "line", unit: str = "ms",
                       keep: list[str] | None = None) -> DataFrame:
    """Parse ``id,timestamp,temperature`` text into ``id, ts_ms, temperature, reason``.

    Split at every ',' with trailing empty pieces dropped; at least three
    pieces; piece 1 an integer as written; piece 2 a finite decimal after
    trimming; further pieces ignored; id kept exactly as written.  ``unit``
    is ``"ms"`` or ``"s"`` (seconds are scaled to milliseconds).  ``keep``
    lists input columns to carry (default: all).
    """
    if unit not in ("ms", "s"):
        raise ValueError("unit must be 'ms' or 's'")
    keep = list(df.columns) if keep is None else list(keep)
    parts = F.col(_PARTS)
    ts = integer_or_null(F.get(parts, 1))
    if unit == "s":
        ts = F.try_multiply(ts, F.lit(1000).cast("bigint"))
    typed = {"id": F.get(parts, 0), "ts_ms": ts,
             "temperature": finite_decimal_or_null(java_trim(F.get(parts, 2))),
             "_n": F.size(parts)}
    reason = {"reason": F.when(F.col(line).isNull(), F.lit(NULL_LINE))
              .when(F.col("_n") < 3, F.lit(TOO_FEW_FIELDS))
              .when(F.col("ts_ms").isNull(), F.lit(BAD_TIMESTAMP))
              .when(F.col("temperature").isNull(), F.lit(BAD_TEMPERATURE))}
    out = _stages(df, keep + ([line] if line not in keep else []),
                  [{_PARTS: java_split(line, ",")}, typed, reason])
    return out.drop(_PARTS, "_n")


def parse_click_lines(df: DataFrame, line: str = "line",
                      keep: list[str] | None = None) -> DataFrame:
    """Parse ``user url timestamp`` text into ``user_id, url, ts_ms, reason``.

    Split at every single space with trailing empty pieces dropped; at least
    three pieces; every field trimmed of characters up to U+0020; the time an
    integer; further pieces ignored.
    """
    keep = list(df.columns) if keep is None else list(keep)
    parts = F.col(_PARTS)
    typed = {"user_id": java_trim(F.get(parts, 0)), "url": java_trim(F.get(parts, 1)),
             "ts_ms": integer_or_null(java_trim(F.get(parts, 2))), "_n": F.size(parts)}
    reason = {"reason": F.when(F.col(line).isNull(), F.lit(NULL_LINE))
              .when(F.col("_n") < 3, F.lit(TOO_FEW_FIELDS))
              .when(F.col("ts_ms").isNull(), F.lit(BAD_TIMESTAMP))}
    out = _stages(df, keep + ([line] if line not in keep else []),
                  [{_PARTS: java_split(line, " ")}, typed, reason])
    return out.drop(_PARTS, "_n")


# One CSV field: a double-quoted field (commas literal, "" is one quote), an
# unquoted field not starting with a quote, or nothing.  The possessive repeats
# need no stack, so a field may be of any length.
_CSV_FIELD = '("(?:[^"]++|"")*+"|[^,"][^,]*|)'
CSV_THREE_FIELDS = "\\A" + _CSV_FIELD + "," + _CSV_FIELD + "," + _CSV_FIELD + "\\z"


def csv_unquote(field: Column) -> Column:
    """Value of one CSV field; an empty field is null, with quotes or without."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def is_blank_line(line: Column | str) -> Column:
    """A line with nothing but characters up to U+0020 holds no record."""
    text = F.col(line) if isinstance(line, str) else line
    return java_trim(text) == ""


def parse_click_csv_lines(df: DataFrame, line: str = "line",
                          keep: list[str] | None = None) -> DataFrame:
    """Parse headerless CSV ``user,url,ts`` text into ``user_id, url, ts_ms, reason``.

    Exactly three fields; quoted fields may hold commas and doubled quotes;
    unquoted fields are taken as written (a url keeps its leading space); the
    third field is an integer.  Empty fields are null.
    """
    keep = list(df.columns) if keep is None else list(keep)
    split = {_PARTS: F.when(F.col(line).rlike(CSV_THREE_FIELDS), F.array(
        *[F.regexp_extract(F.col(line), CSV_THREE_FIELDS, i) for i in (1, 2, 3)]))}
    parts = F.col(_PARTS)
    typed = {"user_id": csv_unquote(F.get(parts, 0)), "url": csv_unquote(F.get(parts, 1)),
             "ts_ms": integer_or_null(F.coalesce(csv_unquote(F.get(parts, 2)), F.lit(""))),
             "_ok": parts.isNotNull()}
    reason = {"reason": F.when(F.col(line).isNull(), F.lit(NULL_LINE))
              .when(~F.col("_ok"), F.lit(WRONG_FIELD_COUNT))
              .when(F.col("ts_ms").isNull(), F.lit(BAD_TIMESTAMP))}
    out = _stages(df, keep + ([line] if line not in keep else []), [split, typed, reason])
    return out.drop(_PARTS, "_ok")
