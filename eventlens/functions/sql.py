"""SQL functions registered in a session.

Both are SQL-bodied functions: Spark inlines their bodies into the calling
plan, so a query that calls them from SQL runs the same JVM code as the
DataFrame helpers in :mod:`eventlens.functions.text`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventlens.functions.text import STRING_HASH_SQL

# Java-style split of `s` at the literal `sep`, trailing empty pieces dropped.
JAVA_SPLIT_SQL = r"""
CASE
  WHEN s = '' THEN array('')
  WHEN regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), '') = ''
    THEN CAST(array() AS ARRAY<STRING>)
  ELSE split(regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), ''),
             concat('\\Q', sep, '\\E'), -1)
END
"""


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> str:
    """Register ``name(s STRING, factor INT) RETURNS INT``.

    The value is Java's ``String.hashCode`` of ``s`` times ``factor``,
    wrapped to a signed 32-bit integer.
    """
    body = STRING_HASH_SQL.format(s="s", factor="factor")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) "
              f"RETURNS INT RETURN {body}")
    return name


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> str:
    """Register the table function ``name(s STRING, sep STRING)``.

    It yields ``(pos INT, word STRING, length INT)`` per piece of ``s``:
    Java split semantics, length in UTF-16 code units.  Use it from SQL with
    ``FROM t, LATERAL name(t.col, '_')``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING) "
        f"RETURNS TABLE (pos INT, word STRING, length INT) RETURN "
        f"SELECT pos, col AS word, "
        f"CAST(shiftright(octet_length(encode(col, 'UTF-16BE')), 1) AS INT) AS length "
        f"FROM posexplode({JAVA_SPLIT_SQL})")
    return name
