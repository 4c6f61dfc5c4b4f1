"""String and number expressions with Java semantics.

Raw inputs of this library come from Java-era producers, so splitting,
trimming, lengths, hashes and number/time text follow the Java platform
rules.  Every function here returns a native Spark ``Column``: the work stays
inside the JVM and whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim: every code point up to U+0020.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote_regex(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def java_split(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of ``sep`` and drop trailing empty pieces.

    ``"a,,b,,"`` gives ``[a, "", b]``; ``""`` gives ``[""]``; ``",,"`` gives
    ``[]``; ``",a"`` gives ``["", a]``.  Spark's own ``split`` keeps the
    trailing empty pieces, so they are stripped first.  ``\\z`` anchors at
    the true end of the string (``$`` would also match before a final
    carriage return).
    """
    s = _col(c)
    quoted = _quote_regex(sep)
    stripped = F.regexp_replace(s, f"(?:{quoted})+\\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, quoted, -1)))


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020, as String.trim."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16BE")), 1).cast("int")


# Body of the string fingerprint, shared by the SQL function and the
# DataFrame helper.  The code points of s are folded as UTF-16 code units:
# h = h * 31 + unit modulo 2^32 (long arithmetic, so ANSI mode never
# overflows); a code point beyond U+FFFF is its surrogate pair, folded in one
# step as h * 31^2 + high * 31 + low.  The result is h * factor modulo 2^32
# read as a signed 32-bit integer.
STRING_HASH_SQL = (
    "CAST(pmod(CAST(CASE WHEN char_length({s}) = 0 THEN CAST(0 AS BIGINT) ELSE aggregate("
    "transform(sequence(1, char_length({s})), i -> CAST(ascii(substring({s}, i, 1)) AS BIGINT)), "
    "CAST(0 AS BIGINT), (h, c) -> CASE WHEN c < 65536 THEN pmod(h * 31 + c, " + str(_TWO_32) + ") "
    "ELSE pmod(h * 961 + (55296 + shiftright(c - 65536, 10)) * 31 + 56320 + ((c - 65536) & 1023), "
    + str(_TWO_32) + ") END) END AS DECIMAL(38, 0)) "
    "* {factor} + " + str(_TWO_31) + ", " + str(_TWO_32) + ") - " + str(_TWO_31) + " AS INT)"
)


def java_string_hash(c: Column | str, factor: int = 1) -> Column:
    """Java ``String.hashCode`` times ``factor``, wrapped to a signed int.

    The same arithmetic as :data:`STRING_HASH_SQL`, built from columns.
    """
    s = _col(c)
    n = F.char_length(s)
    points = F.transform(F.sequence(F.lit(1), n),
                         lambda i: F.ascii(F.substring(s, i, 1)).cast("bigint"))
    two32 = F.lit(_TWO_32)

    def fold(h, cp):
        off = cp - 65536
        pair = (F.lit(0xD800) + F.shiftright(off, 10)) * 31 + F.lit(0xDC00) + off.bitwiseAND(1023)
        return F.when(cp < 65536, F.pmod(h * 31 + cp, two32)).otherwise(
            F.pmod(h * 961 + pair, two32))

    h = F.when(n == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(points, F.lit(0).cast("bigint"), fold))
    wrapped = F.pmod(h.cast("decimal(38,0)") * F.lit(int(factor)) + F.lit(_TWO_31), two32)
    return (wrapped - F.lit(_TWO_31)).cast("int")


def java_double_text(c: Column | str) -> Column:
    """Text of a double as Java's ``Double.toString`` writes it.

    Spark's cast of a double to string uses that very method: ``31.0``,
    ``-4.25``, ``1.0E7``, ``1.0E-4``.
    """
    return _col(c).cast("double").cast("string")


def java_timestamp_text(ms: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.F`` of epoch milliseconds in UTC.

    The fraction drops trailing zeros but keeps one digit (400 ms gives
    ``.4``, 0 ms gives ``.0``), as ``java.sql.Timestamp.toString``.  Pure
    arithmetic, so the result does not depend on the session time zone.
    """
    m = _col(ms).cast("bigint")
    day_ms = F.lit(86400000)
    tod = F.pmod(m, day_ms)
    day = F.date_from_unix_date(((m - tod) / day_ms).cast("int"))
    hh = F.floor(tod / 3600000)
    mi = F.pmod(F.floor(tod / 60000), F.lit(60))
    ss = F.pmod(F.floor(tod / 1000), F.lit(60))
    frac = F.pmod(tod, F.lit(1000))
    frac_text = F.when(frac == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+\\z", ""))
    return F.concat(
        day.cast("string"), F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(mi.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"), F.lit("."), frac_text)


def seconds_floor_timestamp(ms: Column | str) -> Column:
    """UTC timestamp of epoch milliseconds truncated to whole seconds."""
    m = _col(ms).cast("bigint")
    return F.timestamp_seconds(((m - F.pmod(m, F.lit(1000))) / 1000).cast("bigint"))


def millis_timestamp(ms: Column | str) -> Column:
    """UTC timestamp with millisecond precision from epoch milliseconds."""
    return F.timestamp_millis(_col(ms).cast("bigint"))
