"""Exact sums of doubles of any size, as mergeable whole-number parts.

A double stands for the shortest decimal number that is written for it, such as
35.8.  Its digits are divided among parts of nine decimal places.  Each part is
an ordinary sum of bigints, so partial sums merge in any order without
rounding; carries between parts are settled only when a total is read.
A part has room for the sum of nine billion rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 9
UNIT = 10**PLACES


def part_range(df: DataFrame, value: str) -> range:
    """Parts that the digits of a column fall in; part 0 begins at the decimal point."""
    size = F.abs(value)
    low, high = df.where((size > 0) & (size < float("inf"))).agg(F.min(size), F.max(size)).first()
    if low is None:
        return range(1)
    # A double has at most 17 digits.
    return range((math.floor(math.log10(low)) - 17) // PLACES, (math.floor(math.log10(high)) + 1) // PLACES + 1)


def _div(number: Column, by: Column | int) -> Column:
    """Whole-number quotient, rounded toward zero."""
    return F.call_function("div", number, F.lit(by) if isinstance(by, int) else by)


def with_parts(df: DataFrame, value: str, names: dict[int, str]) -> DataFrame:
    """Add the parts of ``value`` as columns; ``names`` gives the column of each part.

    All parts are null where the value is null, NaN or infinite.
    """
    text, digits, place = "_exact_text", "_exact_digits", "_exact_place"
    number, exponent = F.substring_index(text, "E", 1), F.substring_index(text, "E", -1)
    staged = df.withColumn(text, F.abs(value).cast("string")).withColumns({
        digits: F.replace(number, F.lit("."), F.lit("")).try_cast("bigint") * F.when(F.col(value) < 0, -1).otherwise(1),
        place: F.when(F.contains(F.col(text), F.lit("E")), exponent.try_cast("int")).otherwise(0)
        - F.length(F.substring_index(number, ".", -1))})
    powers = F.array(*[F.lit(10**n).cast("bigint") for n in range(PLACES + 1)])
    first, shift = F.floor(F.col(place) / PLACES), F.pmod(place, F.lit(PLACES))
    kept = F.get(powers, PLACES - shift)
    above = _div(F.col(digits), kept)
    parts = {name: F.when(first == part, F.col(digits) % kept * F.get(powers, shift)).when(first == part - 1, above % UNIT).when(
        first == part - 2, _div(above, UNIT)).when(F.col(digits).isNotNull(), 0) for part, name in names.items()}
    return staged.withColumns(parts).drop(text, digits, place)


def _weight(part: int) -> tuple[Column, Column]:
    """What one unit of a part is worth, as two factors, since the smallest weights are no doubles."""
    fine = -300 if part * PLACES < -300 else 0
    return F.lit(float(f"1e{part * PLACES - fine}")).alias("weight"), F.lit(float(f"1e{fine}")).alias("fine")


def is_zero(parts: list[Column]) -> Column:
    """Whether parts, given from the lowest on, add up to exactly zero."""
    def settle(state: Column, part: Column) -> Column:
        size = part + state["carry"]
        return F.struct(_div(size, UNIT).alias("carry"), (state["empty"] & (size % UNIT == 0)).alias("empty"))

    start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.lit(True).alias("empty"))
    return F.aggregate(F.array(*parts), start, settle, lambda total: (total["carry"] == 0) & total["empty"])


def to_double(parts: list[Column], lowest: int) -> Column:
    """The sum of all parts as a double, right to about 16 digits."""
    # The sum and its negative are settled side by side; the one that is not negative has no digits of mixed signs.
    def settle(state: Column, part: Column) -> Column:
        fields = []
        for side, own in (("up", part["size"]), ("down", -part["size"])):
            size = own + state[side]
            digits = F.pmod(size, F.lit(UNIT))
            fields += [_div(size - digits, UNIT).alias(side), (state[f"{side}_value"] + digits * part["weight"] * part["fine"]).alias(f"{side}_value")]
        return F.struct(*fields)

    def whole(total: Column) -> Column:
        weight, fine = _weight(lowest + len(parts))
        value = [F.when(total[side] == 0, total[f"{side}_value"]).otherwise(total[f"{side}_value"] + total[side] * weight * fine)
                 for side in ("up", "down")]
        return F.when(total["up"] < 0, -value[1]).otherwise(value[0])

    none, nothing = F.lit(0).cast("bigint"), F.lit(0.0)
    start = F.struct(none.alias("up"), nothing.alias("up_value"), none.alias("down"), nothing.alias("down_value"))
    return F.aggregate(F.array(*[F.struct(p.alias("size"), *_weight(lowest + n)) for n, p in enumerate(parts)]), start, settle, whole)
