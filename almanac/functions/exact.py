"""Exact sums of decimal numbers of any size, from their text.

A sum of Spark decimals holds 38 digits, too few for 1e30 beside 1e-16.
Here a number is cut at fixed places into parts of 24 digits: a part `u` at
place `p` stands for u * 10^(24p) and has 12 digits on either side of its
point.  Parts of one place are summed as ordinary decimals, with room for
10^13 rows.  Nearly every number is a single part at place 0, read with one
cast.

A total is an array of its parts, carried over and without zeros, the greatest
place first.  Equal totals have equal arrays, and comparing arrays compares
totals, so totals can be grouped, sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.text import DECIMAL_PATTERN

DIGITS = 24
PART = "decimal(24,12)"
# One digit below the limit, so that adding two sums never rounds.
SUM = "decimal(37,12)"
# Numbers that are a single part as written.
_SHORT = r"\A[+-]?[0-9]{1,12}(\.[0-9]{1,12})?\z"
# One part of a total.  `sign` and `order` (sign times place) come first, so that parts sort by value.
_TOTAL_PART = f"struct<sign:int,order:bigint,units:{SUM}>"


def _digits_and_exponent(t: Column) -> tuple[Column, Column]:
    """All digits of a number and the power of ten of the last one.  Exponents of
    more than 17 digits are taken as 17 nines: infinite or zero as a double."""
    mantissa = F.regexp_extract(t, r"\A[+-]?([0-9.]+)", 1)
    written = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)\z", 1)
    most = F.lit(10 ** 17 - 1)
    limit = F.when(written.startswith("-"), -most).otherwise(most)
    exponent = F.when(written == "", F.lit(0)).otherwise(F.coalesce(written.try_cast("bigint"), limit))
    exponent = F.greatest(F.least(exponent, most), -most)
    fraction = F.length(F.regexp_extract(mantissa, r"\.([0-9]+)", 1))
    return F.replace(mantissa, F.lit("."), F.lit("")), exponent - fraction


def _parts(t: Column) -> Column:
    """Struct of the greatest place and the texts of all parts, greatest first.
    Null has one part, null, at place 0."""
    digits, exponent = _digits_and_exponent(t)
    last = exponent + DIGITS // 2
    padded = F.concat(digits, F.repeat(F.lit("0"), F.pmod(last, F.lit(DIGITS)).cast("int")))
    n = F.ceil(F.length(padded) / DIGITS).cast("int")
    low = F.call_function("div", last - F.pmod(last, F.lit(DIGITS)), F.lit(DIGITS))
    part = F.when(t.startswith("-"), F.lit("-$1.$2 ")).otherwise(F.lit("$1.$2 "))
    cut = F.regexp_replace(F.lpad(padded, n * DIGITS, F.lit("0")), F.lit("([0-9]{12})([0-9]{12})"), part)
    long = F.struct((low + n - 1).alias("top"), F.split(F.trim(cut), " ").alias("texts"))
    none = F.struct(F.lit(0).cast("bigint").alias("top"), F.array(F.lit(None).cast("string")).alias("texts"))
    return F.when(t.isNotNull(), long).otherwise(none)


def sum_parts(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Per `keys` and place: the sum `units` of the numbers written in column
    `text`, `n_rows` and `n_values` (each row counted at one place only).

    Short numbers are summed first, so that only long ones are cut into parts,
    each text once.  A stream can be aggregated only once and skips that step."""
    t = F.col(text)
    short = t.rlike(_SHORT)
    read = df.select(*keys, F.when(short, t.cast(PART)).cast("decimal(27,12)").alias("_short"),
                     F.when(~short & t.rlike(DECIMAL_PATTERN), t).alias("_long"))
    if df.isStreaming:
        valued = F.coalesce("_short", F.length("_long")).isNotNull().cast("bigint")
        read = read.select(*keys, "_long", F.col("_short").cast(SUM).alias("_units"),
                           F.lit(1).cast("bigint").alias("n_rows"), valued.alias("n_values"))
    else:
        read = read.groupBy(*keys, "_long").agg(
            F.sum("_short").alias("_units"), F.count(F.lit(1)).alias("n_rows"),
            (F.count("_short") + F.count("_long")).alias("n_values"))
    cut = read.select(*keys, "_units", "n_rows", "n_values", _parts(F.col("_long")).alias("_n"))
    rows = cut.select(*keys, "_units", "n_rows", "n_values", F.col("_n.top").alias("_top"),
                      F.posexplode("_n.texts").alias("_i", "_part"))
    units = F.coalesce((F.col("_part").cast(PART) * F.col("n_rows").cast("decimal(13,0)")).cast(SUM), "_units")
    first = F.col("_i") == 0
    return (rows.withColumn("place", F.col("_top") - F.col("_i")).groupBy(*keys, "place")
            .agg(F.sum(units).cast(SUM).alias("units"),
                 F.sum(F.when(first, F.col("n_rows")).otherwise(0)).alias("n_rows"),
                 F.sum(F.when(first, F.col("n_values")).otherwise(0)).alias("n_values")))


def totals(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per `keys`: the exact `total` (null without values), `n_rows` and `n_values`.

    A group holds one row per place, however many numbers were summed."""
    part = F.when(F.col("units").isNotNull(), F.struct("place", "units"))
    found = parts.groupBy(*keys).agg(F.array_sort(F.collect_list(part)).alias("_parts"),
                                     F.sum("n_rows").alias("n_rows"), F.sum("n_values").alias("n_values"))
    return found.select(*keys, F.when(F.size("_parts") > 0, _carried(F.col("_parts"))).alias("total"),
                        "n_rows", "n_values")


def _carried(parts: Column) -> Column:
    """Total of parts sorted by place.  Every part ends up from -5e11 to below 5e11;
    what is over goes to the next place.  A closing zero part makes a total
    that ends earlier compare as if it went on with zeros."""
    half, whole = F.lit(5 * 10 ** 11).cast("decimal(12,0)"), F.lit(10 ** 12).cast("decimal(13,0)")

    def with_part(done, place, units):
        sign = F.signum(units.cast("double")).cast("int")
        part = F.struct(sign.alias("sign"), (sign * place).alias("order"), units.alias("units"))
        return F.when(units == 0, done).otherwise(F.concat(F.array(part.cast(_TOTAL_PART)), done))

    def split(units):
        rest = (F.pmod((units + half).cast(SUM), whole) - half).cast(SUM)
        over = F.call_function("div", (units - rest).cast(SUM), whole)
        return rest, (over.cast("decimal(20,0)") * F.lit("0.000000000001").cast("decimal(13,12)")).cast(SUM)

    def add(state, part):
        rest, over = split(state.units)
        zero = F.lit(0).cast(SUM)
        follows = part.place == state.place + 1
        done = with_part(with_part(state.done, state.place, rest), state.place + 1,
                         F.when(follows, zero).otherwise(over))
        moved = F.struct(done.alias("done"), part.place.alias("place"),
                         (part.units + F.when(follows, over).otherwise(zero)).cast(SUM).alias("units"))
        same = F.struct(state.done.alias("done"), state.place.alias("place"),
                        (state.units + part.units).cast(SUM).alias("units"))
        return F.when(part.place == state.place, same).otherwise(moved).cast(state_type)

    def close(state):
        rest, over = split(state.units)
        return with_part(with_part(state.done, state.place, rest), state.place + 1, over)

    state_type = f"struct<done:array<{_TOTAL_PART}>,place:bigint,units:{SUM}>"
    end = F.array(F.struct(F.lit(0), F.lit(0), F.lit(0))).cast(f"array<{_TOTAL_PART}>")
    start = F.struct(end.alias("done"), parts[0].place.alias("place"), F.lit(0).alias("units")).cast(state_type)
    return F.aggregate(parts, start, add, close)


def negated(total: Column) -> Column:
    """The total with its sign changed; also sorts totals in descending order."""
    return F.transform(total, lambda p: F.struct((-p.sign).alias("sign"), (-p.order).alias("order"),
                                                 (-p.units).cast(SUM).alias("units")))


def difference(a: Column, b: Column) -> Column:
    """Exact a - b of two totals, null if either is."""
    parts = F.transform(F.concat(a, negated(b)),
                        lambda p: F.struct((p.sign * p.order).alias("place"), p.units.alias("units")))
    return F.when(a.isNotNull() & b.isNotNull(), _carried(F.array_sort(parts)))


def as_double(total: Column) -> Column:
    """The total as a double: correctly rounded if it is one part, else off by a few units in the last place."""
    def value(p):
        units = (p.units.cast(PART) * F.lit(10 ** 12).cast("decimal(13,0)")).cast("decimal(38,0)")
        power = p.sign * p.order * DIGITS - DIGITS // 2
        return F.concat(units.cast("string"), F.lit("e"), power.cast("string")).cast("double")

    return F.aggregate(F.reverse(total), F.lit(0.0), lambda s, p: s + value(p))


def number_key(t: Column) -> Column:
    """A value that is equal for texts of the same number ('1.50', '1.5', '15e-1') and
    for no others; null unless the text is a number."""
    digits, exponent = _digits_and_exponent(t)
    kept = F.regexp_replace(digits, r"\A0+", "")
    bare = F.regexp_replace(kept, r"0+\z", "")
    last = exponent + F.length(kept) - F.length(bare)
    fits = (bare == "") | ((last >= -12) & (last + F.length(bare) <= 12))
    sign = F.when(t.startswith("-"), "-").otherwise("")
    short = F.struct(t.try_cast(PART).alias("number"), F.lit(None).cast("string").alias("text"))
    zero = F.struct(F.lit(0).cast(PART).alias("number"), F.lit(None).cast("string").alias("text"))
    long = F.struct(F.lit(None).cast(PART).alias("number"),
                    F.concat(sign, bare, F.lit("e"), last.cast("string")).alias("text"))
    return (F.when(t.rlike(_SHORT), short)
            .when(t.rlike(DECIMAL_PATTERN), F.when(bare == "", zero).when(fits, short).otherwise(long)))
