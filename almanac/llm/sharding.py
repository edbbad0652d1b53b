"""Shards of equal size by histogram sort.

Rows are ordered by a hash of their text, then of their id.  Splitters between
shards are found by counting the exact bytes below candidate boundaries and
looking closer around those that are not yet good enough.  Only then are the
rows exchanged, once.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.tables import written
from almanac.sources.tables import read_table

DIGIT_BITS = 16
ROWS_PER_SLICE = 1_000_000


def _prefix(digits: int) -> list[Column]:
    """The first `digits` digits of the key; the text's hash has the first four."""
    if digits <= 4:
        return [F.shiftright("text_key", 64 - DIGIT_BITS * digits) if digits < 4 else F.col("text_key")]
    return [F.col("text_key"), F.shiftright("id_key", 64 - DIGIT_BITS * (digits - 4)) if digits < 8
            else F.col("id_key")]


def _lower_bound(prefix: tuple[int, ...], digits: int) -> tuple[int, int]:
    """The smallest key with this prefix."""
    if digits <= 4:
        return prefix[0] << (64 - DIGIT_BITS * digits), -(1 << 63)
    return prefix[0], prefix[1] << (64 - DIGIT_BITS * (digits - 4))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Key boundaries that cut the bytes into `shards` equal parts.

    `keys` has text_key, id_key and size.  Every round adds a digit to the
    boundaries tried.  A boundary is accepted when the bytes below it are within
    `tolerance` of a shard's size of the aim.  As the text's digits come first,
    equal texts stay in one shard unless they would make it uneven.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    found: dict[int, tuple[int, int]] = {}
    # Splitters still sought, by the key range that holds them: (prefix, bytes below it).
    open_ranges: dict[tuple, tuple[int, list[int]]] = {(): (0, list(range(1, shards)))} if total else {}
    for digits in range(1, 9):
        rows = keys
        if digits > 1:
            inside = F.lit(False)
            for prefix in open_ranges:
                same = F.lit(True)
                for column, value in zip(_prefix(digits - 1), prefix):
                    same = same & (column == value)
                inside = inside | same
            rows = keys.where(inside)
        columns = [c.alias(f"p{i}") for i, c in enumerate(_prefix(digits))]
        above = [c.alias(f"a{i}") for i, c in enumerate(_prefix(digits - 1))] if digits > 1 else []
        counted = (rows.groupBy(*above, *columns).agg(F.sum("size").alias("bytes"))
                   .orderBy(*(f"p{i}" for i in range(len(columns)))).collect())
        bins: dict[tuple, list] = {}
        for row in counted:
            bins.setdefault(tuple(row[:len(above)]), []).append((tuple(row[len(above):-1]), row[-1]))
        closer: dict[tuple, tuple[int, list[int]]] = {}
        for prefix, (below, sought) in open_ranges.items():
            for own, size in bins[prefix]:
                for k in [k for k in sought if total * k / shards <= below + size]:
                    sought.remove(k)
                    aim = total * k / shards
                    if aim - below <= allowed or digits == 8:
                        found[k] = _lower_bound(own, digits)
                    elif below + size - aim <= allowed and (after := _next(own, digits)):
                        found[k] = after
                    else:
                        closer.setdefault(own, (below, []))[1].append(k)
                below += size
        open_ranges = closer
        if not open_ranges:
            break
    return [found[k] for k in sorted(found)]


def _next(prefix: tuple[int, ...], digits: int) -> tuple[int, int] | None:
    """The smallest key after all keys with this prefix, if there is one."""
    key = _lower_bound((*prefix[:-1], prefix[-1] + 1), digits)
    return key if max(key) < 1 << 63 else None


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   row_bytes: int = 8, tolerance: float = 0.005) -> DataFrame:
    """Put every row into one of `shards` shards of nearly the same size in bytes.

    Returns the rows' `id_col` and `text_col` with `size` (UTF-8 bytes of the
    text, none for a null, plus `row_bytes`), `shard` from 0, and `slot`, the
    row's place in its shard, from 0 without gaps.  Repeated rows each get a slot.
    Rows with equal texts share a shard unless that would make it larger than
    the tolerance allows, a share of a shard's size.  With fewer rows than
    shards, some shards are empty.
    """
    rows = docs.select(
        F.col(id_col), F.col(text_col), (F.coalesce(F.octet_length(text_col), F.lit(0)) + row_bytes)
        .cast("long").alias("size"), F.xxhash64(text_col).alias("text_key"), F.xxhash64(F.lit(1), id_col).alias("id_key"))
    keys = written(rows.select("text_key", "id_key", "size"), "keys")
    splitters = find_splitters(keys, shards, tolerance)
    shard = F.lit(0)
    for text_key, id_key in splitters:
        shard = shard + ((F.col("text_key") > text_key) | (
            (F.col("text_key") == text_key) & (F.col("id_key") >= id_key))).cast("int")
    slices = ceil(keys.count() / shards / ROWS_PER_SLICE) or 1
    place = [shard.alias("shard"), F.pmod("id_key", F.lit(slices)).cast("int").alias("slice")]
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.select(*place).groupBy("shard", "slice").count()
               .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    in_slice = Window.partitionBy("shard", "slice").orderBy("text_key", "id_key")
    return (rows.select(id_col, text_col, "size", "text_key", "id_key", *place)
            .withColumn("number", F.row_number().over(in_slice))
            .join(F.broadcast(offsets), ["shard", "slice"])  # a row for each slice
            .select(id_col, text_col, "size", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))


def sharded_documents(spark, root: str) -> DataFrame:
    """All documents in 24 shards of equal size, with a checksum of each text."""
    placed = shard_by_bytes(read_table(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
