"""Top-k per group and latest-row-per-key, expressed so Spark can pre-aggregate.

`first_per_group` picks one row per key with a single hash aggregate over a
struct whose field order is the ranking; the aggregate runs partially on
every map task, so a hot key never reaches the shuffle whole.  `top_k_per_group`
uses `row_number` with a `<= k` filter, which Spark plans as a partial and a
final `WindowGroupLimit`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    carry: Sequence[str]) -> DataFrame:
    """One row per `keys`: the row whose `order` tuple is smallest.

    `order` are ascending sort expressions (negate or flag for descending);
    `carry` are the columns returned from the winning row.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carry]
    best = F.min(F.struct(*fields)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry]))


def last_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   carry: Sequence[str]) -> DataFrame:
    """One row per `keys`: the row whose `order` tuple is greatest."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carry]
    best = F.max(F.struct(*fields)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry]))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order` (row_number, no ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))
