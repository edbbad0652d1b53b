"""Looking back along ordered rows without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: Sequence[str], cut: str, order: Sequence[str], value: Column,
                   name: str) -> DataFrame:
    """Add `name`: the last non-null `value` among the rows before it in its group.

    `cut` is a column that never falls along `order`, a day for instance.  A
    group is sorted one cut at a time, and each cut hands its last value on to the
    next, so a group of any length is shared by many tasks.  Keys must not be null.
    The rows are merged with those values, as either side may be too big to broadcast.
    """
    inside = Window.partitionBy(*keys, cut).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_value", value)
    ends = (rows.groupBy(*keys, cut)
            .agg(F.max(F.when(F.col("_value").isNotNull(), F.struct(*order, "_value"))).getField("_value").alias("_end"))
            .withColumn("_handed", F.last("_end", ignorenulls=True).over(earlier)).drop("_end"))
    return (rows.withColumn("_near", F.last("_value", ignorenulls=True).over(inside))
            .join(ends.hint("merge"), [*keys, cut])
            .withColumn(name, F.coalesce("_near", "_handed")).drop("_value", "_near", "_handed"))
