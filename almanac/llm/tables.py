"""Intermediate tables and exact running totals shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once and stored in the shared folder.

    Later steps read the stored table, so a lost executor costs them no more
    than their own tasks.  Texts and token ids take far less room with zstd than
    with Spark's usual codec.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs`, stored with a number for each row, and the name of that column.

    A stored number tells rows apart that repeat an id or have none.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on a key whose nulls match each other; the key appears once."""
    other = right.withColumnRenamed(key, "_other_key")
    return left.join(other, F.col(key).eqNullSafe(F.col("_other_key")), how).drop("_other_key")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone.

    `lower` does just that to a text without other letters, and far faster.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))


def running_total(rows: DataFrame, group: list[str], key: str, value: str, slices: int) -> DataFrame:
    """Add `before`, the exact sum of `value` over earlier rows of the same group.

    Rows are ordered by `key`, a 64-bit hash without ties.  Each group is cut
    along the key into `slices` (a power of two), so that a group of any size is
    summed by many tasks.
    """
    bits = slices.bit_length() - 1
    cut = rows.withColumn("_slice", F.shiftright(key, 64 - bits) if bits else F.lit(0).cast("long"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*group, "_slice").agg(F.sum(value).alias("_held"))
              .withColumn("_start", F.coalesce(F.sum("_held").over(earlier), F.lit(0))).drop("_held"))
    inside = Window.partitionBy(*group, "_slice").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [*group, "_slice"])
            .withColumn("before", F.col("_start") + F.col("_within"))
            .drop("_slice", "_start", "_within"))
