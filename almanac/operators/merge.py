"""Keyed upsert into a Parquet table, partition by partition.

The table keeps, per key, the row with the greatest order tuple.  Merging a
batch is `union` + `max(struct)` per key, which is idempotent and
insensitive to batching: applying a batch twice, or two batches in either
order, gives the same table.  Only the partitions a batch touches are
rewritten.  The merged partitions are first written to a staging folder and
then swapped in with dynamic partition overwrite, so the job never reads and
overwrites the same files at once.  A swap that was cut short is repeated from
the staging folder before the next merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# A file in the staging folder that says its partitions are in the table.
SWAPPED = "_SWAPPED"


def _path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return fs.exists(jpath)


def _swap_in(spark: SparkSession, table: str, staging: str, schema, partition_col: str) -> None:
    """Replace the table's partitions by those in `staging`; may be repeated."""
    (spark.read.schema(schema).parquet(staging).select(*schema.names)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table))
    fs, marker = _path(spark, f"{staging}/{SWAPPED}")
    fs.create(marker).close()


def reduce_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest `order` tuple (ties: greatest carry)."""
    best = F.max(F.struct(*[F.col(c) for c in [*order, *carry]])).alias("_b")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_b.{c}").alias(c) for c in [*order, *carry]])


def merge_batch(spark: SparkSession, table: str, staging: str, batch: DataFrame,
                keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                partition_col: str) -> None:
    """Upsert `batch` (columns keys + order + carry) into the table at `table`."""
    cols = [*keys, *order, *carry]
    batch = batch.select(*cols)
    if _exists(spark, f"{staging}/_SUCCESS") and not _exists(spark, f"{staging}/{SWAPPED}"):
        _swap_in(spark, table, staging, batch.schema, partition_col)
    if _exists(spark, table):
        current = spark.read.schema(batch.schema).parquet(table).select(*cols)
        # One value per touched partition folder: a short list, used as a
        # static filter so only those folders are read.
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        keep = F.col(partition_col).isin([t for t in touched if t is not None])
        if None in touched:
            keep = keep | F.col(partition_col).isNull()
        old = current.filter(keep)
        merged = reduce_latest(old.unionByName(batch), keys, order, carry)
    else:
        merged = reduce_latest(batch, keys, order, carry)
    # REBALANCE groups rows by folder (splitting a folder that is too big), so
    # each folder is written as a few files rather than one per task.
    (merged.hint("rebalance", partition_col)
     .write.mode("overwrite").partitionBy(partition_col).parquet(staging))
    _swap_in(spark, table, staging, batch.schema, partition_col)
