"""Exact duplicates by a 128-bit content hash, with a comparison of the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import ascii_lower, numbered, written
from almanac.sources.tables import read_table


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: Callable[[Column], Column] = F.min,
                     normalise: Callable[[Column], Column] = lambda text: text,
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group documents whose normalised texts are equal byte for byte.

    Returns one row per input row: its id, `keep_id` (the id chosen by `keep`,
    the smallest by default), `group_size` in rows, `kept`, and `text_sha256` of
    the normalised text.  A null text counts as empty.  Rows that repeat an id
    stay or go together; a null id is only chosen where a group has no other.
    Other columns are ignored.

    Rows are grouped by hash and text, so copies collapse inside each task
    before the exchange and a group of any size reaches it as one row per task.
    A hash found with one text only stands for that text; rows of a hash shared
    by different texts are told apart by their texts.
    """
    texts = (docs.select(F.col(id_col).alias("id"), normalise(F.coalesce(text_col, F.lit(""))).alias("text"))
             .withColumn("hash", hashed(F.col("text"))))
    grouped = texts.groupBy("hash", "text").agg(keep("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = written(grouped.select("hash", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")),
                     "copies")
    shared = groups.groupBy("hash").count().where("count > 1").select("hash")
    result = ["id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
              "text_sha256"]
    if shared.isEmpty():
        found = texts.select("id", "hash").join(groups, "hash").select(result)
    else:
        mixed = texts.join(shared, "hash")
        found = (texts.select("id", "hash").join(groups.join(shared, "hash", "left_anti"), "hash").select(result)
                 .union(mixed.join(grouped.join(shared, "hash"), ["hash", "text"])
                        .withColumn("text_sha256", F.sha2("text", 256)).select(result)))
    return found.withColumnRenamed("id", id_col)


def copies_ignoring_case(spark, root: str) -> DataFrame:
    """Every document with its group of copies, equal but for the case of A to Z.

    Of each group the newest document, that with the largest id, stays.
    """
    return exact_duplicates(read_table(spark, root, "documents"), keep=F.max, normalise=ascii_lower)


def drop_copies(spark, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first row of each group of equal texts, with all its columns.

    Rows are told apart by place, so repeated ids and missing ones change nothing.
    Null and empty texts are equal.  An empty table stays empty.
    """
    rows, row = numbered(docs)
    gone = exact_duplicates(rows, id_col=row).where("not kept").select(row)
    return rows.join(gone, row, "left_anti").select(docs.columns)
