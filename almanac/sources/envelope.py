"""JSON envelope documents stored as files: one document per file.

A file may hold its document on one line or indented over many; each file is
read whole (`wholetext`) and parsed with the same strict rules and typing as
API responses, so an empty `data` array or a missing field never depends on
schema inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import json as J


def read_envelope_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """(file_path, body, is_json) for each file."""
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("value").alias("body"), J.is_json("value").alias("is_json"))


def load_envelope_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Typed records (file_path, year, population, nation) of every envelope file."""
    from almanac.plans.api import records

    return records(read_envelope_files(spark, paths), keep=("file_path",))
