"""Single-line JSON snapshot files, one per API endpoint.

The file name is derived from the endpoint text so it is stable across runs;
a manifest table maps each endpoint to its file and the response it holds.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.session import ship_package
from almanac.sources import files

STATUS_SCHEMA = "endpoint string, file_name string, status string"


def snapshot_file_name(endpoint: str) -> str:
    return hashlib.sha256(endpoint.encode("utf-8")).hexdigest()[:32] + ".json"


def write_snapshot_files(snapshots: DataFrame, folder: str) -> DataFrame:
    """Write each row's `snapshot` text to its endpoint's file under `folder`,
    replacing the previous file only when the text changed.  Returns
    (endpoint, file_name, status) lazily; run an action to apply it."""

    def write(batches):
        for pdf in batches:
            out = []
            for endpoint, text in zip(pdf["endpoint"], pdf["snapshot"]):
                name = snapshot_file_name(endpoint)
                status = files.write_if_changed(f"{folder}/{name}", text.encode("utf-8"))
                out.append((endpoint, name, status))
            yield pd.DataFrame(out, columns=["endpoint", "file_name", "status"])

    ship_package(snapshots.sparkSession)
    return snapshots.select("endpoint", "snapshot").mapInPandas(write, STATUS_SCHEMA)


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, snapshot) for every snapshot file in `folder`."""
    return (spark.read.option("pathGlobFilter", "*.json").text(folder)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("snapshot")))
