"""Records of the API snapshots with all the fields they carry.

The typed loaders read the few fields that the reports use.  Here the fields are
found in the data: a new one shows up by itself, and none has to be named.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import json as J
from almanac.operators.ranking import last_per_group
from almanac.plans.api import current_snapshots
from almanac.session import job_folder
from almanac.sources.tables import read_table

KEY = ["endpoint", "response_id", "record_no"]


def flatten_records(snapshots: DataFrame, text_col: str = "snapshot") -> DataFrame:
    """One row per record and field of each snapshot's `data`.

    `record_no` is the record's place in `data`, from 1.  `value_type` says which of
    `text_value` (strings and booleans), `number_value` and `nested_value` (JSON text
    of objects and arrays) holds the value; a null has none.  Of a name repeated within
    a record the last one counts.
    """
    doc = J.parse_strict(text_col)
    placed = snapshots.select("endpoint", "response_id", F.posexplode(J.data_array(F.col(text_col), doc)).alias("at", "record"))
    found = (placed.filter(J.is_object(F.col("record")))
             .lateralJoin(placed.sparkSession.tvf.variant_explode(F.col("record").outer())))
    kind = F.schema_of_variant("value")
    kind = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
    return (found.withColumn("value_type", kind)
            .select("endpoint", "response_id", (F.col("at") + 1).alias("record_no"), F.col("key").alias("field"), "value_type",
                    F.when(F.col("value_type").isin("string", "boolean"), F.try_variant_get("value", "$", "string")).alias("text_value"),
                    F.when(F.col("value_type") == "number", F.try_variant_get("value", "$", "double")).alias("number_value"),
                    F.when(F.col("value_type").isin("object", "array"), F.to_json("value")).alias("nested_value")))


def column_names(fields: list[str], taken: list[str]) -> list[str]:
    """A column name for each field; names that differ by case alone get a number."""
    used, names = {t.lower() for t in taken}, []
    for field in fields:
        name = base = re.sub(r"[\x00-\x1f]", "_", field) or "_"
        n = 1
        while name.lower() in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def records_table(fields: DataFrame) -> DataFrame:
    """The records of `flatten_records` as a table with a column per field found.

    A field that only holds numbers is a double; any other is text, with nested values
    as JSON.  The distinct field names pass through the driver, as they become columns.
    """
    kinds = (fields.groupBy("field").agg(F.bool_and(F.col("value_type").isin("number", "null")).alias("numeric"),
                                         F.bool_or(F.col("value_type") == "number").alias("numbers"))
             .orderBy("field").collect())
    # Whole numbers among texts read as they were written, not as doubles.
    number = F.col("number_value")
    plain = F.when(number == F.floor(number), F.floor(number).cast("string")).otherwise(number.cast("string"))
    text = F.coalesce("text_value", "nested_value", plain)
    names = column_names([k.field for k in kinds], KEY)
    columns = [F.max(F.when(F.col("field") == k.field, number if k.numeric and k.numbers else text)).alias(name)
               for k, name in zip(kinds, names)]
    return fields.groupBy(*KEY).agg(*columns) if columns else fields.select(*KEY)


def require_sound_responses(api: DataFrame) -> None:
    """Raise unless each endpoint's newest response succeeded and is valid JSON."""
    newest = last_per_group(api, ["endpoint"], [F.col("requested_at"), F.col("response_id")], ["response_id", "http_status", "body"])
    bad = newest.filter((F.col("http_status") != 200) | ~J.is_json("body")).select("endpoint", "response_id", "http_status")
    first = bad.orderBy("endpoint").limit(5).collect()
    if first:
        raise ValueError("newest response failed or is invalid: " + "; ".join(
            f"{r.endpoint} (response {r.response_id}, status {r.http_status})" for r in first))


def flatten_snapshots(api: DataFrame, table_path: str, strict: bool = False) -> DataFrame:
    """Flatten every endpoint's current snapshot and write its records as a table.

    With `strict`, an endpoint whose newest response failed or is invalid is an error;
    otherwise its last valid response counts.
    """
    if strict:
        require_sound_responses(api)
    fields = flatten_records(current_snapshots(api))
    records_table(fields).write.mode("overwrite").parquet(table_path)
    return fields


def flatten_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_snapshots(read_table(spark, root, "api_responses"), job_folder(spark, "snapshot_records", root))
