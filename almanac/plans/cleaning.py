"""Cleaned views of the raw observation and catalog tables.

Observation lines arrive as untyped, padded text.  `clean_observations`
trims the key fields (U+0020 only), reads `value` as a double (null unless a
decimal number) beside its text for exact sums, and normalises footnotes.  It
is a single projection: Spark fuses it into the scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import text as T
from almanac.operators.ranking import last_per_group

CATALOG_STRING_COLUMNS = ["series_id", "survey_code", "seasonal", "sector_code",
                          "measure_code", "duration_code", "footnote_codes",
                          "begin_period", "end_period", "series_title"]
CATALOG_COLUMNS = ["series_id", "survey_code", "seasonal", "sector_code", "measure_code",
                   "duration_code", "base_year", "footnote_codes", "begin_year",
                   "begin_period", "end_year", "end_period", "series_title", "updated_at"]


def clean_observations(obs: DataFrame) -> DataFrame:
    """Trimmed keys plus `value_text` (trimmed), `value` (double), `footnote`."""
    return obs.select(
        "load_id", "line_no", "file_name",
        T.strip_spaces("series_id").alias("series_id"),
        T.strip_spaces("year").alias("year"),
        T.strip_spaces("period").alias("period"),
        T.strip_spaces("value").alias("value_text"),
        T.double_value("value").alias("value"),
        T.empty_to_null(T.strip_spaces("footnote_codes")).alias("footnote_codes"),
        "published_at", "loaded_at",
    )


def current_catalog(catalog: DataFrame) -> DataFrame:
    """One row per trimmed series_id: the latest `updated_at`, then the greatest
    raw `series_title`, wins.  Exact repeats collapse; string columns keep their
    stored spelling here (see `tidy_catalog`)."""
    keyed = catalog.withColumn("_sid", T.strip_spaces("series_id"))
    carry = [c for c in CATALOG_COLUMNS if c != "series_id"]
    best = last_per_group(keyed, ["_sid"], [F.col("updated_at"), F.col("series_title")],
                          carry)
    return best.withColumnRenamed("_sid", "series_id").select(*CATALOG_COLUMNS)


def tidy_catalog(current: DataFrame) -> DataFrame:
    """Trim every string column (U+0020); an empty footnote becomes null."""
    cols = []
    for c in CATALOG_COLUMNS:
        if c == "footnote_codes":
            cols.append(T.empty_to_null(T.strip_spaces(c)).alias(c))
        elif c in CATALOG_STRING_COLUMNS:
            cols.append(T.strip_spaces(c).alias(c))
        else:
            cols.append(F.col(c))
    return current.select(*cols)


# DuckDB statements of the same cleaning, used to cross-check the jobs.
CLEAN_OBSERVATIONS_SQL = r"""
SELECT load_id, line_no, file_name,
       trim(series_id, ' ') AS series_id,
       trim("year", ' ') AS "year",
       trim(period, ' ') AS period,
       CASE WHEN regexp_full_match(trim("value", ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim("value", ' ') AS DECIMAL(28, 12)) END AS value_exact,
       CASE WHEN regexp_full_match(trim("value", ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim("value", ' ') AS DOUBLE) END AS "value",
       nullif(trim(footnote_codes, ' '), '') AS footnote_codes,
       published_at, loaded_at
FROM observations
"""

CURRENT_CATALOG_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT trim(series_id, ' ') AS sid, *,
         row_number() OVER (PARTITION BY trim(series_id, ' ')
                            ORDER BY updated_at DESC, series_title DESC NULLS LAST) AS rn
  FROM series_catalog) WHERE rn = 1
"""
