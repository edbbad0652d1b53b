"""Load checks and data-quality reports over the observation lines.

All of them aggregate first and join afterwards, so joins only ever see one
row per key (series, code or file), never the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import exact
from almanac.functions import text as T
from almanac.plans.cleaning import CLEAN_OBSERVATIONS_SQL as _CLEAN
from almanac.plans.cleaning import CURRENT_CATALOG_SQL as _CAT
from almanac.plans.cleaning import clean_observations, current_catalog
from almanac.sources.tables import read_table

# The code list that explains footnote codes.
FOOTNOTE_LIST = "footnote"
# Periods expected per year, by the first letter of a series' begin period.
# Annual averages (Q05, M13) are never expected.
EXPECTED_PERIODS = {
    "Q": ["Q01", "Q02", "Q03", "Q04"],
    "M": ["M01", "M02", "M03", "M04", "M05", "M06", "M07", "M08", "M09", "M10", "M11", "M12"],
    "A": ["A01"],
}


def footnote_summary(obs: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Rows carrying each footnote code, with the code's text."""
    carried = F.array_distinct(F.transform(F.split("footnote_codes", ","), T.strip_spaces))
    counts = (obs.select(F.explode(carried).alias("code"))
              .filter(F.col("code") != "")
              .groupBy("code").agg(F.count(F.lit(1)).alias("n_rows")))
    texts = (code_lists.filter(F.col("list_name") == FOOTNOTE_LIST)
             .groupBy(T.strip_spaces("code").alias("code"))
             .agg(F.min(T.strip_spaces("code_text")).alias("code_text")))
    return counts.join(texts, "code", "left").select("code", "n_rows", "code_text")


def file_load_summary(obs: DataFrame) -> DataFrame:
    return (obs.groupBy("file_name")
            .agg(F.count_distinct("load_id").alias("n_loads"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(T.strip_spaces("series_id")).alias("n_series"),
                 F.count_if(F.col("period").isNull()).alias("n_short"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at")))


def unparseable_values(obs: DataFrame) -> DataFrame:
    """Non-empty value texts that are not numbers, per file, with counts."""
    return (obs.filter(T.is_unparseable("value"))
            .groupBy("file_name", T.strip_spaces("value").alias("value_text"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def unknown_series(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed series with no catalog entry, with their row counts."""
    counts = (obs.groupBy(T.strip_spaces("series_id").alias("series_id"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    known = catalog.select(T.strip_spaces("series_id").alias("series_id")).distinct()
    return counts.join(known, "series_id", "left_anti")


def series_coverage(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Claimed year span of each catalog series against the years observed."""
    cat = current_catalog(catalog).select("series_id", "begin_year", "end_year")
    years = (obs.select(T.strip_spaces("series_id").alias("series_id"),
                        T.four_digit_year("year").alias("y"))
             .filter(F.col("y").isNotNull())
             .groupBy("series_id", "y").agg(F.count(F.lit(1)).alias("n")))
    j = cat.join(years, "series_id", "left")
    outside = (F.col("y") < F.col("begin_year")) | (F.col("y") > F.col("end_year"))
    return (j.groupBy("series_id", "begin_year", "end_year")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                 F.min("y").alias("first_year"), F.max("y").alias("last_year"),
                 F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0))
                 .cast("bigint").alias("n_outside")))


def expected_periods(catalog: DataFrame) -> DataFrame:
    """(series_id, year, period) every current catalog series should publish."""
    cat = current_catalog(catalog)
    kind = F.substring(T.strip_spaces("begin_period"), 1, 1)
    periods = F.lit(None).cast("array<string>")
    for letter, names in EXPECTED_PERIODS.items():
        periods = F.when(kind == letter, F.array(*[F.lit(p) for p in names])).otherwise(periods)
    years = F.when(F.col("begin_year") <= F.col("end_year"),
                   F.sequence("begin_year", "end_year"))
    return (cat.select("series_id", F.explode(years).alias("year"), periods.alias("ps"))
            .select("series_id", "year", F.explode("ps").alias("period")))


def missing_periods(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected periods of catalog series with no published value."""
    published = (clean_observations(obs).filter(F.col("value").isNotNull())
                 .select("series_id", "year", "period").distinct())
    expected = expected_periods(catalog)
    cond = ((expected["series_id"] == published["series_id"])
            & (expected["year"].cast("string") == published["year"])
            & (expected["period"] == published["period"]))
    return expected.join(published, cond, "left_anti").select("series_id", "year", "period")


def conflicting_observations(obs: DataFrame) -> DataFrame:
    """Keys published with two or more different numeric values."""
    clean = clean_observations(obs).filter(F.col("period").isNotNull())
    agg = (clean.groupBy("series_id", "year", "period")
           .agg(F.count_distinct(exact.number_key(F.col("value_text"))).alias("n_values"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.count_distinct("load_id").alias("n_loads")))
    return agg.filter(F.col("n_values") >= 2)


# Lines loaded more than this many days after their release count as late.
LATE_AFTER_DAYS = 365


def release_lag_by_file(obs: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file: how long after release its lines were loaded (hours), and how
    many arrived more than `late_after_days` days late.  Lines without a
    release time are counted apart."""
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("loaded_at")) / 3.6e9
    late = lag_hours > late_after_days * 24
    return (obs.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("published_at").isNull()).alias("n_unreleased"),
                 F.avg(lag_hours).alias("mean_lag_hours"),
                 F.max(lag_hours).alias("max_lag_hours"),
                 F.count_if(late).alias("n_late")))


# Jobs over a folder of tables ------------------------------------------------

def footnote_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return footnote_summary(read_table(spark, root, "observations"),
                            read_table(spark, root, "code_lists"))


def file_load_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return file_load_summary(read_table(spark, root, "observations"))


def unparseable_values_job(spark: SparkSession, root: str) -> DataFrame:
    return unparseable_values(read_table(spark, root, "observations"))


def unknown_series_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_series(read_table(spark, root, "observations"),
                          read_table(spark, root, "series_catalog"))


def series_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return series_coverage(read_table(spark, root, "observations"),
                           read_table(spark, root, "series_catalog"))


def missing_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_periods(read_table(spark, root, "observations"),
                           read_table(spark, root, "series_catalog"))


def release_lag_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    return release_lag_by_file(read_table(spark, root, "observations"))


def conflicting_observations_job(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_observations(read_table(spark, root, "observations"))


# DuckDB statements of the checks, used to cross-check the jobs --------------------

FOOTNOTE_SUMMARY_SQL = """
WITH codes AS (
  SELECT trim(unnest(string_split(footnote_codes, ',')), ' ') AS code FROM observations
  WHERE footnote_codes IS NOT NULL),
counts AS (SELECT code, count(*) AS n_rows FROM codes WHERE code <> '' GROUP BY code),
texts AS (SELECT trim(code, ' ') AS code, min(trim(code_text, ' ')) AS code_text
          FROM code_lists WHERE list_name = 'footnote' GROUP BY 1)
SELECT counts.code, n_rows, texts.code_text FROM counts LEFT JOIN texts USING (code)
"""

FILE_LOAD_SUMMARY_SQL = """
SELECT file_name, count(DISTINCT load_id) AS n_loads, count(*) AS n_rows,
       count(DISTINCT trim(series_id, ' ')) AS n_series,
       count(*) FILTER (WHERE period IS NULL) AS n_short,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM observations GROUP BY file_name
"""

UNPARSEABLE_VALUES_SQL = r"""
SELECT file_name, trim("value", ' ') AS value_text, count(*) AS n_rows
FROM observations
WHERE trim("value", ' ') <> ''
  AND NOT regexp_full_match(trim("value", ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
GROUP BY 1, 2
"""

UNKNOWN_SERIES_SQL = """
SELECT trim(series_id, ' ') AS series_id, count(*) AS n_rows FROM observations
WHERE trim(series_id, ' ') NOT IN (SELECT trim(series_id, ' ') FROM series_catalog)
GROUP BY 1
"""

SERIES_COVERAGE_SQL = f"""
WITH cat AS ({_CAT}),
o AS (SELECT trim(series_id, ' ') AS sid, CAST(trim("year", ' ') AS INTEGER) AS y
      FROM observations WHERE regexp_full_match(trim("year", ' '), '[0-9]{{4}}'))
SELECT cat.sid AS series_id, cat.begin_year, cat.end_year, count(o.y) AS n_rows,
       min(o.y) AS first_year, max(o.y) AS last_year,
       count(*) FILTER (WHERE o.y < cat.begin_year OR o.y > cat.end_year) AS n_outside
FROM cat LEFT JOIN o ON o.sid = cat.sid
GROUP BY cat.sid, cat.begin_year, cat.end_year
"""

MISSING_PERIODS_SQL = f"""
WITH cat AS ({_CAT}),
c AS ({_CLEAN}),
years AS (SELECT sid, unnest(range(begin_year, end_year + 1)) AS y,
                 left(trim(begin_period, ' '), 1) AS kind
          FROM cat WHERE begin_year <= end_year),
per AS (SELECT * FROM (VALUES ('Q','Q01'),('Q','Q02'),('Q','Q03'),('Q','Q04'),
        ('M','M01'),('M','M02'),('M','M03'),('M','M04'),('M','M05'),('M','M06'),
        ('M','M07'),('M','M08'),('M','M09'),('M','M10'),('M','M11'),('M','M12'),
        ('A','A01')) AS t(kind, period)),
expected AS (SELECT sid AS series_id, CAST(y AS INTEGER) AS "year", period
             FROM years JOIN per USING (kind))
SELECT e.series_id, e."year", e.period FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.series_id = e.series_id
                  AND c."year" = CAST(e."year" AS VARCHAR) AND c.period = e.period
                  AND c.value_exact IS NOT NULL)
"""

CONFLICTING_OBSERVATIONS_SQL = f"""
WITH c AS ({_CLEAN})
SELECT series_id, "year", period, count(DISTINCT value_exact) AS n_values,
       CAST(min(value_exact) AS DOUBLE) AS min_value, CAST(max(value_exact) AS DOUBLE) AS max_value,
       count(DISTINCT load_id) AS n_loads
FROM c WHERE period IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT value_exact) >= 2
"""

RELEASE_LAG_BY_FILE_SQL = """
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE published_at IS NULL) AS n_unreleased,
       avg(date_diff('microsecond', published_at, loaded_at) / 3.6e9) AS mean_lag_hours,
       max(date_diff('microsecond', published_at, loaded_at) / 3.6e9) AS max_lag_hours,
       count(*) FILTER (WHERE date_diff('microsecond', published_at, loaded_at) / 3.6e9 > 365 * 24)
           AS n_late
FROM observations GROUP BY file_name
"""
