"""The series reports: yearly totals, each series' best year, range statistics
and the period-aligned join with the annual population table.

Every report sums all periods of a year, annual-average rows included, and
counts repeated and revised lines each time they occur.  Sums are exact
whatever the size of the numbers; ranks break ties on the smaller year text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import exact
from almanac.functions import text as T
from almanac.operators.ranking import first_per_group, top_k_per_group
from almanac.plans.cleaning import CLEAN_OBSERVATIONS_SQL as _CLEAN
from almanac.plans.cleaning import CURRENT_CATALOG_SQL as _CAT
from almanac.plans.cleaning import clean_observations, current_catalog
from almanac.sources.tables import read_table

# Range of years the range statistics cover, both ends included.
RANGE_FIRST_YEAR = 2013
RANGE_LAST_YEAR = 2018
# The headline series and period of the joined report.
HEADLINE_SERIES = "WXS00000000"
HEADLINE_PERIOD = "Q01"


def period_totals(obs: DataFrame) -> DataFrame:
    """Exact sum, row count and value count per (series_id, year).

    Partial aggregation on every map task shrinks the hottest series to one
    row per year (and place of very large or small numbers) before the shuffle.
    """
    keys = ["series_id", "year"]
    return exact.totals(exact.sum_parts(clean_observations(obs), keys, "value_text"), keys)


def best_of(totals: DataFrame) -> DataFrame:
    """Per series, the row of `period_totals` with the greatest total, as a double."""
    best = first_per_group(totals, ["series_id"], _rank_order(), ["year", "total"])
    return (best.select("series_id", "year", exact.as_double(F.col("total")).alias("total_value"))
            .orderBy("series_id"))


def _rank_order():
    """Greater total first, null totals last, then smaller year, null year last."""
    return [F.col("total").isNull(), exact.negated(F.col("total")),
            F.col("year").isNull(), F.col("year")]


def period_totals_report(obs: DataFrame) -> DataFrame:
    return period_totals(obs).select(
        "series_id", "year", exact.as_double(F.col("total")).alias("total_value"),
        "n_rows", "n_values")


def best_period(obs: DataFrame) -> DataFrame:
    """One row per series: the year with the greatest total, as a double."""
    return best_of(period_totals(obs))


def top_k_periods(obs: DataFrame, k: int = 3) -> DataFrame:
    """Each series' k best years, ranked 1..k (rank 1 is `best_period`)."""
    totals = period_totals(obs)
    order = [F.col("total").desc_nulls_last(), F.col("year").asc_nulls_last()]
    ranked = top_k_per_group(totals, ["series_id"], order, k)
    return ranked.select("series_id", F.col("rank").cast("int").alias("rank"), "year",
                         exact.as_double(F.col("total")).alias("total_value"))


def best_period_preview(obs: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` rows of the best-year report in series order."""
    return best_period(obs).orderBy("series_id").limit(n)


def best_period_with_titles(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best-year rows with the current catalog description of each series."""
    cat = current_catalog(catalog).select(
        "series_id", "survey_code", "seasonal",
        T.strip_spaces("series_title").alias("series_title"))
    return (best_period(obs).join(cat, "series_id", "left")
            .select("series_id", "year", "total_value", "survey_code", "seasonal",
                    "series_title")
            .orderBy("series_id"))


def series_range_stats(obs: DataFrame, first_year: int = RANGE_FIRST_YEAR,
                       last_year: int = RANGE_LAST_YEAR) -> DataFrame:
    """Per series: count, mean and sample deviation of values in the year range."""
    clean = clean_observations(obs)
    y = T.four_digit_year(F.col("year"))
    kept = clean.filter(y.between(first_year, last_year))
    return (kept.groupBy("series_id")
            .agg(F.count("value").alias("n_values"),
                 F.avg("value").alias("mean_value"),
                 F.stddev_samp("value").alias("stddev_value")))


def enrich_series(obs: DataFrame, annual: DataFrame, series_id: str = HEADLINE_SERIES,
                  period: str = HEADLINE_PERIOD) -> DataFrame:
    """One series' values for one period joined to the annual records of the
    same year (year compared as decimal text), newest year first.

    `annual` needs `year` (int) and `population` (bigint).  Repeated rows on
    either side multiply, as an inner join does.
    """
    clean = clean_observations(obs).filter(
        (F.col("series_id") == series_id) & (F.col("period") == period))
    right = annual.select(F.col("year").cast("string").alias("_year"),
                          F.col("population").cast("bigint").alias("population"))
    joined = clean.join(right, clean["year"] == right["_year"], "inner")
    return (joined.select("series_id", "year", "period", "value", "population")
            .orderBy(F.col("year").desc()))


def range_stats(annual: DataFrame, first_year: int = RANGE_FIRST_YEAR,
                last_year: int = RANGE_LAST_YEAR) -> DataFrame:
    """One row: mean and sample deviation of population over the year range."""
    kept = annual.filter(F.col("year").between(first_year, last_year))
    return kept.agg(F.avg("population").cast("double").alias("mean_population"),
                    F.stddev_samp(F.col("population").cast("double"))
                    .alias("stddev_population"))


def range_stats_by_nation(annual: DataFrame, first_year: int = RANGE_FIRST_YEAR,
                          last_year: int = RANGE_LAST_YEAR) -> DataFrame:
    kept = annual.filter(F.col("year").between(first_year, last_year))
    return (kept.groupBy("nation")
            .agg(F.count("population").alias("n_values"),
                 F.avg("population").cast("double").alias("mean_population"),
                 F.stddev_samp(F.col("population").cast("double"))
                 .alias("stddev_population")))


def year_over_year(obs: DataFrame) -> DataFrame:
    """Each series' yearly total next to the previous observed year's total.

    Only four-digit years count; `change` is the exact difference, null for a
    series' first year or when either total is null.  The window runs over
    one row per (series, year), after the aggregation.
    """
    from pyspark.sql import Window

    totals = period_totals(obs).withColumn("y", T.four_digit_year(F.col("year"))) \
        .filter(F.col("y").isNotNull())
    w = Window.partitionBy("series_id").orderBy("y")
    prev = totals.withColumn("prev_year", F.lag("y").over(w)) \
        .withColumn("prev_exact", F.lag("total").over(w))
    return prev.select(
        "series_id", F.col("y").alias("year"),
        exact.as_double(F.col("total")).alias("total_value"),
        "prev_year", exact.as_double(F.col("prev_exact")).alias("prev_total_value"),
        exact.as_double(exact.difference(F.col("total"), F.col("prev_exact"))).alias("change"))


# Jobs over a folder of tables ------------------------------------------------

def period_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return period_totals_report(read_table(spark, root, "observations"))


def best_period_job(spark: SparkSession, root: str) -> DataFrame:
    return best_period(read_table(spark, root, "observations"))


def top_k_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return top_k_periods(read_table(spark, root, "observations"), 3)


def best_period_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return best_period_preview(read_table(spark, root, "observations"), 20)


def best_period_with_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return best_period_with_titles(read_table(spark, root, "observations"),
                                   read_table(spark, root, "series_catalog"))


def year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(read_table(spark, root, "observations"))


def series_range_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return series_range_stats(read_table(spark, root, "observations"))


# DuckDB statements of the reports, used to cross-check the jobs ------------------

PERIOD_TOTALS_SQL = f"""
WITH c AS ({_CLEAN})
SELECT series_id, "year", CAST(sum(value_exact) AS DOUBLE) AS total_value,
       count(*) AS n_rows, count(value_exact) AS n_values
FROM c GROUP BY series_id, "year"
"""

_RANKED_SQL = f"""
WITH c AS ({_CLEAN}),
t AS (SELECT series_id, "year", sum(value_exact) AS total FROM c GROUP BY series_id, "year")
SELECT series_id, "year", CAST(total AS DOUBLE) AS total_value,
       row_number() OVER (PARTITION BY series_id
                          ORDER BY total DESC NULLS LAST, "year" ASC NULLS LAST) AS rnk
FROM t
"""

BEST_PERIOD_SQL = f"""
SELECT series_id, "year", total_value FROM ({_RANKED_SQL}) WHERE rnk = 1 ORDER BY series_id
"""

TOP_K_PERIODS_SQL = f"""
SELECT series_id, CAST(rnk AS INTEGER) AS "rank", "year", total_value
FROM ({_RANKED_SQL}) WHERE rnk <= 3
"""

BEST_PERIOD_PREVIEW_SQL = f"""
SELECT series_id, "year", total_value FROM ({_RANKED_SQL}) WHERE rnk = 1
ORDER BY series_id LIMIT 20
"""

BEST_PERIOD_WITH_TITLES_SQL = f"""
WITH b AS (SELECT series_id, "year", total_value FROM ({_RANKED_SQL}) WHERE rnk = 1),
cat AS ({_CAT})
SELECT b.series_id, b."year", b.total_value, cat.survey_code, cat.seasonal,
       trim(cat.series_title, ' ') AS series_title
FROM b LEFT JOIN cat ON b.series_id = cat.sid ORDER BY b.series_id
"""

SERIES_RANGE_STATS_SQL = f"""
WITH c AS ({_CLEAN})
SELECT series_id, count(value_exact) AS n_values,
       CAST(avg(value_exact) AS DOUBLE) AS mean_value, stddev_samp("value") AS stddev_value
FROM c
WHERE regexp_full_match("year", '[0-9]{{4}}') AND CAST("year" AS INTEGER) BETWEEN 2013 AND 2018
GROUP BY series_id
"""

YEAR_OVER_YEAR_SQL = f"""
WITH c AS ({_CLEAN}),
t AS (SELECT series_id, CAST("year" AS INTEGER) AS y, sum(value_exact) AS total FROM c
      WHERE regexp_full_match("year", '[0-9]{{4}}') GROUP BY series_id, "year")
SELECT series_id, y AS "year", CAST(total AS DOUBLE) AS total_value,
       lag(y) OVER w AS prev_year, CAST(lag(total) OVER w AS DOUBLE) AS prev_total_value,
       CAST(total - lag(total) OVER w AS DOUBLE) AS change
FROM t WINDOW w AS (PARTITION BY series_id ORDER BY y)
"""
