"""Approximate summaries and sampling over the observation lines.

* distinct series per file: HyperLogLog++ (`approx_count_distinct`).
* value quantiles per series: Greenwald-Khanna (`percentile_approx`).
* heavy series: per-series counts with map-side combining, kept when they
  reach a share of all rows.
* sample per series: a seeded hash ranks each series' lines; the k smallest
  form a uniform sample without replacement.  `row_number() <= k` is planned
  as a partial top-k before the shuffle, so a hot series sends at most k rows
  per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions import text as T
from almanac.plans.cleaning import clean_observations
from almanac.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Share of all rows that makes a series heavy.
HEAVY_SHARE = 0.01
# Lines sampled per series, and the default seed.
SAMPLE_SIZE = 10
SAMPLE_SEED = 17


def approx_distinct_series_per_file(obs: DataFrame) -> DataFrame:
    return (obs.groupBy("file_name")
            .agg(F.approx_count_distinct(T.strip_spaces("series_id"), DISTINCT_RSD)
                 .alias("approx_series")))


def approx_value_quantiles(obs: DataFrame) -> DataFrame:
    clean = clean_observations(obs).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (clean.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("series_id", "n_values", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def heavy_series(obs: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Series holding at least `share` of all rows, with their row counts."""
    counts = (obs.groupBy(T.strip_spaces("series_id").alias("series_id"))
              .agg(F.count(F.lit(1)).alias("approx_rows")))
    total = obs.count()
    return counts.filter(F.col("approx_rows") >= F.lit(share * total))


def sample_rows_per_series(obs: DataFrame, k: int = SAMPLE_SIZE,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """min(k, m) distinct lines per series, chosen uniformly; repeatable by seed."""
    # Copies of a loaded line are identical in every column.
    lines = obs.select("load_id", "line_no", "series_id", "year", "period", "value").distinct()
    key = F.xxhash64(F.lit(seed), F.col("load_id"), F.col("line_no"))
    w = Window.partitionBy(T.strip_spaces("series_id")).orderBy(key, "load_id", "line_no")
    ranked = lines.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return ranked.select("load_id", "line_no", "series_id", "year", "period", "value")


# Jobs over a folder of tables ------------------------------------------------

def approx_distinct_series_per_file_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_series_per_file(read_table(spark, root, "observations"))


def approx_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_value_quantiles(read_table(spark, root, "observations"))


def approx_heavy_series_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_series(read_table(spark, root, "observations"))


def sample_rows_per_series_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_rows_per_series(read_table(spark, root, "observations"))
