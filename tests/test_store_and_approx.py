"""Keyed upserts, approximate summaries, sampling and plan shapes."""

import math
import os

from pyspark.sql import functions as F

from almanac.plans import approx, series
from almanac.plans.cleaning import clean_observations
from tests.helpers import rows_of


def test_approx_distinct_within_bound(spark, sf01):
    obs = spark.read.parquet(sf01 + "/observations.parquet")
    exact = {r.file_name: r.n for r in obs.groupBy("file_name")
             .agg(F.count_distinct(F.trim("series_id")).alias("n")).collect()}
    for r in approx.approx_distinct_series_per_file(obs).collect():
        assert abs(r.approx_series - exact[r.file_name]) <= round(0.05 * exact[r.file_name])


def test_approx_quantiles_within_rank_bound(spark, sf01):
    obs = spark.read.parquet(sf01 + "/observations.parquet")
    values = {}
    for r in clean_observations(obs).filter(F.col("value").isNotNull()).select("series_id", "value").collect():
        values.setdefault(r.series_id, []).append(r.value)
    for r in approx.approx_value_quantiles(obs).collect():
        vs = sorted(values[r.series_id])
        n = len(vs)
        assert r.n_values == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(pos - target) <= 0.01 * n + 1 for pos in ok)


def test_heavy_series_threshold(spark, sf01):
    obs = spark.read.parquet(sf01 + "/observations.parquet")
    n = obs.count()
    counts = {r.s: r.c for r in obs.groupBy(F.trim("series_id").alias("s"))
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.series_id: r.approx_rows for r in approx.heavy_series(obs).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(c - counts[s]) <= 0.001 * n for s, c in got.items())


def test_sample_sizes_and_repeatability(spark, sf01):
    obs = spark.read.parquet(sf01 + "/observations.parquet")
    lines = obs.dropDuplicates(["load_id", "line_no"])
    m = {r.s: r.c for r in lines.groupBy(F.trim("series_id").alias("s")).count()
         .withColumnRenamed("count", "c").collect()}
    s1 = approx.sample_rows_per_series(obs, 10, seed=1)
    got = {r.s: r.c for r in s1.groupBy(F.trim("series_id").alias("s")).count()
           .withColumnRenamed("count", "c").collect()}
    assert got == {s: min(10, c) for s, c in m.items()}
    assert s1.select("load_id", "line_no").distinct().count() == s1.count()
    assert rows_of(s1) == rows_of(approx.sample_rows_per_series(obs, 10, seed=1))
    assert rows_of(s1) != rows_of(approx.sample_rows_per_series(obs, 10, seed=2))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf01):
    obs = spark.read.parquet(sf01 + "/observations.parquet")
    for df in (series.best_period(obs), series.top_k_periods(obs, 3), series.series_range_stats(obs)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text
        assert "load_id" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan_text(series.top_k_periods(obs, 3).filter("rank <= 3"))


def test_sample_limits_each_series_before_the_shuffle(spark, sf01):
    obs = spark.read.parquet(sf01 + "/observations.parquet")
    text = plan_text(approx.sample_rows_per_series(obs, 10, seed=1))
    # Reading the plan top-down: final limit, the exchange on the series key,
    # then the partial limit that runs on each map task before it.
    lines = [ln for ln in text.split("\n") if "WindowGroupLimit" in ln or "Exchange hashpartitioning(_w0" in ln]
    kinds = ["partial" if "Partial" in ln else "final" if "Final" in ln else "exchange" for ln in lines]
    assert kinds[:3] == ["final", "exchange", "partial"]


def test_load_filter_reaches_the_scan(spark, sf01):
    obs = spark.read.parquet(sf01 + "/observations.parquet")
    text = plan_text(clean_observations(obs).filter(F.col("load_id").isin([1, 2])))
    assert "PushedFilters: [In(load_id" in text
