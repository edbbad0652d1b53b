"""Streaming jobs: arrival order, batching and restarts do not change results."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from almanac.plans import mirror
from almanac.streaming import jobs
from tests.helpers import rows_of


def split_table(src_root, dst_root, name, parts, seed=3):
    """Write table `name` as shuffled chunks: the first as <name>.parquet, the
    rest as <name>-<i>.parquet, returned so a test can add them later."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [table.take(idx[i::parts]) for i in range(parts)]
    os.makedirs(dst_root, exist_ok=True)
    pq.write_table(chunks[0], f"{dst_root}/{name}.parquet")
    return [(f"{dst_root}/{name}-{i}.parquet", c) for i, c in enumerate(chunks[1:], 1)]


def arrive(later):
    for path, chunk in later:
        pq.write_table(chunk, path + ".tmp")
        os.replace(path + ".tmp", path)


def test_counts_and_windows(spark, sf001, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    arrive(split_table(sf001, root, "observations", 3))
    obs = spark.read.parquet(sf001 + "/observations.parquet")
    counts = {r.file_name: tuple(r)[1:] for r in jobs.stream_file_counts_job(spark, root).collect()}
    assert sum(c[0] for c in counts.values()) == obs.count()
    assert sum(c[1] for c in counts.values()) == obs.filter(F.col("period").isNull()).count()
    days = jobs.stream_release_counts_job(spark, root)
    want = (obs.filter(F.col("published_at").isNotNull())
            .groupBy(F.date_trunc("day", "published_at").cast("timestamp_ntz").alias("window_start"),
                     "file_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.trim("series_id")).alias("n_series")))
    assert rows_of(days) == rows_of(want)
    closed = jobs.stream_release_counts_watermarked_job(spark, root)
    assert closed.count() <= want.count()


def test_listing_names_and_scores_once(spark, sf001, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    later = split_table(sf001, root, "listing_pages", 3)
    arrive(later[:1])
    jobs.stream_listing_names_job(spark, root)
    arrive(later[1:])
    names = jobs.stream_listing_names_job(spark, root)
    pages = spark.read.parquet(sf001 + "/listing_pages.parquet")
    assert rows_of(names) == rows_of(mirror.listing_names(pages))

    later = split_table(sf001, root, "statements", 3)
    for name in ("model_versions",):
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), f"{root}/{name}.parquet")
    scores = jobs.stream_score_statements_job(spark, root)
    arrive(later)
    scores = jobs.stream_score_statements_job(spark, root)
    st = spark.read.parquet(sf001 + "/statements.parquet")
    assert scores.count() == st.count() == scores.select("statement_id").distinct().count()
