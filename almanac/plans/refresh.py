"""The whole chain in order: mirror the listings, snapshot the API, load both
sources and write the three reports.

Each step writes its result before the next reads it, so a failed run can be
resumed from the last finished step and no step's lineage reaches back into
the previous ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans import api, mirror, series, store
from almanac.session import job_folder
from almanac.sources.tables import read_table


def refresh_and_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the chain over the tables under `root`, writing under `out_dir`.

    Returns one row per step: (step, n_rows, path).
    """
    pages = read_table(spark, root, "listing_pages")
    landed = read_table(spark, root, "landed_files")
    remote = read_table(spark, root, "remote_files")
    responses = read_table(spark, root, "api_responses")
    obs = read_table(spark, root, "observations")
    steps = []

    sync = mirror.sync_mirror(spark, pages, landed, remote, f"{out_dir}/sync",
                              f"{out_dir}/landing")
    steps.append(("sync_mirror", sync.count(), f"{out_dir}/sync/status"))

    snaps_dir = f"{out_dir}/snapshots"
    snaps = api.publish_snapshots(spark, responses, snaps_dir)
    steps.append(("snapshot_json", snaps.count(), snaps_dir))

    annual = api.read_current_snapshots(spark, snaps_dir) \
        .filter(F.col("endpoint") == api.POPULATION_ENDPOINT)
    annual.write.mode("overwrite").parquet(f"{out_dir}/annual")
    annual = spark.read.parquet(f"{out_dir}/annual")
    steps.append(("load_envelope", annual.count(), f"{out_dir}/annual"))

    clean_path = f"{out_dir}/clean_observations"
    store.write_clean_table(obs, clean_path, f"{out_dir}/short_lines")
    steps.append(("load_series", store.read_clean_table(spark, clean_path).count(), clean_path))

    reports = {
        "range_stats": series.range_stats(annual),
        "best_period": series.best_period(obs),
        "enrich_series": series.enrich_series(obs, annual),
    }
    for name, df in reports.items():
        path = f"{out_dir}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        steps.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(steps, "step string, n_rows bigint, path string")


def refresh_and_report_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_and_report(spark, root, job_folder(
        spark, "refresh", root, mirror.inputs_digest(*(read_table(spark, root, name) for name in (
            "listing_pages", "landed_files", "remote_files")))))


def report_mirrored_files(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Sync the landing folders, then report each series' best year from the files they hold.

    Lines of files that the source dropped or that could not be fetched do not count.
    The report replaces the previous one under `out_dir`.
    """
    pages, landed, remote = (read_table(spark, root, name) for name in ("listing_pages", "landed_files", "remote_files"))
    mirror.sync_mirror(spark, pages, landed, remote, f"{out_dir}/sync", f"{out_dir}/landing")
    held = mirror.state_after(mirror.mirror_plan(pages, landed, remote), landed).select(F.col("name").alias("file_name")).distinct()
    report = series.best_period(read_table(spark, root, "observations").join(held, "file_name", "left_semi"))
    report.write.mode("overwrite").parquet(f"{out_dir}/best_period")
    return spark.read.schema(report.schema).parquet(f"{out_dir}/best_period").orderBy("series_id")


def report_mirrored_files_job(spark: SparkSession, root: str) -> DataFrame:
    return report_mirrored_files(spark, root, job_folder(
        spark, "mirrored_report", root, mirror.inputs_digest(*(read_table(spark, root, name) for name in (
            "listing_pages", "landed_files", "remote_files")))))


# DuckDB statement of the same report, used to cross-check it.
MIRRORED_REPORT_SQL = series.BEST_PERIOD_SQL.replace(
    "FROM observations", f"FROM observations WHERE file_name IN (SELECT name FROM ({mirror.MIRROR_STATE_AFTER_SYNC_SQL}))")
