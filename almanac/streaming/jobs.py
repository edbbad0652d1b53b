"""Streaming jobs over tables that arrive as streams of Parquet files.

Every job keeps its progress in a checkpoint folder and writes to a table
that a restart neither loses nor doubles:

* stateless jobs (listing names, scoring) append with the file sink, which
  is exactly-once through its own commit log;
* stateful jobs aggregate with Spark's state store and hand each micro-batch
  to `foreachBatch`, which upserts it into a keyed table with the
  max-per-key merge.  Re-applying a batch after a failure changes nothing.

The `*_job` functions read a folder of tables as streams, run until all
available data is processed (`availableNow`), and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import exact
from almanac.functions import text as T
from almanac.functions.time import as_instant, as_wall_clock
from almanac.operators import merge as M
from almanac.plans import api as A
from almanac.plans import mirror, sentiment
from almanac.plans.cleaning import clean_observations
from almanac.plans.series import best_of
from almanac.session import job_folder
from almanac.sources import snapshots as S
from almanac.sources.tables import read_stored, read_table

# Lateness bound of the watermarked daily counts.
RELEASE_LATENESS = "7 days"


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table `name`: `<root>/<name>.parquet`, a file or a folder of part
    files, plus every `<root>/<name>-*.parquet` that arrives later; each file is
    processed once."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


def _folder(spark: SparkSession, root: str, job: str) -> str:
    return job_folder(spark, "streams", root, job)


def run_to_end(query) -> None:
    """Wait for an `availableNow` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def year_folder():
    """Folder of a keyed row: its year when four digits, else one shared folder.
    A micro-batch of recent lines rewrites only the years it touches."""
    return F.when(F.col("year").rlike(T.YEAR_PATTERN), F.col("year")).otherwise(F.lit("other"))


def upsert_writer(spark: SparkSession, table: str, keys, order, carry, partition_col: str):
    """foreachBatch function that merges each micro-batch into `table`."""
    staging = f"{table}_staging"

    def write(batch: DataFrame, batch_id: int) -> None:
        M.merge_batch(spark, table, staging, batch, keys, order, carry, partition_col)

    return write


# Current figures ------------------------------------------------------------------

def stream_latest_observations(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert each micro-batch's latest line per key into the current table; a
    late line never replaces a later-loaded one because the merge keeps the
    greatest (loaded_at, load_id, line_no)."""
    clean = (clean_observations(lines).filter(F.col("period").isNotNull())
             .withColumn("part", year_folder()))
    table = f"{folder}/current"
    writer = upsert_writer(spark, table, ["series_id", "year", "period"],
                           ["loaded_at", "load_id", "line_no"],
                           ["value", "footnote_codes", "published_at", "part"], "part")
    q = (clean.writeStream.foreachBatch(writer)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_stored(spark, table, clean.select("series_id", "year", "period", "value",
                                                  "footnote_codes", "published_at", "loaded_at"))


# Best year --------------------------------------------------------------------------

def stream_best_period(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Running exact totals per (series, year) live in the state store; each
    micro-batch's changed totals are upserted (latest batch wins) and the
    best year per series is read from the totals table."""
    keys = ["series_id", "year"]
    totals = exact.sum_parts(clean_observations(lines), keys, "value_text")
    table = f"{folder}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .withColumn("part", year_folder()))
        M.merge_batch(spark, table, f"{table}_staging", rows, [*keys, "place"],
                      ["batch_id"], ["units", "n_rows", "n_values", "part"], "part")

    q = (totals.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return best_of(exact.totals(read_stored(spark, table, totals), keys))


# Per-file load checks ---------------------------------------------------------------

def stream_file_counts(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    counts = (lines.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(F.col("period").isNull()).alias("n_short"),
                   F.count_if(T.is_unparseable("value")).alias("n_unparseable")))
    table = f"{folder}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .withColumn("part", F.lit(0)))
        M.merge_batch(spark, table, f"{table}_staging", rows, ["file_name"], ["batch_id"],
                      ["n_rows", "n_short", "n_unparseable", "part"], "part")

    q = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_stored(spark, table, counts)


# Daily release counts ------------------------------------------------------------------

def _daily_series_counts(lines: DataFrame, watermark: str | None) -> DataFrame:
    """(window_start, file_name, series_id, n) per UTC day of publication."""
    src = lines.filter(F.col("published_at").isNotNull())
    if watermark:
        # Watermarks need instants; the day windows are the same UTC days.
        src = src.withColumn("published_at", as_instant("published_at")) \
            .withWatermark("published_at", watermark)
    counts = (src.groupBy(F.window("published_at", "1 day").alias("w"), "file_name",
                          T.strip_spaces("series_id").alias("series_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    start = as_wall_clock("w.start") if watermark else F.col("w.start")
    return counts.select(start.alias("window_start"), "file_name", "series_id", "n")


def _roll_up_days(t: DataFrame) -> DataFrame:
    return (t.groupBy("window_start", "file_name")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_series")))


def stream_release_counts(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Counts per UTC day of publication and file; no watermark, so late
    lines always count.  State holds (day, file, series) counts; distinct
    series per day are the number of such keys."""
    per_series = _daily_series_counts(lines, None)
    table = f"{folder}/day_series"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .withColumn("part", F.date_format("window_start", "yyyy")))
        M.merge_batch(spark, table, f"{table}_staging", rows,
                      ["window_start", "file_name", "series_id"], ["batch_id"], ["n", "part"],
                      "part")

    q = (per_series.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return _roll_up_days(read_stored(spark, table, per_series))


def stream_release_counts_watermarked(spark: SparkSession, lines: DataFrame, folder: str,
                                      lateness: str = RELEASE_LATENESS) -> DataFrame:
    """Daily counts that close a day once the watermark (latest publication
    seen minus `lateness`) passes its end; lines for closed days are dropped.
    Closed days are appended exactly once to a Parquet table."""
    per_series = _daily_series_counts(lines, lateness)
    table = f"{folder}/closed_day_series"
    q = (per_series.writeStream.outputMode("append").format("parquet")
         .option("path", table).option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    schema = "window_start timestamp_ntz, file_name string, series_id string, n bigint"
    return _roll_up_days(spark.read.schema(schema).parquet(table))


# Listing names and scoring --------------------------------------------------------------

def stream_listing_names(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    names = mirror.listing_names(pages)
    table = f"{folder}/names"
    q = (names.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.schema(names.schema).parquet(table)


def stream_score_statements(spark: SparkSession, statements: DataFrame, model,
                            folder: str) -> DataFrame:
    """Score arriving statements and append them with the exactly-once file
    sink; the model transform is a stateless JVM pipeline."""
    scored = sentiment.score_text(statements, model)
    table = f"{folder}/scores"
    q = (scored.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.schema(scored.schema).parquet(table)


# API snapshots ------------------------------------------------------------------------------

def stream_api_snapshots(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """Keep the newest valid response per endpoint in state; each micro-batch
    upserts changed endpoints (the greater (requested_at, response_id) wins)
    and rewrites an endpoint's snapshot file only when its text changed."""
    valid = responses.filter((F.col("http_status") == 200) & A.J.is_json("body"))
    latest = (valid.groupBy("endpoint")
              .agg(F.max(F.struct("requested_at", "response_id", "body")).alias("b"))
              .select("endpoint", "b.requested_at", "b.response_id",
                      A.J.flatten_lines("b.body").alias("snapshot")))
    table = f"{folder}/snapshots"
    files_dir = f"{folder}/files"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("part", F.lit(0))
        M.merge_batch(spark, table, f"{table}_staging", rows, ["endpoint"],
                      ["requested_at", "response_id"], ["snapshot", "part"], "part")
        current = read_stored(spark, table, latest).join(batch.select("endpoint"), "endpoint", "left_semi")
        S.write_snapshot_files(current, files_dir).write.format("noop").mode("overwrite").save()

    q = (latest.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_stored(spark, table, latest.select("endpoint", "response_id", "requested_at", "snapshot"))


# Jobs over a folder of tables ------------------------------------------------------------

def stream_latest_observations_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_latest_observations(spark, read_stream(spark, root, "observations"),
                                      _folder(spark, root, "latest_observations"))


def stream_best_period_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_best_period(spark, read_stream(spark, root, "observations"),
                              _folder(spark, root, "best_period"))


def stream_file_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_file_counts(spark, read_stream(spark, root, "observations"),
                              _folder(spark, root, "file_counts"))


def stream_release_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_release_counts(spark, read_stream(spark, root, "observations"),
                                 _folder(spark, root, "release_counts"))


def stream_release_counts_watermarked_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_release_counts_watermarked(spark, read_stream(spark, root, "observations"),
                                             _folder(spark, root, "release_counts_watermarked"))


def stream_listing_names_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_listing_names(spark, read_stream(spark, root, "listing_pages"),
                                _folder(spark, root, "listing_names"))


def stream_score_statements_job(spark: SparkSession, root: str) -> DataFrame:
    model = sentiment.registered_model(spark, root)
    return stream_score_statements(spark, read_stream(spark, root, "statements"), model,
                                   _folder(spark, root, "score_statements"))


def stream_api_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_api_snapshots(spark, read_stream(spark, root, "api_responses"),
                                _folder(spark, root, "api_snapshots"))


# DuckDB statements of the final stream results, used to cross-check them ---------

FILE_COUNTS_SQL = r"""
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE period IS NULL) AS n_short,
       count(*) FILTER (WHERE trim("value", ' ') <> '' AND NOT regexp_full_match(
           trim("value", ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS n_unparseable
FROM observations GROUP BY file_name
"""

RELEASE_COUNTS_SQL = """
SELECT date_trunc('day', published_at) AS window_start, file_name, count(*) AS n_rows,
       count(DISTINCT trim(series_id, ' ')) AS n_series
FROM observations WHERE published_at IS NOT NULL GROUP BY 1, 2
"""
