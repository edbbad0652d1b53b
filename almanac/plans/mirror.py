"""Mirroring directory listings into landing folders.

A listing page names files; a landing folder (`dest`) holds the files
already landed.  The sync plan compares the two name sets per folder with one
full outer join: `add` (listed only), `delete` (landed only), `keep` (both).
The remote_files table records what the source served for each file URL and
stands in for the source server, so downloads are a join with the latest
fetch of each URL.  File effects run on executors after the plan has been
written, so a retried task re-reads the same plan.  Added files are written
atomically; stale files are listed in the run's deletion manifest, because
the library never removes files it did not write in the same run.
"""

from __future__ import annotations

import hashlib
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions import html as H
from almanac.functions import text as T
from almanac.functions.time import micros
from almanac.operators.ranking import first_per_group, last_per_group
from almanac.session import job_folder, ship_package
from almanac.sources import files
from almanac.sources.fetch import spread_by_host
from almanac.sources.tables import read_table

PLAN_COLUMNS = ["dest", "name", "action"]


# Listings --------------------------------------------------------------------

def listing_names(pages: DataFrame) -> DataFrame:
    """(page_id, base_url, dest, name): distinct file names of each good page."""
    good = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return good.select("page_id", "base_url", "dest",
                       F.explode(H.listed_names("html")).alias("name"))


def latest_pages(pages: DataFrame, key: str, only_ok: bool) -> DataFrame:
    """Per `key`, the page with the greatest (fetched_at, page_id)."""
    src = pages.filter(F.col("http_status") == 200) if only_ok else pages
    carry = ["page_id", "base_url", "dest", "http_status", "fetched_at", "html"]
    carry = [c for c in carry if c != key]
    return last_per_group(src, [key], [F.col("fetched_at"), F.col("page_id")], carry)


def _listing_of(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(names of each latest page, per-dest count of names)."""
    names = latest.select("dest", "base_url",
                          F.explode(F.coalesce(H.listed_names("html"),
                                               F.array().cast("array<string>")))
                          .alias("name"))
    counts = latest.select("dest", F.coalesce(F.size(H.listed_names("html")), F.lit(0))
                           .alias("n_listed"))
    return names, counts


def plan_for(latest: DataFrame, landed: DataFrame) -> DataFrame:
    """Full outer join of the latest listing's names with the landed names of
    the same folders.  Returns (dest, name, action, base_url, n_listed)."""
    names, counts = _listing_of(latest)
    dests = latest.select("dest", "base_url")
    have = landed.select("dest", "name").join(dests.select("dest"), "dest", "left_semi")
    src = names.select("dest", "name", F.lit(True).alias("_listed"))
    dst = have.select("dest", "name", F.lit(True).alias("_landed"))
    j = src.join(dst, ["dest", "name"], "full_outer")
    action = (F.when(F.col("_listed") & F.col("_landed"), "keep")
              .when(F.col("_listed"), "add").otherwise("delete"))
    return (j.select("dest", "name", action.alias("action"))
            .join(dests, "dest").join(counts, "dest"))


def sync_plan(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per folder, the names to add, delete or keep to match its latest good listing."""
    latest = latest_pages(pages, "dest", only_ok=True)
    return plan_for(latest, landed).select(*PLAN_COLUMNS)


def sync_summary(plan: DataFrame) -> DataFrame:
    a = F.col("action")
    return (plan.groupBy("dest")
            .agg(F.count_if(a.isin("add", "keep", "update")).alias("n_source"),
                 F.count_if(a.isin("delete", "keep", "update")).alias("n_landed"),
                 F.count_if(a == "add").alias("n_add"),
                 F.count_if(a == "delete").alias("n_delete"),
                 F.count_if(a == "keep").alias("n_keep")))


# Remote fetches -----------------------------------------------------------------

def latest_fetch(remote: DataFrame, only_ok: bool = False) -> DataFrame:
    """Per url the latest fetch: greatest fetched_at; ties go to the smaller
    status, then the smaller etag.  Returns url, http_status, fetched_at, etag
    and n_bytes (content length when the status is 200).  The bytes
    themselves stay behind; `attach_content` fetches them for the few rows
    that are written."""
    src = remote.filter(F.col("http_status") == 200) if only_ok else remote
    src = src.withColumn("n_bytes", F.when(F.col("http_status") == 200,
                                           F.length("content").cast("bigint")))
    carry = ["http_status", "fetched_at", "etag", "n_bytes"]
    order = [-micros("fetched_at"), F.col("http_status"), F.col("etag")]
    return first_per_group(src, ["url"], order, carry)


def attach_content(rows: DataFrame, remote: DataFrame) -> DataFrame:
    """Add `content` to rows naming a fetch by (url, fetched_at, etag); only
    the matching remote rows are read back, so the bytes of files that are
    not written never enter a shuffle."""
    r = remote.filter(F.col("http_status") == 200).select(
        F.col("url").alias("_u"), F.col("fetched_at").alias("_f"), F.col("etag").alias("_e"),
        "content")
    cond = ((rows["url"] == r["_u"]) & (rows["fetched_at"] == r["_f"])
            & rows["etag"].eqNullSafe(r["_e"]))
    return rows.join(r, cond, "left").drop("_u", "_f", "_e")


DAY_MICROS = 86_400_000_000


def latest_fetch_before(remote: DataFrame, events: DataFrame) -> DataFrame:
    """As-of lookup: for each event row (url, at, ...) the status of the latest
    fetch of `url` at or before `at` (ties: smaller status), null if none.

    A url fetched very often must not become one huge window partition, so
    fetches are first reduced with partial aggregation to the last one per
    (url, day); only on days that hold events are all of that day's fetches
    kept, because an event may fall between them.  Events and the reduced
    fetches are then merged into one stream per url and the last fetch status
    is carried forward with a window.  No pairs are formed.
    """
    f = remote.select("url", micros("fetched_at").alias("_t"), F.col("http_status").alias("_st"))
    f = f.withColumn("_d", F.floor(F.col("_t") / DAY_MICROS))
    last = (f.groupBy("url", "_d")
            .agg(F.max(F.struct("_t", (-F.col("_st")).alias("_ns"))).alias("_m"))
            .select("url", "_d", F.col("_m._t").alias("_t"), (-F.col("_m._ns")).alias("_st")))
    ev_cols = [c for c in events.columns if c not in ("url", "at")]
    ev = events.select("url", micros("at").alias("_t"), *ev_cols, "at") \
        .withColumn("_d", F.floor(F.col("_t") / DAY_MICROS))
    same_day = f.join(ev.select("url", "_d").distinct(), ["url", "_d"], "left_semi")
    fetch = last.unionByName(same_day).select(
        "url", "_t", F.lit(0).alias("_kind"), (-F.col("_st")).alias("_tie"), "_st")
    ev = ev.select("url", "_t", F.lit(1).alias("_kind"), F.lit(0).alias("_tie"),
                   F.lit(None).cast("int").alias("_st"), *ev_cols, "at")
    both = ev.unionByName(fetch, allowMissingColumns=True)
    w = (Window.partitionBy("url").orderBy("_t", "_kind", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("status_then", F.last("_st", ignorenulls=True).over(w))
    return carried.filter(F.col("_kind") == 1).select("url", "at", *ev_cols, "status_then")


def remote_fetch_status(remote: DataFrame) -> DataFrame:
    counts = (remote.groupBy("url")
              .agg(F.count(F.lit(1)).alias("n_fetches"),
                   F.count_if(F.col("http_status") == 200).alias("n_ok")))
    latest = latest_fetch(remote)
    return counts.join(latest, "url").select(
        "url", "n_fetches", "n_ok", F.col("http_status").alias("latest_status"),
        F.col("fetched_at").alias("latest_fetched_at"), F.col("n_bytes").alias("latest_bytes"))


def sync_plan_with_updates(pages: DataFrame, landed: DataFrame,
                           remote: DataFrame) -> DataFrame:
    """The sync plan where a kept name whose latest good fetch differs in size
    from the landed file becomes `update`."""
    latest = latest_pages(pages, "dest", only_ok=True)
    plan = plan_for(latest, landed).withColumn("url", F.concat("base_url", "name"))
    good = latest_fetch(remote, only_ok=True).select("url", "n_bytes")
    sizes = landed.select("dest", "name", "size_bytes")
    j = plan.join(good, "url", "left").join(sizes, ["dest", "name"], "left")
    changed = (F.col("action") == "keep") & F.col("n_bytes").isNotNull() & \
        (F.col("n_bytes") != F.col("size_bytes"))
    return j.select("dest", "name", F.when(changed, "update").otherwise(F.col("action"))
                    .alias("action"))


def missing_downloads(pages: DataFrame, landed: DataFrame, remote: DataFrame) -> DataFrame:
    """The `add` rows of the plan with the outcome of fetching each url."""
    latest = latest_pages(pages, "dest", only_ok=True)
    adds = (plan_for(latest, landed).filter(F.col("action") == "add")
            .select("dest", "name", F.concat("base_url", "name").alias("url")))
    fetch = latest_fetch(remote)
    j = adds.join(fetch, "url", "left")
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    return j.select("dest", "name", "url", "http_status", ok.alias("ok"),
                    F.when(ok, F.col("n_bytes")).alias("n_bytes"),
                    F.when(ok, F.col("fetched_at")).alias("fetched_at"),
                    F.when(ok, F.col("etag")).alias("etag"))


def stale_files(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """The `delete` rows of the plan; refused when the listing holds no names."""
    latest = latest_pages(pages, "dest", only_ok=True)
    plan = plan_for(latest, landed).filter(F.col("action") == "delete")
    return plan.select("dest", "name", F.when(F.col("n_listed") == 0, "refused")
                       .otherwise("deleted").alias("status"))


def landed_inventory_summary(landed: DataFrame) -> DataFrame:
    hidden = F.col("name").startswith("_") | F.col("name").startswith(".")
    return (landed.groupBy("dest")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
                 F.count_if(hidden).alias("n_hidden"),
                 F.max("modified_at").alias("last_modified_at")))


def listing_fetch_status(pages: DataFrame) -> DataFrame:
    ok = F.col("http_status") == 200
    n_names = F.coalesce(F.size(H.listed_names("html")), F.lit(0))
    last = F.max(F.struct("fetched_at", "page_id", "http_status")).alias("_last")
    return (pages.groupBy("base_url")
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if(ok).alias("n_ok"),
                 F.count_if(ok & (n_names == 0)).alias("n_empty_ok"), last)
            .select("base_url", "n_fetches", "n_ok", "n_empty_ok",
                    F.col("_last.fetched_at").alias("last_fetched_at"),
                    F.col("_last.http_status").alias("last_status")))


# One sync run ---------------------------------------------------------------------

def mirror_plan(pages: DataFrame, landed: DataFrame, remote: DataFrame) -> DataFrame:
    """Every row of one sync run before any effect: dest, name, action, status,
    error, plus url, n_bytes and the chosen fetch (fetched_at, etag) for files
    to write, and size_bytes of landed files.  A folder whose latest page
    failed gives one error row."""
    latest = latest_pages(pages, "base_url", only_ok=False)
    ok_latest = latest.filter(F.col("http_status") == 200)
    plan = plan_for(ok_latest, landed).withColumn("url", F.concat("base_url", "name"))
    fetch = latest_fetch(remote).select(
        "url", F.col("http_status").alias("fetch_status"), "n_bytes", "fetched_at", "etag")
    sizes = landed.select("dest", "name", "size_bytes")
    j = plan.join(fetch, "url", "left").join(sizes, ["dest", "name"], "left")
    a = F.col("action")
    fetched_ok = F.col("fetch_status") == 200
    status = (F.when(a == "keep", "unchanged")
              .when(a == "delete", F.when(F.col("n_listed") == 0, "refused").otherwise("deleted"))
              .when(fetched_ok, "ok")
              .otherwise("failed"))
    error = F.when((a == "add") & ~F.coalesce(fetched_ok, F.lit(False)),
                   F.coalesce(F.col("fetch_status").cast("string"), F.lit("not fetched")))
    rows = j.select("dest", "name", "action", status.alias("status"), error.alias("error"),
                    "url", F.when((a == "add") & fetched_ok, F.col("n_bytes")).alias("n_bytes"),
                    F.when((a == "add") & fetched_ok, F.col("fetched_at")).alias("fetched_at"),
                    F.when((a == "add") & fetched_ok, F.col("etag")).alias("etag"),
                    "size_bytes")
    failed = latest.filter(F.col("http_status") != 200).select(
        "dest", F.lit(None).cast("string").alias("name"), F.lit("error").alias("action"),
        F.lit("failed").alias("status"), F.col("http_status").cast("string").alias("error"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("bigint").alias("n_bytes"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("string").alias("etag"), F.lit(None).cast("bigint").alias("size_bytes"))
    return rows.unionByName(failed)


def state_after(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Files present after the run described by `plan` (see `mirror_plan`)."""
    stays = plan.filter((F.col("action") == "keep")
                        | ((F.col("action") == "delete") & (F.col("status") == "refused")))
    added = plan.filter((F.col("action") == "add") & (F.col("status") == "ok"))
    failed = plan.filter(F.col("action") == "error").select("dest")
    untouched = landed.join(failed, "dest", "left_semi")
    return (stays.select("dest", "name", F.col("size_bytes").alias("n_bytes"))
            .unionByName(added.select("dest", "name", "n_bytes"))
            .unionByName(untouched.select("dest", "name", F.col("size_bytes").alias("n_bytes"))))


def apply_plan(plan: DataFrame, landing_root: str, max_per_host: int = 4) -> DataFrame:
    """Write added files under `landing_root` + dest and list stale ones.

    At most `max_per_host` tasks work on the files of one source host.  Each row's outcome is returned and
    stored by the caller: `written`/`unchanged` for added files, `listed` for
    stale files, which form the run's deletion manifest (the library never
    removes files it did not write in the same run; retention tooling acts on
    the manifest).  A failed write marks only its own row.  Finished files are
    skipped on a re-run, so only unfinished work is redone.
    """
    ship_package(plan.sparkSession)
    todo = plan.filter(((F.col("action") == "add") & (F.col("status") == "ok"))
                       | ((F.col("action") == "delete") & (F.col("status") == "deleted")))
    # Stale files are no requests, so a plan of those alone needs no URLs.
    spread = spread_by_host(todo, "url", max_per_host) if "url" in plan.columns else todo.repartition("dest")

    def run(batches):
        for pdf in batches:
            out = []
            for dest, name, action, content in zip(pdf["dest"], pdf["name"], pdf["action"],
                                                   pdf["content"]):
                folder = landing_root.rstrip("/") + "/" + dest.lstrip("/")
                try:
                    if action == "add":
                        path = files.safe_join(folder, name)
                        if path is None:
                            out.append((dest, name, "refused"))
                        elif content is None:
                            out.append((dest, name, "no content"))
                        else:
                            files.write_if_changed(path, bytes(content))
                            out.append((dest, name, "written"))
                    else:
                        out.append((dest, name, files.stale_file_entry(folder, name)))
                except Exception as exc:
                    # One failed file is reported and never stops the others.
                    out.append((dest, name, f"error: {type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["dest", "name", "effect"])

    return spread.select("dest", "name", "action", "content").mapInPandas(
        run, "dest string, name string, effect string")


def sync_mirror(spark: SparkSession, pages: DataFrame, landed: DataFrame, remote: DataFrame,
                run_dir: str, landing_root: str) -> DataFrame:
    """One sync run: fix the plan in `run_dir`, apply it, store the status table.

    A re-run with the same `run_dir` reuses the stored plan, skips files
    already written or deleted, and rewrites the status table.
    """
    plan_path = f"{run_dir}/plan"
    if not _exists(spark, f"{plan_path}/_SUCCESS"):
        mirror_plan(pages, landed, remote).write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    todo = plan.filter(((F.col("action") == "add") & (F.col("status") == "ok"))
                       | ((F.col("action") == "delete") & (F.col("status") == "deleted")))
    apply_plan(attach_content(todo, remote), landing_root) \
        .write.mode("overwrite").parquet(f"{run_dir}/effects")
    status = plan.select("dest", "name", "action", "status", "error")
    status.write.mode("overwrite").parquet(f"{run_dir}/status")
    return spark.read.parquet(f"{run_dir}/status")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


# Replaying the history -------------------------------------------------------------

MOST_ROUNDS = 4  # each round reads all fetches and the whole state again


def good_listings(pages: DataFrame) -> DataFrame:
    """The good pages that list any name, with their `names`; others change nothing."""
    return (pages.filter(F.col("http_status") == 200)
            .select("dest", "base_url", "page_id", "fetched_at", H.listed_names("html").alias("names"))
            .filter(F.size("names") > 0))


def apply_listings(state: DataFrame, steps: DataFrame, remote: DataFrame) -> DataFrame:
    """Folder contents after applying `steps` (see `good_listings`) in time order
    to `state` (dest, name, added_at).

    Names evolve independently, so the fold has a closed form.  Only pages
    that list at least one name can remove or add; call them steps 1..M of
    their folder.  A name's last removal is the last step that does not list
    it: M minus the length of the run of final steps that all list it.  The
    name is present at the end if it was present before and never removed
    (keeping its added_at), or if a step after its last removal lists it
    while its url's latest fetch at that time succeeded; it was added at the
    first such step.
    """
    w_step = Window.partitionBy("dest").orderBy("fetched_at", "page_id")
    steps = steps.withColumn("step", F.row_number().over(w_step))
    n_steps = steps.groupBy("dest").agg(F.max("step").alias("m"))
    listed = steps.select("dest", "base_url", "fetched_at", "step",
                          F.explode("names").alias("name"))
    w_tail = Window.partitionBy("dest", "name").orderBy(F.col("step").desc())
    listed = (listed.join(n_steps, "dest")
              .withColumn("_r", F.row_number().over(w_tail)))
    tail = (listed.groupBy("dest", "name", "m")
            .agg(F.count_if(F.col("step") == F.col("m") - F.col("_r") + 1).alias("_k")))
    last_removal = tail.select("dest", "name", (F.col("m") - F.col("_k")).alias("removed_at_step"))
    events = listed.select(F.concat("base_url", "name").alias("url"),
                           F.col("fetched_at").alias("at"), "dest", "name", "step")
    avail = latest_fetch_before(remote, events)
    adds = (avail.filter(F.col("status_then") == 200)
            .join(last_removal, ["dest", "name"])
            .filter(F.col("step") > F.col("removed_at_step"))
            .groupBy("dest", "name").agg(F.min("at").alias("added_at")))
    # Names present before: removed if some step does not list them.
    before = (state.select("dest", "name", "added_at")
              .join(n_steps, "dest", "left")
              .join(last_removal, ["dest", "name"], "left")
              .withColumn("removed", F.coalesce(F.col("removed_at_step"), F.col("m"),
                                                F.lit(0)) > 0))
    kept = before.filter(~F.col("removed")).select("dest", "name", "added_at")
    re_added = adds.join(kept.select("dest", "name"), ["dest", "name"], "left_anti")
    return kept.unionByName(re_added.select("dest", "name", "added_at"))


def initial_state(landed: DataFrame) -> DataFrame:
    """Landed names as a starting state: present, never added by a listing."""
    return landed.select("dest", "name").distinct().withColumn(
        "added_at", F.lit(None).cast("timestamp_ntz"))


def replay_history(pages: DataFrame, landed: DataFrame, remote: DataFrame) -> DataFrame:
    """Final folder contents after applying every good listing in time order."""
    return apply_listings(initial_state(landed), good_listings(pages), remote)


def replay_in_rounds(spark: SparkSession, pages: DataFrame, landed: DataFrame,
                     remote: DataFrame, state_dir: str, pages_per_round: int | None = None) -> DataFrame:
    """The same replay, applied in rounds of `pages_per_round` good pages per
    folder, with each folder's state written after every round.

    By default a round has 64 pages, or more where that would make over
    `MOST_ROUNDS` rounds, so that the work grows with the history and not with its
    square.  The names of each page and its round are written first; a round whose
    state folder is complete is skipped, so a stopped run resumes after the last
    applied round, and the result equals a single pass.
    """
    plan_path = f"{state_dir}/_rounds"
    if not _exists(spark, f"{plan_path}/_SUCCESS"):
        if pages_per_round is None:
            longest = pages.filter(F.col("http_status") == 200).groupBy("dest").count().agg(F.max("count")).first()[0]
            pages_per_round = max(64, ceil((longest or 0) / MOST_ROUNDS))
        w = Window.partitionBy("dest").orderBy("fetched_at", "page_id")
        (good_listings(pages)
         .withColumn("round", F.floor((F.row_number().over(w) - 1) / pages_per_round)
                     .cast("int"))
         .write.mode("overwrite").parquet(plan_path))
    plan = spark.read.parquet(plan_path)
    last = plan.agg(F.max("round")).first()[0]
    state = initial_state(landed)
    for r in range(0 if last is None else last + 1):
        out = f"{state_dir}/round={r}"
        if not _exists(spark, f"{out}/_SUCCESS"):
            apply_listings(state, plan.filter(F.col("round") == r), remote) \
                .write.mode("overwrite").parquet(out)
        state = spark.read.parquet(out)
    return state


# Parsing the served series files -------------------------------------------------

def mirrored_lines(remote: DataFrame) -> DataFrame:
    """(url, line, n_fields) for each non-empty data line of each url's latest
    good fetch; the first line is the header."""
    latest = (remote.filter(F.col("http_status") == 200)
              .withColumn("_t", -micros("fetched_at")))
    best = first_per_group(latest, ["url"], [F.col("_t"), F.col("etag")], ["content"])
    lines = best.select("url", F.posexplode(F.split(F.decode("content", "UTF-8"), "\n"))
                        .alias("pos", "line"))
    lines = lines.select("url", "pos", F.regexp_replace("line", "\r$", "").alias("line"))
    data = lines.filter((F.col("pos") > 0) & (F.col("line") != ""))
    return data.select("url", "line", F.size(F.split("line", "\t", -1)).alias("n_fields"))


def clean_field(c) -> "F.Column":
    """Empty field -> null; otherwise trimmed of U+0020 (spaces-only -> '')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != "", F.trim(col))


def load_mirrored_series(remote: DataFrame) -> DataFrame:
    lines = mirrored_lines(remote).filter(F.col("n_fields") == 5)
    f = F.split("line", "\t", -1)
    return lines.select(
        "url",
        clean_field(f[0]).alias("series_id"), clean_field(f[1]).alias("year"),
        clean_field(f[2]).alias("period"),
        T.double_value(clean_field(f[3])).alias("value"),
        clean_field(f[4]).alias("footnote_codes"))


def mirrored_malformed_counts(remote: DataFrame) -> DataFrame:
    """Per url, the data lines whose field count is not five."""
    return (mirrored_lines(remote).groupBy("url")
            .agg(F.count_if(F.col("n_fields") != 5).alias("n_malformed"),
                 F.count(F.lit(1)).alias("n_lines")))


# Jobs over a folder of tables ------------------------------------------------

def _tables(spark, root):
    return (read_table(spark, root, "listing_pages"), read_table(spark, root, "landed_files"),
            read_table(spark, root, "remote_files"))


def inputs_digest(*tables: DataFrame) -> str:
    """Name for the state of a run over these tables.

    Stored plans and progress are only taken up again by a run over the same
    rows; once a fetch, a page or a file is added, a new run begins.  Contents
    are left out, as every fetch has a time or id of its own.
    """
    parts = []
    for table in tables:
        keys = [c for c in table.columns if c not in ("html", "content")]
        found = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys).cast("decimal(20,0)"))).first()
        parts.append(f"{found[0]}-{found[1] or 0}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def listing_file_names_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_names(read_table(spark, root, "listing_pages"))


def sync_plan_job(spark: SparkSession, root: str) -> DataFrame:
    pages, landed, _ = _tables(spark, root)
    return sync_plan(pages, landed)


def sync_summary_job(spark: SparkSession, root: str) -> DataFrame:
    pages, landed, _ = _tables(spark, root)
    return sync_summary(sync_plan(pages, landed))


def sync_plan_with_updates_job(spark: SparkSession, root: str) -> DataFrame:
    return sync_plan_with_updates(*_tables(spark, root))


def download_missing_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the missing files and write them under the landing root; returns
    each add row's outcome (stored, then read back)."""
    run_dir = job_folder(spark, "downloads", root, inputs_digest(*_tables(spark, root)))
    landing = job_folder(spark, "landing", root)
    todo = missing_downloads(*_tables(spark, root))
    todo.write.mode("overwrite").parquet(f"{run_dir}/plan")
    plan = spark.read.parquet(f"{run_dir}/plan")
    effects = attach_content(plan.filter("ok"), read_table(spark, root, "remote_files")).select(
        "dest", "name", "url", F.lit("add").alias("action"), F.lit("ok").alias("status"), "content")
    apply_plan(effects, landing).write.mode("overwrite").parquet(f"{run_dir}/effects")
    return plan.select("dest", "name", "url", "http_status", "ok", "n_bytes")


def purge_stale_files_job(spark: SparkSession, root: str) -> DataFrame:
    """List stale files in the run's deletion manifest (refused when the
    listing holds no names); returns each delete row's status."""
    run_dir = job_folder(spark, "purge", root, inputs_digest(*_tables(spark, root)))
    landing = job_folder(spark, "landing", root)
    pages, landed, _ = _tables(spark, root)
    stale_files(pages, landed).write.mode("overwrite").parquet(f"{run_dir}/plan")
    plan = spark.read.parquet(f"{run_dir}/plan")
    effects = plan.filter(F.col("status") == "deleted").select(
        "dest", "name", F.lit("delete").alias("action"), "status",
        F.lit(None).cast("binary").alias("content"))
    apply_plan(effects, landing).write.mode("overwrite").parquet(f"{run_dir}/effects")
    return plan


def landed_inventory_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return landed_inventory_summary(read_table(spark, root, "landed_files"))


def listing_fetch_status_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_fetch_status(read_table(spark, root, "listing_pages"))


def remote_fetch_status_job(spark: SparkSession, root: str) -> DataFrame:
    return remote_fetch_status(read_table(spark, root, "remote_files"))


def sync_mirror_job(spark: SparkSession, root: str) -> DataFrame:
    pages, landed, remote = _tables(spark, root)
    run_dir = job_folder(spark, "sync", root, inputs_digest(pages, landed, remote))
    landing = job_folder(spark, "landing", root)
    return sync_mirror(spark, pages, landed, remote, run_dir, landing)


def mirror_state_after_sync_job(spark: SparkSession, root: str) -> DataFrame:
    pages, landed, remote = _tables(spark, root)
    return state_after(mirror_plan(pages, landed, remote), landed)


def replay_sync_history_job(spark: SparkSession, root: str) -> DataFrame:
    pages, landed, remote = _tables(spark, root)
    return replay_in_rounds(spark, pages, landed, remote, job_folder(
        spark, "replay", root, inputs_digest(pages, landed, remote)))


def load_mirrored_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the served files; malformed-line counts per url are
    stored beside them as a load report."""
    remote = read_table(spark, root, "remote_files")
    mirrored_malformed_counts(remote).write.mode("overwrite") \
        .parquet(job_folder(spark, "mirrored_series", root, "malformed"))
    return load_mirrored_series(remote)


# DuckDB statements of the inventory reports, used to cross-check the jobs --------

LANDED_INVENTORY_SUMMARY_SQL = """
SELECT dest, count(*) AS n_files, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS n_empty,
       count(*) FILTER (WHERE starts_with(name, '_') OR starts_with(name, '.')) AS n_hidden,
       max(modified_at) AS last_modified_at
FROM landed_files GROUP BY dest
"""

REMOTE_FETCH_STATUS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC,
                                        http_status ASC, etag ASC NULLS FIRST) AS rn,
                  count(*) OVER (PARTITION BY url) AS n_fetches,
                  count(*) FILTER (WHERE http_status = 200) OVER (PARTITION BY url) AS n_ok
           FROM remote_files)
SELECT url, n_fetches, n_ok, http_status AS latest_status, fetched_at AS latest_fetched_at,
       CASE WHEN http_status = 200 THEN CAST(octet_length(content) AS BIGINT) END AS latest_bytes
FROM r WHERE rn = 1
"""


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


LISTING_NAMES_SQL = f"""
WITH hrefs AS (
  SELECT page_id, base_url, dest, unnest(regexp_extract_all(
           regexp_replace(html, {_quote(H.IGNORED_PATTERN)}, '', 'g'),
           {_quote(H.ANCHOR_HREF_PATTERN)}, 1)) AS v
  FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL),
vals AS (
  SELECT page_id, base_url, dest,
         replace(CASE WHEN starts_with(v, '"') OR starts_with(v, '''')
                      THEN substr(v, 2, length(v) - 2) ELSE v END, '&amp;', '&') AS href
  FROM hrefs),
names AS (SELECT page_id, base_url, dest, split_part(regexp_extract(href, '[^/]*$'), '?', 1) AS name
          FROM vals)
SELECT DISTINCT page_id, base_url, dest, name FROM names
WHERE name <> '' AND contains(name, '.') AND name NOT IN ('.', '..')
"""

_LATEST_FETCH_SQL = """
SELECT url, http_status, fetched_at,
       CASE WHEN http_status = 200 THEN CAST(octet_length(content) AS BIGINT) END AS n_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, http_status ASC,
                                   etag ASC NULLS FIRST) AS rn FROM remote_files {where})
WHERE rn = 1
"""

_PLAN_SQL = f"""
WITH names AS ({LISTING_NAMES_SQL}),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dest
                                                   ORDER BY fetched_at DESC, page_id DESC) AS rn
                      FROM listing_pages WHERE http_status = 200) WHERE rn = 1),
src AS (SELECT n.dest, n.name FROM names n JOIN lp USING (page_id)),
dst AS (SELECT dest, name FROM landed_files WHERE dest IN (SELECT dest FROM lp)),
counts AS (SELECT lp.dest, lp.base_url, count(src.name) AS n_listed
           FROM lp LEFT JOIN src USING (dest) GROUP BY lp.dest, lp.base_url)
SELECT p.*, counts.base_url, counts.n_listed FROM (
  SELECT coalesce(s.dest, d.dest) AS dest, coalesce(s.name, d.name) AS name,
         CASE WHEN s.name IS NOT NULL AND d.name IS NOT NULL THEN 'keep'
              WHEN s.name IS NOT NULL THEN 'add' ELSE 'delete' END AS action
  FROM src s FULL OUTER JOIN dst d ON s.dest = d.dest AND s.name = d.name) p
JOIN counts USING (dest)
"""

SYNC_PLAN_SQL = f"SELECT dest, name, action FROM ({_PLAN_SQL})"

SYNC_SUMMARY_SQL = f"""
SELECT dest, count(*) FILTER (WHERE action IN ('add', 'keep')) AS n_source,
       count(*) FILTER (WHERE action IN ('delete', 'keep')) AS n_landed,
       count(*) FILTER (WHERE action = 'add') AS n_add,
       count(*) FILTER (WHERE action = 'delete') AS n_delete,
       count(*) FILTER (WHERE action = 'keep') AS n_keep
FROM ({SYNC_PLAN_SQL}) GROUP BY dest
"""

SYNC_PLAN_WITH_UPDATES_SQL = f"""
WITH p AS ({_PLAN_SQL}),
good AS ({_LATEST_FETCH_SQL.format(where="WHERE http_status = 200")})
SELECT p.dest, p.name,
       CASE WHEN p.action = 'keep' AND good.n_bytes IS NOT NULL AND good.n_bytes <> l.size_bytes
            THEN 'update' ELSE p.action END AS action
FROM p LEFT JOIN good ON good.url = p.base_url || p.name
LEFT JOIN landed_files l ON l.dest = p.dest AND l.name = p.name
"""

DOWNLOAD_MISSING_FILES_SQL = f"""
WITH p AS ({_PLAN_SQL}),
f AS ({_LATEST_FETCH_SQL.format(where="")})
SELECT p.dest, p.name, p.base_url || p.name AS url, f.http_status,
       coalesce(f.http_status = 200, false) AS ok,
       CASE WHEN f.http_status = 200 THEN f.n_bytes END AS n_bytes
FROM p LEFT JOIN f ON f.url = p.base_url || p.name WHERE p.action = 'add'
"""

PURGE_STALE_FILES_SQL = f"""
SELECT dest, name, CASE WHEN n_listed = 0 THEN 'refused' ELSE 'deleted' END AS status
FROM ({_PLAN_SQL}) WHERE action = 'delete'
"""

LISTING_FETCH_STATUS_SQL = f"""
WITH names AS ({LISTING_NAMES_SQL}),
per_page AS (SELECT page_id, count(*) AS n FROM names GROUP BY page_id),
pages AS (SELECT lp.*, coalesce(per_page.n, 0) AS n_names,
                 row_number() OVER (PARTITION BY base_url ORDER BY fetched_at DESC, page_id DESC) AS rn
          FROM listing_pages lp LEFT JOIN per_page USING (page_id))
SELECT base_url, count(*) AS n_fetches, count(*) FILTER (WHERE http_status = 200) AS n_ok,
       count(*) FILTER (WHERE http_status = 200 AND n_names = 0) AS n_empty_ok,
       max(fetched_at) AS last_fetched_at, max(http_status) FILTER (WHERE rn = 1) AS last_status
FROM pages GROUP BY base_url
"""

_MIRROR_SQL = f"""
WITH names AS ({LISTING_NAMES_SQL}),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY base_url
                                                   ORDER BY fetched_at DESC, page_id DESC) AS rn
                      FROM listing_pages) WHERE rn = 1),
ok AS (SELECT * FROM lp WHERE http_status = 200),
src AS (SELECT n.dest, n.name FROM names n JOIN ok USING (page_id)),
dst AS (SELECT l.dest, l.name, l.size_bytes FROM landed_files l WHERE l.dest IN (SELECT dest FROM ok)),
counts AS (SELECT ok.dest, ok.base_url, count(src.name) AS n_listed
           FROM ok LEFT JOIN src USING (dest) GROUP BY ok.dest, ok.base_url),
plan AS (
  SELECT coalesce(s.dest, d.dest) AS dest, coalesce(s.name, d.name) AS name, d.size_bytes,
         CASE WHEN s.name IS NOT NULL AND d.name IS NOT NULL THEN 'keep'
              WHEN s.name IS NOT NULL THEN 'add' ELSE 'delete' END AS action
  FROM src s FULL OUTER JOIN dst d ON s.dest = d.dest AND s.name = d.name),
f AS ({_LATEST_FETCH_SQL.format(where="")}),
rows AS (
  SELECT plan.dest, plan.name, plan.action,
         CASE WHEN action = 'keep' THEN 'unchanged'
              WHEN action = 'delete' THEN CASE WHEN n_listed = 0 THEN 'refused' ELSE 'deleted' END
              WHEN f.http_status = 200 THEN 'ok' ELSE 'failed' END AS status,
         CASE WHEN action = 'add' AND f.http_status IS DISTINCT FROM 200
              THEN coalesce(CAST(f.http_status AS VARCHAR), 'not fetched') END AS error,
         CASE WHEN action = 'add' AND f.http_status = 200 THEN f.n_bytes END AS n_bytes,
         plan.size_bytes
  FROM plan JOIN counts USING (dest) LEFT JOIN f ON f.url = counts.base_url || plan.name)
SELECT * FROM rows
UNION ALL
SELECT dest, NULL, 'error', 'failed', CAST(http_status AS VARCHAR), NULL, NULL
FROM lp WHERE http_status <> 200
"""

SYNC_MIRROR_SQL = f"SELECT dest, name, action, status, error FROM ({_MIRROR_SQL})"

MIRROR_STATE_AFTER_SYNC_SQL = f"""
WITH m AS ({_MIRROR_SQL})
SELECT dest, name, size_bytes AS n_bytes FROM m
WHERE action = 'keep' OR (action = 'delete' AND status = 'refused')
UNION ALL
SELECT dest, name, n_bytes FROM m WHERE action = 'add' AND status = 'ok'
UNION ALL
SELECT l.dest, l.name, l.size_bytes FROM landed_files l
WHERE l.dest IN (SELECT dest FROM m WHERE action = 'error')
"""

MIRRORED_SERIES_SQL = r"""
WITH latest AS (
  SELECT url, content FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, etag ASC NULLS FIRST) AS rn
    FROM remote_files WHERE http_status = 200) WHERE rn = 1),
arrs AS (SELECT url, string_split(decode(content), chr(10)) AS arr FROM latest),
lines AS (SELECT url, unnest(arr) AS line, generate_subscripts(arr, 1) AS pos FROM arrs),
data AS (SELECT url, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM lines
         WHERE pos > 1 AND regexp_replace(line, '\r$', '') <> '')
SELECT url, CASE WHEN f[1] <> '' THEN trim(f[1], ' ') END AS series_id,
       CASE WHEN f[2] <> '' THEN trim(f[2], ' ') END AS "year",
       CASE WHEN f[3] <> '' THEN trim(f[3], ' ') END AS period,
       CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(f[4], ' ') AS DOUBLE) END AS "value",
       CASE WHEN f[5] <> '' THEN trim(f[5], ' ') END AS footnote_codes
FROM data WHERE len(f) = 5
"""


# Mirroring from a live source ------------------------------------------------------

def mirror_from_source(spark: SparkSession, listings: DataFrame, landing_root: str,
                       run_dir: str, headers: dict | None = None,
                       allow_empty: bool = False, max_per_host: int = 4) -> DataFrame:
    """Make each landing folder hold exactly the files its listing offers.

    `listings` has (base_url, dest) and optionally `listing_url` (default:
    the base url).  Steps: fetch the listing pages; list the landing folders;
    fix the plan in `run_dir`; download what is new (fused fetch and atomic
    write); delete what is gone, unless the listing holds no names and
    `allow_empty` is false.  Returns and stores one status row per
    (dest, name); a folder whose listing failed gives one error row and is
    left untouched.
    """
    from almanac.sources import fetch as FE

    plan_path = f"{run_dir}/plan"
    if not _exists(spark, f"{plan_path}/_SUCCESS"):
        src = listings.withColumn(
            "listing_url", F.coalesce(F.col("listing_url"), F.col("base_url"))
            if "listing_url" in listings.columns else F.col("base_url"))
        fetched = FE.fetch_urls(src.select(F.col("listing_url").alias("url")), "url",
                                headers, max_per_host=max_per_host)
        pages = (src.join(fetched, src["listing_url"] == fetched["url"])
                 .select("base_url", "dest", "http_status", "error",
                         F.decode("content", "UTF-8").alias("html")))
        ok = pages.filter(F.col("html").isNotNull())
        landed = FE.list_landed(ok.select("dest"), landing_root)
        plan = plan_for(ok, landed).withColumn("url", F.concat("base_url", "name"))
        refused = (F.col("n_listed") == 0) & F.lit(not allow_empty)
        rows = plan.select(
            "dest", "name", "action", "url",
            F.when(F.col("action") == "keep", "unchanged")
            .when(F.col("action") == "delete", F.when(refused, "refused").otherwise("pending"))
            .otherwise("pending").alias("status"),
            F.lit(None).cast("string").alias("error"))
        failed = pages.filter(F.col("html").isNull()).select(
            "dest", F.lit(None).cast("string").alias("name"), F.lit("error").alias("action"),
            F.lit(None).cast("string").alias("url"), F.lit("failed").alias("status"),
            F.coalesce(F.col("http_status").cast("string"), F.col("error")).alias("error"))
        rows.unionByName(failed).write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    adds = plan.filter(F.col("action") == "add")
    FE.download_to(adds, landing_root, headers, max_per_host=max_per_host) \
        .write.mode("overwrite").parquet(f"{run_dir}/downloads")
    deletes = plan.filter((F.col("action") == "delete") & (F.col("status") == "pending")) \
        .select("dest", "name", "action", F.lit("deleted").alias("status"),
                F.lit(None).cast("binary").alias("content"))
    # The deletion manifest of this run: stale files for retention tooling.
    apply_plan(deletes, landing_root).write.mode("overwrite").parquet(f"{run_dir}/deletions")
    downloads = spark.read.parquet(f"{run_dir}/downloads")
    gone = spark.read.parquet(f"{run_dir}/deletions")
    status = (plan.join(downloads.select("dest", "name", F.col("effect").alias("_dl"),
                                         F.col("error").alias("_dl_error")),
                        ["dest", "name"], "left")
              .join(gone.select("dest", "name", F.col("effect").alias("_rm")), ["dest", "name"],
                    "left")
              .select("dest", "name", "action",
                      F.when(F.col("action") == "add",
                             F.when(F.col("_dl").isin("written", "unchanged"), "ok")
                             .otherwise("failed"))
                      .when((F.col("action") == "delete") & (F.col("status") == "pending"),
                            F.when(F.col("_rm") == "listed", "deleted")
                            .otherwise(F.coalesce(F.col("_rm"), F.lit("failed"))))
                      .otherwise(F.col("status")).alias("status"),
                      F.coalesce(F.col("error"), F.col("_dl_error")).alias("error")))
    status.write.mode("overwrite").parquet(f"{run_dir}/status")
    return spark.read.parquet(f"{run_dir}/status")
