"""What changed between the versions that the mirror and the snapshots went through.

The mirror keeps a folder's last state and each endpoint's last snapshot.  These
reports go through the recorded listings and responses again and tell every
change on the way, to audit a mirror or to explain a figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import html as H
from almanac.functions import json as J
from almanac.functions.time import micros
from almanac.operators.ordered import previous_value
from almanac.plans.api import records
from almanac.plans.mirror import DAY_MICROS, latest_fetch_before
from almanac.sources.tables import read_table


def _timed(df: DataFrame, at: str) -> DataFrame:
    return df.withColumn("_at", micros(at)).withColumn("_day", F.floor(F.col("_at") / DAY_MICROS))


def snapshot_changes(api: DataFrame) -> DataFrame:
    """Per endpoint, the responses that changed its snapshot, and how.

    Each valid response is compared with the one before it, the first with an empty
    snapshot.  One row per (nation, year) that was `added`, `removed` or `changed`,
    with the populations before and after; a pair repeated in a response counts with
    its greatest population.  A response whose text differs but whose pairs do not has
    one row with change `text`.

    Every version's pairs go to itself and to its successor, where they are grouped
    once; a version never meets more than one other.

    The size of records cannot be told from that of the stored responses, which are
    compressed; the joins ask for a merge, so that records are never broadcast.
    """
    valid = api.filter((F.col("http_status") == 200) & J.is_json("body"))
    texts = _timed(valid.select("endpoint", "response_id", "requested_at",
                                F.sha2(J.flatten_lines("body"), 256).alias("text")), "requested_at")
    versions = previous_value(texts, ["endpoint"], "_day", ["_at", "response_id"], F.struct("response_id", "text"), "before")
    changed = (versions.filter(F.col("before").isNull() | (F.col("before.text") != F.col("text")))
               .select("endpoint", "response_id", "requested_at", F.col("before.response_id").alias("before")))
    pairs = (records(api.filter(F.col("http_status") == 200)).groupBy("response_id", "nation", "year")
             .agg(F.max("population").alias("population")))
    meets = F.explode(F.array(F.struct(F.lit(True).alias("new"), F.col("response_id").alias("of")),
                              F.struct(F.lit(False).alias("new"), F.col("before").alias("of"))))
    sent = changed.select("response_id", meets.alias("side")).select("response_id", "side.new", "side.of")
    both = (sent.join(pairs.withColumnRenamed("response_id", "of").hint("merge"), "of").groupBy("response_id", "nation", "year")
            .agg(F.bool_or("new").alias("is_new"), F.bool_or(~F.col("new")).alias("is_old"),
                 F.max(F.when(~F.col("new"), F.col("population"))).alias("old_population"),
                 F.max(F.when(F.col("new"), F.col("population"))).alias("new_population")))
    change = (F.when(~F.col("is_old"), "added").when(~F.col("is_new"), "removed")
              .when(~F.col("old_population").eqNullSafe(F.col("new_population")), "changed"))
    differ = both.withColumn("change", change).filter("change is not null").drop("is_new", "is_old")
    return (changed.join(differ.hint("merge"), "response_id", "left")
            .select("endpoint", "response_id", "requested_at", "nation", "year",
                    F.coalesce("change", F.lit("text")).alias("change"), "old_population", "new_population"))


def mirror_history(pages: DataFrame, landed: DataFrame, remote: DataFrame) -> DataFrame:
    """Every add and removal of a file name that the listings imply.

    A folder starts with its landed names and follows its good listings in time
    order; those without any name change nothing.  A listed name that is absent is
    added if the latest fetch of its file succeeded by then, and a present name that
    a page omits is removed.  Returns (dest, name, page_id, event, event_at), `event`
    being `add` or `remove`; the events of a name alternate.

    A page makes a name present, makes it absent or leaves it as it was.  Only pages
    that list a name have a row for it.  Where the page before did not list it, the
    name was absent; otherwise its state is handed along the rows, day by day.
    """
    good = _timed(pages.filter(F.col("http_status") == 200), "fetched_at")
    steps = (good.select("dest", "base_url", "page_id", "fetched_at", "_at", "_day", H.listed_names("html").alias("names"))
             .filter(F.size("names") > 0))
    order = ["_at", "page_id"]
    bare = previous_value(steps.drop("names", "base_url"), ["dest"], "_day", order, F.col("page_id"), "page_before")
    after = bare.select(F.col("page_before").alias("page_id"), F.col("page_id").alias("next_page"),
                        F.col("fetched_at").alias("next_at")).filter("page_id is not null")
    pages_around = bare.select("page_id", "page_before").join(after, "page_id", "left")

    listed = steps.select("dest", "base_url", "page_id", "fetched_at", "_at", "_day", F.explode("names").alias("name"))
    fetched = latest_fetch_before(remote, listed.withColumn("url", F.concat("base_url", "name"))
                                  .withColumnRenamed("fetched_at", "at").drop("base_url"))
    start = landed.select("dest", "name").distinct().withColumn("landed", F.lit(True))
    rows = (fetched.join(pages_around, "page_id").join(start, ["dest", "name"], "left")
            .withColumn("served", F.coalesce(F.col("status_then") == 200, F.lit(False))))
    rows = previous_value(rows, ["dest", "name"], "_day", order, F.col("page_id"), "listed_before")
    known = (F.when(F.col("page_before").isNull(), F.coalesce("landed", F.lit(False)))
             .when(~F.col("page_before").eqNullSafe(F.col("listed_before")), False))
    rows = rows.withColumn("known", known)
    rows = previous_value(rows, ["dest", "name"], "_day", order,
                          F.when(F.col("served"), True).otherwise(F.col("known")), "handed")
    rows = rows.withColumn("present", F.coalesce("known", "handed"))

    adds = rows.filter("served and not present").select("dest", "name", "page_id", F.lit("add").alias("event"),
                                                        F.col("at").alias("event_at"))
    held = rows.filter("next_page is not null and (served or present)").select(
        "dest", "name", F.col("next_page").alias("page_id"), F.col("next_at").alias("event_at"))
    first = bare.filter("page_before is null").select("dest", "page_id", F.col("fetched_at").alias("event_at"))
    held = held.unionByName(start.drop("landed").join(first, "dest"))
    removals = held.join(listed.select("page_id", "name"), ["page_id", "name"], "left_anti")
    return adds.unionByName(removals.withColumn("event", F.lit("remove")))


def snapshot_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_changes(read_table(spark, root, "api_responses"))


def mirror_history_job(spark: SparkSession, root: str) -> DataFrame:
    return mirror_history(*(read_table(spark, root, name) for name in ("listing_pages", "landed_files", "remote_files")))
