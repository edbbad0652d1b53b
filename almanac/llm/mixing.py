"""Temperature mixing of sources.

Training on sources in proportion to their size drowns the small ones.  Here
each source gets a weight proportional to its share of tokens to the power of an
exponent between 0 and 1, the same for all.  The exponent is the lowest that
keeps repetition, and if wished entropy, within a limit.  The weights are then
realised exactly: the order of documents is a series of blocks, each with every
source's share of tokens, and within a source every pass is a new permutation.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import running_total, written
from almanac.sources.tables import read_table

PROBES = 16
ROWS_PER_SLICE = 1_000_000


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes begun, and one that ends the document."""
    return (F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1).cast("long")


def find_exponent(shares: DataFrame, max_repeats: float, max_entropy: float | None = None,
                  precision: float = 1e-6) -> float:
    """The lowest exponent in [0, 1] that respects the limits, or 1 if none does.

    `shares` has a row per source with its `share` of all tokens.  Repetition is
    how often the source repeated most is seen while the largest is seen once.
    Both limits get easier as the exponent grows, so the interval that holds the
    answer is narrowed again and again, at several points per pass.
    """
    low, high = 0.0, 1.0
    first = True
    while first or high - low > precision:
        points = [low + (high - low) * k / PROBES for k in range(PROBES + 1)]
        sums = []
        for x in points:
            power = F.pow("share", F.lit(x))
            sums += [F.sum(power), F.sum(power * F.log("share"))]
        row = shares.agg(F.max("share"), F.min("share"), *sums).first()
        if row[0] is None:
            return 1.0

        def fits(k: int) -> bool:
            z, weighted = row[2 + 2 * k], row[3 + 2 * k]
            entropy = log(z) - points[k] * weighted / z
            return ((row[0] / row[1]) ** (1 - points[k]) <= max_repeats * (1 + 1e-12)
                    and (max_entropy is None or entropy <= max_entropy))

        good = next((k for k in range(PROBES + 1) if fits(k)), PROBES)
        if good == 0:
            return points[0]
        low, high, first = points[good - 1], points[good], False
    return high


def mix(docs: DataFrame, max_repeats: float, max_entropy: float | None = None, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", block_tokens: int = 4_000_000,
        seed: int = 0) -> DataFrame:
    """Order documents, with repeats, so that sources meet their weights.

    Every document appears at least once; those of smaller sources appear up to
    `max_repeats` times on average over the source.  Returns a row for each
    appearance: id, source, `copy` (from 0), `block` (from 0) and `place`; read in
    the order of block and place.  Rows that repeat an id with the same source
    are one document, whose tokens add up; null ids and a null source are values
    like others.  Other columns are ignored.
    """
    sized = written(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                    estimated_tokens(F.col(text_col)).alias("tokens"))
        .groupBy("id", "source").agg(F.sum("tokens").alias("tokens"))
        .withColumn("known", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))), "sizes")
    totals = sized.groupBy("known").agg(F.sum("tokens").alias("held"), F.count("*").alias("n"))
    whole = totals.agg(F.sum("held").alias("held"), F.max("n").alias("n"), F.max("held").alias("most")).first()
    shares = written(totals.withColumn("share", F.col("held") / F.lit(whole.held)), "shares")
    exponent = find_exponent(shares, max_repeats, max_entropy)
    plan = shares.withColumn("passes", F.pow(F.lit(whole.most or 1) / F.col("held"), F.lit(1 - exponent)))
    budget = plan.agg(F.sum(F.col("passes") * F.col("held"))).first()[0] or 0
    blocks = ceil(budget / block_tokens) or 1
    # A pass that only just begins, by a rounding error, is none.
    copies = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("passes") - 1e-9) - 1).cast("int"))
    listed = (sized.join(plan.select("known", "held", "passes"), "known")
              .withColumn("copy", F.explode(copies))
              .withColumn("key", F.xxhash64(F.lit(seed), "copy", "id", "source")))
    slices = 1 << max(0, ceil((whole.n or 1) / ROWS_PER_SLICE) - 1).bit_length()
    seen = (F.col("copy") + F.col("before") / F.col("held")) / F.col("passes")
    return (running_total(listed, ["known", "copy"], "key", "tokens", slices)
            .withColumn("seen", seen).where((F.col("seen") < 1) | (F.col("copy") == 0))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "copy",
                    F.least(F.floor(F.col("seen") * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
                    F.xxhash64("key").alias("place")))


def mixed_documents(spark, root: str) -> DataFrame:
    """An order of all documents in which no source is seen more than four times."""
    return mix(read_table(spark, root, "documents"), max_repeats=4)


def repeat_small_sources(spark, docs: DataFrame, root: str) -> DataFrame:
    """The documents with those of small sources repeated, twice at most."""
    order = mix(docs, max_repeats=2).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
    return docs.join(order, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                     ).select(docs.columns)
