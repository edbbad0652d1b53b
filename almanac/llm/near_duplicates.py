"""Similarity join of documents on their five-word shingles.

Texts whose Jaccard similarity reaches a threshold are linked, in four steps:

1. Every text becomes a set of shingle hashes; texts with equal sets are copies
   and go on as one.
2. MinHash bands propose candidates.  Texts that share a band, directly or over
   others, form a neighbourhood; similar texts always share one, but for a
   chance of about one in 200,000 at the threshold itself.
3. Inside a neighbourhood, pairs are compared by MinHash values a few at a time.
   A pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold falls below a tolerance.
4. The similarity of the pairs that remain is computed exactly.

Pairs are counted where they are found and never written out, so a group of a
thousand near copies costs a thousand rows.  A large neighbourhood is cut into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.tables import null_safe_join, numbered, written
from almanac.llm.words import mixed, text_chunks, windows, word_hashes
from almanac.session import ship_package
from almanac.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_ROWS = 40, 6
STEP = 16  # MinHash values compared between two looks at the posterior
BLOCK = 512  # texts on either side of a comparison task

_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint64)
_SEEDS = _SEEDS.astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted.

    A text of fewer than `size` words is one shingle; without words it has none.
    """
    hashes, first = word_hashes(texts)
    grams = windows(hashes, size)
    return [np.unique(grams[a:b - size + 1] if b - a >= size else windows(hashes[a:b], max(1, b - a)))
            for a, b in zip(first[:-1], first[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values: one row per non-empty set, one column per hash function."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_SEEDS)), np.uint32)
    for k, seed in enumerate(_SEEDS):
        x = values * seed
        x ^= x >> np.uint32(15)
        x *= np.uint32(2654435761)
        out[:, k] = np.minimum.reduceat(x, starts)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, "text"):
        sets = shingle_sets(chunk.column("text"))
        full = np.array([len(s) > 0 for s in sets], dtype=bool)
        some = [s for s in sets if len(s)]
        bands = np.zeros((len(some), BANDS), np.uint64)
        digest = np.zeros((2, len(sets)), np.uint64)
        if some:
            values = signatures(some).reshape(len(some), BANDS, BAND_ROWS).astype(np.uint64)
            bands += np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = mixed(bands ^ values[:, :, k]) + np.uint64(k)
            digest[0, full] = [np.add.reduce(s) for s in some]
            digest[1, full] = [np.add.reduce(mixed(s ^ np.uint64(len(s)))) for s in some]
        lengths = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            chunk.column("id"), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(lengths), pa.array(bands.ravel().view(np.int64)))],
            ["id", "set_a", "set_b", "bands"])


def fewest_matches(threshold: float, tolerance: float, steps: int) -> list[int]:
    """Per step, the fewest equal MinHash values with which a pair stays.

    With a uniform prior, the similarity after m matches in t comparisons is
    Beta(m + 1, t - m + 1); the chance that it reaches the threshold equals that
    of at most m successes in t + 1 trials at the threshold.
    """
    least = []
    for t in range(STEP, STEP * steps + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(t + 1, m) * threshold ** m * (1 - threshold) ** (t + 1 - m)
        least.append(m)
    return least


def similar_pairs(sets: list[np.ndarray], side: np.ndarray, threshold: float,
                  tolerance: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the later texts that are similar to it.

    `side` is 0 everywhere to compare all texts; with 0 and 1, only texts of
    different sides are compared.
    """
    values = signatures(sets)
    least = fewest_matches(threshold, tolerance, values.shape[1] // STEP)
    labels, at = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    members = np.split(at.ravel(), ends[:-1])
    size = np.array([len(s) for s in sets])
    mark = np.zeros(len(labels), dtype=bool)
    both = side.any()
    for i in range(len(sets) - 1):
        j = np.arange(i + 1, len(sets))
        if both:
            j = j[side[j] != side[i]]
        matches = np.zeros(len(j), np.int64)
        for step, fewest in enumerate(least):
            if not len(j):
                break
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[j, part] == values[i, part]).sum(axis=1)
            j, matches = j[matches >= fewest], matches[matches >= fewest]
        if not len(j):
            continue
        mark[members[i]] = True
        common = np.add.reduceat(mark[np.concatenate([members[k] for k in j])].astype(np.int64),
                                 np.cumsum([0, *size[j[:-1]]]))
        mark[members[i]] = False
        j = j[common >= threshold * (size[i] + size[j] - common) - 1e-9]
        if len(j):
            yield i, j


def _compare(threshold: float, tolerance: float):
    """Comparison of the texts of one task, neighbourhood by neighbourhood."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("area", "ascending"), ("id", "ascending")])
        ids, area, copies, block, i = (table.column(c).to_numpy() for c in
                                       ("id", "area", "copies", "block", "i"))
        sets = shingle_sets(table.column("text").combine_chunks())
        links, texts, root = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), ids.copy()
        cuts = np.flatnonzero(np.diff(area, prepend=area[0] - 1, append=area[-1] + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = root[a:b]
            side = (block[a:b] != i[a:b]).astype(np.int8)
            for x, others in similar_pairs(sets[a:b], side, threshold, tolerance):
                links[a + x] += copies[a + others].sum()
                texts[a + x] += len(others)
                links[a + others] += copies[a + x]
                texts[a + others] += 1
                joined = np.unique(own[np.append(others, x)])
                if len(joined) > 1:
                    own[np.isin(own, joined)] = joined[0]
        return pa.table({"id": ids, "links": links, "texts": texts, "root": root,
                         "alone": table.column("alone")})

    return compare


def similarity_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `threshold` or more.

    Returns one row per document: its id, `class_id` (the smallest id among the
    documents it is connected to, itself included), `n_links` (how many other
    documents are similar to it, copies counted one by one) and `n_texts` (how
    many different shingle sets are).  Ids are whole numbers, unique per
    document; a row without an id, or without a word (null and empty texts too),
    has no links and is its own class.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(source.mapInArrow(
        _sketch, "id long, set_a long, set_b long, bands array<long>"), "sketches")

    # Copies go on as one text, named for its smallest id.
    sets = (sketches.where("id is not null and size(bands) > 0").groupBy("set_a", "set_b")
            .agg(F.min(F.struct("id", "bands")).alias("first"), F.count("*").alias("copies"))
            .select("set_a", "set_b", "copies", "first.id", "first.bands"))
    sets = written(sets, "texts")
    banded = sets.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(hubs, "band").where("id <> hub").select("id", "hub")
    areas = connected_components(near, "id", "hub")

    # A neighbourhood of up to BLOCK texts shares a task with others; a larger
    # one is cut into blocks and gets a task for each pair of them.
    sizes = areas.groupBy("component").agg(F.count("*").alias("n"))
    small = sizes.where(F.col("n") <= BLOCK).agg(F.sum("n")).first()[0] or 0
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (areas.join(sizes, "component")
              .withColumn("alone", blocks == 1)
              .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select(F.col("node").alias("id"), F.col("component").alias("area"), "alone", "block",
                      F.when(F.col("alone"), F.pmod(F.xxhash64("component"), F.lit(ceil(small / BLOCK) or 1)))
                      .otherwise(F.col("component")).alias("task"),
                      F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
              .join(sets.select("id", "copies"), "id"))
    compared = (placed.join(source.dropDuplicates(["id"]), "id")
                .groupBy("alone", "task", "i", "j")
                .applyInArrow(_compare(threshold, tolerance),
                              "id long, links long, texts long, root long, alone boolean"))
    compared = written(compared, "links")
    parts = compared.where("not alone and id <> root")
    whole = connected_components(parts, "id", "root")
    found = (compared.groupBy("id").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"),
                                        F.min("root").alias("root"))
             .join(whole.withColumnRenamed("node", "id"), "id", "left"))
    classes = (sets.join(found, "id", "left")
               .select("set_a", "set_b", F.coalesce("component", "root", "id").alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("texts", F.lit(0)).alias("n_texts")))
    linked = sketches.where("id is not null and size(bands) > 0").select("id", "set_a", "set_b")
    lone = sketches.where("id is null or size(bands) = 0")
    return (linked.join(classes, ["set_a", "set_b"]).select("id", "class_id", "n_links", "n_texts")
            .union(lone.select("id", "id", F.lit(0).cast("long"), F.lit(0).cast("long")))
            .withColumnRenamed("id", id_col))


def similar_documents(spark, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similarity_join(read_table(spark, root, "documents"))


def drop_near_copies(spark, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first row of each near-duplicate class, with all its columns.

    Rows are told apart by place, so repeated ids and missing ones change nothing.
    Texts without a word have no class and stay.  An empty table stays empty.
    """
    rows, row = numbered(docs)
    gone = similarity_join(rows, id_col=row).where(F.col("class_id") != F.col(row)).select(row)
    return rows.join(gone, row, "left_anti").select(docs.columns)
