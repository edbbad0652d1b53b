"""Licence notices in documents, by diagonal voting.

All runs of two words of all documents are joined with those of a few templates.
A hit at word i of a document and word j of a template votes for the diagonal
i - j.  A whole notice puts all its votes on one diagonal, or on neighbouring ones
if words were added or left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.words import text_chunks, windows, word_hashes
from almanac.session import ship_package
from almanac.sources.tables import read_table

GRAM = 2
# Phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that count if most of their word pairs are there, and all with a word marked by *,
# which tells a licence from its relatives.  Whole licence texts can be notices too.
NOTICES = {
    "licensed under the apache license version 2* 0": "apache-2.0",
    "under the apache license 2* 0": "apache-2.0",
    "under the apache license v2* 0": "apache-2.0",
    "under the apache 2* 0 license": "apache-2.0",
    "under apache 2* 0": "apache-2.0",
    "license identifier apache 2* 0": "apache-2.0",
    "released under the mit license": "mit",
    "under the mit license": "mit",
    "under mit license": "mit",
    "the mit license mit": "mit",
    "license identifier mit": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "under the bsd license": "bsd",
    "under a bsd style license": "bsd",
    "under the bsd 2 clause": "bsd",
    "under the bsd 3 clause": "bsd",
    "under the 2 clause bsd license": "bsd",
    "under the 3 clause bsd license": "bsd",
    "license identifier bsd": "bsd",
    "licensed under the gnu general* public license version 3*": "gpl-3.0",
    "under the gnu general* public license v3*": "gpl-3.0",
    "under the gnu general* public license 3* 0": "gpl-3.0",
    "under the terms of the gnu general* public license version 3*": "gpl-3.0",
    "under the terms of the gnu general* public license as published by the free software foundation "
    "either version 3* of the license": "gpl-3.0",
    "under the gnu gpl v3": "gpl-3.0",
    "under the gpl v3": "gpl-3.0",
    "under the gplv3": "gpl-3.0",
    "license identifier gpl 3* 0": "gpl-3.0",
    "licensed under cc by nc* 4* 0": "cc-by-nc-4.0",
    "under a creative commons attribution noncommercial* 4* 0 international license": "cc-by-nc-4.0",
    "license identifier cc by nc* 4* 0": "cc-by-nc-4.0",
    "licensed under cc by sa* 4* 0": "cc-by-sa-4.0",
    "under a creative commons attribution sharealike* 4* 0 international license": "cc-by-sa-4.0",
    "license identifier cc by sa* 4* 0": "cc-by-sa-4.0",
    "this work is dedicated to the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "work is in the public domain": "public-domain",
}
COVERAGE = 0.8
SLACK = 3
DOCUMENT = 0  # takes the place of a hash in the row that each document has for itself


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, "text"):
        hashes, first = word_hashes(chunk.column("text"))
        n = np.diff(first)
        runs = np.maximum(n - GRAM + 1, 0)
        row = np.repeat(np.arange(len(n)), runs + 1)
        place = np.arange(len(row)) - np.repeat(np.cumsum(runs + 1) - runs - 1, runs + 1)
        itself = place == runs[row]
        gram = np.zeros(len(row), np.uint64)
        grams = windows(hashes, GRAM)
        gram[~itself] = grams[(first[:-1][row] + place)[~itself]]
        place[itself] = n
        row = pa.array(row)
        for start in range(0, len(row), 1 << 18):
            part = slice(start, start + (1 << 18))
            yield pa.RecordBatch.from_arrays([
                chunk.column("row").take(row[part]), chunk.column("id").take(row[part]), pa.array(place[part]),
                pa.array(gram[part].view(np.int64))], ["row", "id", "place", "gram"])


def _template_grams(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    rows = [(DOCUMENT, *[None] * 7)]
    for k, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        grams = windows(word_hashes(pa.array([text]))[0], GRAM)
        if not len(grams):
            raise ValueError(f"a template needs 2 words or more: {text}")
        marked = [bool(star) for star in re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+(\*?)", text)]
        needed = [any(marked[i:i + GRAM]) for i in range(len(grams))]
        rows += [(int(g), k, label, k < len(phrases), i, len(grams), needed[i], sum(needed))
                 for i, g in enumerate(grams.view(np.int64))]
    return rows


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find phrases and notices, given as text and label, in whole documents.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A
    to Z count as lower case.  Returns two tables.  The first has every row of
    `docs`: `row` (its number), id and `n_words`; a null text has no words, and
    repeated rows are rows of their own.  The second has a row per place found:
    `row`, `label`, `exact` (a phrase), `start` (its first word, from 0) and
    `coverage`, the share of the template found there.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    grams = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).alias("text"))
             .mapInArrow(_grams, "row long, id long, place long, gram long"))
    templates = spark.createDataFrame(_template_grams(phrases, notices), (
        "gram long, template int, label string, exact boolean, position int, grams int, needed boolean, n_needed int"))
    hits = grams.join(F.broadcast(templates), "gram")  # as many rows as the templates have words
    return hits.where("template is null").select("row", F.col("id").alias(id_col), F.col("place").alias("n_words")), \
        _spans(hits.where("template is not null"))


def _spans(hits: DataFrame) -> DataFrame:
    """Verified places, from hits on template positions.

    Positions found are bits, 64 to a row, so that templates can have any length.
    """
    template = ["row", "template", "label", "exact", "grams", "n_needed"]
    bit = F.expr("shiftleft(1L, position % 64)")
    diagonals = (hits.withColumn("start", F.col("place") - F.col("position"))
                 .groupBy(*template, "start", F.expr("position div 64").alias("part"))
                 .agg(F.bit_or(bit).alias("found"), F.bit_or(F.when(F.col("needed"), bit).otherwise(0)).alias("needed")))
    in_order = Window.partitionBy("row", "template").orderBy("start", "part")
    step = F.col("start") - F.lag("start").over(in_order)
    apart = F.coalesce(step > F.when(F.col("exact"), 0).otherwise(SLACK), F.lit(True))
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(in_order))
             .groupBy(*template, "span", "part")
             .agg(F.min("start").alias("start"), F.bit_or("found").alias("found"), F.bit_or("needed").alias("needed"))
             .groupBy(*template, "span")
             .agg(F.min("start").alias("start"), F.sum(F.bit_count("needed")).alias("needed"),
                  (F.sum(F.bit_count("found")) / F.col("grams")).alias("coverage")))
    enough = F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE)
    return spans.where(enough & (F.col("needed") == F.col("n_needed"))).select(
        "row", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "coverage")


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: words, places of phrases, labels found, and a score.

    `score` is the coverage of the notice or phrase found most completely.
    """
    every, spans = scan_licenses(docs, id_col=id_col, text_col=text_col)
    exact = F.when(F.col("exact"), F.col("start"))
    label = F.when(F.col("exact"), F.col("label"))
    facts = every.select("row", id_col, "n_words", *(F.lit(None).cast(t).alias(n) for n, t in (
        ("label", "string"), ("exact", "boolean"), ("start", "long"), ("coverage", "double"))))
    found = spans.select("row", F.lit(None).cast("long").alias(id_col), F.lit(None).cast("long").alias("n_words"),
                         "label", "exact", "start", "coverage")
    return facts.union(found).groupBy("row").agg(
        F.max(id_col).alias(id_col), F.max("n_words").alias("n_words"), F.count(exact).alias("n_base"),
        F.min(exact).alias("first_word"), F.max(exact).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(label)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score")).drop("row")


def licensed_documents(spark, root: str) -> DataFrame:
    """Licence notices in every document."""
    return license_report(read_table(spark, root, "documents"))
