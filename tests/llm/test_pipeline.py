"""The corpus pipeline and its stages on rows that repeat, lack ids or are empty."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from almanac.llm import mixing, packing
from almanac.llm.exact_duplicates import drop_copies
from almanac.llm.near_duplicates import drop_near_copies
from almanac.llm.toxicity import drop_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "own column") for i, t, s in rows], SCHEMA)


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up documents; the toxic ones are marked by invented insults."""
    folder, rng = tmp_path_factory.mktemp("corpus"), random.Random(4)
    rows, labels = [], []
    for i in range(400):
        text = words(rng, 80).split()
        if i % 4 == 0:
            text[20:20] = rng.choices(["blorky", "snurfling", "grubbish", "dunderpated"], k=15)
        rows.append((i, " ".join(text), f"s{i % 3}"))
        labels.append((i, 1, int(i % 4 == 0)))
    table(spark, rows).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_toxic_rows_go_whatever_their_id(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    insult = "blorky snurfling grubbish dunderpated " * 6
    more = table(spark, [(None, insult, None), (1, insult, "s"), (1, None, "s"), (None, "", "s")])
    kept = drop_toxic(spark, docs.union(more), root)
    assert kept.columns == docs.columns
    left = Counter((r.doc_id, bool(r.text) and "blorky" in r.text) for r in kept.collect())
    assert left[None, True] == left[1, True] == 0 and left[None, False] == 1 and left[1, False] == 2
    assert sum(n for (i, _), n in left.items() if i is not None and i % 4) == 301  # no clean row is lost
    assert sum(n for (_, toxic), n in left.items() if toxic) <= 3


def test_copies_without_an_id_or_with_the_same_go(spark):
    rng = random.Random(1)
    one, two = words(rng, 60), words(rng, 60)
    near = one + " more"
    rows = [(7, one, "a"), (7, one, "a"), (None, two, "a"), (None, two, None), (None, near, "a"), (7, None, "b"), (8, "", "b")]
    docs = table(spark, rows).coalesce(1)
    exact = drop_copies(spark, docs, "")
    assert exact.columns == docs.columns
    assert sorted(r.text or "" for r in exact.collect()) == sorted(["", one, two, near])
    assert sorted(r.text or "" for r in drop_near_copies(spark, docs, "").collect()) == sorted(["", "", one, two])


def test_stages_take_an_empty_table(spark, root):
    docs = table(spark, []).where("doc_id > 0")
    for stage in (drop_toxic, drop_copies, drop_near_copies, mixing.repeat_small_sources):
        left = stage(spark, docs, root)
        assert left.columns == docs.columns and left.count() == 0
    assert packing.pack_corpus(spark, docs, root).count() == 0


def test_pipeline_packs_each_clean_text_and_repeats_small_sources(spark, root):
    got = corpus_pipeline.run(spark, root).withColumn("n", F.count("*").over(packing.Window.partitionBy("doc_id", "piece"))).collect()
    assert os.environ["TOKENIZER_DIR"]
    ids = {r.doc_id for r in got}
    assert {i for i in range(400) if i % 4} <= ids and len(ids) <= 303
    assert all(r.n <= 2 for r in got)
