"""From crawled documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.llm.exact_duplicates import drop_copies
from almanac.llm.mixing import repeat_small_sources
from almanac.llm.near_duplicates import drop_near_copies
from almanac.llm.packing import pack_corpus
from almanac.llm.tables import written
from almanac.llm.toxicity import drop_toxic
from almanac.sources.tables import read_table

# Each stage takes (spark, docs, root) and gets what the one before it kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", repeat_small_sources),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`, storing each result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
