"""Collocations against plain counting, and tries against plain search."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almanac.llm.collocations import _count_long, _count_short, cohesion, collocations, document_collocations
from almanac.llm.tries import build_trie
from tests.conftest import data_dir


def expected(rows, least=10, top=2000, covered=50):
    counts, size = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            size[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        known = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in known.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= covered * seen[part]}
        rated = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, size[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_match_plain_counts_on_tables(spark, folder):
    root = f"{data_dir()}/{folder}"
    rows = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, document_collocations(spark, root).collect())) == expected(rows)


def test_odd_texts_and_ties(spark):
    rng = random.Random(8)
    pool = ["a", "B", "b", "é", "É", "x" * 60, "\x01", " ", "New", "york"]
    rows = [(rng.choice(["l1", None, "und", "lé"]), "".join(rng.choice(pool) + rng.choice([" ", " \t", "  ", ", ", "\n", "."])
             for _ in range(rng.randrange(60)))) for _ in range(300)] + [("l1", None), ("l2", ""), ("l3", " . ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for top in (7, 2000):
        got = sorted(map(tuple, collocations(docs, least=3, top=top).collect()))
        assert got == expected(rows, 3, top)
    assert collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**12 + 7, 10**12 + 9, 10**13 + 1), (3, 3, 3), (10, 11, 13), (999_999_999_999, 10**12, 999_999_999_999)]
    df = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", cohesion(*map(F.col, "alr")).alias("s"))
    assert [r.s for r in df.collect()] == [1_000_000 * a * a // (left * right) for a, left, right in rows]


def test_trie_finds_its_phrases_and_no_others():
    rng = random.Random(1)
    phrases = sorted({bytes(rng.choices(b"abc \xff", k=rng.randint(1, 9))) for _ in range(3000)})
    trie = build_trie(phrases)
    for phrase in phrases[::7]:
        assert trie.accept[trie.walk(phrase)] == phrases.index(phrase)
    known = set(phrases)
    for _ in range(500):
        other = bytes(rng.choices(b"abcd \xff", k=rng.randint(1, 9)))
        state = trie.walk(other)
        assert (state >= 0 and trie.accept[state] < len(phrases)) == (other in known)


def test_counting_takes_little_memory_beside_its_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoins", k=rng.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(2500)]
    batch = pa.RecordBatch.from_pydict({"lang": ["l1"] * len(texts), "text": texts})
    for count in (_count_short, _count_long(np.full(1 << 21, ~np.uint64(0)))):
        tracemalloc.start()
        for _ in count(iter([batch])):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < 6 * batch.nbytes
