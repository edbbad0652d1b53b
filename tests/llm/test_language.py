"""Code lengths against a plain coder, and held-out accuracy."""

import random
import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from almanac.llm.language import fit_languages, identified_documents, identify_languages

# Invented phrases that look like three languages.
PHRASES = {"xa": ["oru melin tava", "melin soru ena", "tava enali"], "xb": ["krst prvo zdrk", "vrko zdrk", "prvo brz"],
           "xc": ["жора мела", "тава жора ну", "мела но"]}


def plain_bits(texts, text, order):
    """Bits of `text` after contexts seen in `texts`, one byte at a time."""
    follows = defaultdict(Counter)
    for t in texts:
        data = b"\n" * order + t.encode()
        for i in range(order, len(data)):
            for k in range(order + 1):
                follows[data[i - k:i]][data[i]] += 1
    data, bits = b"\n" * order + text.encode(), 0.0
    for i in range(order, len(data)):
        for k in range(order, -1, -1):
            seen = follows.get(data[i - k:i])
            if not seen:
                continue  # a context that never occurred costs nothing to leave
            whole = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= log2(seen[data[i]] / whole)
                break
            bits -= log2(len(seen) / whole)
        else:
            bits += 8
    return bits


def corpus(spark, n=30):
    rng = random.Random(6)
    rows = [(i, lang, " ".join(rng.choices(PHRASES[lang], k=rng.randint(1, 6))), 1.0)
            for i, lang in enumerate(rng.choices(list(PHRASES), k=n))]
    return rows, spark.createDataFrame(rows + [(900, None, "zzz", 0.0), (901, "xa", None, 0.0)],
                                       "doc_id long, lang string, text string, score double")


@pytest.mark.parametrize("order", [2, 4])
def test_code_lengths_equal_those_of_a_plain_coder(spark, order):
    rows, docs = corpus(spark)
    model = fit_languages(docs, order=order)
    assert model.languages == sorted({r[1] for r in rows})
    texts = ["", "oru brz", "жора, krst!", rows[0][2], "Q", "", "tava\n" * 50]
    want = [[plain_bits([r[2] for r in rows if r[1] == lang], t, order) for lang in model.languages] for t in texts]
    assert np.allclose(model.code_lengths(pa.array(texts)), want, rtol=1e-4)


def test_odd_texts_have_a_defined_language(spark):
    _, docs = corpus(spark)
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "12 3!", "x"), (None, "melin tava", "x"), (5, "жора " * 9000, "x")],
                                "doc_id long, text string, lang_pred string")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(odd, fit_languages(docs)).collect())
    assert got == [(0, "xa"), (1, "und"), (1, "und"), (2, "und"), (5, "xc")]
    knows_nothing = fit_languages(docs.where("lang is null"))
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, knows_nothing).collect()} == {("und", 0.0)}
    assert identify_languages(odd.limit(0), fit_languages(docs)).count() == 0


def test_held_out_languages_are_recognised(spark, sf01):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    got = identified_documents(spark, sf01).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    right = [r.lang_pred == docs[r.doc_id] for r in got if r.held_out]
    assert sum(right) >= 0.99 * len(right)
