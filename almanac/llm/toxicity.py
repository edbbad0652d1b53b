"""Toxic passages by maximum-scoring segments.

Words get a score from labelled documents: how much likelier a toxic document
uses them than a clean one.  A passage is toxic where the scores of its words add
up to more than chance would give in a clean text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.words import mixed, stem_hashes, text_chunks
from almanac.session import ship_package
from almanac.sources.tables import read_table

BUCKETS = 1 << 18  # tokens share scores by hash, which bounds the table of scores
STEMS = (4, 6)  # bytes; a word's beginning is a token too, which helps with compounds
MAX_LABELS = 200_000  # labelled documents used at most
PRIORS = (0.002, 0.01, 0.05)  # weight of the whole corpus, as a share of each class
CERTAINTIES = (0.5, 1.0, 2.0)  # standard errors by which scores are drawn towards zero
TRIALS = [(prior, certainty) for prior in PRIORS for certainty in CERTAINTIES]
FOLDS = 3  # parts of the labels; evidence is weighed on one with scores from the others
MAX_WEIGHED = 15_000  # labelled documents whose evidence is weighed at most
DRIFT = 1.0  # taken off every word: what a language or topic shifts never adds up to a passage
THRESHOLD = 0.3


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word's tokens, a row for each kind, and each text's first word."""
    hashes, first = stem_hashes(texts, STEMS)
    return np.stack([mixed(h + np.uint64(k)) >> np.uint64(46) for k, h in enumerate(hashes)]).astype(np.int64), first


COUNTS = ["n", *(f"{kind}{fold}" for fold in range(FOLDS) for kind in ("clean", "toxic"))]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens per bucket: in all documents, and in clean and toxic ones of each fold."""
    counts = np.zeros((len(COUNTS), BUCKETS), np.int64)
    for chunk in text_chunks(batches, "text"):
        buckets, first = _buckets(chunk.column("text"))
        label = np.repeat(chunk.column("label").fill_null(-1).to_numpy(zero_copy_only=False), np.diff(first))
        counts[0] += np.bincount(buckets.ravel(), minlength=BUCKETS)
        for k in range(2 * FOLDS):
            counts[1 + k] += np.bincount(buckets[:, label == k].ravel(), minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)],
                                     ["bucket", *COUNTS])


def word_scores(n: np.ndarray, clean: np.ndarray, toxic: np.ndarray, prior: float, certainty: float) -> np.ndarray:
    """Log-odds of each bucket between toxic and clean text.

    The prior is a Dirichlet distribution with the frequencies of the whole
    corpus, so words that the labels say little about score zero.  Scores are
    lowered by `certainty` times their standard error for the same reason.
    """
    prior = prior * (n + 0.5) / (n + 0.5).sum()
    t, c = toxic + prior * toxic.sum() + 1e-9, clean + prior * clean.sum() + 1e-9
    odds = np.log(t / t.sum()) - np.log(c / c.sum())
    error = certainty * np.sqrt(1 / t + 1 / c)
    return np.sign(odds) * np.maximum(np.abs(odds) - error, 0) - DRIFT


def decay_rate(scores: np.ndarray, clean: np.ndarray) -> float:
    """How fast high segment scores get rare in clean text: the root of E[exp(x s)] = 1."""
    share = (clean + 1e-3) / (clean + 1e-3).sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if (share * np.exp(np.minimum(x * scores, 700))).sum() < 1 else (low, x)
    return max(low, 1e-3)


def top_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as start, end and score, in linear time.

    No part of a segment scores higher than the whole, and none can be made
    higher by extending it.  Runs of one sign are summed up first.
    """
    up = scores > 0
    if not up.any():
        return []
    starts = np.append(0, np.flatnonzero(np.diff(up)) + 1)
    ends = np.append(starts[1:], len(scores))
    total = np.append(0.0, np.cumsum(np.add.reduceat(scores, starts)))
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, earlier one with less before
    for k in np.flatnonzero(up[starts]):
        start, before, after = int(starts[k]), total[k], total[k + 1]
        i = len(kept) - 1
        while i >= 0:
            if kept[i][2] >= before:
                i = kept[i][4]
            elif kept[i][3] >= after:
                break
            else:  # joining up with the earlier segment pays
                start, before, i, cut = kept[i][0], kept[i][2], kept[i][4], i
                del kept[cut:]
        kept.append((start, int(ends[k]), before, after, i))
    return [(a, b, float(after - before)) for a, b, before, after, _ in kept]


@dataclass
class ToxicityModel:
    """Scores of words, the decay rate, and the weights of a document's evidence."""

    scores: np.ndarray
    rate: float
    weights: np.ndarray | None = None

    def passages(self, scores: np.ndarray) -> list[tuple[int, int, float]]:
        """Segments with their evidence: the log of how unlikely chance is to give
        such a score anywhere in a clean text of this length."""
        size = np.log(len(scores) + 1)
        return [(a, b, self.rate * s - size) for a, b, s in top_segments(scores)]

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Per text: evidence of the best passage, of all good ones, and the length; and the good ones."""
        buckets, first = _buckets(texts)
        options = self.scores[buckets]
        surest = np.abs(options + DRIFT).argmax(axis=0)  # of a word's tokens, the one that says most
        scores = options[surest, np.arange(options.shape[1])]
        facts, where = np.zeros((len(texts), 4)), []
        for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
            found = self.passages(scores[a:b])
            good = [p for p in found if p[2] > 0]
            best = max((p[2] for p in found), default=-np.log(b - a + 1))
            facts[k] = 1, np.arcsinh(best), np.log1p(sum(p[2] for p in good)), np.log(b - a + 1)
            where.append([(int(p[0]), int(p[1])) for p in good])
        return facts, where

    def probability(self, facts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(facts @ self.weights, -30, 30)))


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _loss(facts: np.ndarray, toxic: np.ndarray, fold: np.ndarray) -> float:
    """Log loss of evidence weighed on the other folds."""
    loss = 0.0
    for k in range(FOLDS):
        rest = fold != k
        odds = np.clip(facts[~rest] @ logistic_weights(facts[rest], toxic[rest]), -30, 30)
        loss += np.logaddexp(0, np.where(toxic[~rest] > 0, -odds, odds)).sum()
    return loss


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from `labels` (id and `toxic`, 0 or 1) and the texts of `docs`.

    Word frequencies come from all documents.  Of the labels, at most MAX_LABELS
    are used to score words, chosen by a hash of the id, and MAX_WEIGHED to weigh
    evidence.  How much weight the corpus gets and how certain a score has to be is
    found by cross-validation: few labels call for little of both.  Labels that are null or name no document do not count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where("toxic in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("long").alias("toxic"))
              .withColumn("order", F.xxhash64("id")).orderBy("order").limit(MAX_LABELS)
              .select("id", "toxic", F.pmod("order", F.lit(FOLDS)).alias("fold")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(chosen), "id", "left")  # MAX_LABELS rows of three numbers
    counts = (known.select("text", (2 * F.col("fold") + F.col("toxic")).alias("label"))
              .mapInArrow(_count_words, ", ".join(f"{c} long" for c in ["bucket", *COUNTS]))
              .groupBy("bucket").agg(*map(F.sum, COUNTS)).toArrow())
    table = np.zeros((len(COUNTS), BUCKETS))
    table[:, counts.column(0).to_numpy()] = [c.to_numpy() for c in counts.columns[1:]]
    n, clean, toxic = table[0], table[1::2], table[2::2]

    def model(trial: tuple[float, float], without: int | None = None) -> ToxicityModel:
        rest = [k for k in range(FOLDS) if k != without]
        scores = word_scores(n, clean[rest].sum(axis=0), toxic[rest].sum(axis=0), *trial)
        return ToxicityModel(scores.astype(np.float32), decay_rate(scores, clean[rest].sum(axis=0)))

    trials = spark.sparkContext.broadcast([[model(t, fold) for t in TRIALS] for fold in range(FOLDS)])
    facts = [f"{name}{k}" for k in range(len(TRIALS)) for name in "abcd"]

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            folds = chunk.column("fold").to_numpy()
            for fold in np.unique(folds):
                part = chunk.filter(pa.array(folds == fold))
                found = np.hstack([trial.evidence(part.column("text"))[0] for trial in trials.value[fold]])
                yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("fold"), *map(pa.array, found.T)],
                                                 ["toxic", "fold", *facts])

    weighed = chosen.orderBy(F.xxhash64("id", F.lit(1))).limit(MAX_WEIGHED)
    seen = (texts.join(F.broadcast(weighed), "id").select("text", "toxic", "fold")
            .mapInArrow(evidence, "toxic long, fold long, " + ", ".join(f"{c} double" for c in facts)).toArrow())
    if not seen.num_rows:
        known_nothing = model(TRIALS[-1])
        known_nothing.weights = np.array([-3.0, 0, 0, 0])
        return known_nothing
    seen = np.stack([c.to_numpy() for c in seen.columns], axis=1)
    seen = seen[np.lexsort(seen.T)]  # sums do not depend on the order in which tasks end
    options = [seen[:, 2 + 4 * k:6 + 4 * k] for k in range(len(TRIALS))]
    best = min(range(len(TRIALS)), key=lambda k: _loss(options[k], seen[:, 0], seen[:, 1]))
    final = model(TRIALS[best])
    final.weights = logistic_weights(options[best], seen[:, 0])
    return final


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: its id, `score` from 0 to 1 and the toxic `passages`.

    A passage is given by its first word and the word after its last, from 0.  A
    null text counts as empty.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for chunk in text_chunks(batches, "text"):
            facts, where = shared.value.evidence(chunk.column("text"))
            spans = [[{"first": a, "end": b} for a, b in found] for found in where]
            yield pa.RecordBatch.from_arrays([chunk.column("id"), pa.array(shared.value.probability(facts)),
                                              pa.array(spans, passage)], ["id", "score", "passages"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"id {kind}, score double, passages array<struct<first: long, end: long>>")
            .withColumnRenamed("id", id_col))


def toxic_documents(spark, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    The labels of the other documents, `held_out`, are never looked at.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark, docs: DataFrame, root: str) -> DataFrame:
    """Keep the rows whose toxicity stays below the threshold, with all their columns.

    Every row is judged by its own text, whatever its id; null and empty texts stay.
    """
    shared = spark.sparkContext.broadcast(fit_toxicity(docs, read_table(spark, root, "labels")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            score = shared.value.probability(shared.value.evidence(chunk.column("text"))[0])
            empty = pc.equal(pc.binary_length(chunk.column("text").fill_null("")), 0)
            yield chunk.filter(pc.or_(pa.array(score < THRESHOLD), empty))

    return docs.mapInArrow(clean, docs.schema)
