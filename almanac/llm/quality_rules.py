"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents in which a share, say of symbols, is too high.  How
high is decided per language on labelled documents: cutoffs may only be used if
an exact binomial test shows that together they reject few good documents.
"""

from __future__ import annotations

from math import comb, exp, lgamma, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import null_safe_join, written
from almanac.sources.tables import read_table

SPACES = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Shares that the rules look at.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated words": "n_repeat_words / n_words",
    "repeated lines": "n_dup_lines / n_lines",
    "long words": "word_chars / n_words / 100",
}
# Cutoffs tried for every rule, from the mildest down.
CUTOFFS = [0.5, 0.4, 0.3, 0.25, 0.2, 0.17, 0.15, 0.13, 0.12, 0.11, 0.1, 0.09, 0.08, 0.07, 0.06, 0.05,
           0.04, 0.03, 0.02, 0.01]
# The order in which cutoffs are lowered.  Symbols tell most of junk.  Prose of many languages
# has words of under 7 letters on average, so that up to there long words cost little.
STEPS = [*(("symbols", c) for c in CUTOFFS), *(("long words", c) for c in CUTOFFS if c >= 0.07),
         *((rule, c) for c in CUTOFFS for rule in ("repeated words", "repeated lines")),
         *(("long words", c) for c in CUTOFFS if c < 0.07)]


def _runs(hashes: str) -> Column:
    """A hash for every run of `WINDOW` words, from the hashes of the words."""
    following = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
    return F.slice(following, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Replace `runs` by n_repeat_words, the words in runs that a text has twice or more.

    Sorting brings equal runs together; the places of those with a twin, in
    order, each cover their words up to the next such place.  Each step is a
    column of its own, since a function over an array would otherwise compute
    the array anew for every element.
    """
    paired = F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    twin = F.transform("paired", lambda x, k: F.when(
        (x.h == F.get("paired", k - 1).h) | (x.h == F.get("paired", k + 1).h), x.i))
    covered = F.transform("places", lambda i, k: F.coalesce(
        F.least(F.lit(WINDOW), F.get("places", k + 1) - i), F.lit(WINDOW)))
    return (texts
            .withColumn("paired", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(paired)))
            .withColumn("places", F.sort_array(F.filter(twin, lambda i: i.isNotNull())))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0))
                        .cast("long"))
            .drop("runs", "paired", "places"))


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang") -> DataFrame:
    """Counts that the rules use, for every row; a null text has none of anything.

    Words are runs of characters other than ASCII white space.  Returns id and
    stratum with n_words, word_chars, n_symbols, n_lines (with a word in them),
    n_dup_lines (equal to an earlier line) and n_repeat_words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = (
        docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), text.alias("text"))
        .select("id", "stratum", "text", F.array_remove(F.split("text", SPACES), "").alias("words"),
                F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"))
        .select("id", "stratum", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .withColumn("runs", _runs("hashes")).drop("hashes"))
    return _with_repeated_words(counted)


def few_rejected(rejected: int, tested: int, risk: float) -> float:
    """Chance of at most `rejected` rejections in `tested` documents if each had `risk`."""
    return sum(exp(lgamma(tested + 1) - lgamma(k + 1) - lgamma(tested - k + 1)
                   + k * log(risk) + (tested - k) * log(1 - risk)) for k in range(rejected + 1))


def _level(error: float, refused: int) -> float:
    """Chance of a false pass that a test may have after `refused` steps were refused.

    Which steps were refused decides what is tested next.  No refusal gets nine
    tenths of `error`, each further one a tenth of the part before, shared by all
    the ways in which that many steps can be refused.
    """
    return error * 0.9 * 0.1 ** refused / comb(len(STEPS), refused)


def choose_cutoffs(good: DataFrame, risk: float, error: float) -> dict:
    """Cutoffs per stratum and rule, from the features of documents known to be good.

    With probability 1 - `error`, all cutoffs chosen reject together at most a
    share `risk` of the good documents of any stratum.  Cutoffs are lowered in the
    order of `STEPS`, and each step tests what all of them reject together, so that
    every test has the whole risk.  A step is refused, and its rule lowered no
    further, if the test fails or the rule alone rejects more than its part of the
    risk.  Steps that pass cost nothing, as each rejects all that the one before
    it does; refused ones make later tests stricter.  Where labels are too few to
    prove anything, no rule is used.
    """
    # For each rule, how many of the cutoffs a document stays within, from the mildest on.
    cutoffs = ", ".join(f"{c}D" for c in CUTOFFS)
    within = [F.expr(f"size(filter(array({cutoffs}), c -> {share} <= c))").alias(rule) for rule, share in RULES.items()]
    strata = {}
    for row in good.select("stratum", *within).groupBy("stratum", *RULES).count().collect():
        strata.setdefault(row.stratum, []).append(row)
    chosen = {}
    for stratum, kept in strata.items():
        every, refused = kept, set()
        total = sum(r["count"] for r in every)
        for rule, cutoff in STEPS:
            if rule in refused:
                continue
            k = CUTOFFS.index(cutoff)
            left = [r for r in kept if r[rule] > k]
            alone = sum(r["count"] for r in every if r[rule] <= k)
            if alone > total * risk / len(RULES) or few_rejected(
                    total - sum(r["count"] for r in left), total, risk) > _level(error / len(strata), len(refused)):
                refused.add(rule)
                continue
            kept = left
            chosen.setdefault(stratum, {})[rule] = cutoff
    return chosen


def judge(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Features and verdict for every row of `docs`.

    `good_ids` names documents that people found good.  `base_failed` marks texts
    of fewer than 10 words or with more than a fifth of their words in repeated
    runs; the others are `kept` unless a rule's cutoff is exceeded.  `stratum_col`
    must have few values, null among them.  Other columns are ignored.
    """
    spark = docs.sparkSession
    features = written(text_features(docs, id_col, text_col, stratum_col).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")), "features")
    good = features.where("not base_failed").join(good_ids.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    cutoffs = choose_cutoffs(good, risk, error)
    names = [f"cutoff{i}" for i in range(len(RULES))]
    table = spark.createDataFrame([(s, *(c.get(r) for r in RULES)) for s, c in cutoffs.items()],
                                  ", ".join([f"stratum {dict(features.dtypes)['stratum']}", *(f"{n} double" for n in names)]))
    broken = F.lit(False)
    for name, rule in zip(names, RULES.values()):
        broken = broken | F.coalesce(F.expr(rule) > F.col(name), F.lit(False))
    return (null_safe_join(features, F.broadcast(table), "stratum", "left")  # a row for each stratum
            .withColumn("kept", ~F.col("base_failed") & ~broken)
            .drop(*names, "stratum").withColumnRenamed("id", id_col))


def judged_documents(spark, root: str) -> DataFrame:
    """Quality features of every document, and whether it is good enough to keep."""
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    return judge(read_table(spark, root, "documents"), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
