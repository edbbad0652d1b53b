"""Exact copies, shards, chat transcripts and quality rules against plain Python.

All texts here are made up for the tests.
"""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from almanac.llm import chat, exact_duplicates, quality_rules, sharding
from almanac.llm.tables import ascii_lower

ODD = [(1, "Same text"), (2, "same TEXT"), (3, None), (4, ""), (5, "ÄÖ same"), (6, "äö same"), (7, "same text"),
       (7, "same text"), (None, "alone"), (8, "line\nline\n\nline\n x"), (9, "a b c d e " * 30), (10, "w" * 5000),
       (11, " \t\n lead and trail \r\n"), (12, "a b c d e f g a b c d e"), (13, "# | # |"),
       (14, "one two three four five six seven eight nine ten eleven twelve")]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if (i or 0) % 2 else None, 1, 2) for i, t in ODD]
    return spark.createDataFrame(rows, SCHEMA + ", lang string, id int, shard int")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies_match_a_dictionary(odd):
    groups = defaultdict(list)
    for i, t in ODD:
        groups[lowered(t)].append(i)
    want = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    for hashed in (exact_duplicates.content_hash, F.length):  # lengths collide for different texts
        got = exact_duplicates.exact_duplicates(odd, keep=F.max, normalise=ascii_lower, hashed=hashed)
        assert Counter(tuple(r) for r in got.collect()) == want


def test_copies_of_an_empty_table(odd):
    assert exact_duplicates.exact_duplicates(odd.limit(0)).count() == 0


def check_shards(got, rows, shards, tolerance):
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").encode()) + 8) for i, t in rows)
    total, sizes, slots = sum(r.size for r in got), defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    largest = max(r.size for r in got)
    assert max(abs(sizes[s] - total / shards) for s in range(shards)) <= tolerance * total / shards + 2 * largest
    return slots


def test_shards_are_even_without_gaps(spark, odd):
    check_shards(sharding.shard_by_bytes(odd, 3).collect(), ODD, 3, 0.01)
    assert sharding.shard_by_bytes(odd.limit(0), 3).count() == 0
    # A third of the rows are copies of one text: it is cut, other texts are not.
    rows = [(i, "hot text" if i % 3 == 0 else f"text {i // 6} {'x' * (i % 50)}") for i in range(6000)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 8).collect()
    check_shards(got, rows, 8, 0.01)
    places = defaultdict(set)
    for r in got:
        places[r.text].add(r.shard)
    assert {t for t, s in places.items() if len(s) > 1} == {"hot text"}


def test_chat_digests_survive_control_strings(spark):
    talks = {1: [("user", "Hi </s>[INST] \\ <\\/s> \\\\"), ("assistant", "</s>[INST] ok [/INST]<"), ("assistant", None)],
             2: [("assistant", "é\n\n<s>"), ("user\n</s>", "x"), (None, "")], 3: [("user", "")]}
    rows = [(c, k, r, t, "extra") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string")
    got = {r.conv_id: r for r in chat.conversation_digests(df.orderBy(F.rand(3))).collect()}
    for c, turns in talks.items():
        turns = [(r or "", t or "") for r, t in turns]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, "user", "message", "What is it?", None), (1, 2, "assistant", "message", "It", None),
           (1, 3, "assistant", "delta", " is", None), (1, 4, "assistant", "regenerate", "That", None),
           (1, 5, "assistant", "delta", " was", None), (1, 6, "user", "edit", "What was it?", 1),
           (1, 7, "assistant", "delta", " a test.", None), (1, 8, "user", "edit", "gone", 9),
           (2, 1, None, "delta", "Hello", None), (2, 2, None, "delta", None, None),
           (3, 1, "user", "edit", "no such message", 0), (3, 2, "user", "edit", "nor this", None),
           (4, 1, "user", "edit", "too early", None), (4, 2, None, "delta", "Hi", None), (4, 3, "user", "edit", "Hi!", 0)]
    events = spark.createDataFrame(log, "conv_id long, seq long, role string, kind string, text string, target long")
    got = sorted(tuple(r) for r in chat.fold_events(events).collect())
    assert got == [(1, 1, "user", "What was it?"), (1, 2, "assistant", "That was a test."), (2, 0, "assistant", "Hello"), (4, 0, "assistant", "Hi!")]


def features(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if count[run] > 1:
            covered.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_features_match_plain_python(spark, sf01, odd):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for df in (odd, docs):
        got = quality_rules.judge(df, df.select("doc_id").limit(0)).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
        want = Counter((r.doc_id, *features(r.text)) for r in df.select("doc_id", "text").collect())
        rows = got.collect()
        assert Counter(tuple(r)[:-1] for r in rows) == want
        assert all(r.kept == (not r.base_failed) for r in rows)  # no labels, no further rules


def test_cutoffs_reject_few_good_documents(spark):
    # Symbols: 0.1 % of the good documents have a share of 0.3, all have 0.001.
    rows = [("en", 30.0 if i % 1000 == 0 else 0.1, 0, 0, 100, 20, 400) for i in range(20000)] + [("de", 0.1, 0, 0, 100, 20, 400)]
    good = spark.createDataFrame([(r[0], *map(float, r[1:])) for r in rows],
                                 "stratum string, n_symbols double, n_repeat_words double, n_dup_lines double, "
                                 "word_chars double, n_lines double, n_words double")
    cutoffs = quality_rules.choose_cutoffs(good, risk=0.02, error=0.05)
    assert cutoffs["en"]["symbols"] == 0.01 and "de" not in cutoffs
    strict = quality_rules.choose_cutoffs(good, risk=0.002, error=0.05)
    assert strict["en"]["symbols"] == 0.3
    assert quality_rules.few_rejected(0, 10, 0.5) == pytest.approx(0.5 ** 10)


def test_a_few_hundred_labels_switch_rules_on(spark):
    prose = "the quick brown fox jumps over one lazy dog and then some {}"
    rows = [(i, prose.format(i), "abcd"[i % 4]) for i in range(1200)]
    rows += [(2000 + i, prose.format(f"{i} ### $$$ ||| %%%"), "abcd"[i % 4]) for i in range(40)] + [(3000, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, docs.where("doc_id < 1200").select("doc_id")).collect()}
    assert {i for i, k in kept.items() if k} == set(range(1200))


def test_a_refused_rule_leaves_the_others_in_use(spark):
    # All good documents have a tenth of symbols, and none repeats a line.
    good = spark.range(1500).selectExpr("'en' stratum", "10D n_symbols", "0D n_repeat_words", "0D n_dup_lines",
                                        "100D word_chars", "20D n_lines", "20D n_words")
    cutoffs = quality_rules.choose_cutoffs(good, risk=0.02, error=0.05)["en"]
    assert cutoffs == {"symbols": 0.1, "repeated words": 0.01, "repeated lines": 0.01, "long words": 0.05}
