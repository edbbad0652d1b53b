"""Collocations: phrases of two or three words that keep together.

A phrase can only be frequent if its parts are, so each length is looked for among
the extensions of the shorter ones that proved frequent.  These searches tell
phrases apart by 64-bit hashes.  Those that may be reported are then counted by
their text: a double-array trie of them goes to every task, which moves a state
along from each word of a text, all of them at once, a byte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.tables import written
from almanac.llm.tries import Trie, build_trie
from almanac.llm.words import _LOWER, LONG_WORD, _bytes_of, mixed, text_chunks, windows
from almanac.session import ship_package
from almanac.sources.tables import read_table

LEAST = 10  # occurrences of a candidate
COVERED = 50  # percent of a phrase's occurrences that a longer one has to hold to replace it
TOP = 2000  # phrases reported of each language
FILTER_BITS = 27  # the filter of frequent pairs has 2 to this power bits
TRIE_PHRASES = 400_000  # phrases in one trie
CHUNK = 1 << 20  # bytes of text counted at once: their arrays take over ten times as much memory
UNKNOWN = "und"

_SPACE, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[9, 32]] = True
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_OUTSIDE = _SPACE | _BREAK


class Words:
    """The words of many texts on end, A to Z in lower case.

    `data` has a space after each word, or a line break where its piece of text
    ends.  `starts` is where words begin, and `first` the first word of each text.
    """

    def __init__(self, texts: pa.Array):
        data, first = _bytes_of(pc.binary_join_element_wise("\n", texts.fill_null(""), ""))
        inside = np.append(~_OUTSIDE[data], False)
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # texts begin with a break, so words start at even places
        starts, ends = edge[::2], edge[1::2]
        broken = np.append(np.cumsum(_BREAK[data], dtype=np.int32)[starts], -1)
        self.joined = broken[1:] == broken[:-1]
        self.first = np.searchsorted(starts, first)
        inside[ends] = True
        self.data = _LOWER[np.append(data, np.uint8(10))[inside]]
        self.length = ends - starts
        after = np.cumsum(self.length + 1)
        self.starts = after - self.length - 1
        self.data[after - 1] = np.where(self.joined, 32, 10)

    def hashes(self, salts: np.ndarray) -> np.ndarray:
        """A hash for each word, mixed with the salt of its text."""
        hashes = np.repeat(salts, np.diff(self.first))
        at, k = np.flatnonzero(self.length <= LONG_WORD), 0
        while len(at):
            hashes[at] = (hashes[at] ^ self.data[self.starts[at] + k]) * np.uint64(0x100000001B3)
            k += 1
            at = at[self.length[at] > k]
        for i in np.flatnonzero(self.length > LONG_WORD):
            hashes[i] ^= np.uint64(xxhash.xxh64_intdigest(self.data[self.starts[i]:self.starts[i] + self.length[i]].tobytes()))
        return mixed(hashes)


def _hashed(chunk: pa.RecordBatch) -> tuple[Words, np.ndarray, pa.Array]:
    """A chunk's words, their hashes, which differ by language, and each word's language."""
    words, langs = Words(chunk.column("text")), chunk.column("lang").dictionary_encode()
    salts = np.array([xxhash.xxh64_intdigest(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)
    of_text = langs.indices.to_numpy(zero_copy_only=False)
    return words, words.hashes(salts[of_text]), pa.DictionaryArray.from_arrays(
        np.repeat(of_text, np.diff(words.first)), langs.dictionary)


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, and how often it occurs."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
    return order[new], np.diff(np.append(new, len(keys)))


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their language and text, and pairs by hash alone."""
    names = ["lang", "word", "key", "n"]
    for chunk in text_chunks(batches, "text", CHUNK):
        words, hashes, lang = _hashed(chunk)
        at, n = _tally(hashes)
        text = np.where(words.data == 10, np.uint8(32), words.data)
        every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(hashes), [
            None, pa.py_buffer(np.append(words.starts, len(text))), pa.py_buffer(text)])
        yield pa.RecordBatch.from_arrays([lang.take(pa.array(at)).cast(pa.string()), every.take(pa.array(at)).cast(pa.string()),
                                          pa.array(hashes[at].view(np.int64)), pa.array(n)], names)
        pairs, n = np.unique(windows(hashes, 2)[words.joined[:-1]], return_counts=True)
        nothing = pa.nulls(len(pairs), pa.string())
        yield pa.RecordBatch.from_arrays([nothing, nothing, pa.array(pairs.view(np.int64)), pa.array(n)], names)


def _count_long(bits: np.ndarray):
    """Frequent pairs, and triples made of two of them, by their words' hashes."""
    def frequent(keys: np.ndarray) -> np.ndarray:
        return bits[(keys >> np.uint64(70 - FILTER_BITS)).astype(np.int64)] >> (keys & np.uint64(63)) & np.uint64(1) > 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text", CHUNK):
            words, hashes, lang = _hashed(chunk)
            pairs = windows(hashes, 2)
            known = words.joined[:-1] & frequent(pairs)
            triples = np.flatnonzero(known[1:] & known[:-1])
            for size, where, keys in ((2, np.flatnonzero(known), pairs), (3, triples, windows(hashes, 3))):
                at, n = _tally(keys[where])
                at = where[at]
                parts = [pa.array(hashes[at + k].view(np.int64)) for k in range(size)]
                yield pa.RecordBatch.from_arrays([lang.take(pa.array(at)).cast(pa.string()), *parts,
                                                  *[pa.nulls(len(at), pa.int64())] * (3 - size), pa.array(n)],
                                                 ["lang", "one", "two", "three", "n"])

    return count


def _count_phrases(trie: Trie):
    """Occurrences of each phrase of the trie; a phrase has its language and a line break before it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, roots = np.zeros(trie.size + 1, np.int64), {}
        for chunk in text_chunks(batches, "text", CHUNK):
            words = Words(chunk.column("text"))
            langs = chunk.column("lang").to_pylist()
            for lang in set(langs) - roots.keys():
                roots[lang] = trie.walk(lang.encode() + b"\n")
            states = np.repeat(np.array([roots[x] for x in langs], np.int64), np.diff(words.first))
            at = words.starts[states >= 0]
            states = states[states >= 0]
            while len(at):
                symbols = words.data[at]
                ended = (symbols == 32) | (symbols == 10)
                counts += np.bincount(trie.accept[states[ended]], minlength=len(counts))
                to, found = trie.step(states, symbols)
                states, at = to[found], at[found] + 1
        seen = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["number", "n"])

    return count


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each key; its size does not depend on their number."""
    place = F.shiftrightunsigned("key", 70 - FILTER_BITS).alias("place")
    found = keys.groupBy(place).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63L as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down, without any loss before."""
    wide = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[0]), wide[1] * wide[2])


def _weakest_cut(df: DataFrame) -> DataFrame:
    """Add `l`, `r` and `score` of the lowest-scoring of the cuts (`l1`, `r1`) and (`l2`, `r2`)."""
    cut = F.least(*(F.when(F.col(f"l{k}").isNotNull(), F.struct(cohesion(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"),
                                                              F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                                                              F.col(f"r{k}").alias("r"))) for k in (1, 2)))
    return df.withColumn("cut", cut).select("*", "cut.l", "cut.r", "cut.score").drop("cut", "l1", "r1", "l2", "r2")


def _ranked(df: DataFrame, top: int) -> DataFrame:
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return df.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)


def _likely(short: DataFrame, long: DataFrame, least: int, covered: int, top: int) -> DataFrame:
    """Language and text of the phrases to report, as far as hashes can tell."""
    def word(name: str, key: str) -> DataFrame:
        return short.select("lang", F.col("key").alias(key), F.col("n").alias(f"n_{name}"), F.col("word").alias(name))

    pairs = long.where("three is null").select("lang", "one", "two", F.col("n").alias("a"))
    triples = long.where("three is not null").withColumnRenamed("n", "a")
    longer = triples.select("lang", "one", "two", "a").union(triples.select("lang", "two", "three", "a"))
    longer = longer.groupBy("lang", "one", "two").agg(F.max("a").alias("most"))
    spelled = (pairs.join(word("w1", "one"), ["lang", "one"]).join(word("w2", "two"), ["lang", "two"]))
    two = (spelled.join(longer, ["lang", "one", "two"], "left")
           .where(f"most is null or 100 * most < {covered} * a")
           .select("lang", F.concat("w1", "w2").alias("phrase"), "a", F.col("n_w1").alias("l1"), F.col("n_w2").alias("r1"),
                   F.lit(None).cast("long").alias("l2"), F.lit(None).cast("long").alias("r2")))
    head = spelled.select("lang", "one", "two", F.concat("w1", "w2").alias("head"), F.col("a").alias("n_head"), "n_w1")
    tail = pairs.select("lang", F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("n_tail"))
    three = (triples.join(head, ["lang", "one", "two"]).join(tail, ["lang", "two", "three"])
             .join(word("w3", "three"), ["lang", "three"])
             .select("lang", F.concat("head", "w3").alias("phrase"), "a", F.col("n_w1").alias("l1"), F.col("n_tail").alias("r1"),
                     F.col("n_head").alias("l2"), F.col("n_w3").alias("r2")))
    return _ranked(_weakest_cut(two.union(three)), top).select("lang", F.rtrim("phrase").alias("phrase"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST,
                 covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language by how much their words keep together.

    Words are runs without space or tab; they and phrases end at line breaks and at
    any of `.,;:!?`, and A to Z count as lower case.  Returns `lang`, `rank` from 1,
    `phrase`, its occurrences `a`, those of its parts `l` and `r` at the weakest cut,
    the language's number of words `n`, and `score`, see `cohesion`.

    A phrase occurs at least `least` times.  It is left out if a longer candidate
    holds `covered` percent of its occurrences.  Equal scores are ordered by `a` and
    then by phrase.  A null language is `und`; null texts have no words, and repeated
    rows count again.  An empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    counted = (texts.mapInArrow(_count_short, "lang string, word string, key long, n long")
               .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))
    short = written(counted.withColumn("rare", F.col("n") < least)
                    .groupBy("lang", F.when(~F.col("rare"), F.col("word")).alias("word"),
                             F.when(~F.col("rare"), F.col("key")).alias("key"))
                    .agg(F.sum("n").alias("n")), "short-phrases")
    sizes = short.where("lang is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    bits = spark.sparkContext.broadcast(_filter_of(short.where("lang is null and key is not null").select("key")))
    long = written(texts.mapInArrow(lambda batches: _count_long(bits.value)(batches),
                                    "lang string, one long, two long, three long, n long")
                   .groupBy("lang", "one", "two", "three").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "long-phrases")
    frequent = short.where("lang is not null and key is not null")
    likely = _likely(frequent, long, least, covered, top).toArrow().to_pylist()
    parts = set()  # at most five for each phrase reported
    for row in likely:
        words = row["phrase"].split(" ")
        parts |= {(row["lang"], " ".join(words[i:j])) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
    parts = sorted(parts)
    counts = {}
    for k in range(0, len(parts), TRIE_PHRASES):
        group = parts[k:k + TRIE_PHRASES]
        trie = spark.sparkContext.broadcast(build_trie([f"{lang}\n{phrase}".encode() for lang, phrase in group]))
        found = (texts.mapInArrow(lambda batches, trie=trie: _count_phrases(trie.value)(batches), "number long, n long")
                 .groupBy("number").agg(F.sum("n").alias("n")).toArrow())
        counts |= {group[i]: n for i, n in zip(*(c.to_pylist() for c in found.columns))}
    rows = []
    for row in likely:
        lang, words = row["lang"], row["phrase"].split(" ")
        cuts = [counts.get((lang, " ".join(part))) for k in (1, 2) for part in (words[:k], words[k:])]
        rows.append((lang, row["phrase"], counts.get((lang, row["phrase"])), *cuts[:2], *(cuts[2:] if len(words) > 2 else (None, None))))
    exact = spark.createDataFrame(rows, "lang string, phrase string, a long, l1 long, r1 long, l2 long, r2 long")
    return (_ranked(_weakest_cut(exact.where(F.col("a") >= least)), top).join(F.broadcast(sizes), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark, root: str) -> DataFrame:
    """The phrases of each language whose words keep together most, over all documents."""
    return collocations(read_table(spark, root, "documents"))
