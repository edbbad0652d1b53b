"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to `ORDER` bytes long, says how
often each byte followed.  A text is coded with each tree: where a context never
saw the next byte, an escape is paid for and a shorter context asked.  The trees
stay as they were learned, so a code length is a plain sum over the text's bytes,
and the language that needs the fewest bits is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.words import _bytes_of, text_chunks
from almanac.session import ship_package
from almanac.sources.tables import read_table

ORDER = 4  # longest context in bytes
NODES = 150_000  # tree nodes kept of a language, those seen most often
UNKNOWN = "und"
SLOTS = 1 << 20
BLOCK = 1 << 21  # numbers held at once while adding up code lengths


def _runs(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the `order` bytes before it, as one number, and each text's first.

    A text begins as if after line breaks, so all its bytes have a whole context.
    """
    data, first = _bytes_of(pc.binary_join_element_wise("\n" * order, texts.fill_null(""), ""))
    runs = np.zeros(len(data), np.uint64)
    for back in range(order, -1, -1):
        runs[order:] = runs[order:] << np.uint64(8) | data[order - back:len(data) - back]
    inside = np.ones(len(data), bool)
    for k in range(order):
        inside[first[:-1] + k] = False
    return runs[inside], first - order * np.arange(len(first))


def _count_runs(order: int):
    """Runs of bytes per language, counted in slices of text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            runs, first = _runs(chunk.column("text"), order)
            langs = chunk.column("lang").dictionary_encode()
            of_text = langs.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            keys, n = np.unique(runs | np.repeat(of_text, np.diff(first)) << np.uint64(8 * order + 8), return_counts=True)
            lang = pa.DictionaryArray.from_arrays((keys >> np.uint64(8 * order + 8)).astype(np.int32), langs.dictionary)
            run = (keys & np.uint64((1 << 8 * order + 8) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([lang.cast(pa.string()), pa.array(run), pa.array(n)], ["lang", "run", "n"])

    return count


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


@dataclass
class LanguageModel:
    """The trees of all languages in one table, in the order of their keys.

    A key is a run of bytes behind a one, so runs of all lengths are told apart.
    `code` holds the bits of a run's last byte after those before it, `escape`
    those for leaving the run as a context; there is a column for each language.
    The last row stands for runs no tree has: leaving them is free.
    """

    languages: list[str]
    order: int
    keys: np.ndarray
    code: np.ndarray
    escape: np.ndarray

    def __post_init__(self):
        """Chain the keys of equal hash: far faster for random keys than a search by halves."""
        slots = _slots(self.keys)
        order = np.argsort(slots, kind="stable")
        self.head = np.full(SLOTS, len(self.keys), np.int32)
        self.head[slots[order][::-1]] = order[::-1]
        self.next = np.full(len(self.keys) + 1, len(self.keys), np.int32)
        same = slots[order][1:] == slots[order][:-1]
        self.next[order[:-1][same]] = order[1:][same]
        self.known = np.append(self.keys, np.uint64(0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key; the last row if no tree has it."""
        at = self.head[_slots(keys)]
        left = np.flatnonzero(self.known[at] != keys)
        while len(left):
            at[left] = self.next[at[left]]
            left = left[(at[left] < len(self.keys)) & (self.known[at[left]] != keys[left])]
        return at

    def bits(self, runs: np.ndarray, longest: int) -> np.ndarray:
        """Bits of each run's last byte, by language; the run has `longest` bytes."""
        if longest == 0:
            return np.full((len(runs), len(self.languages)), 8, np.float32)
        mark, mask = np.uint64(1 << 8 * longest), np.uint64((1 << 8 * longest) - 1)
        at = self.find(runs & mask | mark)
        bits = self.code[at]
        new = np.flatnonzero(at == len(self.keys))
        if len(new):
            context = (runs[new] & mask) >> np.uint64(8) | np.uint64(1 << 8 * (longest - 1))
            bits[new] = self.escape[self.find(context)] + self.bits(runs[new], longest - 1)
        return bits

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each whole text, by language."""
        runs, first = _runs(texts, self.order)
        total = np.zeros((len(texts), len(self.languages)))
        step = max(1, BLOCK // max(1, len(self.languages)))
        for a in range(0, len(runs), step):
            bits = self.bits(runs[a:a + step], self.order + 1)
            one, end = np.searchsorted(first, a, "right") - 1, np.searchsorted(first, a + len(bits), "left")
            cuts = np.clip(first[one:end] - a, 0, None)
            filled = np.flatnonzero(np.diff(np.append(cuts, len(bits))))  # empty texts have no bytes to add
            total[one + filled] += np.add.reduceat(bits, cuts[filled], axis=0, dtype=np.float64)
        return total


def build_model(languages: list[str], order: int, nodes: dict[str, np.ndarray]) -> LanguageModel:
    """Turn counts of tree nodes into bits.

    `nodes` has an entry per language and run: `language` (its index), `size` of the
    run, `run`, how often it was seen (`n`), and how often (`total`) and with how many
    different bytes (`kinds`) its context was followed.  A context sets `kinds` of its
    `total + kinds` shares aside for bytes it never saw, and what is not kept of it too.
    """
    marked = nodes["run"].astype(np.uint64) | np.uint64(1) << (8 * nodes["size"]).astype(np.uint64)
    keys = np.unique(np.append(marked, marked >> np.uint64(8)))  # some contexts, as those at a text's start, are no runs
    p = np.zeros((len(keys) + 1, len(languages)))
    p[np.searchsorted(keys, marked), nodes["language"]] = nodes["n"] / (nodes["total"] + nodes["kinds"])
    model = LanguageModel(languages, order, keys, np.zeros(p.shape, np.float32), np.zeros(p.shape, np.float32))
    size = np.searchsorted(np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64), keys, "right")
    runs = np.flatnonzero(size)
    parent = model.find(keys >> np.uint64(8))  # a run's context is the run without its last byte
    kept = np.zeros(p.shape)
    np.add.at(kept, parent[runs], p[runs])
    model.escape[:] = np.where(kept > 0, -np.log2(np.maximum(1 - kept, 1e-9)), 0)
    for k in range(1, order + 2):
        rows = np.flatnonzero(size == k)
        seen = p[rows] > 0
        longer = model.escape[parent[rows]] + model.bits(keys[rows], k - 1)
        model.code[rows] = np.where(seen, -np.log2(np.where(seen, p[rows], 1)), longer)
    return model


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", order: int = ORDER,
                  nodes: int = NODES) -> LanguageModel:
    """Learn a tree for each language that `docs` names, from all its texts.

    Rows without a language or text teach nothing.  Of each language at most
    `nodes` of the commonest tree nodes are kept, so the model holds up to `nodes`
    times the square of the number of languages; lower it for hundreds of them.
    """
    ship_package(docs.sparkSession)
    runs = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
            .mapInArrow(_count_runs(order), "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")))
    shorter = F.explode(F.array(*(F.struct(F.lit(k).alias("size"), F.expr(f"run & {(1 << 8 * k) - 1}L").alias("run"))
                                  for k in range(1, order + 2))))
    tree = (runs.select("lang", "n", shorter.alias("node")).groupBy("lang", "node.size", "node.run")
            .agg(F.sum("n").alias("n")))
    context = ["lang", "size", F.shiftright("run", 8).alias("context")]
    followed = tree.groupBy(*context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    common = Window.partitionBy("lang").orderBy(F.desc("n"), "size", "run")
    kept = (tree.withColumn("place", F.row_number().over(common)).where(F.col("place") <= nodes)
            .withColumn("context", F.shiftright("run", 8)).join(followed, ["lang", "size", "context"])
            .select("lang", "size", "run", "n", "total", "kinds").toArrow())
    names = kept.column("lang").combine_chunks().dictionary_encode() if kept.num_rows else pa.array([], pa.string()).dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    place = np.array([languages.index(x) for x in names.dictionary.to_pylist()], np.int64)
    table = {c: kept.column(c).to_numpy() for c in ("size", "run", "n", "total", "kinds")}
    return build_model(languages, order, table | {"language": place[names.indices.to_numpy()]})


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row its likeliest language.

    Returns the id, `lang_pred` and `score`, the share of that language if all are
    equally likely beforehand.  Texts that are null or have no letter are `und`
    with score 0, as are all where the model knows no language.  The whole text
    counts.  Of languages that need equally many bits, the first by name is taken.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[id_col]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNKNOWN])
        for chunk in text_chunks(batches, "text"):
            readable = chunk.column("readable").to_numpy(zero_copy_only=False) & bool(len(names) > 1)
            best, score = np.full(len(readable), len(names) - 1), np.zeros(len(readable))
            if readable.any():
                bits = shared.value.code_lengths(chunk.column("text"))[readable]
                best[readable] = bits.argmin(axis=1)
                score[readable] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([chunk.column("id"), names.take(pa.array(best)), pa.array(score)],
                                             ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("readable"))
            .mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))


def identified_documents(spark, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    What the other quarter, `held_out`, says of its language is never looked at.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
