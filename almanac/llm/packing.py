"""Packing of documents into training sequences of fixed length.

Documents become token ids.  Those longer than a sequence are cut; everything
else stays whole, so filling sequences is a bin packing problem.  A grouping
genetic algorithm solves it: a child takes over whole well-filled sequences of one
parent, drops what it then holds twice, and puts documents that lost their place
wherever they fit best.  Pieces are dealt out to blocks; each block evolves on
several islands, Spark tasks that pass their best solution on to the next one.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.tables import written
from almanac.llm.words import _bytes_of, text_chunks
from almanac.session import ship_package
from almanac.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
BLOCK = 16_384  # pieces packed together
ISLANDS, ROUNDS = 2, 2
POPULATION, GENERATIONS = 4, 6
MOST_TASKS = 10_000
KNOWN_PARTS = 1_000_000

LETTER, NUMBER, SPACE, RECENT = 1, 2, 3, 4  # kinds of characters; all others are 0


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character; tokenizers may not know the recent letters and numbers yet."""
    every, kinds = "".join(map(chr, range(0x110000))), np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    known = np.flatnonzero((kinds == LETTER) | (kinds == NUMBER))
    kinds[[i for i in known.tolist() if unicodedata.category(every[i]) == "Cn"]] = RECENT
    return kinds


def part_starts(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts begin that byte-level BPE never merges across, and where recent characters stand.

    `data` has the UTF-8 bytes of texts on end, `first` the start of each text and
    the end.  A part is a run of letters, numbers, spaces or other characters.  A
    blank before a run belongs to it, any other last space is a part of its own,
    and so are endings such as 's and 'll.
    """
    kind, far = _kinds()[data], data >= 128
    codes = np.frombuffer(data[far].tobytes().decode().encode("utf-32-le"), "<u4")
    kind[far] = np.repeat(_kinds()[codes], 2 + (codes > 0x7FF) + (codes > 0xFFFF))
    edge = np.zeros(len(data) + 3, bool)
    edge[first] = True
    begins = edge[:len(data) + 1].copy()
    begins[1:-1] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    after = after[~edge[after]]
    last = after - 1
    for _ in range(2):  # back to the first byte of a space beyond ASCII
        last -= data[last] & 0xC0 == 0x80
    begins[last] = True
    begins[after] = data[last] != 32
    mark = np.flatnonzero(begins[:-1] & (data == 39))
    one, two = (np.append(data, np.zeros(2, np.uint8))[mark + k] for k in (1, 2))
    short = np.isin(one, list(b"stmd")) & ~edge[mark + 1]
    long = np.isin(one.astype(int) << 8 | two, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")]) & ~edge[mark + 1] & ~edge[mark + 2]
    begins[mark[short | long] + 1] = False
    begins[np.append(mark[short] + 2, mark[long] + 3)] = True
    return np.flatnonzero(begins[:-1]), np.flatnonzero(kind == RECENT)


class Encoder:
    """Token ids of texts from a byte-level BPE tokenizer file.

    Each part's ids are looked up once: the tokenizer's model merges its bytes,
    which it wants spelled as letters.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = self.ids = pa.array([], pa.large_binary())  # known parts, and the ids of each
        # Visible Latin-1 characters spell themselves; other bytes have the letters after them, in order.
        letters = sorted(map(ord, ByteLevel.alphabet()))
        self.letters = np.zeros(256, "<u2")
        self.letters[[*(x for x in letters if x < 256), *sorted(set(range(256)).difference(letters))]] = letters

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        data, first = _bytes_of(pa.array(texts, pa.large_string()))
        starts, recent = part_starts(data, first)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        _, ends, ids = self._ids_of(parts.dictionary).take(parts.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(starts, first)].tolist() if len(starts) else [0] * len(first)
        out = [ids[a:b].to_pybytes() if b > a else b"" for a, b in pairwise(ends)]
        whole = {k for k, text in enumerate(texts) if any(s in text for s in self.special)}
        for k in whole.union((np.searchsorted(first, recent, "right") - 1).tolist()):
            out[k] = np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, "<u4").tobytes()
        return out

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        """The ids of different parts; those not seen before are looked up."""
        place = pc.index_in(parts, self.parts).fill_null(-1).to_numpy()
        new = place < 0
        if len(self.parts) + new.sum() > KNOWN_PARTS:
            self.parts, self.ids = parts, self._merged(parts)
            return self.ids
        found = parts.filter(pa.array(new))
        place = np.where(new, len(self.parts) + np.cumsum(new) - 1, place)
        self.parts, self.ids = pa.concat_arrays([self.parts, found]), pa.concat_arrays([self.ids, self._merged(found)])
        return self.ids.take(pa.array(place))

    def _merged(self, parts: pa.Array) -> pa.Array:
        parts = parts.to_pylist()
        spelled = self.letters[np.frombuffer(b"".join(parts), np.uint8)].tobytes().decode("utf-16-le")
        merge, ids, ends = self.tokenizer.model.tokenize, array("I"), [0]
        for a, b in pairwise(accumulate(map(len, parts), initial=0)):
            ids.extend([token.id for token in merge(spelled[a:b])])
            ends.append(4 * len(ids))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(parts), [
            None, pa.py_buffer(np.array(ends, np.int64)), pa.py_buffer(np.array(ids, "<u4"))])


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """The worker's encoder: what one task has looked up serves the next."""
    return Encoder(path)


def _tokenise(path: str, capacity: int, end_id: int, with_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
        for chunk in text_chunks(batches, "text"):
            row, piece, start, length, crc, held = [], [], [], [], [], []
            texts = chunk.column("text").fill_null("").to_pylist()
            for k, ids in enumerate(encoder.encode(texts)):
                ids += end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1  # all pieces but the first are full
                cuts = [0, *range(first, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    part = ids[4 * a:4 * b]
                    row.append(k)
                    piece.append(i)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(part))
                    held.append(part if with_ids else None)
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [chunk.column("row").take(at), chunk.column("id").take(at), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 pa.array(held, pa.binary())],
                ["row", "id", "piece", "start", "length", "ids_crc32", "ids"])

    return pieces


def best_fit(sizes: np.ndarray, items: list[int], room: list[tuple[int, int]], bins: list[list[int]],
             capacity: int) -> None:
    """Put items, largest first, into the fullest bins that still take them.

    `room` lists free space and number of each bin with any, in order.
    """
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = int(sizes[item])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
            bins[number].append(item)
        else:
            free, number = capacity, len(bins)
            bins.append([item])
        if free > size:
            insort(room, (free - size, number))


def _fill(sizes: np.ndarray, bins: list[list[int]]) -> np.ndarray:
    items = np.fromiter(chain.from_iterable(bins), np.int64)
    return np.add.reduceat(sizes[items], np.cumsum([0, *map(len, bins[:-1])]))


def fitness(sizes: np.ndarray, bins: list[list[int]]) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones beside emptier ones."""
    return -len(bins), float((_fill(sizes, bins).astype(float) ** 2).sum())


def crossover(sizes: np.ndarray, one: list[list[int]], other: list[list[int]], capacity: int,
              rng: np.random.Generator) -> list[list[int]]:
    """`one` with a share of the well-filled bins of `other` put in whole."""
    fill = _fill(sizes, other)
    full = np.flatnonzero(fill >= np.quantile(fill, 0.3))
    taken = [other[k] for k in full[rng.random(len(full)) < rng.uniform(0.2, 0.8)]]
    placed = {i for b in taken for i in b}
    kept, homeless = [], []
    own = _fill(sizes, one)
    loose = rng.random(len(one)) < 0.05
    for k, b in enumerate(one):
        rest = [i for i in b if i not in placed]
        if len(rest) == len(b) and (own[k] == capacity or not loose[k]):
            kept.append(b)
        else:  # it held documents twice: the others look for a better place
            homeless += rest
    bins = [list(b) for b in [*taken, *kept]]
    fills = _fill(sizes, bins) if bins else []
    room = sorted((int(capacity - f), k) for k, f in enumerate(fills) if f < capacity)
    best_fit(sizes, homeless, room, bins, capacity)
    return bins


def evolve(sizes: np.ndarray, capacity: int, seed: list[int], guests: list[list[list[int]]] = ()) -> list[list[int]]:
    """The best packing found, as lists of items per bin; `guests` are known packings."""
    rng = np.random.default_rng(seed)
    fewest = ceil(sizes.sum() / capacity)
    people = [list(g) for g in guests]
    while len(people) < POPULATION:
        bins: list[list[int]] = []
        # The first is plain best-fit; later ones begin with bins of random documents.
        items = rng.permutation(len(sizes)).tolist()
        early = 0 if not people else len(items) // 10
        room: list[tuple[int, int]] = []
        for k in range(0, early, 64):
            best_fit(sizes, items[k:min(k + 64, early)], room, bins, capacity)
        best_fit(sizes, items[early:], room, bins, capacity)
        people.append(bins)
        if len(bins) == fewest:
            return bins
    for _ in range(GENERATIONS):
        people.sort(key=lambda p: fitness(sizes, p), reverse=True)
        if len(people[0]) == fewest:
            break
        half = people[:max(2, POPULATION // 2)]
        pairs = [rng.choice(len(half), 2, replace=False) for _ in range(POPULATION - len(half) + 1)]
        people = half[:POPULATION - 1] + [crossover(sizes, half[a], half[b], capacity, rng) for a, b in pairs]
    return max(people, key=lambda p: fitness(sizes, p))


def _island(capacity: int, round_number: int):
    """One island's turn: rows come with the bins of its own and its neighbour's best."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("uid")
        sizes = table.column("length").to_numpy()
        guests = []
        for name in ("own", "neighbour") if round_number else ():
            bins = table.column(name).to_numpy()
            order = np.argsort(bins, kind="stable")
            cuts = np.flatnonzero(np.diff(bins[order])) + 1
            guests.append([b.tolist() for b in np.split(order, cuts)])
        block, island = table.column("block")[0].as_py(), table.column("island")[0].as_py()
        best = evolve(sizes, capacity, [block, island, round_number], guests)
        bins = np.empty(len(sizes), np.int64)
        for k, b in enumerate(best):
            bins[b] = k
        return pa.table({"block": table.column("block"), "island": table.column("island"), "uid": table.column("uid"),
                         "length": table.column("length"), "bin": bins, "bins": np.full(len(sizes), len(best))})

    return run


SOLUTION = "block long, island int, uid long, length long, bin long, bins long"


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces (uid, length) into few bins of `capacity`: uid and `block`, `bin`.

    Bins are numbered within a block.
    """
    blocks = ceil(pieces.count() / BLOCK) or 1
    dealt = (pieces.select("uid", "length", F.pmod(F.xxhash64("uid"), F.lit(blocks)).alias("block"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
             # Few bytes but much work: adaptive execution would put all islands into one task.
             .repartition(min(blocks * ISLANDS, MOST_TASKS), "block", "island"))
    best = written(dealt.groupBy("block", "island").applyInArrow(_island(capacity, 0), SOLUTION), "islands")
    for round_number in range(1, ROUNDS):
        # The best solution of each island also goes to the next one.
        moved = best.select("block", "uid", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bin").alias("neighbour"))
        meeting = best.withColumnRenamed("bin", "own").join(moved, ["block", "island", "uid"])
        best = written(meeting.groupBy("block", "island").applyInArrow(_island(capacity, round_number), SOLUTION), "islands")
    winner = best.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("w")).select("block", "w.island")
    return best.join(winner, ["block", "island"]).select("uid", "block", "bin")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Place the token ids of every row of `docs` in sequences of at most `capacity`.

    A document's ids end with `end_id`.  Only a document longer than a sequence is
    cut; its first piece may be shorter than the others.  A null text is empty, and
    repeated rows are packed each.  Returns a row per piece: id, `piece` (from 0),
    `start` (ids of the document before it), `length`, `ids_crc32`, `sequence_id`
    and `offset` in the sequence; `with_ids` adds the `ids`, as little-endian
    unsigned 32-bit numbers.  `tokenizer` is a byte-level BPE file, by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = written(rows.mapInArrow(
        _tokenise(path, capacity, end_id, with_ids),
        f"row long, id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
        .withColumn("uid", F.monotonically_increasing_id()), "pieces")
    # Full pieces have a sequence to themselves; the numbers of others are negative.
    full = (F.col("length") == capacity)
    placed = pack_pieces(pieces.where(~full).select("uid", "length"), capacity)
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("uid").rowsBetween(Window.unboundedPreceding, -1))
    shared = (pieces.where(~full).select("uid", "length").join(placed, "uid")
              .withColumn("sequence_id", -1 - (F.col("block") * BLOCK * 2 + F.col("bin")))
              .select("uid", "sequence_id", F.coalesce(before, F.lit(0)).alias("offset")))
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
               *(["ids"] if with_ids else [])]
    return (pieces.where(~full).join(shared, "uid").select(columns)
            .union(pieces.where(full).withColumn("sequence_id", F.col("uid")).withColumn("offset", F.lit(0).cast("long"))
                   .select(columns)))


def packed_documents(spark, root: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def pack_corpus(spark, docs: DataFrame, root: str) -> DataFrame:
    """The sequences' pieces, with their token ids."""
    return pack_documents(docs, with_ids=True)
