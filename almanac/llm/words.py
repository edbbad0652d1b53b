"""Words of many texts at once, as 64-bit hashes, computed on their UTF-8 bytes.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
A to Z count as lower case.  Working on bytes keeps positions exact and costs a
few array operations for a whole batch instead of Python work for every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
LONG_WORD = 48

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(batches: Iterator[pa.RecordBatch], text: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most `most` bytes of text each, but one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes on end, and where each text begins (nulls are empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(first):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[first[0]:first[-1]], first - first[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the index of its first word.

    The second array has one entry more than there are texts.
    """
    (hashes,), first = stem_hashes(texts, ())
    return hashes, first


def stem_hashes(texts: pa.Array, stems: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Like `word_hashes`, with arrays before it for the words' first bytes.

    `stems` says how many bytes, in rising order.  A shorter word is its own stem;
    words of more than `LONG_WORD` bytes share one.
    """
    data, first = _bytes_of(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _IN_WORD[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[first] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    data = _LOWER[data]
    hashes = np.full(len(starts), 0xCBF29CE484222325, dtype=np.uint64)
    length = ends - starts
    at = np.flatnonzero(length <= LONG_WORD)
    k, found = 0, []
    while len(at):
        hashes[at] = (hashes[at] ^ data[starts[at] + k]) * np.uint64(0x100000001B3)
        k += 1
        at = at[length[at] > k]
        if k in stems:
            found.append(mixed(hashes))
    for i in np.flatnonzero(length > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    found += [mixed(hashes)] * (len(stems) - len(found))
    return [*found, mixed(hashes)], np.searchsorted(starts, first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words, by the run's first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return mixed(out)
