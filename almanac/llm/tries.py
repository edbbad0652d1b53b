"""Double-array tries: many phrases found at many places of a text at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trie:
    """From state s, byte c leads to `base[s] + c` if that slot's `check` is s.

    `accept` numbers the phrase that a state completes; other states have the
    number of phrases.  `start` is the state before any byte.
    """

    base: np.ndarray
    check: np.ndarray
    accept: np.ndarray
    start: int
    size: int

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and which of them exist."""
        to = self.base[states] + symbols
        return to, self.check[to] == states

    def walk(self, phrase: bytes) -> int:
        """The state after `phrase`, or -1 if no phrase begins with it."""
        state = np.array([self.start])
        for symbol in phrase:
            state, found = self.step(state, np.array([symbol]))
            if not found[0]:
                return -1
        return int(state[0])


def build_trie(phrases: list[bytes], seed: int = 0) -> Trie:
    """Place all phrases, a byte of each at a time.

    The states of a level draw places for their successors together; those whose
    successors all hit free slots stay, the others draw again in a larger table.
    """
    rng = np.random.default_rng(seed)
    ends = np.cumsum([len(p) for p in phrases], dtype=np.int64)
    text, starts = np.frombuffer(b"".join(phrases), np.uint8), np.append(0, ends[:-1]).astype(np.int64)
    base, check = np.zeros(1024, np.int32), np.full(1024, -1, np.int32)
    accept = np.full(1024, len(phrases), np.int32)
    check[0] = 0  # the start's own slot; no byte leads there, as places are drawn from 1 on
    state, here, depth = np.zeros(len(phrases), np.int64), np.arange(len(phrases)), 0
    while len(here):
        done = starts[here] + depth == ends[here]
        accept[state[here[done]]] = here[done]
        here = here[~done]
        edges, inverse = np.unique(state[here] << 8 | text[starts[here] + depth], return_inverse=True)
        parent, symbol, slot = edges >> 8, edges & 255, np.zeros(len(edges), np.int64)
        open_, tries = np.arange(len(edges)), 0
        while len(open_):
            if tries % 8 == 0 and (tries or (check >= 0).sum() + 2 * len(open_) > len(check) / 2):
                more = len(check) + 2 * len(open_)
                base, check, accept = (np.append(a, np.full(more, fill, np.int32))
                                       for a, fill in ((base, 0), (check, -1), (accept, len(phrases))))
            owners, which = np.unique(parent[open_], return_inverse=True)
            place = rng.integers(1, len(check) - 255, len(owners))
            want = place[which] + symbol[open_]
            lost = check[want] >= 0
            first = np.unique(want, return_index=True)[1]
            clash = np.ones(len(want), bool)
            clash[first] = False
            fits = np.bincount(which, lost | clash) == 0
            put = fits[which]
            slot[open_[put]] = want[put]
            check[want[put]] = parent[open_[put]]
            base[owners[fits]] = place[fits]
            open_, tries = open_[~put], tries + 1
        state[here] = slot[inverse]
        depth += 1
    return Trie(base, check, accept, 0, len(phrases))
