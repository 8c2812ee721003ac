"""A word lexicon as a minimal acyclic transducer in a file that is memory-mapped where it is used.

Words share their beginnings and, through equal states, their endings. Every edge carries how many words it
skips. The sum along a word's path is the word's number, which finds its token ids in one shared array.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np


class _Builder:
    """States of a growing automaton; those that no further word can change are merged with equal ones."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[int, int]]] = [[]]
        self.final = [False]
        self.known: dict[tuple, int] = {}
        self.path = [0]
        self.last = b""

    def _settle(self, depth: int) -> None:
        """Merge the states of the last word beyond ``depth`` with equal known ones, the end first."""
        while len(self.path) > depth + 1:
            state = self.path.pop()
            same = self.known.setdefault((self.final[state], *self.edges[state]), state)
            label, _ = self.edges[self.path[-1]][-1]
            self.edges[self.path[-1]][-1] = (label, same)

    def add(self, word: bytes) -> None:
        shared = next((i for i, (a, b) in enumerate(zip(word, self.last)) if a != b), min(len(word), len(self.last)))
        self._settle(shared)
        for label in word[shared:]:
            self.edges.append([])
            self.final.append(False)
            self.edges[self.path[-1]].append((label, len(self.final) - 1))
            self.path.append(len(self.final) - 1)
        self.final[self.path[-1]] = True
        self.last = word


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]], path: str) -> int:
    """Write the lexicon of ``(word, token ids)`` pairs to ``path`` and return its number of states."""
    pairs = sorted(dict(entries).items())
    builder = _Builder()
    for word, _ in pairs:
        builder.add(word)
    builder._settle(0)
    order, place, stack = [], {}, [0]
    while stack:
        state = stack.pop()
        if state not in place:
            place[state] = len(order)
            order.append(state)
            stack.extend(t for _, t in builder.edges[state])
    words_below: dict[int, int] = {}

    def count(start: int) -> int:
        todo = [start]
        while todo:
            state = todo[-1]
            missing = [t for _, t in builder.edges[state] if t not in words_below]
            if missing:
                todo.extend(missing)
            else:
                words_below[state] = builder.final[state] + sum(words_below[t] for _, t in builder.edges[state])
                todo.pop()
        return words_below[start]

    count(0)
    first, labels, targets, skips = [0], bytearray(), [], []
    for state in order:
        skipped = int(builder.final[state])
        for label, target in builder.edges[state]:
            labels.append(label)
            targets.append(place[target])
            skips.append(skipped)
            skipped += words_below[target]
        first.append(len(labels))
    ends = np.cumsum([0, *(len(ids) for _, ids in pairs)])
    parts = [first, [int(builder.final[s]) for s in order], targets, skips, ends, [i for _, ids in pairs for i in ids]]
    with open(path, "wb") as out:
        out.write(np.array([len(p) for p in parts], "<u4").tobytes())
        for part in parts:
            out.write(np.asarray(part, "<u4").tobytes())
        out.write(bytes(labels))
    return len(order)


class Lexicon:
    """Looks words up in a compiled lexicon file without loading it."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            self._data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        at, parts = 24, []
        for size in np.frombuffer(self._data, "<u4", 6).tolist():
            parts.append(np.frombuffer(self._data, "<u4", size, at))
            at += 4 * size
        first, self._final, self._target, self._skip, self._end, _ = parts
        self._ids_at = at - 4 * len(parts[-1])
        labels = np.frombuffer(self._data, np.uint8, len(self._target), at)
        # Edges are in order of state and label, so a sorted search finds them.
        self._edges = np.repeat(np.arange(len(self._final)), np.diff(first)) * 256 + labels

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's token ids as packed 32-bit numbers, or None; all words are walked together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(sizes) - sizes
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        walking, depth = np.flatnonzero(sizes), 0
        lost = np.zeros(len(words), bool)
        while len(walking):
            key = state[walking] * 256 + text[begins[walking] + depth]
            edge = np.searchsorted(self._edges, key)
            there = edge < len(self._edges)
            there[there] = self._edges[edge[there]] == key[there]
            lost[walking[~there]] = True
            walking, edge, depth = walking[there], edge[there], depth + 1
            number[walking] += self._skip[edge]
            state[walking] = self._target[edge]
            walking = walking[sizes[walking] > depth]
        known = ~lost & (self._final[state] == 1)
        number = np.where(known, number, 0)
        last = len(self._end) - 1
        a, b = (self._ids_at + 4 * self._end[np.minimum(number + i, last)].astype(np.int64) for i in (0, 1))
        return [self._data[i:j] if k else None for i, j, k in zip(a.tolist(), b.tolist(), known.tolist())]
