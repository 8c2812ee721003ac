"""Benchmark passages in documents, found by q-gram filtering and banded alignment.

A passage of m characters that was copied with at most k edits still shares m + 1 - q * (k + 1) of its q-grams
with its copy, all within k + 1 neighbouring diagonals (text position less passage position). So shared q-grams
are counted in bands of diagonals that overlap by half. Only bands that reach this bound are aligned.
Characters are the UTF-8 bytes of a text's letters and digits in lower case; case, white space and punctuation
don't count. Passages too short for this are found where their words stand in a text one after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.llm.arrow import small_batches, texts
from docmart.sources.store import TableStore

_DROPPED = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACED = bytes(32 if c in _DROPPED else c for c in range(256))
#: Shared q-grams whose places are looked at together.
_SHARED = 1 << 22
_FILTER_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass").translate(None, _DROPPED)


def spaced_words(text: str) -> str:
    """The words of a text in lower case, with a space before and after each."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()
    return f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """A hash of every q consecutive bytes."""
    wide, n = data.astype(np.uint64), max(0, len(data) - q + 1)
    h = np.zeros(n, np.uint64)
    for i in range(q):
        h = h * np.uint64(0x100000001B3) + wide[i:n + i]
    return h * _MIX


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of a block of passages, sorted, with the passage and place of each."""

    ids: list
    passages: list[bytes]
    q: int
    edits: np.ndarray
    grams: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, ids: list, passages: list[bytes], q: int, edit_share: float) -> "PassageIndex":
        each = [_grams(np.frombuffer(p, np.uint8), q) for p in passages]
        grams = np.concatenate(each)
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[grams >> np.uint64(64 - _FILTER_BITS)] = True
        edits = np.array([int(edit_share * len(p)) for p in passages], np.int64)
        return cls(ids, passages, q, edits, grams[order], np.repeat(np.arange(len(each)), [len(g) for g in each])[order],
                   np.concatenate([np.arange(len(g)) for g in each])[order], present)

    def needed(self) -> np.ndarray:
        """The fewest q-grams that each passage shares with a copy."""
        size = np.array([len(p) for p in self.passages])
        return np.maximum(1, size + 1 - self.q * (self.edits + 1))

    def bands(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Passage and first diagonal of every band of ``data`` that shares enough q-grams, a bounded part at a time."""
        h = _grams(data, self.q)
        at = np.flatnonzero(self.present[h >> np.uint64(64 - _FILTER_BITS)])
        # First by the q-grams that a passage shares at all, wherever they stand: an opening that many have is not enough.
        entry, _ = _expand(*(np.searchsorted(self.grams, np.unique(h[at]), side) for side in ("left", "right")))
        likely = np.bincount(self.passage[entry], minlength=len(self.passages)) >= self.needed()
        own = likely[self.passage]
        yield from self._bands(h[at], at, len(data), self.grams[own], self.passage[own], self.place[own])

    def _bands(self, h: np.ndarray, at: np.ndarray, n_data: int, grams: np.ndarray, passage: np.ndarray,
               place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for the passages of some q-grams. If these are found in too many places, half of them at a time."""
        width, longest = self.edits + 1, max(map(len, self.passages))
        low, high = (np.searchsorted(grams, h, side) for side in ("left", "right"))
        if (high - low).sum() > _SHARED:
            each = np.unique(passage)
            if len(each) > 1:
                for x in (passage < each[len(each) // 2], passage >= each[len(each) // 2]):
                    yield from self._bands(h, at, n_data, grams[x], passage[x], place[x])
                return
            # One passage that repeats itself so often is aligned everywhere.
            everywhere = np.arange(-longest, n_data, width[each[0]])
            yield np.repeat(each, len(everywhere)), everywhere
            return
        entry, n = _expand(low, high)
        passage = passage[entry]
        cell = (np.repeat(at, n) - place[entry] + longest) // width[passage]
        step = n_data + longest + 2
        cells, count = np.unique(passage * step + cell, return_counts=True)
        following = np.append(cells[1:] == cells[:-1] + 1, False)
        count = count + np.where(following, np.append(count[1:], 0), 0)
        passage, cell = cells // step, cells % step
        enough = count >= self.needed()[passage]
        yield passage[enough], (cell * width[passage] - longest)[enough]


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges from ``low`` up to ``high``, and the ranges' sizes."""
    n = high - low
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()), n


class ShortPassages:
    """Finds whole words in their order, for all short passages of a block at once."""

    def __init__(self, ids: list, passages: list[str]) -> None:
        self.ids, self.words = ids, [p.count(" ") - 1 for p in passages]
        at = defaultdict(list)
        for i, p in enumerate(passages):
            at[p].append(i)
        self._automaton = ahocorasick.Automaton()
        for p, same in at.items():
            self._automaton.add_word(p, same)
        self._automaton.make_automaton()

    def find(self, given: list[str]) -> list[tuple[int, int]]:
        """``(text, passage)`` for every passage that stands in a text."""
        return [(t, p) for t, text in enumerate(given) for p in sorted({p for _, same in self._automaton.iter(spaced_words(text)) for p in same})]


def edits_in_band(passage: np.ndarray, data: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The fewest edits that turn the passage into a stretch of ``data``, for each band of ``width`` diagonals.

    All bands of one passage are aligned together, one row of the alignment table at a time.
    """
    step = np.arange(width)
    cost = np.zeros((len(first), width), np.int64)
    at = first[:, None] + step[None, :]
    for i, c in enumerate(passage):
        change = cost + (data[at + i] != c)
        skip = np.concatenate((cost[:, 1:] + 1, np.full((len(first), 1), len(passage))), axis=1)
        cost = np.minimum.accumulate(np.minimum(change, skip) - step, axis=1) + step
    return cost.min(axis=1)


def matches(found_in: list[str], index: PassageIndex) -> list[tuple[int, int, int]]:
    """``(text, passage, edits)`` for every passage that stands in a text within its edit budget."""
    parts = [letters(t) for t in found_in]
    # Too many edits lie between two texts for a passage to reach from one into the next.
    gap = bytes(int(index.edits.max()) + 1)
    starts = np.cumsum([0, *(len(p) + len(gap) for p in parts)])
    data = np.frombuffer(gap.join(parts), np.uint8)
    if len(data) < index.q:
        return []
    margin = 4 * int(index.edits.max()) + 4 + max(map(len, index.passages))
    padded = np.pad(data, margin)
    best: dict[tuple[int, int], int] = {}
    for passage, first in index.bands(data):
        for p in np.unique(passage).tolist():
            k, whole = int(index.edits[p]), np.frombuffer(index.passages[p], np.uint8)
            diagonal = first[passage == p]
            for some in np.array_split(diagonal, 1 + len(diagonal) // 4096):
                cost = edits_in_band(whole, padded, some - k + margin, 2 * (k + 1) + 2 * k)
                middle = np.clip(some + k + len(whole) // 2, 0, len(data) - 1)
                for t, c in zip((np.searchsorted(starts, middle, "right") - 1)[cost <= k].tolist(), cost[cost <= k].tolist()):
                    best[t, p] = min(c, best.get((t, p), c))
    return [(t, p, c) for (t, p), c in sorted(best.items())]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, min_chars: int, block_chars: int) -> Iterator[tuple[list, list]]:
    """Items and texts in blocks of about ``block_chars`` characters, read one block at a time.

    Passages with under ``min_chars`` letters and digits stand in blocks of their own, and those with none in no block.
    """
    blocks: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}
    size = {False: 0, True: 0}
    for item, text in benchmark.select(item_col, text_col).toLocalIterator():
        if n := len(letters(text or "")):
            short = n < min_chars
            blocks[short][0].append(item)
            blocks[short][1].append(text)
            size[short] += n
            if size[short] >= block_chars:
                yield blocks[short]
                blocks[short], size[short] = ([], []), 0
    yield from (b for b in blocks.values() if b[0])


def find_passages(docs: DataFrame, benchmark: DataFrame, *, q: int = 8, edit_share: float = 0.08, min_chars: int = 24,
                  block_chars: int = 4_000_000, store: TableStore | None = None, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, item_col, edits, short_words)``: which documents hold which benchmark passages.

    A passage counts as held if a stretch of the whole text equals it after at most ``edit_share`` of its
    characters were changed, added or left out. One with under ``min_chars`` letters and digits has to stand in the
    text word for word; ``short_words`` is then the number of its words, from which chance matches can be told, and
    NULL for longer passages. The benchmark is compared in blocks, each sent to all tasks, so its size isn't limited.
    NULL and empty texts hold nothing. Repeated rows give repeated matches.
    """
    spark = docs.sparkSession
    store = store or TableStore.for_run(spark)
    schema = T.StructType([docs.schema[id_col], T.StructField(item_col, benchmark.schema[item_col].dataType),
                           T.StructField("edits", T.IntegerType()), T.StructField("short_words", T.IntegerType())])
    out = spark.createDataFrame([], schema)
    for n, (ids, passages) in enumerate(_blocks(benchmark, item_col, item_text_col, min_chars, block_chars)):
        plain = [letters(p) for p in passages]
        short = len(plain[0]) < min_chars
        sent = spark.sparkContext.broadcast(ShortPassages(ids, [spaced_words(p) for p in passages]) if short
                                            else PassageIndex.build(ids, plain, q, edit_share))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for b in small_batches(batches, text_col, 4 << 20):
                if isinstance(index, ShortPassages):
                    found = [(t, p, 0, index.words[p]) for t, p in index.find(texts(b, text_col))]
                else:
                    found = [(*x, None) for x in matches(texts(b, text_col), index)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(id_col).take(pa.array([x[0] for x in found], pa.int64())),
                     pa.array([index.ids[x[1]] for x in found], pa.from_numpy_dtype(np.int64) if isinstance(index.ids[0], int) else None),
                     pa.array([x[2] for x in found], pa.int32()), pa.array([x[3] for x in found], pa.int32())], schema.names)

        out = out.unionByName(store.publish(f"matches_{n}", docs.select(id_col, text_col).mapInArrow(run, schema)))
        sent.unpersist()
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Each row's id, ``contaminated``, and the sorted ``item_ids`` and ``short_item_ids`` of the passages it holds.

    Options are those of :func:`find_passages`, which also says what a short passage is. Rows without an id count as
    one document.
    """
    id_col, item_col = options.get("id_col", "doc_id"), options.get("item_col", "item_id")
    items = lambda short: F.sort_array(F.collect_set(F.when(F.col("short_words").isNotNull() == short, F.col(item_col))))
    held = (find_passages(docs, benchmark, **options).groupBy(F.col(id_col).alias("held_by"))
            .agg(items(False).alias("item_ids"), items(True).alias("short_item_ids")))
    ids = docs.select(id_col)
    joined = ids.join(held, ids[id_col].eqNullSafe(held["held_by"]), "left")
    none = F.array().cast(held.schema["item_ids"].dataType)
    return joined.select(id_col, F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", none).alias("item_ids"),
                         F.coalesce("short_item_ids", none).alias("short_item_ids"))
