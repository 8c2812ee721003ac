"""Passages that repeat across documents, by compacting the graph of word k-mers.

Every window of ``span_words`` words is an edge of a De Bruijn graph. Neighbouring windows that share
their smallest word sequence (of ``anchor_words`` words) form one path segment, so that a document of n
words gives about n / 20 rows instead of n. A segment whose anchor is followed by the same words everywhere
has no branch and is settled whole, by joining it with the first document that holds it. Only where paths
branch, which is where a shared passage starts, ends or was edited, are segments opened into single windows.
Segments and windows match only if their hash and a digest of all their words at both places agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.llm.arrow import text_bytes
from docmart.sources.store import TableStore

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _rolling(tokens: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive tokens."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens * _power(_BASE, len(tokens)), dtype=np.uint64)))
    h = (sums[size:] - sums[:-size]) * _power(_INVERSE, len(tokens) - size + 1)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _tokens(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _least(h: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        h, width = np.minimum(h[:-width], h[width:]), 2 * width
    return np.minimum(h[:len(h) - (size - width)], h[size - width:])


def _digests(words: list[bytes], first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A digest of all words of each run that starts at the ``first``-th word."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    return np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(begins[first].tolist(), ends[first + size - 1].tolist())], np.uint64)


def segments(text: bytes, span: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's path segments: anchor hash, digest of all words, first window, number of windows."""
    words = text.split()
    if len(words) < span:
        empty = np.zeros(0, np.int64)
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty
    least = _least(_rolling(_tokens(words), anchor), span - anchor + 1)
    start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    windows = np.diff(np.append(start, len(least)))
    return least[start], _digests(words, start, windows + span - 1), start, windows


def _segment_table(docs: DataFrame, span: int, anchor: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(id_col)
            rows, parts = [], []
            for i, text in enumerate(text_bytes(b, text_col)):
                parts.append(segments(text, span, anchor))
                rows.append(np.full(len(parts[-1][0]), i))
            if parts:
                least, digest, start, windows = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least.view(np.int64)), pa.array(digest.view(np.int64)), ids.take(pa.array(np.concatenate(rows))),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["anchor", "words", "doc", "start", "windows"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).where(F.col(id_col).isNotNull()).mapInArrow(
        run, f"anchor long, words long, doc {kind}, start int, windows int")


def _window_table(docs: DataFrame, opened: DataFrame, span: int, id_col: str, text_col: str) -> DataFrame:
    """``(window, words, doc, start)`` of every window of the opened segments."""
    places = opened.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    held = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(places, "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            places = b.column("places").to_pylist()
            for i, text in enumerate(text_bytes(b)):
                words = text.split()
                h = _rolling(_tokens(words), span)
                at = np.unique(np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in places[i]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[at].view(np.int64)), pa.array(_digests(words, at, np.int64(span)).view(np.int64)),
                     b.column("doc").take(pa.array(np.full(len(at), i))), pa.array(at.astype(np.int32))], ["window", "words", "doc", "start"])

    return held.mapInArrow(run, f"window long, words long, doc {docs.schema[id_col].dataType.simpleString()}, start int")


def repeated_spans(docs: DataFrame, *, span_words: int = 50, anchor_words: int = 12, store: TableStore | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, start, windows)``: runs of windows whose words also stand in a document with a smaller id."""
    store = store or TableStore.for_run(docs.sparkSession)
    rows = store.publish("segments", _segment_table(docs, span_words, anchor_words, id_col, text_col))
    # Aggregates are written before they are joined: a join with a fresh exchange on both sides can split a frequent key.
    anchors = store.publish("anchors", (
        rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("words").alias("low"), F.max("words").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches"))))
    shared = store.publish("shared_segments", rows.join(anchors, "anchor"))
    first = store.publish("first_segments", shared.groupBy("anchor", "words").agg(F.min("doc").alias("first_doc")))
    placed = store.publish("placed_segments", shared.join(first, ["anchor", "words"]).select(
        "doc", "start", "windows", "branches", (F.col("first_doc") < F.col("doc")).alias("repeats")))
    opened = store.publish("windows", _window_table(docs, placed.where("branches and not repeats"), span_words, id_col, text_col))
    first_window = store.publish("first_windows", (
        opened.groupBy("window", "words").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
        .where("first_doc < last_doc").drop("last_doc")))
    later = opened.join(first_window, ["window", "words"]).where("first_doc < doc").select("doc", "start", F.lit(1).alias("windows"))
    return placed.where("repeats").select("doc", "start", "windows").unionByName(later)


def _cut(text: bytes, spans: list[dict], span: int) -> tuple[bytes, int]:
    """The text without the words that the spans' windows cover, and how many those are."""
    words = [m.span() for m in _WORD.finditer(text)]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, [s["start"] for s in spans], 1)
    np.add.at(edge, [s["start"] + s["windows"] + span - 1 for s in spans], -1)
    gone = np.cumsum(edge[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).tolist()
    kept, at = [], 0
    for a, b in zip(turns[::2], turns[1::2]):
        kept.append(text[at:words[a][0]])
        at = words[b][0] if b < len(words) else len(text)
    return b"".join([*kept, text[at:]]), int(gone.sum())


def remove_repeated_spans(docs: DataFrame, *, span_words: int = 50, anchor_words: int = 12, store: TableStore | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from their text, and ``n_words_removed``.

    A word goes if a window of ``span_words`` consecutive words covers it whose words also stand, in this
    order, in a document with a smaller id; what is left of a text doesn't count, only the input does.
    Words are what ASCII white space separates. The first document keeps its passage, and the white space
    between kept words stays. A NULL or short text is returned as it is. Ids are taken to name one text;
    rows repeated under one id are cut alike, and a row with a NULL id is neither cut nor a source.
    Other columns pass through; one named ``n_words_removed`` is replaced.
    """
    spans = repeated_spans(docs, span_words=span_words, anchor_words=anchor_words, store=store, id_col=id_col,
                           text_col=text_col)
    cuts = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    plain = docs.drop("n_words_removed")
    held = plain.select(F.struct(*(F.col(f"`{c}`") for c in plain.columns if c != text_col)).alias("row"),
                        F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(cuts, "doc", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            given, spans = b.column("text"), b.column("spans").to_pylist()
            hit = [i for i, s in enumerate(spans) if s]
            removed = np.zeros(b.num_rows, np.int64)
            if hit:
                text = given.cast(pa.binary()).to_pylist()
                for i in hit:
                    text[i], removed[i] = _cut(text[i], spans[i], span_words)
                given = pa.array(text, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([b.column("row"), given, pa.array(removed)], ["row", "text", "n_words_removed"])

    out = T.StructType([held.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words_removed", T.LongType())])
    cut = held.select("row", "text", "spans").mapInArrow(run, out)
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in plain.columns),
                      "n_words_removed")
