"""Token ids of a corpus as flat binary files with Elias-Fano coded document boundaries.

A shard holds the ids of its documents one after another, two or four bytes each, then two ascending lists: where
each document ends, and its id. Elias-Fano coding keeps the low bits of every number as they are and the high bits
as gaps in a bit array, about two bits a number more than the least possible. Shards follow one another in
ascending document id, so a shard only needs the sum of the ids before it.

::

    ids | low bits, high bits, selects of ends | the same of document ids | 12 numbers of 8 bytes | b"DMTOKEN1"
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.arrow import small_batches, texts
from docmart.llm.bpe import REMEMBERED, split_words

MAGIC = b"DMTOKEN1"
#: Every so many numbers, the place of one's high bit is kept, from which the next ones are found.
SELECT_STEP = 256
_FOOTER = 12 * 8 + len(MAGIC)
#: A comma or point between a letter and white space.
_FINAL_MARK = re.compile(r"(?<=[A-Za-z])([.,])(?=[ \t-\r]|\Z)")


@dataclass(frozen=True)
class EliasFano:
    """An ascending list of numbers from 0 up."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    selects: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        ones = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        ones[at] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(ones, bitorder="little"), at[::SELECT_STEP].astype("<u4"))

    def __getitem__(self, i: int) -> int:
        """The i-th number, read from a few bytes near its place."""
        at, left = int(self.selects[i // SELECT_STEP]), i % SELECT_STEP
        byte, skip = at // 8, at % 8
        word = int(self.high[byte]) >> skip << skip
        while (ones := word.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        high = 8 * byte + (word & -word).bit_length() - 1 - i
        start = i * self.low_bits
        near = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8].tobytes(), "little")
        return (high << self.low_bits) | (near >> start % 8 & ((1 << self.low_bits) - 1))

    def range(self, first: int, last: int) -> np.ndarray:
        """The numbers from the ``first``-th up to but not with the ``last``-th, decoded from their own bytes alone."""
        last = min(last, self.size)
        if first >= last:
            return np.zeros(0, np.int64)
        known, until = first // SELECT_STEP, -(-last // SELECT_STEP)
        begin = int(self.selects[known]) // 8
        end = int(self.selects[until]) // 8 + 1 if until < len(self.selects) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[begin:end], bitorder="little")) + 8 * begin
        skip = int(np.searchsorted(ones, self.selects[known])) + first - known * SELECT_STEP
        high = ones[skip:skip + last - first] - np.arange(first, last)
        start, stop = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:][:stop - start]
        low = bits.reshape(last - first, self.low_bits) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))
        return (high << self.low_bits) + low

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.selects]


def _file(path: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Any store that pyarrow knows by the folder's URI, or a folder that all executors mount."""
    system, folder = pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))
    return system, f"{folder}/{name}"


class ShardWriter:
    """Writes documents one by one; only their ends and ids are kept until the shard is closed."""

    def __init__(self, folder: str, name: str, width: int) -> None:
        system, path = _file(folder, name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out, self._type = system.open_output_stream(path), np.dtype(f"<u{width}")
        self._ends, self._ids, self._total = [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._out.write(ids.astype(self._type).tobytes())
        self._total += len(ids)
        self._ends.append(self._total)
        self._ids.append(doc_id)

    def close(self) -> tuple[int, int]:
        """Finish the shard; its numbers of documents and ids. Documents without an id come first."""
        unnamed = sum(i is None for i in self._ids)
        named = np.array(self._ids[unnamed:], np.int64)
        base = int(named[0]) if len(named) else 0
        ends, names = EliasFano.build(np.array(self._ends)), EliasFano.build((named - base).view(np.uint64))
        numbers = [len(self._ends), self._total, self._type.itemsize, unnamed, base]
        for part in (ends, names):
            numbers.append(part.low_bits)
            for array in part.parts():
                self._out.write(array.tobytes())
                numbers.append(array.nbytes)
        # The last list's selects take what is left.
        self._out.write(np.array(numbers[:12], "<i8").tobytes() + MAGIC)
        self._out.close()
        return len(self._ends), self._total


class Shard:
    """Reads a shard's boundaries at once and its ids by document."""

    def __init__(self, folder: str, name: str) -> None:
        system, path = _file(folder, name)
        self._in = system.open_input_file(path)
        size = self._in.size()
        footer = self._in.read_at(_FOOTER, size - _FOOTER)
        if footer[-len(MAGIC):] != MAGIC:
            raise ValueError(f"{path} is no complete token shard")
        self.n_docs, self.n_ids, self.width, self.unnamed, self.base, *rest = np.frombuffer(footer[:-len(MAGIC)], "<i8").tolist()
        at, lists = self.n_ids * self.width, []
        sizes = [*rest[1:4], *rest[5:7], size - _FOOTER - at - sum(rest[1:4]) - sum(rest[5:7])]
        for n, low_bits in ((self.n_docs, rest[0]), (self.n_docs - self.unnamed, rest[4])):
            parts = []
            for kind in (np.uint8, np.uint8, "<u4"):
                parts.append(np.frombuffer(self._in.read_at(sizes[0], at), kind))
                at += sizes.pop(0)
            lists.append(EliasFano(n, low_bits, *parts))
        self.ends, self.names = lists

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        """The ids of the ``first``-th document up to but not with the ``last``-th."""
        unnamed = max(0, min(last, self.unnamed) - first)
        named = self.names.range(max(0, first - self.unnamed), max(0, last - self.unnamed))
        return [None] * unnamed + (named + self.base).tolist()

    def bounds(self, i: int) -> tuple[int, int]:
        """Where the i-th document's ids begin and end in the shard, by two selects."""
        return self.ends[i - 1] if i else 0, self.ends[i]

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self._in.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")


class LibraryEncoder:
    """A tokenizer of the ``tokenizers`` library that encodes each distinct word once and remembers its ids.

    If the tokenizer's ids of a text are not those of its words in turn, whole texts are encoded instead. If it
    also ignores case and takes a word's final comma or point for itself, these are cut off, and the words of
    plain letters that remain go straight to the tokenizer's model, past its rules for dividing text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Words seen of late, and those seen before: only the latter are forgotten.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        same = lambda text, parts: self._ids([text])[0] == b"".join(self._ids(parts))
        self._by_word = same(" a b\n\tc ", ["a", "b", "c"])
        straight = b"".join(array("I", [t.id for t in self._tokenizer.model.tokenize(w)]).tobytes() for w in ("unwieldy", "words"))
        self._plain = self._by_word and same("Words, END.\n", ["words", ",", "end", "."]) and same("unwieldy words", ["Unwieldy", "WORDS"]) \
            and self._ids(["unwieldy words"])[0] == straight
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4

    def _ids(self, given: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(given, add_special_tokens=False)]

    def _split(self, text: str) -> list[str]:
        if self._plain:
            text = _FINAL_MARK.sub(r" \1", text.lower() if text.isascii() and "<" not in text else text)
        return split_words(text)

    def _learn(self, words: set[str]) -> None:
        if self._plain:
            model = self._tokenizer.model.tokenize
            letters = [w for w in words if w.isascii() and w.isalpha()]
            self._known.update((w, array("I", [t.id for t in model(w.lower())]).tobytes()) for w in letters)
            words = words.difference(letters)
        rest = list(words)
        self._known.update(zip(rest, self._ids(rest)))

    def __call__(self, given: list[str]) -> Iterator[np.ndarray]:
        if not self._by_word:
            yield from (np.frombuffer(self._ids([t])[0], "<u4") for t in given)
            return
        split = [self._split(t) for t in given]
        unseen = set().union(*split).difference(self._known)
        if len(self._known) + len(unseen) > REMEMBERED:
            self._older, self._known = self._known, {}
            unseen = set().union(*split)
        again = [w for w in unseen if w in self._older]
        self._known.update(zip(again, map(self._older.__getitem__, again)))
        self._learn(unseen.difference(again))
        for words in split:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def _encoder(path: str) -> LibraryEncoder:
    """A worker process keeps the words it knows from one task to the next."""
    return LibraryEncoder(path)


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, *, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending id order; returns the list of shards.

    The list, ``(shard, file, n_docs, n_ids, start)``, is all that names the files: a repeated or lost task leaves
    a file that the list doesn't have. ``start`` counts the ids in earlier shards. ``end_id`` is appended to every
    document, also to NULL and empty ones. Rows without an id come first, and repeated rows stay. Ids must be
    whole numbers; other columns are not read. An empty table gives an empty list.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    tokenizer = os.path.basename(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(SparkFiles.get(tokenizer)), None
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        for b in small_batches(batches, text_col):
            writer = writer or ShardWriter(folder, name, encoder.width)
            for doc_id, ids in zip(b.column(id_col).to_pylist(), encoder(texts(b, text_col))):
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer:
            n_docs, n_ids = writer.close()
            yield pa.RecordBatch.from_pydict({"shard": [part], "file": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col(id_col).cast("long").alias(id_col), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    written = ordered.mapInArrow(run, "shard long, file string, n_docs long, n_ids long").collect()
    start, rows = 0, []
    for r in sorted(written):
        rows.append((*r, start))
        start += r.n_ids
    return spark.createDataFrame(rows, "shard long, file string, n_docs long, n_ids long, start long")


def read_tokens(shards: DataFrame, folder: str, *, docs_at_once: int = 1000) -> DataFrame:
    """Every document of the listed shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` are packed as little-endian 32-bit numbers, and ``start`` counts all ids before the document's.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            shard = Shard(folder, row["file"])
            for i in range(0, shard.n_docs, docs_at_once):
                last = min(i + docs_at_once, shard.n_docs)
                at = np.concatenate(([shard.bounds(i)[0]], shard.ends.range(i, last)))
                ids = shard.ids(int(at[0]), int(at[-1]))
                packed = [ids[a:b].tobytes() for a, b in zip((at[:-1] - at[0]).tolist(), (at[1:] - at[0]).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids(i, last), pa.int64()), pa.array(at[:-1] + row["start"]), pa.array(np.diff(at)),
                     pa.array(packed, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    # One task for each file: the list is short, the files are not.
    spread = shards.repartitionByRange(max(1, shards.count()), "shard")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
