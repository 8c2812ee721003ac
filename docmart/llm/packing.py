"""Documents packed into training sequences of a fixed length, by best fit with a bounded number of open bins.

A document goes to the open sequence that it leaves least room in. Open sequences are found by a set of bits, one for
each amount of free room, so a search costs the same however many are open. When too many are, the fullest is closed.
Every task packs what it encodes, in one pass and without a shuffle.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docmart.llm.arrow import small_batches, texts
from docmart.llm.bpe import REMEMBERED, byte_letters

#: White space and the word after it. The four ASCII separators are white space to Python, but not to tokenizers.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_WORD_END = re.compile("(?<=[!-~]) ")
#: Characters of one text that are split into words at once.
_SLICE = 1 << 20
#: Sequences of one task have numbers of their own below this.
_TASK = 1 << 40


class OpenBins:
    """Places items in bins of one size, of which at most ``most`` are open at a time."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.started = self.open = 0
        self._levels = 0
        self._by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        found = self._by_free[free].pop()
        self.open -= 1
        if not self._by_free[free]:
            self._levels ^= 1 << free
        return found

    def place(self, n: int) -> tuple[int, int]:
        """The bin for an item of ``n`` units, and the item's place in it."""
        fits = self._levels >> n
        if fits:
            free = n + (fits & -fits).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen = self.size, self.started
            self.started += 1
        if left := free - n:
            self._by_free[left].append(chosen)
            self._levels |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self._levels & -self._levels).bit_length() - 1)
        return chosen, self.size - free


class WordEncoder:
    """Token ids of whole texts as packed 32-bit numbers, from a file of the ``tokenizers`` library.

    Byte-level tokenizers never join a word to the white space after it. Their words are encoded once, each with the
    white space before it, and remembered. Texts that hold a special token, and those of other tokenizers, are
    encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec["pre_tokenizer"] or {}
        self._by_word = not spec["normalizer"] and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._letters = dict(enumerate(byte_letters()))
        self._known: dict[str, bytes] = {}

    def _ids(self, given: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(given, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember new words. Plain ones go straight to the tokenizer's model, past its rules for dividing text."""
        plain, rest = {}, []
        for w in words:
            core = w.rstrip(string.punctuation)
            # Letters of the Latin blocks, with one space before them at most, are one part of a text; marks after them another.
            if core[core[:1] == " ":].isalpha() and max(core) < "\u0250":
                plain[w] = core
            else:
                rest.append(w)
        marks = [m for m in {w[len(core):] for w, core in plain.items()} if m not in self._known]
        self._known.update(zip(rest + marks, self._ids(rest + marks)))
        model, known, letters = self._tokenizer.model.tokenize, self._known, self._letters
        for w, core in plain.items():
            ids = array("I", [t.id for t in model(core.encode().decode("latin-1").translate(letters))]).tobytes()
            known[w] = ids + known[w[len(core):]] if len(core) < len(w) else ids

    def encode(self, text: str) -> bytes:
        if not self._by_word or any(s in text for s in self._special):
            return self._ids([text])[0]
        out, start = [], 0
        while start < len(text):
            cut = _WORD_END.search(text, start + _SLICE)
            end = cut.start() if cut else len(text)
            words = _WORD.findall(text, start, end)
            unseen = set(words).difference(self._known)
            if len(self._known) + len(unseen) > REMEMBERED:
                self._known, unseen = {}, set(words)
            self._learn(list(unseen))
            out.append(b"".join(map(self._known.__getitem__, words)))
            start = end
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """A worker process keeps the words it knows from one task to the next."""
    return WordEncoder(path)


def pieces(n: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and end of the pieces of ``n`` tokens: all of ``length``, but for a first one that may be shorter."""
    first = n % length or length
    yield 0, min(n, first)
    for start in range(first, n, length):
        yield start, start + length


def pack(docs: DataFrame, tokenizer_path: str, *, length: int, end_id: int, open_bins: int = 256, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Every document's pieces and where they stand in sequences of at most ``length`` tokens.

    Returns ``(id_col, piece, start, length, ids, sequence_id, offset)``: ``ids`` are the piece's token ids, packed
    as little-endian 32-bit numbers, and ``start`` counts the document's ids before them. ``end_id`` closes every
    document, also a NULL or empty one, which then has no other id. Only documents over ``length`` are cut. The
    pieces of a sequence follow each other from offset 0 without gaps. A task leaves at most ``open_bins`` sequences
    that later documents might have filled. Repeated rows are packed once each, NULL ids stay, other columns are not
    read, and an empty table gives no rows.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    tokenizer, end = os.path.basename(tokenizer_path), array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = _encoder(SparkFiles.get(tokenizer)), OpenBins(length, open_bins)
        base = TaskContext.get().partitionId() * _TASK
        for b in small_batches(batches, text_col, 4 << 20):
            row, piece, start, size, ids, sequence, offset = ([] for _ in range(7))
            for i, text in enumerate(texts(b, text_col)):
                data = encoder.encode(text) + end
                for k, (a, z) in enumerate(pieces(len(data) // 4, length)):
                    chosen, at = bins.place(z - a)
                    for column, value in ((row, i), (piece, k), (start, a), (size, z - a), (ids, data[4 * a:4 * z]),
                                          (sequence, base + chosen), (offset, at)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [b.column(id_col).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(ids, pa.binary()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                schema.names)

    schema = T.StructType([docs.schema[id_col], *(T.StructField(name, kind) for name, kind in (
        ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()),
        ("sequence_id", T.LongType()), ("offset", T.LongType())))])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
