"""Byte-pair encoding and decoding of whole texts with a public tokenizer's file.

The corpus's frequent words are counted, encoded once and compiled into a lexicon (see ``lexicon``). Any other
word is merged from its bytes by the tokenizer's merge ranks. The result is that of the tokenizer's own library.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.llm.arrow import small_batches, texts
from docmart.llm.lexicon import Lexicon, compile_lexicon
from docmart.sources.store import TableStore

#: The four ASCII separators are white space to Python, but not to tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(f"[^\\S{_SEPARATORS}]+")
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 700_000


def split_words(text: str) -> list[str]:
    """What white space separates."""
    if any(c in text for c in _SEPARATORS):
        return [w for w in _SPACE.split(text) if w]
    return text.split()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) if b in shown else chr(256 + b - sum(s < b for s in shown)) for b in range(256)]


class WordPieces:
    """The rules of a tokenizer file whose words end in a suffix and whose white space is dropped."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, before = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"] \
                or [b["type"] for b in before] != ["Split", "ByteLevel"] or spec["decoder"]:
            raise ValueError(f"{path} is no word-level BPE tokenizer of the supported kind")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.pattern = regex.compile(before[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner, self.last = [vocabulary[c] for c in letters], [vocabulary[c + suffix] for c in letters]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocabulary[a + b] for a, b in model["merges"]]
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._mark = os.path.commonprefix(list(self.special))

    def pieces(self, word: str) -> list[str]:
        """A white-space-free word's normalised parts; special tokens stand as they are."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        out = []
        for i, part in enumerate(self._special.split(word) if self.special and self._mark in word else [word]):
            if i % 2:
                out.append(part)
            elif part:
                # One sigma everywhere: the tokenizer lower-cases character by character.
                lower = "σ".join(x.lower() for x in unicodedata.normalize("NFC", part).split("Σ"))
                out.extend(self.pattern.findall(lower))
        return out

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of a piece: the neighbouring pair of lowest rank is merged first, from the left."""
        ids = [*(self.inner[b] for b in piece[:-1]), self.last[piece[-1]]]
        if len(ids) > 64:
            return self._merge_long(ids)
        rank, none = self.ranks.get, len(self.merged)
        ranks = [rank(p, none) for p in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            ids[i:i + 2] = [self.merged[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, for pieces of any length; a token that was merged away becomes -1."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.ranks
        heap = [(ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or ranks.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
            for left, right in ((i, k), (before[i], i)):
                if left >= 0 and right < len(ids) and (new := ranks.get((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (new, left))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def _rules(path: str) -> WordPieces:
    return WordPieces(path)


class Encoder:
    """Encodes texts word by word and remembers the words' token ids, packed as 32-bit numbers."""

    def __init__(self, rules: WordPieces, lexicon: Lexicon | None = None) -> None:
        self.rules, self.lexicon = rules, lexicon
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        split = {w: self.rules.pieces(w) for w in words}
        new = [p for p in {p for parts in split.values() for p in parts} if p not in self._pieces]
        data = [p.encode("utf-8", "surrogatepass") for p in new]
        found = self.lexicon.find(data) if self.lexicon else [None] * len(data)
        for piece, raw, ids in zip(new, data, found):
            if piece in self.rules.special:
                ids = struct.pack("<I", self.rules.special[piece])
            elif ids is None:
                merged = self.rules.merge(raw)
                ids = struct.pack(f"<{len(merged)}I", *merged)
            self._pieces[piece] = ids
        piece = self._pieces.__getitem__
        for word, parts in split.items():
            self._words[word] = piece(parts[0]) if len(parts) == 1 else b"".join(map(piece, parts))

    def encode(self, given: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [split_words(t) for t in given]
        every = set().union(*split)
        new = every.difference(self._words)
        if len(self._words) + len(new) > REMEMBERED:
            self._words, self._pieces, new = {}, {}, every
        self._learn(new)
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<u4") for words in split]


@lru_cache(maxsize=1)
def _encoder(rules_path: str, lexicon_path: str) -> Encoder:
    """A worker process keeps what it has learnt from one task to the next."""
    return Encoder(_rules(rules_path), Lexicon(lexicon_path))


def frequent_words(docs: DataFrame, rules_path: str, *, share: float, text_col: str = "text",
                   store: TableStore | None = None) -> list[str]:
    """The normalised words that make up more than ``share`` of all words, counted over all texts.

    There can be no more than one in ``share`` of them, however large the corpus. Tasks count before the shuffle.
    """
    store = store or TableStore.for_run(docs.sparkSession)
    tokenizer = _sent_file(docs, rules_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _rules(SparkFiles.get(tokenizer))
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            pieces: Counter = Counter()
            for word, n in seen.items():
                for piece in rules.pieces(word):
                    pieces[piece] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(pieces), pa.string()), pa.array(list(pieces.values()), pa.int64())], ["word", "n"])

        for b in batches:
            for text in texts(b, text_col):
                seen.update(split_words(text))
                if len(seen) >= REMEMBERED:
                    yield counted()
        yield counted()

    counts = store.publish("word_counts", docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word")
                           .agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r.word for r in counts.where(F.col("n") > share * total).select("word").collect()]


def _sent_file(docs: DataFrame, path: str) -> str:
    """Send a file of the driver to every executor, also to later ones; its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, tokenizer_path: str, *, word_share: float = 2e-6, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Each row's id, ``token_ids`` and ``decoded`` text.

    ``token_ids`` are those of the whole text without special tokens added, and ``decoded`` is made from them:
    the tokens, with a space between. Words with more than ``word_share`` of all occurrences are compiled into the
    lexicon; this changes the speed and not the result. A NULL or blank text gives no ids. Repeated rows and NULL ids stay; other columns
    are not read.
    """
    rules = WordPieces(tokenizer_path)
    common = [w for w in frequent_words(docs, tokenizer_path, share=word_share, text_col=text_col) if w not in rules.special]
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    compile_lexicon(((w.encode(), rules.merge(w.encode())) for w in common), path)
    lexicon, tokenizer = _sent_file(docs, path), _sent_file(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(tokenizer), SparkFiles.get(lexicon))
        token = encoder.rules.tokens.__getitem__
        for b in small_batches(batches, text_col, 4 << 20):
            ids = encoder.encode(texts(b, text_col))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            decoded = pa.array([" ".join(map(token, x.tolist())) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([b.column(id_col), pa.ListArray.from_arrays(pa.array(ends), flat), decoded],
                                             [id_col, "token_ids", "decoded"])

    schema = T.StructType([docs.schema[id_col], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
