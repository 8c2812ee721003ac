"""Packed documents against the tokenizer's own library, and sequences against the rules of packing."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from docmart.llm.packing import OpenBins, WordEncoder, pack, pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.isfile(PATH), reason="needs the tokenizer's file")


def library_ids(texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(PATH)
    t.no_truncation()
    t.no_padding()
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)]


def odd_texts():
    # Made-up texts of white space, marks and letters in every order, with special tokens among them.
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", " \n ", "\x1c", "\x85", " ", "a", "word", "It's", "É", "日本", "12", "?!", "<|endoftext|>", "<|", "\0"]
    return ["", " ", "   ", "a\x1c b", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000))]


@needs_file
def test_words_encode_like_whole_texts(monkeypatch):
    from docmart.llm import packing

    texts, encoder = odd_texts(), WordEncoder(PATH)
    want = library_ids(texts)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == want
    monkeypatch.setattr(packing, "_SLICE", 5)
    monkeypatch.setattr(packing, "REMEMBERED", 20)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == want


def test_items_go_where_they_leave_least_room():
    rng = random.Random(7)
    for most in (1, 3, 50):
        # The amounts of free room in open bins say all: bins with equal room are alike.
        bins, rooms, filled = OpenBins(20, most), [], defaultdict(int)
        for _ in range(3000):
            n = rng.randint(1, 20)
            best = min((r for r in rooms if r >= n), default=None)
            b, at = bins.place(n)
            assert at == filled[b] == (0 if best is None else 20 - best)
            filled[b] += n
            if best is not None:
                rooms.remove(best)
            if filled[b] < 20:
                rooms.append(20 - filled[b])
            if len(rooms) > most:
                rooms.remove(min(rooms))
            assert len(rooms) == bins.open


def test_only_the_first_piece_may_be_short():
    assert list(pieces(1, 8)) == [(0, 1)] and list(pieces(8, 8)) == [(0, 8)] and list(pieces(16, 8)) == [(0, 8), (8, 16)]
    assert list(pieces(19, 8)) == [(0, 3), (3, 11), (11, 19)]


@needs_file
def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "one", *(" ".join(rng.choices(["alpha", "beta", "gamma,"], k=rng.choice((3, 40, 90, 700)))) for _ in range(400)), "long " * 30_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(2)
    rows = pack(docs, PATH, length=256, end_id=0).collect()
    ids, bins = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 256)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        bins[r.sequence_id].append((r.offset, r.length))
    assert [ids[i] for i in range(len(texts))] == [[*x, 0] for x in library_ids([t or "" for t in texts])]
    for b in bins.values():
        end = 0
        for at, n in sorted(b):
            assert at == end
            end += n
        assert end <= 256
    assert len(bins) <= 1.03 * math.ceil(sum(map(len, ids.values())) / 256) + 2


@needs_file
def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.length) for r in pack(docs, PATH, length=8, end_id=0).collect()) == [(0, 2), (7, 3), (7, 3)]
    assert pack(docs.limit(0), PATH, length=8, end_id=0).count() == 0
