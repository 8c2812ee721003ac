"""Ids and decoded texts against the tokenizer's own library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from docmart.llm.bpe import Encoder, WordPieces, encode
from docmart.llm.lexicon import Lexicon, compile_lexicon

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="needs the tokenizer's file")


def corpus():
    # Made-up texts with every kind of character that the rules treat specially.
    rng = random.Random(8)
    odd = ["don't", "WE'LL", "ΑΣΑΣ", "İx", "éa", "½", "²3", "x\x1cy", "a b", " ", "😀", "<|endoftext|>", "a<|startoftext|>b",
           "<|EndOfText|>", "\x00", "ß", "ﬁ", "12", "...", "'s", "_", "漢字", "ǅ", "́", "\x85", "﻿", "​", "ẞ", "K"]
    out = [None, "", " \n", "a" * 5000, "the " * 50]
    for _ in range(300):
        out.append("".join(rng.choice(odd) if rng.random() < .4 else "".join(rng.choices("etaoinshrdlu ,.", k=9))
                           for _ in range(rng.randint(1, 20))))
    out.append(" ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 12))) for _ in range(50_000)))
    return out


def test_equals_the_library(spark):
    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(corpus())], "doc_id long, text string, token_ids string")
    rows = {r.doc_id: r for r in encode(docs.repartition(4), PATH, word_share=1e-4).collect()}
    for i, text in enumerate(corpus()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids, text[:200]
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode(docs.limit(0), PATH).count() == 0


def test_lexicon_holds_its_words_and_shares_endings(tmp_path):
    words = {f"{a}{b}{c}".encode(): [i, j] for i, a in enumerate(("", "un", "re", "é")) for j, b in enumerate(("do", "tie", "pack"))
             for c in ("", "ing", "ings")}
    states = compile_lexicon(words.items(), str(tmp_path / "words.bin"))
    lexicon = Lexicon(str(tmp_path / "words.bin"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in lexicon.find(list(words))] == list(words.values())
    assert lexicon.find([b"", b"d", b"doin", b"doingx", b"x", b"und", b"zzz"]) == [None] * 7 and lexicon.find([]) == []
    assert states < 25
    assert compile_lexicon([], str(tmp_path / "none.bin")) == 1 and Lexicon(str(tmp_path / "none.bin")).find([b"a", b""]) == [None, None]


def test_forgetting_changes_nothing(monkeypatch):
    from docmart.llm import bpe

    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    encoder, plain = Encoder(WordPieces(PATH)), Tokenizer.from_file(PATH)
    texts = ["one two three four", "one two five", "one six"]
    assert [encoder.encode([t])[0].tolist() for t in texts] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
