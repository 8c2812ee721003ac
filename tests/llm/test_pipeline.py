"""The whole pipeline on a small made-up corpus in which every stage has something to do."""

import os
import random

import pytest

import corpus_pipeline

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="needs the tokenizer's file")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(4000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, question, junk = text(70), text(30), " ".join(f"{w}###" for w in rng.choices(words, k=200))
    clean = {i: text(400 if i != 3 else 4000) for i in range(30)}
    copies = {100: clean[3], 101: f"{clean[3]} changed", 102: clean[4]}
    shared = {200: f"{text(200)}\n{passage}\n{text(200)}", 201: f"{text(200)}\n{passage}\n{text(200)}"}
    leaked = {300: f"{text(200)} {question} {text(200)}"}
    rejected = {400: junk, 401: "too short", 402: None, 403: "", 404: "again and again " * 60}
    return clean, copies, shared, leaked, rejected, passage, question


def test_every_stage_takes_effect(spark, tmp_path):
    clean, copies, shared, leaked, rejected, passage, question = corpus()
    rows = [(i, t, None, "s", len(t or "")) for part in (clean, copies, shared, leaked, rejected) for i, t in part.items()]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert n == 4 or out.schema.simpleString() == docs.schema.simpleString()
        out.write.parquet(f"{tmp_path}/{n}.parquet")
        docs = spark.read.parquet(f"{tmp_path}/{n}.parquet")
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        if n == 2:
            texts = {r.doc_id: r for r in docs.collect()}
    assert kept[0] == sorted([*clean, 5, *copies, *shared, *leaked])
    assert kept[1] == kept[2] == sorted([*clean, *shared, *leaked])
    assert kept[3] == kept[4] == sorted([*clean, *shared])
    assert passage in texts[200].text and passage not in texts[201].text and texts[201].n_chars == len(texts[201].text)
    assert all(texts[i].text == t for i, t in clean.items())
    assert {r.doc_id: len(r.token_ids) > 300 for r in docs.collect()} == dict.fromkeys(kept[4], True)


def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
