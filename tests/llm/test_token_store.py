"""The file format by exact round trips, and its ids against the tokenizer's library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from docmart.llm.token_store import EliasFano, LibraryEncoder, Shard, ShardWriter, read_tokens, write_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(f"{FOLDER}/word_bpe_49k.json"), reason="needs the tokenizer's file")


def test_elias_fano_returns_every_number():
    rng = np.random.default_rng(1)
    for values in ([], [0], [7], [0, 0, 0], [5, 5, 5, 10**12], np.sort(rng.integers(0, 10**9, 3000)), np.arange(2000),
                   np.cumsum(rng.integers(0, 3, 1000)), [2**62, 2**62 + 1]):
        coded = EliasFano.build(np.array(values, np.int64))
        assert coded.range(0, coded.size).tolist() == [coded[i] for i in range(coded.size)] == list(values)
        for first, last in rng.integers(0, len(values) + 2, (60, 2)).tolist():
            assert coded.range(first, last).tolist() == list(values)[first:last]
        assert len(values) < 1000 or sum(p.nbytes for p in coded.parts()) < 0.7 * 8 * len(values)


def test_shard_round_trip(tmp_path):
    writer, given = ShardWriter(str(tmp_path), "a.bin", 2), [(None, []), (None, [4]), (-3, [1, 2]), (5, []), (5, [65535] * 700)]
    for doc_id, ids in given:
        writer.add(doc_id, np.array(ids, np.uint32))
    assert writer.close() == (5, 703)
    shard = Shard(str(tmp_path), "a.bin")
    assert [(d, shard.ids(*shard.bounds(i)).tolist()) for i, d in enumerate(shard.doc_ids(0, 5))] == given
    assert [shard.doc_ids(i, j) for i, j in ((1, 3), (3, 5), (0, 1))] == [[None, -3], [5, 5], [None]]
    (tmp_path / "cut.bin").write_bytes((tmp_path / "a.bin").read_bytes()[:-9])
    with pytest.raises(ValueError):
        Shard(str(tmp_path), "cut.bin")


@needs_tokenizer
def test_written_ids_equal_the_library(spark, tmp_path):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = ["Don't  stop", None, "", "x\x1cy <|endoftext|>z", "the end " * 4000, "É ½ 漢字\n"] * 40
    docs = spark.createDataFrame([(1000 - 3 * i if i % 50 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    shards = write_tokens(docs.repartition(7), path, f"file://{tmp_path}/out", end_id=1)
    rows = read_tokens(shards, f"file://{tmp_path}/out", docs_at_once=17).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known) and len(rows) == len(texts) and rows[0].doc_id is None
    by_id = {1000 - 3 * i: t for i, t in enumerate(texts)}
    for r in rows[5:]:
        want = tokenizer.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == want
    assert read_tokens(write_tokens(docs.limit(0), path, str(tmp_path), end_id=1), str(tmp_path)).count() == 0


@needs_tokenizer
def test_tokenizers_that_keep_white_space_get_whole_texts():
    path = f"{FOLDER}/byte_bpe_50k.json"
    text = " two  words\n"
    assert [x.tolist() for x in LibraryEncoder(path)([text])] == [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids]
