"""Measures against a plain count, and the verdict against labelled texts that no rule was fitted to."""

import os
import random
import re
from collections import Counter

from docmart.llm.quality import judge, measures


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    # Made-up texts with repeated windows and lines, and odd rows.
    rng = random.Random(2)
    texts = [None, "", " \n\n\t", "a", "a|b\n\na|b\n a|b", "é É\x0b\x1c x", "a " * 8, "a " * 9, "\nx\n", "x #$ 😀 <y>"]
    texts += ["".join(rng.choice(("ab", "c", "dd", "é|")) + rng.choice((" ", " ", "\n", "  ")) for _ in range(rng.randint(1, 300)))
              for _ in range(60)]
    texts.append(" ".join(str(rng.randrange(9000)) for _ in range(40_000)) + " 1 2 3 4 5 6 7 8 9" * 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measures(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_verdict_agrees_with_labels(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality as good").where("good is not null")
    rows = judge(docs).where("n_words >= 20").join(labels, "doc_id").select("kept", "good").collect()
    good, bad = [r.kept for r in rows if r.good], [r.kept for r in rows if not r.good]
    assert len(bad) > 30 and sum(good) > 0.98 * len(good) and sum(bad) < 0.1 * len(bad), (sum(good), len(good), sum(bad), len(bad))


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x"), (None, None), (1, "x")], "doc_id long, text string")
    assert [(r.base_failed, r.kept) for r in judge(docs).collect()] == [(True, False)] * 3
    assert judge(docs.limit(0)).count() == 0
