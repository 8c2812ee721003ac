"""Passages found against an unbanded alignment of every passage with every text."""

import random
import tracemalloc

import numpy as np

from docmart.llm import decontaminate
from docmart.llm.decontaminate import PassageIndex, contamination, find_passages, letters, matches


def fewest_edits(passage, text):
    """Edits that turn the passage into the most similar stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j - 1] + (c != d), above[j] + 1, row[-1] + 1))
    return min(row)


def corpus():
    # Made-up passages, planted in made-up texts with a growing number of edits.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    passages = {i: " ".join(word() for _ in range(rng.randint(9, 40))) for i in range(12)} | {50: "short one", 51: None, 52: "?!"}
    texts = [None, "", "a", passages[0], passages[1].upper().replace(" ", ",  "), passages[2] + passages[3]]
    for n in range(60):
        p = list(passages[n % 12])
        for _ in range(rng.randint(0, 14)):
            at = rng.randrange(len(p))
            p[at:at + rng.randint(0, 1)] = rng.choice(("", "x", "y"))
        texts.append(" ".join(word() for _ in range(rng.randint(0, 30))) + " " + "".join(p) + " " + word())
    return passages, texts


def test_matches_equal_a_full_alignment(spark):
    passages, texts = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    want = set()
    for i, t in enumerate(texts):
        for p, passage in passages.items():
            a = letters(passage or "")
            if len(a) >= 24 and (e := fewest_edits(a, letters(t or ""))) <= int(0.08 * len(a)):
                want.add((i, p, e, None))
    for block in (4_000_000, 300):
        assert {tuple(r) for r in find_passages(docs, benchmark, block_chars=block).collect()} == want
    assert 25 < len(want) < 60
    got = {r.doc_id: (r.contaminated, r.item_ids) for r in contamination(docs, benchmark).collect()}
    assert got == {i: (any(w[0] == i for w in want), sorted(w[1] for w in want if w[0] == i)) for i in range(len(texts))}


def test_short_passages_are_found_word_for_word(spark):
    # Made-up questions, one of them twice.
    items = {1: "Who wrote Hamlet?", 2: "What is the capital of Peru", 3: "yes", 4: "who  wrote hamlet", 5: "été à"}
    texts = {1: "Quiz: who wrote \"Hamlet\"? No idea.", 2: "The man who wrote Hamlets", 3: "Yes! What is the capital of\nPERU", 4: "eyes", 5: "Été à la mer", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {r.doc_id: (r.contaminated, r.item_ids, r.short_item_ids) for r in contamination(docs, benchmark).collect()}
    assert got == {1: (True, [], [1, 4]), 2: (False, [], []), 3: (True, [], [2, 3]), 4: (False, [], []), 5: (True, [], [5]), 6: (False, [], [])}
    assert {(r.item_id, r.short_words) for r in find_passages(docs, benchmark).collect()} == {(1, 3), (4, 3), (2, 6), (3, 1), (5, 2)}


def test_memory_is_bounded_where_many_passages_share_a_phrase(monkeypatch):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    phrase = text(10)
    passages = [letters(f"{phrase} {text(12)}") for _ in range(4000)]
    index = PassageIndex.build(list(range(4000)), passages, 8, 0.08)
    tracemalloc.start()
    found = sum(len(p) for p, _ in index.bands(np.frombuffer(letters(f"{phrase} {text(3)} " * 300), np.uint8)))
    assert tracemalloc.get_traced_memory()[1] < 1 << 29 and found >= 300 * 4000
    tracemalloc.stop()
    index = PassageIndex.build(list(range(50)), passages[:50], 8, 0.08)
    given = [f"{phrase} {text(3)} " * 30, passages[7].decode(), passages[49].decode()]
    want = matches(given, index)
    assert {(1, 7, 0), (2, 49, 0)} <= set(want)
    monkeypatch.setattr(decontaminate, "_SHARED", 5000)
    assert matches(given, index) == want


def test_a_passage_that_repeats_itself_is_found(monkeypatch):
    monkeypatch.setattr(decontaminate, "_SHARED", 50)
    index = PassageIndex.build([5], [b"ab" * 40], 8, 0.08)
    assert matches(["x" * 50 + "ab" * 39 + "x", "ab" * 200, "ab" * 20], index) == [(0, 0, 2), (1, 0, 0)]


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "abc " * 20)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "abc " * 20)], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in contamination(docs, items.limit(0)).collect()] == [False]
    assert [r.item_ids for r in contamination(docs, items).collect()] == [[1]]
