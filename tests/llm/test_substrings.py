"""Removed words against a plain search for every window."""

import random

from docmart.llm.substrings import remove_repeated_spans


def plain_kept(texts, span):
    """Kept words of each text by id, and how many went."""
    first, out = {}, {}
    for d in sorted(texts):
        words = (texts[d] or "").encode().split()
        windows = [tuple(words[i:i + span]) for i in range(len(words) - span + 1)]
        gone = {i + j for i, w in enumerate(windows) if first.get(w, d) < d for j in range(span)}
        for w in windows:
            first.setdefault(w, d)
        out[d] = ([w.decode() for i, w in enumerate(words) if i not in gone], len(gone))
    return out


def corpus():
    # Made-up texts: shared passages at random places, cut short, edited and repeated within a text.
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    passages = [rng.choices(words, k=rng.randint(8, 90)) for _ in range(12)]
    texts = {}
    for d in range(150):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts += rng.choices(words, k=rng.randint(0, 40))
            p = list(rng.choice(passages))
            a, b = sorted((rng.randint(0, len(p)), rng.randint(0, len(p))))
            parts += p if rng.random() < .6 else p[a:b]
            if rng.random() < .2:
                parts[rng.randrange(len(parts))] = "edit" if parts else ""
        texts[d] = "".join(w + rng.choice((" ", "  ", "\n", "\t ")) for w in parts)
    texts |= {200: None, 201: "", 202: " \n ", 203: texts[3], 204: texts[3], 205: "a " * 300, 206: "b a " + "a " * 200,
              207: "x y " * 30, 208: " ".join(rng.choices(words, k=60_000)), 209: "É\x1cé " * 25}
    texts[210] = "new " + texts[208][1000:50_000]
    return texts


def test_removed_words_equal_a_plain_search(spark):
    texts = corpus()
    docs = spark.createDataFrame([(t, d, "s", 5) for d, t in texts.items()],
                                 "text string, doc_id long, start string, n_words_removed int").repartition(5)
    for span, anchor in ((10, 4), (50, 12)):
        got = remove_repeated_spans(docs, span_words=span, anchor_words=anchor)
        assert got.columns == ["text", "doc_id", "start", "n_words_removed"]
        rows = {r.doc_id: r for r in got.collect()}
        want = plain_kept(texts, span)
        assert {d: ([w.decode() for w in (r.text or "").encode().split()], r.n_words_removed) for d, r in rows.items()} == want
        assert all(r.text == texts[d] for d, r in rows.items() if not r.n_words_removed)
        assert sum(n > 0 for _, n in want.values()) > 10


def test_repeated_rows_null_ids_and_no_rows(spark):
    long = " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(1, long), (2, long), (2, long), (None, long)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words_removed) for r in remove_repeated_spans(docs).collect())
    assert got == [(0, 0), (1, 0), (2, 60), (2, 60)]
    assert remove_repeated_spans(docs.limit(0)).count() == 0
