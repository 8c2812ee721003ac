"""The audit of sources against a plain version, and skybands against all pairs of terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from docmart.llm import divergence
from docmart.llm.divergence import audit_sources, in_skyband

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_docs, top):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        total = Counter()
        for s in sources:
            total.update(counts[lang, s])

        def shares(n):
            size = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 2) // (size + 2 * len(kept)) for t in kept}

        q, p = shares(total), {s: shares(counts[lang, s]) for s in sources}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(f(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def corpus():
    # Made-up words in unequal amounts, with odd characters, empty texts and a source that has no terms.
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "aeiouÉß日" for b in "bcdfghK"]
    rows = [(None, None, None), ("", "en", "s1"), ("12 -- !", "en", "numbers"), ("x" * 9, "de", "alone")]
    for i in range(300):
        weights = [1 + (j * (i % 4 + 1)) % 11 for j in range(len(words))]
        text = rng.choice([" ", "_", "7", "\n"]).join(rng.choices(words, weights, k=rng.choice((1, 5, 60))))
        rows.append((text.upper() if i % 9 == 0 else text, rng.choice(["en", "en", "de", None]), f"s{i % 4}" if i % 13 else None))
    return rows


def test_audit_equals_a_plain_version(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int").repartition(5)
    got = [tuple(r) for r in audit_sources(docs, min_docs=10, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, 10, 4)
    for name, small in (("_COUNTED", 9), ("_SLICE", 3), ("_GATHERED", 5)):
        monkeypatch.setattr(divergence, name, small)
    assert {tuple(r) for r in audit_sources(docs, min_docs=10, top_terms=4).collect()} == set(got)
    assert audit_sources(docs.limit(0)).count() == 0


def test_skyband_keeps_what_few_dominate():
    rng = np.random.default_rng(2)
    for size, top in ((0, 9), (1, 9), (700, 9), (1500, 400)):
        n, n_lang = rng.integers(1, top, size), rng.integers(1, top, size)
        term = np.array([b"%06d" % i for i in rng.permutation(size)] + [None], object)[:-1]
        dominators = [int(((n >= n[i]) & (n_lang <= n_lang[i]) & (term < term[i])).sum()) for i in range(size)]
        assert sorted(in_skyband(n, n_lang, term, 5).tolist()) == [i for i, d in enumerate(dominators) if d < 5]
