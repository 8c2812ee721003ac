"""Fingerprints against a plain count of bits, and groups against all pairs."""

import random

import xxhash

from docmart.llm.simhash import dealt_fingerprints, fingerprint, fingerprint_links, near_duplicates
from docmart.sources.store import TableStore


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs_groups(prints, distance):
    ids = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and ids[i] != ids[j]:
                low, high = sorted((ids[i], ids[j]))
                ids = [low if x == high else x for x in ids]
    return ids


def corpus():
    # Made-up texts: variants of a few long ones, odd rows among them.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [None, "", "  \n\t ", "one", "One", "a b c", "É é", "x\x1cy z"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=300)
        for _ in range(12):
            words = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 4, 9))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            out.append(" ".join(words))
    out.append(" ".join(rng.choices(vocabulary, k=70_000)))
    return out


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in corpus():
        assert fingerprint((text or "").encode(), 4) == plain_fingerprint(text, 4)


def test_groups_equal_all_pairs(spark):
    texts = corpus()
    prints = [plain_fingerprint(t, 4) for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    for distance in (0, 3, 4):
        got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
               for r in near_duplicates(docs, shingle_words=4, max_distance=distance).collect()}
        assert got == {i: x for i, x in enumerate(zip(prints, all_pairs_groups(prints, distance)))}


def test_large_blocks_are_split(spark, monkeypatch):
    from docmart.llm import simhash

    import numpy as np

    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    fp = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 50, 30).astype(np.uint64)) for _ in range(6)]))
    spent = np.zeros(len(fp), np.int64)

    def linked():
        labels = np.arange(len(fp))
        for a, b in simhash._collisions(fp, 2 - spent, 64, 2, 4):
            assert (np.bitwise_count(fp[a] ^ fp[b]) <= 4).all()
            simhash._join(labels, a, b)
        return labels.tolist()

    whole = linked()
    monkeypatch.setattr(simhash, "BLOCK", 3000)
    assert linked() == whole == all_pairs_groups([int(x) for x in fp], 4)


def test_crowded_prefixes_are_dealt_out_by_further_bits(spark, tmp_path):
    rng = random.Random(9)
    store = TableStore(spark, str(tmp_path))
    bases = [0xABC << 52 | rng.getrandbits(52) for _ in range(60)]
    prints = sorted({b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 3))) for b in bases for _ in range(6)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    distinct = spark.createDataFrame(signed, "fingerprint long")
    sizes = dealt_fingerprints(distinct, 2, store, 40).groupBy("bits", "prefix").count().collect()
    assert max(r["count"] for r in sizes) <= 40 and len({r.bits for r in sizes}) > 2
    groups = list(range(len(prints)))
    for r in fingerprint_links(distinct, 4, store, 40).collect():
        low, high = sorted(groups[prints.index(x % (1 << 64))] for x in r)
        groups = [low if x == high else x for x in groups]
    assert groups == all_pairs_groups(prints, 4)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d e"), (7, "a b c d e"), (None, "A b c d e"), (3, "q r s t u")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs, shingle_words=4, max_distance=4).collect())
    assert got == [(0, 7), (3, 3), (7, 7), (7, 7)]
    assert near_duplicates(docs.limit(0), shingle_words=4, max_distance=4).count() == 0
