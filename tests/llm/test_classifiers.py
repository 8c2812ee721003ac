"""Language and toxicity on documents that the models have not seen, and odd rows."""

import os

from docmart.llm import language, toxicity


def test_language_of_unseen_documents(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    model = language.learn(docs.where("doc_id % 4 != 2"))
    rows = language.identify(docs.where("doc_id % 4 = 2"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 200 and sum(r.language == r.lang for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 and r.rejected == (r.score < 0.6) for r in rows)


def test_language_of_odd_rows(spark):
    # Made-up samples of two languages.
    taught = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "de"), (4, "x", None)],
                                   "doc_id long, text string, lang string")
    model = language.learn(taught)
    assert set(model.samples) == {"en", "fr"}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ ..."), (None, "the dog and the cat"), (5, "le chien et le chat " * 3000)],
                                "doc_id long, text string")
    got = {r.doc_id: (r.language, r.rejected) for r in language.identify(odd, model).collect()}
    assert got == {1: ("und", True), 2: ("und", True), 3: ("und", True), None: ("en", False), 5: ("fr", False)}
    untaught = language.learn(taught.limit(0))
    assert {r.language for r in language.identify(odd, untaught).collect()} == {"und"}
    assert language.identify(odd.limit(0), model).count() == 0


def test_every_sample_text_is_in_the_dictionary(spark):
    # Made-up texts: thirty long copies that sort first, and sixty others that begin with a word of their own.
    own = [f"z{chr(97 + i // 26)}{chr(97 + i % 26)}q" for i in range(60)]
    rows = ["aaa first " * 400] * 30 + [f"{w} " + "word " * (10 if i % 2 else 700) for i, w in enumerate(own)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], "doc_id long, text string, lang string")
    sample = language.learn(docs).samples["en"]
    assert all(w.encode() in sample for w in own)
    assert 60_000 < len(sample) <= 1 << 16 and sample.count(b"aaa") < 400


def test_toxicity_of_unseen_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where("doc_id % 4 != 2"))
    unseen = toxicity.score(docs.where("doc_id % 4 = 2"), model).join(labels.select("doc_id", "toxic"), "doc_id").collect()
    toxic, clean = sorted(r.score for r in unseen if r.toxic == 1), sorted(r.score for r in unseen if r.toxic == 0)
    above = sum(t > c for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert len(toxic) > 50 and above > 0.95
    assert sum(c >= 0.3 for c in clean) < 0.02 * len(clean) and sum(t >= 0.3 for t in toxic) > 0.6 * len(toxic)


def test_toxicity_without_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (4, "b " * 70_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (4, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.score(docs, toxicity.train(docs, known)).collect()
        assert len(rows) == 4 and all(0 <= r.score < 0.01 for r in rows)
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels)).count() == 0
