"""Entry points of the corpus operators: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one Parquet table per name (``documents.parquet``, ...). The operators return whole
texts, spans or files; these jobs reduce them to one comparable row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import bpe, decontaminate, divergence, language, negatives, packing, quality, simhash, substrings, token_store, toxicity, urls
from docmart.sources.store import TableStore


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    """One of the public tokenizers in the folder ``TOKENIZER_DIR`` names, the word-level one by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def simhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group at four or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is worth keeping."""
    judged = quality.judge(_table(spark, source_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "quality")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier one has are cut."""
    docs = _table(spark, source_dir, "documents")
    cut = substrings.remove_repeated_spans(docs.select("doc_id", "text"), span_words=50)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "), F.lit(" "))
    n_kept = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    return cut.select("doc_id", (n_kept + F.col("n_words_removed")).cast("long").alias("n_words"),
                      F.col("n_words_removed").alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, source_dir, "documents")
    model = language.learn(docs.where(~_held_out()).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark passages every document holds."""
    return decontaminate.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


URL_RULES = [urls.HostRule("allow", "com"), urls.HostRule("block", "example.com", "/en/"),
             urls.HostRule("allow", "www.example.com", "/en/"), urls.HostRule("block", "net", "/es/"),
             urls.HostRule("block", "net", "/fr/")]


def url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block every page, by host rules and by what they teach about similar paths."""
    judged = urls.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels of three quarters of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    coded = bpe.encode(_table(spark, source_dir, "documents"), _tokenizer())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's ids stand in the corpus's token files, with a checksum of the ids read back."""
    folder = TableStore.for_run(spark).table_dir("tokens")
    shards = token_store.write_tokens(_table(spark, source_dir, "documents"), _tokenizer(), folder, end_id=1)
    return token_store.read_tokens(shards, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of other labels that score almost as high as the nearest ones of every hundredth row's own label.

    Components are rounded down to 256ths, so that scores are exact. Every seventh row moves on to the next label.
    """
    x = lambda c: F.floor(256 * c.cast("double"))
    finite = lambda c: ~F.isnan(c) & (F.abs(c) != float("inf"))
    vectors = _table(spark, source_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda c: F.when(finite(c), x(c))).alias("embedding"))
    return negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the pieces of every document stand in sequences of 2,048 tokens, with a checksum of their ids."""
    packed = packing.pack(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), length=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each apart."""
    return divergence.audit_sources(_table(spark, source_dir, "documents"), min_docs=10, top_terms=10)
