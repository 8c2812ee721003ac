"""From raw documents to token ids: the corpus operators in the order in which a training corpus is made.

Every stage takes ``(spark, docs, source_dir)`` and works on all that the one before it kept. All but the last
return the columns of ``docs``. Rows without a ``doc_id`` can't be told apart, so no stage drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import bpe, decontaminate, quality, simhash, substrings
from docmart.sources.store import TableStore


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, NULL and empty texts among them. Repeated rows are judged alike."""
    rejected = quality.judge(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its row is repeated."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    first = groups.where("doc_id = component_id").select("doc_id")
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
            .unionByName(docs.where("doc_id is null")))


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; ``n_chars`` follows the text."""
    cut = substrings.remove_repeated_spans(docs, span_words=50)
    changed = F.when(F.col("n_words_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", changed).select(docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage.

    Of the passages too short for alignment, only those of three words or more count: fewer occur by chance. NULL and
    empty texts hold nothing, a repeated row shares its document's fate, and an empty benchmark drops nothing.
    """
    held = decontaminate.find_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).where("coalesce(short_words, 3) >= 3")
    return docs.join(held.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each remaining row's token ids: none for a NULL or empty text, and no rows for an empty table."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select("doc_id", "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared store and read again by the next."""
    store = TableStore.for_run(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.publish(name.replace(" ", "_"), stage(spark, docs, source_dir))
    return docs
