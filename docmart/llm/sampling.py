"""Bounded training samples for the small models."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_counts(labels: DataFrame, label_col: str) -> dict:
    """Rows of each label, the most frequent label first; NULL is none."""
    counts = labels.where(F.col(label_col).isNotNull()).groupBy(label_col).count()
    return {r[0]: r[1] for r in counts.orderBy(F.desc("count"), label_col).collect()}


def labelled_sample(docs: DataFrame, labels: DataFrame, counts: dict, *, label_col: str, per_label: int, max_chars: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple]:
    """``(label, text)`` of about ``per_label`` documents for each label in ``counts``, up to ``max_chars`` characters of each.

    ``counts`` says how many rows each label has, so a share of the ids' hashes picks that many rows: spread over
    the table, the same each time, and without sorting. Only these few ids are sent to the texts; no text is
    shuffled. Documents without text are left out.
    """
    if not counts:
        return []
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 40))
    chosen = reduce(or_, ((F.col(label_col) == label) & (place < int(per_label / n * (1 << 40))) for label, n in counts.items()))
    ids = labels.where(chosen).select(id_col, F.col(label_col).alias("label"))
    found = docs.select(id_col, F.col(text_col).alias("text")).where("text != ''").join(F.broadcast(ids), id_col)
    return sorted((r.label, r.text) for r in found.select("label", F.substring("text", 1, max_chars).alias("text")).collect())
