"""How far the sources of one language differ in their words, and in which words most.

Every source's share of a term is compared with that of another source or of the whole language by the triangular
discrimination (p - q)^2 / (p + q), in whole numbers throughout. A source's most typical terms are found by dominance:
a term can't be among the first k if k others are as frequent or more in the source, as rare or rarer in the language,
and earlier in the alphabet. Each task keeps only the terms dominated by fewer than k others, its k-skyband. The
skyband of a whole source lies within those of its parts, so only these few terms are ranked.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.llm.arrow import text_bytes
from docmart.sources.store import TableStore

SCALE = 1_000_000_000
#: A-Z count as a-z, and other ASCII characters than letters divide terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Distinct terms that a task counts before it hands them on, and bytes of one text that are split at once.
_COUNTED = 500_000
_SLICE = 1 << 22
#: Terms of one source that a task gathers before it looks for those to keep.
_GATHERED = 1 << 14


def _slices(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a few megabytes of it at a time."""
    data, start = data.translate(_TERMS), 0
    while start < len(data):
        end = data.find(b" ", start + _SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, n_docs)`` over ``docs(lang, source, text)``: occurrences, and rows that hold the term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_docs) in seen.items():
                terms = list(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(n.values(), pa.int64()), pa.array(map(n_docs.__getitem__, terms), pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"])
            seen.clear()

        for b in batches:
            for lang, source, text in zip(b.column("lang").to_pylist(), b.column("source").to_pylist(), text_bytes(b)):
                n, n_docs = seen[lang, source]
                size -= len(n)
                here: set[bytes] = set()
                for terms in _slices(text):
                    n.update(terms)
                    here.update(terms)
                n_docs.update(here)
                size += len(n)
                if size > _COUNTED:
                    yield from counted()
                    size = 0
        yield from counted()

    parts = docs.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed share of all occurrences in billionths, rounded down, plus one. Decimals hold any count exactly."""
    n, total, terms = (F.coalesce(x, F.lit(0)).cast("decimal(25,0)") for x in (n, total, terms))
    scaled = (n + 2).cast("decimal(26,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return (F.call_function("div", scaled, (total + terms + terms).cast("decimal(27,0)")) + 1).cast("long")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def in_skyband(n: np.ndarray, n_lang: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    A term dominates another if it is at least as frequent in the group, at most as frequent in the language, and
    earlier in order. It's enough to compare with terms that stay: whoever has k dominators has k among those.
    """
    rank = np.empty(len(term), np.int64)
    rank[np.argsort(term, kind="stable")] = np.arange(len(term))
    order = np.lexsort((rank, n_lang, -n))
    n_lang, rank = n_lang[order], rank[order]
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), 512):
        here = np.arange(start, min(start + 512, len(order)))
        over = lambda few, many: (n_lang[few][:, None] <= n_lang[many]) & (rank[few][:, None] < rank[many])
        before = over(kept, here).sum(axis=0)
        here, before = here[before < k], before[before < k]
        # Within the block, dominators come first too.
        above, stays = np.triu(over(here, here), 1), np.zeros(len(here), bool)
        for i in range(len(here)):
            stays[i] = before[i] + np.count_nonzero(above[:i, i] & stays[:i]) < k
        kept = np.concatenate((kept, here[stays]))
    return order[kept]


def keep_skybands(terms: DataFrame, k: int) -> DataFrame:
    """The rows of ``terms(lang, source, term, n, n_lang, value)`` that each partition's skyband of their source holds."""
    names = terms.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list[pa.Table]] = defaultdict(list)

        def band(parts: list[pa.Table]) -> pa.Table:
            table = pa.concat_tables(parts)
            words = np.array([w.encode() for w in table["term"].to_pylist()], object)
            return table.take(pa.array(in_skyband(table["n"].to_numpy(), table["n_lang"].to_numpy(), words, k)))

        for b in batches:
            table = pa.Table.from_batches([b])
            groups = table.select(["lang", "source"]).append_column("i", pa.array(np.arange(len(table)))).group_by(["lang", "source"]).aggregate([("i", "list")])
            for g in groups.to_pylist():
                parts = held[g["lang"], g["source"]]
                parts.append(table.take(pa.array(g["i_list"])))
                if sum(map(len, parts)) > _GATHERED and len(parts) > 1:
                    parts[:] = [band(parts)]
        for parts in held.values():
            yield from band(parts).combine_chunks().to_batches()

    return terms.mapInArrow(run, terms.schema).select(*names)


def _pair_sums(shares: DataFrame) -> DataFrame:
    """``(lang, a, b, value)``: the distance of every two sources of a language, over all terms.

    ``shares(lang, p)`` has a row for each term, with its share in every source. A task adds up one table for each
    language, as large as the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            langs, lists = np.array(b.column("lang").to_pylist(), object), b.column("p")
            for lang in dict.fromkeys(langs.tolist()):
                rows = lists.take(pa.array(np.flatnonzero(langs == lang)))
                every = rows.flatten().to_numpy().reshape(len(rows), -1)
                size = every.shape[1]
                table = total.setdefault(lang, np.zeros((size, size), np.int64))
                step = max(1, (1 << 20) // size)
                for start in range(0, len(every), step):
                    p = every[start:start + step]
                    for i in range(size):
                        table[i] += ((p - p[:, i:i + 1]) ** 2 // (p + p[:, i:i + 1])).sum(axis=0)
        for lang, table in total.items():
            a, b = np.indices(table.shape)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, table.size), pa.array(a.ravel()), pa.array(b.ravel()), pa.array(table.ravel())],
                                             ["lang", "a", "b", "value"])

    summed = shares.mapInArrow(run, "lang string, a long, b long, value long")
    return summed.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, *, min_docs: int = 10, top_terms: int = 10, store: TableStore | None = None,
                  lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by their distance from this one, part ``term`` the
    ``top_terms`` terms that set it apart most from its language. Terms are runs of letters and non-ASCII
    characters; those in fewer than ``min_docs`` documents of a language are left out there. The most distant
    comes first, ties in the order of UTF-8. NULL languages, sources and texts count as empty ones, repeated rows
    count each time, and other columns are not read. A source without terms still has its pairs, and an empty
    table gives no rows.
    """
    store = store or TableStore.for_run(docs.sparkSession)
    plain = lambda c, name: F.coalesce(F.col(c), F.lit("")).alias(name)
    docs = docs.select(plain(lang_col, "lang"), plain(source_col, "source"), plain(text_col, "text"))
    counts = store.publish("term_counts", count_terms(docs))
    words = store.publish("vocabulary", counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
                          .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    kept = store.publish("kept_terms", counts.drop("n_docs").join(words, ["lang", "term"]))
    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    groups = store.publish("term_groups", docs.select("lang", "source").distinct()
                           .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                           .join(langs, "lang", "left"))

    listed = store.publish("term_sources", groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "total", "terms"))).alias("sources")))
    by_term = kept.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("n"))
    share_in = lambda s: _share(F.element_at("n", s["source"]), s["total"], s["terms"])
    sums = _pair_sums(by_term.join(listed, "lang").select("lang", F.transform("sources", share_in).alias("p")))
    named = listed.select("lang", F.posexplode("sources").alias("i", "s")).select("lang", F.col("i").cast("long").alias("i"), F.col("s.source").alias("source"))
    pairs = (named.join(named.select("lang", F.col("i").alias("j"), F.col("source").alias("item")), "lang").where("i != j")
             .join(sums.select("lang", F.col("a").alias("i"), F.col("b").alias("j"), "value"), ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    compared = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "n_lang", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"))
    typical = compared.where("p > q").select("lang", "source", "term", "n", "n_lang", _apart("p", "q").alias("value"))
    bands = keep_skybands(typical, top_terms).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(bands.select("*", rank).where(F.col("rank") <= top_terms))

