"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints at most d bits apart have a value between them that is at most half of d, rounded up,
from either. So every distinct fingerprint emits all values within that half radius, and fingerprints
that share a value collide. Values are dealt out by their first bits: one row carries a fingerprint
together with all its values under one prefix, which keeps the shuffle at 79 rows for each distinct
fingerprint instead of 2,081. The values themselves are formed and matched where they arrive. A prefix that
too many fingerprints reach is dealt out by further bits, so that no task's share grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.arrow import text_bytes
from docmart.llm.components import connected_components
from docmart.sources.store import TableStore

BITS = 64
PREFIX_BITS = 12
#: Further bits by which a crowded prefix is dealt out.
MORE_BITS = 4
#: Values formed at once; a larger block is first split by its next bit.
BLOCK = 1 << 21
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 where it has no word.

    A-Z count as a-z, and words are what ASCII white space separates. A bit is 1 if more than half of the
    shingles' XXH64 values have it, repeated shingles counting each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[span - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` of every row; the 64 bits are held as a signed long."""
    key = docs.schema[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = np.array([fingerprint(t, shingle_words) for t in text_bytes(b, text_col)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(id_col), pa.array(out.view(np.int64))], [id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {key.dataType.simpleString()}, fingerprint long")


@lru_cache(maxsize=None)
def _flips(bits: int, k: int) -> np.ndarray:
    """Every mask of exactly k of the lowest bits."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), k)], np.uint64)


def _collisions(fp: np.ndarray, left: np.ndarray, bits: int, radius: int, distance: int) -> Iterator[np.ndarray]:
    """Index pairs of fingerprints that share a value under one prefix.

    ``left``: flips that each row may still spend on the lowest ``bits`` bits. In a group that shares a
    value, the one that spent fewest flips is linked with each other one whose flips and its own keep
    within ``distance``: those links are true ones, and they join all that the group's pairs would join.
    """
    sizes = np.array([sum(len(_flips(bits, k)) for k in range(r + 1)) for r in range(radius + 1)])
    if len(fp) < 2:
        return
    if sizes[left].sum() > BLOCK and bits:
        side = (fp >> np.uint64(bits - 1)) & np.uint64(1)
        for s in (0, 1):
            stay, cross = np.flatnonzero(side == s), np.flatnonzero((side != s) & (left > 0))
            rows = np.concatenate((stay, cross))
            for pair in _collisions(fp[rows], np.concatenate((left[stay], left[cross] - 1)), bits - 1, radius, distance):
                yield rows[pair]
        return
    low = fp & np.uint64((1 << bits) - 1)
    blocks = []
    for r in range(radius + 1):
        rows = np.flatnonzero(left == r)
        for k in range(r + 1) if len(rows) else ():
            blocks.append((rows, radius - r + k, (low[rows, None] ^ _flips(bits, k)[None, :]).ravel()))
    values = np.sort(np.concatenate([v for _, _, v in blocks]))
    shared = np.unique(values[1:][values[1:] == values[:-1]])
    if not len(shared):
        return
    member, spent, value = [], [], []
    for rows, flips, v in blocks:
        hit = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, v), len(shared) - 1)] == v)
        member.append(rows[hit // (len(v) // len(rows))])
        spent.append(np.full(len(hit), flips))
        value.append(v[hit])
    member, spent, value = map(np.concatenate, (member, spent, value))
    order = np.lexsort((fp[member], spent, value))
    member, spent, value = member[order], spent[order], value[order]
    first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
    centre = np.repeat(first, np.diff(np.append(first, len(value))))
    near = (member != member[centre]) & (spent + spent[centre] <= distance)
    yield np.unique(np.stack((member[near], member[centre][near])), axis=1)


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the members of every link the smaller of their labels, until all links agree."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _deal(rows: DataFrame, bits: int, more: int, radius: int) -> DataFrame:
    """Each fingerprint once under every prefix, ``more`` bits longer, that values within its remaining flips have.

    ``left`` is what remains of ``radius`` flips after those that the prefix took.
    """
    flips = F.array(*(F.struct(F.lit(int(m)).alias("mask"), F.lit(k).alias("n")) for k in range(radius + 1) for m in _flips(more, k)))
    own = F.shiftrightunsigned("fingerprint", BITS - bits - more).bitwiseAND(F.lit((1 << more) - 1))
    return rows.select("*", F.explode(F.filter(flips, lambda f: f["n"] <= F.col("left"))).alias("flip")).select(
        "fingerprint", F.lit(bits + more).alias("bits"), F.shiftleft("prefix", more).bitwiseOR(own.bitwiseXOR(F.col("flip.mask"))).alias("prefix"),
        (F.col("left") - F.col("flip.n")).alias("left"))


def dealt_fingerprints(distinct: DataFrame, radius: int, store: TableStore, crowded: int) -> DataFrame:
    """``(fingerprint, bits, prefix, left)``: groups that hold all values near each fingerprint, by their first bits.

    A group of over ``crowded`` rows is replaced by groups with longer prefixes, until none is left.
    """
    rows = _deal(distinct.select("fingerprint", F.lit(0).cast("long").alias("prefix"), F.lit(radius).alias("left")), 0, PREFIX_BITS, radius)
    done, bits = [], PREFIX_BITS
    while bits + MORE_BITS <= BITS:
        full = store.publish(f"crowded_{bits}", rows.groupBy("prefix").count().where(F.col("count") > crowded).select("prefix"))
        if full.isEmpty():
            break
        done.append(rows.join(full, "prefix", "left_anti").select(*rows.columns))
        rows = _deal(rows.join(full, "prefix", "left_semi"), bits, MORE_BITS, radius)
        bits += MORE_BITS
    return reduce(DataFrame.unionByName, [*done, rows])


def fingerprint_links(distinct: DataFrame, max_distance: int, store: TableStore, crowded: int = 1 << 19) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_distance`` bits apart, directly or in steps.

    Each prefix yields at most one link for a fingerprint it holds, however many others are near it.
    """
    radius = (max_distance + 1) // 2

    def link(key: tuple, table: pa.Table) -> pa.Table:
        fp = table.column("fingerprint").to_numpy().view(np.uint64)
        labels = np.arange(len(fp))
        for a, b in _collisions(fp, table.column("left").to_numpy().astype(np.int64), BITS - key[0].as_py(), radius, max_distance):
            near = np.bitwise_count(fp[a] ^ fp[b]) <= max_distance
            _join(labels, a[near], b[near])
        moved = labels != np.arange(len(fp))
        return pa.table({"a": fp[moved].view(np.int64), "b": fp[labels[moved]].view(np.int64)})

    return dealt_fingerprints(distinct, radius, store, crowded).groupBy("bits", "prefix").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle_words: int, max_distance: int, store: TableStore | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, its ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints at most ``max_distance`` bits
    apart. Rows of equal texts share a fingerprint; a text that is NULL, empty or blank has fingerprint 0,
    which is linked like any other. Repeated rows stay repeated, rows with a NULL id get the component of
    their fingerprint, and other columns are not read. An empty table gives an empty result.
    """
    store = store or TableStore.for_run(docs.sparkSession)
    rows = store.publish("fingerprints", fingerprints(docs, shingle_words, id_col, text_col))
    groups = store.publish("groups", rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    stars = connected_components(fingerprint_links(groups, max_distance, store), store)
    linked = groups.join(stars, groups["fingerprint"] == stars["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id")
    # Written first, so that the join can split the largest group.
    smallest = store.publish("smallest_ids", linked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    by_fingerprint = store.publish("components", linked.join(smallest, "root").select("fingerprint", "component_id"))
    return rows.join(by_fingerprint, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
