"""Hard negatives for training embeddings: rows of another label that score almost as high as a true positive.

The searches for positives and for negatives both ask for the highest inner products within a range of scores. All rows
are ordered by length and cut into groups of even size, the requests into blocks, and each group meets each block in a
task of its own. The task divides the group into buckets of rows of like length, and sorts the rows' directions by
every coordinate. A row can only reach a score if its direction lies within a certain angle of the anchor's. That
bounds each of its coordinates, so each of the anchor's largest coordinates allows one range of a sorted list. Only
rows in all these ranges are multiplied out. Where no range is narrow, as for directions spread evenly over many
dimensions, the whole bucket is.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.plans.upkeep import number_rows
from docmart.sources.store import TableStore

#: Rows and requests that meet in one task, and rows of one length bucket.
GROUP_ROWS = BLOCK_REQUESTS = 1 << 13
BUCKET_ROWS = 1 << 11
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    flat = vectors.combine_chunks()
    out = np.zeros((len(flat), width), np.int64)
    out[np.arange(width) < np.asarray(flat.value_lengths())[:, None]] = flat.flatten().to_numpy()
    return out


class Bucket:
    """Rows of like length, with their directions' values sorted for each coordinate."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
        self.longest = lengths.max()
        directions = (rows / np.where(lengths == 0, 1, lengths)[:, None]).T
        self.order = np.argsort(directions, axis=1, kind="stable")
        self.values = np.take_along_axis(directions, self.order, axis=1)
        self.rank = np.argsort(self.order, axis=1, kind="stable")

    def candidates(self, focus: np.ndarray, direction: np.ndarray, length: np.ndarray, least: np.ndarray) -> dict[int, np.ndarray]:
        """For each request that the lists help with, the places of all rows that may score ``least`` or more.

        ``focus`` and ``direction``: each request's chosen coordinates, and its direction's values there.
        """
        reach = np.divide(least, length * self.longest, out=np.full(len(least), np.inf), where=length * self.longest > 0)
        angle = np.arccos(np.clip(reach, 0, 1))[:, None]
        own = np.arccos(np.clip(direction, -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - 1e-7, np.cos(np.maximum(0, own - angle)) + 1e-7
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            at = focus == f
            first[at], last[at] = np.searchsorted(self.values[f], low[at]), np.searchsorted(self.values[f], high[at], "right")
        last[reach > 1 + 1e-7] = 0
        size = np.maximum(0, last - first)
        out = {}
        for i in np.flatnonzero((least > 0) & (2 * size.min(axis=1, initial=len(self.rows)) < len(self.rows))).tolist():
            j = int(size[i].argmin())
            near = self.order[focus[i, j], first[i, j]:first[i, j] + size[i, j]]
            for f, a, b in zip(focus[i], first[i], last[i]):
                near = near[(self.rank[f, near] >= a) & (self.rank[f, near] < b)]
            out[i] = near
        return out


def _best(request: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each request's ``k`` highest scores, smaller ids first among equal ones."""
    order = np.lexsort((ids, -score, request))
    starts = np.flatnonzero(np.diff(request[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < k]


def _search(requests: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows for each request, among those of its label or of all others."""
    width = max(int(np.asarray(t["vector"].combine_chunks().value_lengths()).max(initial=0)) for t in (requests, rows))
    wanted, given = _matrix(requests["vector"], width), _matrix(rows["vector"], width)
    # Doubles multiply faster, and are exact while all sums stay under 2**53.
    most = float(np.abs(wanted).max(initial=0)) * float(np.abs(given).max(initial=0)) * width
    wanted, given = (x.astype(np.float64 if most < 2**53 else np.int64) for x in (wanted, given))
    labels = pa.concat_arrays([*requests["label"].chunks, *rows["label"].chunks]).dictionary_encode().indices.to_numpy()
    own_label, row_label = labels[:len(requests)], labels[len(requests):]
    own_id, row_id = requests["id"].to_numpy(), rows["id"].to_numpy()
    low, high = requests["low"].to_numpy().astype(given.dtype), requests["high"].to_numpy().astype(given.dtype)
    length = np.linalg.norm(wanted.astype(np.float64), axis=1)
    direction = wanted / np.where(length == 0, 1, length)[:, None]
    focus = np.argsort(-np.abs(direction), axis=1, kind="stable")[:, :FOCUS]
    direction = np.take_along_axis(direction, focus, axis=1)

    request, score, found = np.empty(0, np.int64), np.empty(0, given.dtype), np.empty(0, np.int64)
    longest_first = np.argsort(-np.linalg.norm(given.astype(np.float64), axis=1), kind="stable")
    for start in range(0, len(given), BUCKET_ROWS):
        at = longest_first[start:start + BUCKET_ROWS]
        bucket = Bucket(given[at])
        few = bucket.candidates(focus, direction, length, low.astype(np.float64))
        parts = [(request, score, found)]

        def add(i: np.ndarray, near: np.ndarray, s: np.ndarray) -> None:
            near = at[near]
            fits = (s >= low[i]) & (s <= high[i]) & ((row_label[near] == own_label[i]) == same_label) & (row_id[near] != own_id[i])
            parts.append((np.broadcast_to(i, fits.shape)[fits], s[fits], np.broadcast_to(row_id[near], fits.shape)[fits]))

        for i, near in few.items():
            add(np.array([i]), near, bucket.rows[near] @ wanted[i])
        rest = np.setdiff1d(np.arange(len(wanted)), list(few))
        for part in np.array_split(rest, 1 + len(rest) // 1024):
            add(part[:, None], np.arange(len(at))[None, :], wanted[part] @ bucket.rows.T)
        request, score, found = (np.concatenate(x) for x in zip(*parts))
        top = _best(request, score, found, k)
        request, score, found = request[top], score[top], found[top]
        # From now on, only rows that score as high as the k-th best so far are of use.
        full, last = np.flatnonzero(np.bincount(request, minlength=len(wanted)) == k), np.cumsum(np.bincount(request, minlength=len(wanted))) - 1
        low[full] = np.maximum(low[full], score[last[full]])
    return pa.table({"id": requests["id"].take(pa.array(request)), "positive_id": requests["positive_id"].take(pa.array(request)),
                     "positive_score": requests["positive_score"].take(pa.array(request)),
                     "found_id": pa.array(found), "score": pa.array(score.astype(np.int64))})


def _top_scores(requests: DataFrame, rows: DataFrame, store: TableStore, k: int, same_label: bool) -> DataFrame:
    """``(id, positive_id, positive_score, found_id, score, rank)``: the ``k`` best rows for each request."""
    requests = store.publish("requests", requests)
    groups = max(1, ceil(rows.count() / GROUP_ROWS))
    blocks = max(1, ceil(requests.count() / BLOCK_REQUESTS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = requests.withColumn("block", F.pmod(F.xxhash64("id", "positive_id"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))
    right = rows.withColumn("block", every(blocks))

    names = ["id", "positive_id", "positive_score", "found_id", "score"]

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        # A side without rows has no columns either.
        return _search(a, b, k, same_label) if len(a) and len(b) else pa.table({n: pa.array([], pa.int64()) for n in names})

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
                   store: TableStore | None = None, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` picks.

    Vectors are arrays of whole numbers, and a score is an inner product; its sums must fit a long. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores. The negatives of such a pair are
    the ``negatives`` best rows of other labels whose score is within ``percent`` of the positive's. Equal scores are
    taken in the order of ids. Rows in which id, label, vector or any component is NULL take no part, a repeated id
    counts once, and shorter vectors count as filled up with zeros. Anchors or positives without a match, as in an
    empty table, give no rows. Other columns are not read.
    """
    store = store or TableStore.for_run(vectors.sparkSession)
    clean = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<bigint>").alias("vector"),
                           anchors.alias("anchor"))
    clean = clean.dropna(subset=["id", "label", "vector"]).where(~F.exists("vector", F.isnull)).dropDuplicates(["id"])
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    placed = number_rows(clean.withColumn("shortness", -length), store, ["shortness", "id"], "place")
    rows = store.publish("by_length", placed.withColumn("group", F.floor((F.col("place") - 1) / GROUP_ROWS).cast("int")))
    given, none = rows.select("id", "label", "vector", "group"), F.lit(None).cast("long")

    wanted = rows.where("anchor").select("id", "label", "vector", none.alias("positive_id"), none.alias("positive_score"),
                                         F.lit(-2**63).alias("low"), F.lit(2**63 - 1).alias("high"))
    pairs = store.publish("positives", _top_scores(wanted, given, store, positives, True).select(
        "id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Whole numbers on either side of a percentage of the score, also of a negative one; no division of doubles.
    down = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))
    low, high = -down(-F.col("positive_score") * percent[0]), down(F.col("positive_score") * percent[1])
    wanted = pairs.join(rows.select("id", "label", "vector"), "id").withColumns({"low": low, "high": high})
    found = _top_scores(wanted.where("low <= high"), given, store, negatives, False)
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
