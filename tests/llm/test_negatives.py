"""Mined negatives against all pairs, and coordinate ranges against all rows of a bucket."""

import random

import numpy as np
from pyspark.sql import functions as F

from docmart.llm import negatives
from docmart.llm.negatives import Bucket, mine_negatives

SCHEMA = "vec_id long, label string, embedding array<long>, score int"


def plain_negatives(rows, every, k):
    rows = sorted({r[0]: r for r in rows if None not in r[:3] and None not in r[2]}.values())
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a in rows:
        if a[0] % every:
            continue
        scored = sorted((-dot(a[2], r[2]), r[0], r[1]) for r in rows if r is not a)
        for s, p, _ in [x for x in scored if x[2] == a[1]][:k]:
            near = [x for x in scored if x[2] != a[1] and 80 * -s <= 100 * -x[0] <= 100 * -s]
            out |= {(a[0], p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(near[:k], 1)}
    return out


def vectors(size, width, largest, seed=8):
    # Made-up vectors around a few directions and of many lengths, with copies, ties and zeros among them.
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(size):
        scale = rng.choice((0, 1, 1, 3, 10)) * largest / 40
        v = [int(scale * (3 * x + rng.gauss(0, 1))) for x in rng.choice(centres)]
        rows.append((i, rng.choice("aabc"), rows[-1][2] if i % 9 == 1 else v, 1))
    return rows


def test_negatives_equal_all_pairs(spark, monkeypatch):
    odd = [(900, None, [1, 2], 1), (901, "a", None, 1), (None, "a", [1], 1), (902, "a", [1, None], 1), (903, "b", [5], 1), (904, "b", [], 1)]
    for width, largest, size in ((3, 100, 1 << 13), (12, 1000, 70), (4, 10**8, 150)):
        rows = [*vectors(400, width, largest), *odd]
        table = spark.createDataFrame([*rows, rows[7], rows[0]], SCHEMA)
        monkeypatch.setattr(negatives, "GROUP_ROWS", size)
        monkeypatch.setattr(negatives, "BLOCK_REQUESTS", size)
        monkeypatch.setattr(negatives, "BUCKET_ROWS", size // 3)
        got = [tuple(r) for r in mine_negatives(table, F.col("vec_id") % 5 == 0, positives=3, negatives=3).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 5, 3) and len(got) > 100


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame(vectors(20, 3, 100), SCHEMA)
    assert mine_negatives(table.limit(0), F.lit(True)).count() == mine_negatives(table, F.lit(False)).count() == 0


def test_ranges_hold_every_row_that_scores_enough():
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(3000, 6)) * rng.choice((1, 50), (3000, 1))).round() * [9, 1, 1, 1, 1, 1]
    bucket, queries = Bucket(rows), rows[:200]
    length = np.linalg.norm(queries, axis=1)
    direction = queries / np.maximum(length, 1)[:, None]
    focus = np.argsort(-np.abs(direction), axis=1)[:, :3]
    least = length * np.linalg.norm(rows, axis=1).max() * rng.uniform(0.2, 1.1, len(queries))
    found = bucket.candidates(focus, np.take_along_axis(direction, focus, axis=1), length, least)
    assert len(found) > 100
    for i, near in found.items():
        assert set(np.flatnonzero(rows @ queries[i] >= least[i])) <= set(near.tolist())
        assert len(near) < len(rows) / 2
