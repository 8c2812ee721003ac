"""Joins that stay spread over many tasks when one key holds a large share of the rows.

A join whose two sides both hold many rows of a key makes the product of them. A shuffle join computes it in one
task, however large. Here the keys with the largest products are found first, from counts alone. Both sides of such
a key are cut into parts by a hash, and every part of one side meets every part of the other in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 100_000
MAX_HOT_KEYS = 10_000
#: Rows that one task may make of one key.
PIECE_ROWS = 10_000_000


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_ROWS, max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """The keys that hold more than ``min_rows`` rows and more than one row in ``max_keys``.

    Fewer than ``max_keys`` keys can pass the second bound, so the result is small at any size of ``df``.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bound = max(min_rows, df.count() // max_keys)
    found = counts.where(F.col("_n") > bound).select(key).collect()
    return df.sparkSession.createDataFrame([tuple(r) for r in found], df.select(key).schema)


def product_join(left: DataFrame, right: DataFrame, key: str, left_by: Sequence[str], right_by: Sequence[str], *,
                 left_keys: DataFrame | None = None, right_keys: DataFrame | None = None,
                 piece_rows: int = PIECE_ROWS, max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Inner join on ``key`` in which no task makes much more than ``piece_rows`` rows of one key.

    A key is cut if its product is over ``piece_rows`` and over one part in ``max_keys`` of all products; fewer than
    ``max_keys`` keys can be, so their list is broadcast. The number of parts grows with the product. Rows go to
    parts by a hash of ``left_by`` and ``right_by``, so a repeated task makes the same rows. ``left_keys`` and
    ``right_keys`` may give the sides' keys more cheaply than the sides themselves.
    """
    count = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    sizes = count(left if left_keys is None else left_keys, "_l").join(count(right if right_keys is None else right_keys, "_r"), key)
    made = F.col("_l").cast("double") * F.col("_r")
    total = sizes.agg(F.sum(made)).first()[0] or 0.0
    side = math.sqrt(piece_rows)
    parts = lambda n: F.ceil(F.col(n) / side).cast("int")
    hot = F.broadcast(sizes.where(made > max(total / max_keys, piece_rows)).select(key, parts("_l").alias("_a"), parts("_r").alias("_b")))

    def cut(df: DataFrame, own: str, other: str, by: Sequence[str], names: tuple[str, str]) -> DataFrame:
        def part(n: str) -> Column:
            return F.coalesce(F.pmod(F.xxhash64(*by), F.col(n)).cast("int"), F.lit(0))

        every = F.coalesce(F.sequence(F.lit(0), F.col(other) - 1), F.array(F.lit(0)))
        return df.join(hot, key, "left").select(*df.columns, part(own).alias(names[0]), F.explode(every).alias(names[1]))

    return cut(left, "_a", "_b", left_by, ("_i", "_j")).join(
        cut(right, "_b", "_a", right_by, ("_j", "_i")), [key, "_i", "_j"]).drop("_i", "_j")
