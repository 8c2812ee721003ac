"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.sources.store import TableStore


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, store: TableStore) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` other than a component's smallest one.

    Each round first points the larger neighbours of every node at its smallest neighbour, then the
    smaller ones. The rounds stop when every component is a star around its smallest node, after about
    log(n) of them. The state of a round is written to the shared store, so a lost executor costs one
    round at most. A node with very many neighbours is only ever aggregated with map-side combining or
    joined, never gathered.
    """
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = store.publish("links_0", edges)
    before, rounds = _state(edges), 0
    while before[0]:
        rounds += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first, so that the join can split a node with very many neighbours.
        smallest = store.publish(f"smallest_{rounds}", both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = store.publish(f"large_{rounds}", large)
        lowest = store.publish(f"lowest_{rounds}", large.groupBy("a").agg(F.min("b").alias("m")))
        small = (large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.withColumnRenamed("m", "b")).distinct())
        edges = store.publish(f"links_{rounds}", small)
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
