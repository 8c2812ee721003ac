"""Self-referencing trees held as ``(id, parent)`` rows.

Depths are computed by pointer doubling: each round joins every unfinished
node with the node its pointer reaches, doubling the distance covered, so a
tree of depth d needs about log2(d) rounds. Each round's state is written to
the shared checkpoint folder (``DataFrame.checkpoint``) or the table store,
which keeps the plan small and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Materialize = Callable[[DataFrame, str], DataFrame]


def hierarchy_order(nodes: DataFrame, materialize: Materialize, key: str = "_id", parent: str = "parent") -> DataFrame:
    """Each node with ``depth``, ``is_orphan`` and ``unreachable``.

    ``is_orphan``: the parent is non-NULL and not a node. ``depth``: 0 for a
    root or an orphan, else the parent's depth plus one. ``unreachable``: the
    parent chain runs into a cycle; depth is then NULL. Ordering by
    ``(depth, key)`` puts every parent before its children.
    """
    ids = nodes.select(F.col(key).alias("_k"))
    n0 = (nodes.join(ids, nodes[parent] == ids["_k"], "left")
          .select(F.col(key).alias("node"), F.col(parent).alias("parent"),
                  (F.col(parent).isNotNull() & F.col("_k").isNull()).alias("is_orphan")))
    # ptr: the node reached after ``dist`` steps; done when ptr is a root or an orphan.
    state = n0.select(
        "node",
        F.when(F.col("parent").isNull() | F.col("is_orphan"), F.col("node")).otherwise(F.col("parent")).alias("ptr"),
        F.when(F.col("parent").isNull() | F.col("is_orphan"), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        (F.col("parent").isNull() | F.col("is_orphan")).alias("done"),
    )
    state = materialize(state, "hierarchy_round_0")
    # Unfinished nodes double their distance every round; once it exceeds the
    # number of nodes the chain can only be circling, so the loop always ends.
    total = nodes.count()
    rounds = 0
    while state.where(~F.col("done") & (F.col("dist") <= total)).limit(1).count() > 0:
        rounds += 1
        nxt = state.alias("a").join(
            state.select(F.col("node").alias("b_node"), F.col("ptr").alias("b_ptr"), F.col("dist").alias("b_dist"),
                         F.col("done").alias("b_done")),
            F.col("a.ptr") == F.col("b_node"), "left")
        # The pointer target of a finished node needs no further jumps.
        step = ~F.col("done") & F.col("b_node").isNotNull()
        state = nxt.select(
            "node",
            F.when(step, F.col("b_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(step, F.col("dist") + F.col("b_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(step, F.col("b_done")).otherwise(F.col("done")).alias("done"),
        )
        state = materialize(state, f"hierarchy_round_{rounds}")
    out = n0.join(state.select("node", "dist", "done"), "node")
    unreachable = ~F.col("done")
    res = out.select(
        F.col("node").alias(key),
        F.col("parent").alias(parent),
        F.when(unreachable, F.lit(None).cast("int")).otherwise(F.col("dist").cast("int")).alias("depth"),
        F.col("is_orphan"),
        unreachable.alias("unreachable"),
    )
    rest = [c for c in nodes.columns if c not in (key, parent)]
    if rest:
        res = res.join(nodes.select(key, *rest), key)
    return res


def ancestry(nodes: DataFrame, materialize: Materialize, key: str = "_id", parent: str = "parent") -> DataFrame:
    """Every node paired with each node reached by following parent links, and the distance.

    The node itself is at distance 0. The walk stops at a root, at a parent
    that is not a node (not listed), or when a node repeats; on a cycle each
    distinct node is listed once, at its smallest distance. Rounds extend the
    frontier by one step; the output itself is the sum of all path lengths.
    """
    edges = nodes.where(F.col(parent).isNotNull()).select(F.col(key).alias("_child"), F.col(parent).alias("_par"))
    ids = nodes.select(F.col(key).alias("_known"))
    edges = edges.join(ids, edges["_par"] == ids["_known"], "left_semi")
    reached = materialize(nodes.select(F.col(key).alias("_id"), F.col(key).alias("ancestro_id"),
                                       F.lit(0).alias("distancia")), "ancestry_0")
    frontier = reached
    # Each round adds only pairs not reached before, so on a cycle the frontier empties.
    rounds = 0
    while frontier.limit(1).count() > 0:
        rounds += 1
        step = (frontier.join(edges, frontier["ancestro_id"] == edges["_child"])
                .select("_id", F.col("_par").alias("ancestro_id"), (F.col("distancia") + 1).alias("distancia")))
        new = step.join(reached.select("_id", "ancestro_id"), ["_id", "ancestro_id"], "left_anti")
        frontier = materialize(new.dropDuplicates(["_id", "ancestro_id"]), f"ancestry_frontier_{rounds}")
        reached = materialize(reached.unionByName(frontier), f"ancestry_{rounds}")
    return reached
