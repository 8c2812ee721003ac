"""Lookups of labels from dimension tables.

Every lookup is a left join against a dimension reduced to one row per key,
so the looked-up table keeps its row count. A dimension is broadcast only
when its source is proven small (see :class:`SizeBound`); otherwise the
planner is left to choose, and adaptive execution may still broadcast it at
run time from measured shuffle sizes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.text import full_name

BROADCAST_ROWS_CONF = "spark.docmart.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 200_000


class SizeBound:
    """Row counts of lookup sources, measured once, used to decide broadcasts.

    A dimension derived from a source by filtering or projecting has at most
    the source's rows, so one bounded count per source proves the size of
    every dimension built from it.
    """

    def __init__(self, spark: SparkSession, sources: Mapping[str, DataFrame], max_rows: int | None = None):
        self.spark = spark
        if max_rows is None:
            max_rows = int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
        self.max_rows = max_rows
        self._sources = dict(sources)
        self._rows: dict[str, int] | None = None

    def rows(self) -> dict[str, int]:
        if self._rows is None:
            cap = self.max_rows + 1
            parts = [df.select(F.lit(name).alias("t")).limit(cap) for name, df in self._sources.items()]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
            self._rows = {name: counts.get(name, 0) for name in self._sources}
        return self._rows

    def small(self, source: str) -> bool:
        return self.rows()[source] <= self.max_rows

    def side(self, df: DataFrame, source: str) -> DataFrame:
        """``df`` with a broadcast hint when its source is proven small."""
        return F.broadcast(df) if self.small(source) else df


def lookup(df: DataFrame, dim: DataFrame, on: str, labels: Mapping[str, str], dim_key: str = "_id",
           keep_unmatched: bool = False) -> DataFrame:
    """Copy ``labels`` (output column -> dimension column) from ``dim`` by ``df[on] == dim[dim_key]``.

    ``dim`` must hold one row per key. With ``keep_unmatched`` an existing
    output column keeps its value on rows with no match (``UPDATE ... FROM``);
    otherwise a miss gives NULL. A match always sets the value, even NULL.
    """
    d = dim.select(F.col(dim_key).alias("_lk_key"), *[F.col(src).alias(f"_lk_{out}") for out, src in labels.items()],
                   F.lit(True).alias("_lk_hit"))
    j = df.join(d, df[on] == d["_lk_key"], "left")
    hit = F.col("_lk_hit").isNotNull()
    cols = {}
    for out in labels:
        new = F.col(f"_lk_{out}")
        if keep_unmatched and out in df.columns:
            cols[out] = F.when(hit, new).otherwise(F.col(out))
        else:
            cols[out] = new
    kept = [F.col(c) for c in df.columns if c not in labels]
    return j.select(*kept, *[v.alias(k) for k, v in cols.items()])


def lookup_non_null(df: DataFrame, dim: DataFrame, on: str, label: str, dim_label: str = "nombre",
                    dim_key: str = "_id") -> DataFrame:
    """As :func:`lookup` with ``keep_unmatched``, but a NULL label never overwrites."""
    return lookup(df, dim.where(F.col(dim_label).isNotNull()), on, {label: dim_label}, dim_key, keep_unmatched=True)


def with_parent(dim: DataFrame, key: str = "_id", parent: str = "parent", label: str = "nombre",
                parent_label: str = "parent_nombre", broadcast_parent: bool = False) -> DataFrame:
    """Each node with its own label and its immediate parent's (NULL for a root or unknown parent)."""
    p = dim.select(F.col(key).alias("_p_key"), F.col(label).alias(parent_label))
    if broadcast_parent:
        p = F.broadcast(p)
    return (dim.join(p, dim[parent] == p["_p_key"], "left")
            .select(F.col(key), F.col(label), F.col(parent_label)))


def user_with_area(users: DataFrame, areas: DataFrame, broadcast_areas: bool = False) -> DataFrame:
    """Users with ``full_name`` (NULL parts as '') and ``area_nombre`` (two-hop lookup)."""
    a = areas.select(F.col("_id").alias("_a_id"), F.col("nombre").alias("area_nombre"))
    if broadcast_areas:
        a = F.broadcast(a)
    return (users.join(a, users["area"] == a["_a_id"], "left")
            .select("_id", full_name("nombre", "apellido").alias("full_name"), "area_nombre",
                    F.col("nombre").alias("first_name")))


def by_name_greatest(dim: DataFrame, name: str = "nombre", value: str = "complejo") -> DataFrame:
    """A name lookup made unique: per exact name, the greatest non-NULL value."""
    return dim.groupBy(name).agg(F.max(value).alias(value)).withColumnRenamed(name, "_id")


def gated_labels(df: DataFrame, gate_dim: DataFrame, gate_on: str, gate_label: str, second_dim: DataFrame,
                 second_on: str, second_label: str, gated: bool = True) -> DataFrame:
    """Two labels where the second is set only on rows whose first reference resolves.

    ``gate_label`` is the gate dimension's ``nombre`` of ``gate_on``, and
    ``second_label`` the second dimension's ``nombre`` of ``second_on``; rows
    whose ``gate_on`` matches no gate row get NULL in both (unless
    ``gated=False``).
    """
    g = gate_dim.select(F.col("_id").alias("_g_id"), F.col("nombre").alias("_g_label"), F.lit(True).alias("_g_hit"))
    s = second_dim.select(F.col("_id").alias("_s_id"), F.col("nombre").alias("_s_label"))
    j = df.join(g, df[gate_on] == g["_g_id"], "left").join(s, F.col(second_on) == s["_s_id"], "left")
    hit: Column = F.col("_g_hit").isNotNull()
    second = F.when(hit, F.col("_s_label")) if gated else F.col("_s_label")
    kept = [F.col(c) for c in df.columns if c not in (gate_label, second_label)]
    return j.select(*kept, F.when(hit, F.col("_g_label")).alias(gate_label), second.alias(second_label))
