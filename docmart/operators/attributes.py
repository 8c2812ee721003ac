"""Embedded typed-attribute arrays: exploding them into child rows, picking the latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.dates import date_from_prefix
from docmart.operators.merge import latest_copy

ATTRIBUTE_COLUMNS = ("_id", "tipometadato_id", "detalle", "fecha")


def explode_attributes(copies: DataFrame, parent_key: str = "_id", parent_alias: str = "avance_id",
                       array_col: str = "metadatos", order: str | None = "extraido_en", keep_order: bool = False) -> DataFrame:
    """One row per non-NULL array element, keyed by ``(parent_alias, pos)``.

    ``pos`` is the 0-based position; NULL elements and NULL or empty arrays
    give no rows. ``tipo`` becomes ``tipometadato_id`` and ``fecha`` the date
    in its first ten characters. With ``order`` set, each key keeps the
    element from the copy with the greatest order that has it, and that
    order too with ``keep_order``.
    """
    sel = [F.col(parent_key).alias(parent_alias)]
    if order is not None:
        sel.append(F.col(order))
    exploded = copies.select(*sel, F.posexplode(array_col).alias("pos", "_e")).where(F.col("_e").isNotNull())
    rows = exploded.select(
        parent_alias, *( [order] if order else [] ),
        F.col("pos").cast("int").alias("pos"),
        F.col("_e._id").alias("_id"),
        F.col("_e.tipo").alias("tipometadato_id"),
        F.col("_e.detalle").alias("detalle"),
        date_from_prefix(F.col("_e.fecha")).alias("fecha"),
    )
    columns = [parent_alias, "pos", *ATTRIBUTE_COLUMNS]
    if order is None:
        return rows.select(*columns)
    return latest_copy(rows, [parent_alias, "pos"], order, [*columns, *([order] if keep_order else [])])


def latest_attributes(copies: DataFrame, order: str = "extraido_en") -> DataFrame:
    """Entry attributes keyed by entry and own id (``#`` and the position where they have none).

    Type, detail and date are those of the latest copy that has the attribute, and of its last element if it
    lists one twice; ``cargado_en`` is the order of the first. Nothing that a later copy lacks goes.
    """
    elements = copies.select(F.col("_id").alias("avance_id"), order, F.posexplode("metadatos").alias("pos", "e")).where("e is not null")
    newest = F.max_by(F.struct(F.col("e.tipo").alias("tipometadato_id"), F.col("e.detalle").alias("detalle"),
                               date_from_prefix(F.col("e.fecha")).alias("fecha")), F.struct(order, "pos"))
    clave = F.coalesce(F.col("e._id"), F.concat(F.lit("#"), F.col("pos").cast("string")))
    return elements.groupBy("avance_id", clave.alias("clave")).agg(newest.alias("_n"), F.min(order).alias("cargado_en")).select(
        "avance_id", "clave", "_n.tipometadato_id", "_n.detalle", "_n.fecha", "cargado_en")


def pick_latest(value: Column, when: Column, rank: Column) -> Column:
    """The ``value`` of the row with the greatest ``rank`` among rows where ``when`` holds."""
    return F.max_by(value, F.when(when, rank))
