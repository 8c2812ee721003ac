"""Bringing the affected-persons mart up to date from what its source tables differ in.

Persons, entries and attributes are multiplied out only for requests whose part in one of the sources changed. All
other rows of the stored mart stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.plans.enrichment import Lookups
from docmart.plans.marts import AFFECTED_COLUMNS, mart_affected
from docmart.sources.store import TableStore

REQUEST_FIELDS = ["_id", "fecha", "hora", "fechaIngreso", "estado", "fechaUltimoAvance", "lugar", "tipolugar", "area", "canal",
                  "parent_area", "tipo", "subtipo", "urgencia"]
PERSON_FIELDS = ["solicitud_id", "_id", "edad", "genero", "nacionalidad", "ocupacion", "rango_etario", "rango_etario_infantil"]
ENTRY_FIELDS = ["solicitud_id", "_id", "estado", "fecha"]
ATTRIBUTE_FIELDS = ["avance_id", "tipometadato_id", "detalle"]


@dataclass(frozen=True)
class MartSources:
    """The four tables that the mart is made of, in one state."""

    requests: DataFrame
    persons: DataFrame
    entries: DataFrame
    attributes: DataFrame


def row_differences(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and ``antes``, ``despues``: rows that two tables hold a different number of times; NULL equals NULL."""
    count = lambda df, old: df.select(*columns, F.lit(old).alias("_old"))
    return (count(before, True).unionByName(count(after, False)).groupBy(*columns)
            .agg(F.count_if("_old").alias("antes"), F.count_if(~F.col("_old")).alias("despues")).where("antes != despues"))


def changed_requests(before: MartSources, after: MartSources) -> DataFrame:
    """``(id_solicitud)``: the requests whose rows in the mart may have changed.

    An entry that moves to another request counts for both. An entry's attributes count for the request that it is in now.
    """
    changed = lambda name, fields: row_differences(getattr(before, name), getattr(after, name), fields).select(fields[0])
    attributes = after.entries.select(F.col("_id").alias("avance_id"), "solicitud_id").join(
        changed("attributes", ATTRIBUTE_FIELDS), "avance_id", "left_semi").select("solicitud_id")
    parts = [changed("requests", REQUEST_FIELDS), changed("persons", PERSON_FIELDS), changed("entries", ENTRY_FIELDS), attributes]
    return reduce(DataFrame.union, parts).toDF("id_solicitud").where("id_solicitud is not null").distinct()


def update_mart_affected(stored: DataFrame, before: MartSources, after: MartSources, lk: Lookups, store: TableStore,
                         table: str) -> DataFrame:
    """Publish the mart's next state as ``table``; returns the rows by which it differs from ``stored``.

    ``stored`` is the mart made of ``before``. The lookup tables must be the same for both states: where one was
    reloaded with other names, the mart has to be built in full.
    """
    touched = store.publish("_scratch/solicitudes_cambiadas", changed_requests(before, after))
    only = lambda df, key: df.join(touched, df[key] == touched["id_solicitud"], "left_semi")
    fresh = store.publish("_scratch/filas_nuevas", mart_affected(
        only(after.requests, "_id"), only(after.persons, "solicitud_id"), only(after.entries, "solicitud_id"), after.attributes, lk))
    differences = store.publish(f"{table}_cambios", row_differences(only(stored, "id_solicitud"), fresh, AFFECTED_COLUMNS))
    store.publish(table, stored.join(touched, "id_solicitud", "left_anti").select(*AFFECTED_COLUMNS).unionByName(fresh))
    return differences
