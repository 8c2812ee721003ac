"""Linking people to requests and labelling requests from the lookup tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.bands import age_band, child_age_band
from docmart.functions.text import split_name_part
from docmart.operators.links import link_to_requests, set_single_id
from docmart.operators.lookup import (
    SizeBound,
    by_name_greatest,
    gated_labels,
    lookup,
    lookup_non_null,
    user_with_area,
    with_parent,
)
from docmart.operators.merge import update_from

LABEL_COLUMNS = ["usuario_id", "tipolugar", "area", "parent_area", "canal", "tipo", "subtipo", "estado",
                 "usuario_carga", "area_carga", "complejo"]


@dataclass
class Lookups:
    """Dimension tables as the enrichment reads them, with their broadcast decisions."""

    areas: DataFrame
    usuarios: DataFrame
    tipopeticions: DataFrame
    tipometadatos: DataFrame
    catalogos: DataFrame
    unidades: DataFrame
    bound: SizeBound

    def catalog(self, coleccion: str) -> DataFrame:
        """One catalogue of the shared lookup table, as ``(_id, nombre, ref)``."""
        d = self.catalogos.where(F.col("coleccion") == coleccion).select("_id", "nombre", "ref")
        return self.bound.side(d, "catalogos")

    def side(self, df: DataFrame, source: str) -> DataFrame:
        return self.bound.side(df, source)


def earliest_entry_author(entries: DataFrame) -> DataFrame:
    """Per request, the author of its earliest entry: by ``fecha`` with NULL last, then smallest entry id.

    The author may be NULL. One aggregation with partial combining, so a
    request with a very large number of entries does not become one task.
    """
    rank = F.struct(F.col("fecha").isNull().alias("undated"), F.col("fecha"), F.col("_id"))
    return (entries.where(F.col("solicitud_id").isNotNull())
            .groupBy("solicitud_id").agg(F.min_by("usuario_id", rank).alias("creador")))


def set_request_creator(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Requests with ``usuario_id`` overwritten by the earliest entry's author; no entries keeps it."""
    return update_from(requests, earliest_entry_author(entries), "_id", {"usuario_id": "creador"},
                       source_key="solicitud_id")


def label_requests(requests: DataFrame, lk: Lookups) -> DataFrame:
    """Requests with place type, area and parent, channel, type and subtype, status, loading user and area, complex.

    Every label is NULL when its reference matches nothing; a NULL status
    name never sets the status; the complex is the greatest one among
    facilities named exactly like the place.
    """
    areas = with_parent(lk.areas, parent_label="parent_area", broadcast_parent=lk.bound.small("areas"))
    types = with_parent(lk.tipopeticions, parent="tipo", parent_label="tipo_padre",
                        broadcast_parent=lk.bound.small("tipopeticions"))
    users = user_with_area(lk.usuarios, lk.areas, broadcast_areas=lk.bound.small("areas"))
    complexes = by_name_greatest(lk.unidades)
    r = requests
    r = lookup(r, lk.catalog("tipolugars"), "tipolugar_id", {"tipolugar": "nombre"})
    r = lookup(r, lk.side(areas, "areas"), "area_id", {"area": "nombre", "parent_area": "parent_area"})
    r = lookup(r, lk.catalog("canals"), "canal_id", {"canal": "nombre"})
    r = lookup(r, lk.side(types, "tipopeticions"), "subtipo_id", {"subtipo": "nombre", "tipo": "tipo_padre"})
    r = r.withColumn("estado", F.lit(None).cast("string")) if "estado" not in r.columns else r
    r = lookup_non_null(r, lk.catalog("avanceestados"), "estado_id", "estado")
    r = lookup(r, lk.side(users, "usuarios"), "usuario_id", {"usuario_carga": "full_name", "area_carga": "area_nombre"})
    r = lookup(r, lk.side(complexes, "unidades"), "lugar", {"complejo": "complejo"})
    return r


def enrich_requests(requests: DataFrame, entries: DataFrame, lk: Lookups) -> DataFrame:
    """The creator first (the loading user depends on it), then every label, in one plan."""
    return label_requests(set_request_creator(requests, entries), lk)


def label_requests_all(requests: DataFrame, lk: Lookups) -> DataFrame:
    """One-pass labelling where a miss clears each label and a missing user gives a single space."""
    r = label_requests(requests, lk)
    return r.withColumn("usuario_carga", F.coalesce(F.col("usuario_carga"), F.lit(" ")))


def legal_entity_districts(catalogos: DataFrame) -> DataFrame:
    """Legal entities with ``departamento_judicial``, the trimmed second hyphen-separated piece of the name."""
    return (catalogos.where(F.col("coleccion") == "entidadjuridicas")
            .select("_id", "nombre", split_name_part("nombre").alias("departamento_judicial")))


def link_affected(persons: DataFrame, requests: DataFrame, lk: Lookups) -> DataFrame:
    """Affected persons linked to a request, labelled with ID type and gender, ages banded.

    Gender is set only when the ID type resolves.
    """
    linked = link_to_requests(persons, requests, "afectadas_ids")
    labelled = gated_labels(linked, lk.catalog("tipoidentificacions"), "tipoIdentificacionId", "tipoidentificacion",
                            lk.catalog("generos"), "generoId", "genero")
    return labelled.withColumns({"rango_etario": age_band("edad"), "rango_etario_infantil": child_age_band("edad")})


def link_responsible(persons: DataFrame, requests: DataFrame) -> DataFrame:
    return link_to_requests(persons, requests, "responsables_ids")


def single_id_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``afectada_id_single`` / ``responsable_id_single`` set where the list is one id."""
    r = set_single_id(requests, "afectadas_ids", "afectada_id_single")
    return set_single_id(r, "responsables_ids", "responsable_id_single")


def people_links(affected: DataFrame, responsible: DataFrame) -> DataFrame:
    """Both linked person tables as ``(tabla, _id, solicitud_id, labels and bands)``."""
    a = affected.select(F.lit("afectada").alias("tabla"), "_id", "solicitud_id", "tipoidentificacion", "genero",
                        "rango_etario", "rango_etario_infantil")
    none = F.lit(None).cast("string")
    r = responsible.select(F.lit("responsable").alias("tabla"), "_id", "solicitud_id",
                           none.alias("tipoidentificacion"), none.alias("genero"), none.alias("rango_etario"),
                           none.alias("rango_etario_infantil"))
    return a.unionByName(r)
