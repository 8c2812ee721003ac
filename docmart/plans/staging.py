"""Flattening staged document copies into typed rows (the extraction's derive step).

Each job is one narrow ``select`` over the collection: nested fields are
lifted, ids normalised, raw date text parsed, and every expression reads the
original document, so no derived field can shadow a raw one. Repeated copies
stay; merging them is the loaders' job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.dates import parse_time_of_day, parse_timestamp
from docmart.functions.ids import count_elements, join_id_list, normalize_id
from docmart.specs import STAGED_COLUMNS



def flatten_requests(raw: DataFrame) -> DataFrame:
    """Request documents to request rows (``tipo`` is the request's subtype id)."""
    cols = {
        "_id": F.col("_id"),
        "numero": F.col("numero"),
        "caratula": F.col("caratula"),
        "fecha": parse_timestamp("fecha"),
        "hora": parse_time_of_day("hora"),
        "fechaIngreso": parse_timestamp("fechaIngreso"),
        "estado_id": normalize_id("estado"),
        "fechaUltimoAvance": parse_timestamp("fechaUltimoAvance"),
        "lugar": F.col("lugar.nombre"),
        "area_id": normalize_id("area"),
        "canal_id": normalize_id("canal"),
        "urgencia": F.col("urgencia"),
        "subtipo_id": normalize_id("tipo"),
        "lugar_detalle": F.col("lugar.detalle"),
        "tipolugar_id": normalize_id("lugar.tipo"),
        "afectadas_ids": join_id_list("afectadas"),
        "responsables_ids": join_id_list("responsables"),
        "solicitante_id": normalize_id("solicitante"),
        "usuario_id": normalize_id("usuario"),
        "mongo_updated_at": F.col("updatedAt"),
        "mongo_created_at": F.col("createdAt"),
        "extraido_en": F.col("extraido_en"),
    }
    return raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS["peticions"]])


def flatten_progress(raw: DataFrame) -> DataFrame:
    """Progress-entry documents: request and author ids normalised, date parsed, attribute count."""
    cols = {
        "_id": F.col("_id"),
        "estado": F.col("estado"),
        "fecha": parse_timestamp("fecha"),
        "usuario_id": normalize_id("usuario"),
        "solicitud_id": normalize_id("peticion"),
        "descripcion": F.col("descripcion"),
        "cantidad_metadatos": count_elements("metadatos"),
        "extraido_en": F.col("extraido_en"),
    }
    return raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS["avances"]])


def flatten_affected(raw: DataFrame) -> DataFrame:
    """Affected persons: address and demographic fields lifted to columns; age kept as text."""
    cols = {
        "_id": F.col("_id"),
        "tipoIdentificacionId": F.col("tipoIdentificacionId"),
        "identificacion": F.col("identificacion"),
        "provincia": F.col("domicilio.provincia"),
        "localidad": F.col("domicilio.localidad"),
        "direccion": F.col("domicilio.direccion"),
        "generoId": F.col("infoDemografica.generoId"),
        "edad": F.col("infoDemografica.edad"),
        "nacionalidad": F.col("infoDemografica.nacionalidad"),
        "ocupacion": F.col("infoDemografica.ocupacion"),
        "infoDemograficaId": F.col("infoDemografica._id"),
        "nombre": F.col("nombre"),
        "apellido": F.col("apellido"),
        "mongo_updated_at": F.col("updatedAt"),
        "mongo_created_at": F.col("createdAt"),
        "extraido_en": F.col("extraido_en"),
    }
    return raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS["personaafectadas"]])


def flatten_responsibles(raw: DataFrame) -> DataFrame:
    """Responsible persons: the staff-group reference renamed, audit timestamps added."""
    cols = {c: F.col(c) for c in STAGED_COLUMNS["personaresponsables"]}
    cols["agrupamiento_id"] = F.col("agrupamiento")
    cols["mongo_updated_at"] = F.col("updatedAt")
    cols["mongo_created_at"] = F.col("createdAt")
    return raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS["personaresponsables"]])


def flatten_applicants(raw: DataFrame) -> DataFrame:
    """Applicants: the subtype discriminator ``__t`` becomes ``tipoSolicitante``."""
    cols = {c: F.col(c) for c in STAGED_COLUMNS["solicitantes"]}
    cols["tipoSolicitante"] = F.col("__t")
    cols["mongo_updated_at"] = F.col("updatedAt")
    cols["mongo_created_at"] = F.col("createdAt")
    return raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS["solicitantes"]])


FLATTEN: dict[str, Callable[[DataFrame], DataFrame]] = {
    "peticions": flatten_requests,
    "avances": flatten_progress,
    "personaafectadas": flatten_affected,
    "personaresponsables": flatten_responsibles,
    "solicitantes": flatten_applicants,
}


def derive_columns(df: DataFrame, derive: Callable[[DataFrame], dict] | None) -> DataFrame:
    """Apply an optional per-collection derive function whose columns add or replace fields."""
    if derive is None:
        return df
    return df.withColumns(derive(df))
