"""Declared schemas, table layouts and mart parameters.

Every collection is read with a declared, all-nullable schema so that no job
depends on schema inference, and so that Catalyst can prune nested fields.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
B = T.BooleanType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ATTRIBUTE = _struct(("_id", S), ("tipo", S), ("detalle", S), ("fecha", S))
ATTRIBUTES = T.ArrayType(ATTRIBUTE, True)
ID_LIST = T.ArrayType(S, True)

AUDIT_RAW = (("createdAt", TS), ("updatedAt", TS), ("extraido_en", TS))

# Raw document collections as the nightly extraction stages them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "peticions": _struct(
        ("_id", S), ("numero", L), ("caratula", S), ("urgencia", S), ("fecha", S), ("hora", S),
        ("fechaIngreso", S), ("fechaUltimoAvance", S), ("area", S), ("canal", S), ("tipo", S),
        ("estado", S), ("solicitante", S), ("usuario", S),
        ("lugar", _struct(("tipo", S), ("nombre", S), ("detalle", S))),
        ("afectadas", ID_LIST), ("responsables", ID_LIST), ("metadatos", ATTRIBUTES), *AUDIT_RAW,
    ),
    "avances": _struct(
        ("_id", S), ("estado", S), ("fecha", S), ("descripcion", S), ("peticion", S), ("usuario", S),
        ("metadatos", ATTRIBUTES), *AUDIT_RAW,
    ),
    "personaafectadas": _struct(
        ("_id", S), ("tipoIdentificacionId", S), ("identificacion", S), ("nombre", S), ("apellido", S),
        ("domicilio", _struct(("provincia", S), ("localidad", S), ("direccion", S))),
        ("infoDemografica", _struct(("_id", S), ("generoId", S), ("nacionalidad", S), ("edad", S),
                                    ("ocupacion", S))),
        *AUDIT_RAW,
    ),
    "personaresponsables": _struct(
        ("_id", S), ("tipoIdentificacion", S), ("identificacion", S), ("enActividad", B),
        ("enServicio", B), ("agrupamiento", S), ("nombre", S), ("apellido", S), *AUDIT_RAW,
    ),
    "solicitantes": _struct(
        ("_id", S), ("__t", S), ("caracter", S), ("caracterId", S), ("tipoIdentificacion", S),
        ("tipoIdentificacionId", S), ("identificacion", S), ("entidadJuridicaId", S), *AUDIT_RAW,
    ),
    "areas": _struct(("_id", S), ("nombre", S), ("parent", S)),
    "usuarios": _struct(("_id", S), ("cuil", S), ("area", S), ("nombre", S), ("apellido", S)),
    "tipopeticions": _struct(("_id", S), ("nombre", S), ("tipo", S)),
    "tipometadatos": _struct(("_id", S), ("nombre", S), ("tieneFecha", B)),
    "catalogos": _struct(("_id", S), ("coleccion", S), ("nombre", S), ("ref", S)),
    "unidades": _struct(("nombre", S), ("complejo", S)),
}

FACT_COLLECTIONS = ("peticions", "avances", "personaafectadas", "personaresponsables", "solicitantes")
LOOKUP_COLLECTIONS = ("areas", "usuarios", "tipopeticions", "tipometadatos", "catalogos", "unidades")

# Column order of each staged collection (what the flatten jobs emit).
STAGED_COLUMNS: dict[str, list[str]] = {
    "peticions": [
        "_id", "numero", "caratula", "fecha", "hora", "fechaIngreso", "estado_id", "fechaUltimoAvance",
        "lugar", "area_id", "canal_id", "urgencia", "subtipo_id", "lugar_detalle", "tipolugar_id",
        "afectadas_ids", "responsables_ids", "solicitante_id", "usuario_id", "mongo_updated_at",
        "mongo_created_at", "extraido_en",
    ],
    "avances": ["_id", "estado", "fecha", "usuario_id", "solicitud_id", "descripcion", "cantidad_metadatos",
                "extraido_en"],
    "personaafectadas": [
        "_id", "tipoIdentificacionId", "identificacion", "provincia", "localidad", "direccion", "generoId",
        "edad", "nacionalidad", "ocupacion", "infoDemograficaId", "nombre", "apellido", "mongo_updated_at",
        "mongo_created_at", "extraido_en",
    ],
    "personaresponsables": [
        "_id", "tipoIdentificacion", "identificacion", "enActividad", "enServicio", "agrupamiento_id",
        "mongo_updated_at", "mongo_created_at", "nombre", "apellido", "extraido_en",
    ],
    "solicitantes": [
        "_id", "caracter", "caracterId", "tipoIdentificacion", "tipoIdentificacionId", "identificacion",
        "entidadJuridicaId", "tipoSolicitante", "mongo_updated_at", "mongo_created_at", "extraido_en",
    ],
}


@dataclass(frozen=True)
class TableSpec:
    """How one fact collection becomes a stored table.

    ``version_col`` set means the guarded merge (a copy replaces the stored row
    only when both versions are non-NULL and differ); unset means the latest
    staged copy wins.
    """

    collection: str
    table: str
    key: str = "_id"
    order_col: str = "extraido_en"
    version_col: str | None = "mongo_updated_at"

    @property
    def columns(self) -> list[str]:
        return [c for c in STAGED_COLUMNS[self.collection] if c != self.order_col]


TABLES: dict[str, TableSpec] = {
    "peticions": TableSpec("peticions", "solicitudes"),
    "avances": TableSpec("avances", "avances", version_col=None),
    "personaafectadas": TableSpec("personaafectadas", "afectada"),
    "personaresponsables": TableSpec("personaresponsables", "responsable"),
    "solicitantes": TableSpec("solicitantes", "solicitante"),
}


@dataclass(frozen=True)
class DimensionSpec:
    """One lookup table reloaded in full: its source and the columns it keeps."""

    table: str
    collection: str
    columns: tuple[str, ...] = ("_id", "nombre")
    catalog: str | None = None          # coleccion value inside ``catalogos``
    ref_col: str | None = None          # column reported as ``ref`` in the reload summary
    renames: tuple[tuple[str, str], ...] = ()


DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("areas", "areas", ("_id", "nombre", "parent"), ref_col="parent"),
    DimensionSpec("tipopeticions", "tipopeticions", ("_id", "nombre", "tipo"), ref_col="tipo"),
    DimensionSpec("tipometadato", "tipometadatos", ("_id", "nombre", "tieneFecha")),
    DimensionSpec("usuarios", "usuarios", ("_id", "cuil", "area", "nombre", "apellido")),
    DimensionSpec("avanceestados", "catalogos", catalog="avanceestados"),
    DimensionSpec("canal", "catalogos", catalog="canals"),
    DimensionSpec("entidadesjuridicas", "catalogos", catalog="entidadjuridicas"),
    DimensionSpec("generos", "catalogos", catalog="generos"),
    DimensionSpec("instituciones", "catalogos", catalog="institucions"),
    DimensionSpec("lugares", "catalogos", ("_id", "nombre", "tipo"), catalog="lugars", ref_col="tipo",
                  renames=(("ref", "tipo"),)),
    DimensionSpec("tipoidentificacion", "catalogos", catalog="tipoidentificacions"),
    DimensionSpec("tipolugar", "catalogos", catalog="tipolugars"),
)


@dataclass(frozen=True)
class InterventionsParams:
    """Scope of the prison-population interventions mart."""

    area: str = "Dirección de Población en Contexto de Encierro y Derechos Humanos"
    cutoff: str = "2023-05-02"
    attribute_types: tuple[str, ...] = ("Reiteratorio", "Informe")
    report_type: str = "Informe"
    report_label: str = "Aval de traslado"
    intake_label: str = "Carga"


@dataclass(frozen=True)
class BenefitsParams:
    """Scope and attribute names of the benefits mart."""

    parent_areas: tuple[str, ...] = (
        "Dirección Instituto de Clasificación",
        "Dirección de asistencia y tratamiento - SPB",
    )
    request_type: str = "Tipo de beneficio"
    outcome_prefix: str = "Resultado: "
    missing_benefit: str = "N/A"
    record_date: str = "Fecha del acta"
    exit_date: str = "Fecha de salida SPB"
    record_number: str = "Número del acta"


@dataclass(frozen=True)
class LoadParams:
    """Staging limits: rows per staged file, as the nightly extraction writes them."""

    max_records_per_file: int = 50_000
    compression: str = "snappy"
    extra: dict = field(default_factory=dict)
