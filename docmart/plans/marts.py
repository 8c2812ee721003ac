"""The three dashboard marts, rebuilt in full from the enriched tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.attributes import pick_latest
from docmart.operators.lookup import lookup
from docmart.operators.skew import PIECE_ROWS, product_join
from docmart.plans.enrichment import Lookups
from docmart.specs import BenefitsParams, InterventionsParams

AFFECTED_COLUMNS = [
    "id_solicitud", "avance_estado", "fecha_avance", "tipo_metadato", "metadato", "edad", "afectada_genero",
    "id_afectada", "afectada_nacionalidad", "afectada_ocupacion", "afectada_rango_etario",
    "afectada_rango_etario_infantil", "fecha", "hora", "fechaIngreso", "ultimo_estado", "fechaUltimoAvance",
    "lugar", "tipolugar", "area", "canal", "parent_area", "tipo", "subtipo", "urgencia",
]
INTERVENTION_COLUMNS = ["id_solicitud", "id_usuario", "fecha", "tipo_intervencion", "detalle", "nombre_usuario",
                        "tipo", "subtipo"]
BENEFIT_COLUMNS = ["solicitud_id", "tipo_de_pedido", "pedido", "tipo_resultado", "resultado", "fecha_acta",
                   "fecha_spb", "numero_acta"]


def named_attributes(entries: DataFrame, attributes: DataFrame, lk: Lookups, wanted: Column) -> DataFrame:
    """Entry attributes of the wanted types, with the type's name and the entry's request, author and date.

    ``wanted`` is a condition on ``tipo_nombre``. It picks the few attribute types first, so that only their
    attributes are shuffled to meet the entries.
    """
    types = lk.side(lk.tipometadatos.select(F.col("_id").alias("tipometadato_id"), F.col("nombre").alias("tipo_nombre"))
                    .where(wanted), "tipometadatos")
    e = entries.select(F.col("_id").alias("avance_id"), "solicitud_id", F.col("usuario_id").alias("avance_usuario"),
                       F.col("fecha").alias("avance_fecha"))
    return attributes.join(types, "tipometadato_id").join(e, "avance_id")


def mart_affected(enriched: DataFrame, affected: DataFrame, entries: DataFrame, attributes: DataFrame,
                  lk: Lookups, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Each linked person crossed with the request's entries and their attributes, plus request labels.

    Duplicates are kept: the grain is person x entry x attribute, with one
    row of NULL entry (attribute) columns when a request (entry) has none.
    The persons-entries product is an inner join plus an anti-join for
    entry-less requests. Requests whose product is over ``piece_rows`` are
    computed in several tasks (see :func:`docmart.operators.skew.product_join`).
    """
    req = enriched.select(
        F.col("_id").alias("id_solicitud"), "fecha", "hora", "fechaIngreso", F.col("estado").alias("ultimo_estado"),
        "fechaUltimoAvance", "lugar", "tipolugar", "area", "canal", "parent_area", "tipo", "subtipo", "urgencia")
    people = affected.where(F.col("solicitud_id").isNotNull()).select(
        F.col("solicitud_id").alias("id_solicitud"), F.col("_id").alias("id_afectada"), "edad",
        F.col("genero").alias("afectada_genero"), F.col("nacionalidad").alias("afectada_nacionalidad"),
        F.col("ocupacion").alias("afectada_ocupacion"), F.col("rango_etario").alias("afectada_rango_etario"),
        F.col("rango_etario_infantil").alias("afectada_rango_etario_infantil"))
    pr = people.join(req, "id_solicitud")
    states = lk.catalog("avanceestados")
    ent = lookup(entries.select(F.col("_id").alias("avance_id"), F.col("solicitud_id").alias("id_solicitud"),
                                "estado", F.col("fecha").alias("fecha_avance")),
                 states, "estado", {"avance_estado": "nombre"})
    types = lk.side(lk.tipometadatos.select("_id", "nombre"), "tipometadatos")
    attrs = lookup(attributes.select("avance_id", "tipometadato_id", F.col("detalle").alias("metadato")),
                   types, "tipometadato_id", {"tipo_metadato": "nombre"})
    ent_attr = ent.join(attrs.drop("tipometadato_id"), "avance_id", "left").where(F.col("id_solicitud").isNotNull())
    with_entries = product_join(
        pr, ent_attr, "id_solicitud", ["id_afectada"], ["avance_id", "tipo_metadato", "metadato"], piece_rows=piece_rows,
        left_keys=people.select("id_solicitud"), right_keys=entries.select(F.col("solicitud_id").alias("id_solicitud")))
    requests_with_entries = ent_attr.select("id_solicitud").distinct()
    without_entries = pr.join(requests_with_entries, "id_solicitud", "left_anti")
    return with_entries.select(*AFFECTED_COLUMNS).unionByName(without_entries, allowMissingColumns=True) \
        .select(*AFFECTED_COLUMNS)


def mart_interventions(enriched: DataFrame, entries: DataFrame, attributes: DataFrame, lk: Lookups,
                       params: InterventionsParams = InterventionsParams()) -> DataFrame:
    """Intake rows plus follow-up and report rows for the requests of one area since a cut-off."""
    cutoff = F.lit(params.cutoff).cast("date").cast("timestamp_ntz")
    scoped = enriched.where((F.col("area") == F.lit(params.area)) & (F.col("fechaIngreso") >= cutoff)).select(
        F.col("_id").alias("id_solicitud"), "usuario_id", "fechaIngreso", "tipo", "subtipo")
    intake = scoped.select("id_solicitud", F.col("usuario_id").alias("id_usuario"),
                           F.col("fechaIngreso").alias("fecha"), F.lit(params.intake_label).alias("tipo_intervencion"),
                           F.lit(None).cast("string").alias("detalle"), "tipo", "subtipo")
    named = named_attributes(entries, attributes, lk, F.col("tipo_nombre").isin(*params.attribute_types))
    follow = named.join(scoped.select("id_solicitud", "tipo", "subtipo"),
                        named["solicitud_id"] == scoped["id_solicitud"])
    is_report = F.col("tipo_nombre") == F.lit(params.report_type)
    follow = follow.select(
        "id_solicitud", F.col("avance_usuario").alias("id_usuario"), F.col("avance_fecha").alias("fecha"),
        F.col("tipo_nombre").alias("tipo_intervencion"), "detalle",
        F.when(is_report, F.lit(params.report_label)).otherwise(F.col("tipo")).alias("tipo"),
        F.when(is_report, F.col("detalle")).otherwise(F.col("subtipo")).alias("subtipo"))
    rows = intake.unionByName(follow)
    users = lk.side(lk.usuarios.select("_id", "nombre"), "usuarios")
    rows = lookup(rows, users, "id_usuario", {"nombre_usuario": "nombre"})
    return rows.select(*INTERVENTION_COLUMNS)


def mart_benefits(enriched: DataFrame, entries: DataFrame, attributes: DataFrame, lk: Lookups,
                  params: BenefitsParams = BenefitsParams(),
                  keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """One row per requested benefit of the scoped requests, with its outcome and record data.

    Aggregates before joining: distinct benefits per request, outcomes
    grouped by request and attribute name, and the record attributes pivoted
    per request in one aggregation. All three start from the same attributes;
    ``keep`` may store those under a name, so that they are joined only once.
    """
    scoped = enriched.where(F.col("parent_area").isin(*params.parent_areas)).select(
        F.col("_id").alias("solicitud_id"))
    records = (params.record_date, params.exit_date, params.record_number)
    used = F.col("tipo_nombre").isin(params.request_type, *records) | F.col("tipo_nombre").startswith(params.outcome_prefix)
    named = keep(named_attributes(entries, attributes, lk, used).join(scoped, "solicitud_id", "left_semi"), "beneficios_atributos")
    benefits = (named.where(F.col("tipo_nombre") == F.lit(params.request_type))
                .select("solicitud_id", F.col("detalle").alias("pedido")).distinct())
    outcomes = (named.where(F.col("tipo_nombre").startswith(params.outcome_prefix))
                .groupBy(F.col("solicitud_id").alias("_o_solicitud"), F.col("tipo_nombre").alias("tipo_resultado"))
                .agg(F.max("detalle").alias("resultado")))
    wanted = F.concat(F.lit(params.outcome_prefix), F.coalesce(F.col("pedido"), F.lit(params.missing_benefit)))
    b = benefits.withColumn("_wanted", wanted)
    paired = b.join(outcomes, (F.col("solicitud_id") == F.col("_o_solicitud"))
                    & (F.col("_wanted") == F.col("tipo_resultado")), "left")
    rank = F.struct(F.col("avance_fecha"), F.col("avance_id"), F.col("pos"))
    record = named.where(F.col("tipo_nombre").isin(*records)) \
        .groupBy("solicitud_id").agg(
            pick_latest(F.col("fecha"), F.col("tipo_nombre") == F.lit(params.record_date), rank).alias("fecha_acta"),
            pick_latest(F.col("fecha"), F.col("tipo_nombre") == F.lit(params.exit_date), rank).alias("fecha_spb"),
            pick_latest(F.col("detalle"), F.col("tipo_nombre") == F.lit(params.record_number), rank)
            .alias("numero_acta"))
    out = paired.join(record, "solicitud_id", "left")
    return out.select("solicitud_id", F.lit(params.request_type).alias("tipo_de_pedido"), "pedido",
                      "tipo_resultado", "resultado", "fecha_acta", "fecha_spb", "numero_acta")
