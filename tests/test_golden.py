"""A small hand-built scenario through linking, enrichment and the three marts.

All rows are invented for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docmart.operators.lookup import SizeBound
from docmart.plans import enrichment, marts
from docmart.plans.enrichment import Lookups
from docmart.specs import BenefitsParams, InterventionsParams

POP = InterventionsParams().area
CLAS = BenefitsParams().parent_areas[0]


def d(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def scenario(spark):
    areas = spark.createDataFrame([("A0", "Ministerio", None), ("A1", CLAS, "A0"), ("A2", "Mesa", "A1"),
                                   ("A3", POP, "A0")], "_id string, nombre string, parent string")
    tipos = spark.createDataFrame([("T1", "Salud", None), ("T2", "Turno", "T1")], "_id string, nombre string, tipo string")
    users = spark.createDataFrame([("U1", None, "A2", "Ana", "Paz"), ("U2", None, None, "Luis", None)],
                                  "_id string, cuil string, area string, nombre string, apellido string")
    catalogos = spark.createDataFrame(
        [("E1", "avanceestados", "Abierta", None), ("E2", "avanceestados", None, None),
         ("I1", "tipoidentificacions", "DNI", None), ("G1", "generos", "Mujer", None)],
        "_id string, coleccion string, nombre string, ref string")
    unidades = spark.createDataFrame([("Unidad 1", "Norte")], "nombre string, complejo string")
    tipomet = spark.createDataFrame(
        [("K1", "Tipo de beneficio", False), ("K2", "Resultado: Libertad", False), ("K3", "Fecha del acta", True),
         ("K4", "Número del acta", False), ("K5", "Informe", False), ("K6", "Reiteratorio", False)],
        "_id string, nombre string, tieneFecha boolean")
    sources = {"areas": areas, "usuarios": users, "tipopeticions": tipos, "tipometadatos": tipomet,
               "catalogos": catalogos, "unidades": unidades}
    lk = Lookups(**sources, bound=SizeBound(spark, sources))
    cols = ("_id string, area_id string, subtipo_id string, estado_id string, usuario_id string, "
            "fechaIngreso timestamp_ntz, lugar string, afectadas_ids string, responsables_ids string, "
            "tipolugar_id string, canal_id string, fecha timestamp_ntz, hora string, fechaUltimoAvance timestamp_ntz, "
            "urgencia string")
    requests = spark.createDataFrame([
        ("q1", "A2", "T2", "E1", "U2", d("2023-06-01"), "Unidad 1", "p1,p2", "", None, None, None, None, None, None),
        ("q2", "A3", "T2", "E2", "U1", d("2023-05-02"), None, "p3", "", None, None, None, None, None, None),
        ("q3", "A3", "T1", "E1", "U1", d("2023-05-01"), "Otro", "p2", "", None, None, None, None, None, None),
        ("q4", "A9", None, None, "U9", d("2023-07-01"), None, "p4", "", None, None, None, None, None, None),
    ], cols)
    entries = spark.createDataFrame([
        ("v1", "q1", d("2023-06-02"), "U1", None), ("v2", "q1", None, "U2", None),
        ("v3", "q2", d("2023-05-03"), "U2", None), ("v4", "q3", d("2023-05-04"), "U1", None),
    ], "_id string, solicitud_id string, fecha timestamp_ntz, usuario_id string, estado string")
    attrs = spark.createDataFrame([
        ("v1", 0, "K1", "Libertad", None), ("v1", 1, "K1", "Salida", None),
        ("v1", 2, "K3", None, dt.date(2023, 6, 10)), ("v1", 3, "K4", "17", None),
        ("v2", 0, "K2", "Favorable", None), ("v2", 1, "K4", "99", None),
        ("v3", 0, "K5", "Traslado", None), ("v3", 1, "K6", None, None), ("v4", 0, "K5", "Antiguo", None),
    ], "avance_id string, pos int, tipometadato_id string, detalle string, fecha date")
    persons = spark.createDataFrame([
        ("p1", "6", "I1", "G1"), ("p2", "18", "I9", "G1"), ("p3", "8 meses", "I1", None), ("p4", None, None, None),
        ("p5", "51", "I1", "G1"),
    ], "_id string, edad string, tipoIdentificacionId string, generoId string") \
        .withColumn("nacionalidad", F.lit(None).cast("string")).withColumn("ocupacion", F.lit(None).cast("string"))
    affected = enrichment.link_affected(persons, requests, lk)
    enriched = enrichment.enrich_requests(requests, entries, lk)
    return {"lk": lk, "requests": requests, "entries": entries, "attrs": attrs, "affected": affected,
            "enriched": enriched}


def test_link_people(scenario):
    got = {r["_id"]: (r.solicitud_id, r.tipoidentificacion, r.genero, r.rango_etario)
           for r in scenario["affected"].collect()}
    assert got == {
        "p1": ("q1", "DNI", "Mujer", "Menor de 18"),
        "p2": ("q1", None, None, "De 18 a 25"),
        "p3": ("q2", "DNI", None, "Menor de 18"),
        "p4": ("q4", None, None, "Sin completar"),
        "p5": (None, "DNI", "Mujer", "Mayores a 51"),
    }


def test_enrich_requests(scenario):
    cols = ["usuario_id", "area", "parent_area", "tipo", "subtipo", "estado", "usuario_carga", "area_carga", "complejo"]
    got = {r["_id"]: tuple(r[c] for c in cols) for r in scenario["enriched"].collect()}
    assert got == {
        "q1": ("U1", "Mesa", CLAS, "Salud", "Turno", "Abierta", "Ana Paz", "Mesa", "Norte"),
        "q2": ("U2", POP, "Ministerio", "Salud", "Turno", None, "Luis ", None, None),
        "q3": ("U1", POP, "Ministerio", None, "Salud", "Abierta", "Ana Paz", "Mesa", None),
        "q4": ("U9", None, None, None, None, None, None, None, None),
    }


def test_mart_affected_grain(scenario):
    s = scenario
    mart = marts.mart_affected(s["enriched"], s["affected"], s["entries"], s["attrs"], s["lk"])
    counts = {(r.id_solicitud, r.id_afectada): r["count"]
              for r in mart.groupBy("id_solicitud", "id_afectada").count().collect()}
    assert counts == {("q1", "p1"): 6, ("q1", "p2"): 6, ("q2", "p3"): 2, ("q4", "p4"): 1}


def test_mart_affected_with_every_request_spread_equals_plain_join(scenario):
    s = scenario
    plain = marts.mart_affected(s["enriched"], s["affected"], s["entries"], s["attrs"], s["lk"])
    spread = marts.mart_affected(s["enriched"], s["affected"], s["entries"], s["attrs"], s["lk"], piece_rows=1)
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_mart_interventions(scenario):
    s = scenario
    mart = marts.mart_interventions(s["enriched"], s["entries"], s["attrs"], s["lk"])
    got = sorted(tuple(r) for r in mart.collect())
    assert got == sorted([
        ("q2", "U2", d("2023-05-02"), "Carga", None, "Luis", "Salud", "Turno"),
        ("q2", "U2", d("2023-05-03"), "Informe", "Traslado", "Luis", "Aval de traslado", "Traslado"),
        ("q2", "U2", d("2023-05-03"), "Reiteratorio", None, "Luis", "Salud", "Turno"),
    ])


def test_mart_benefits(scenario):
    s = scenario
    mart = marts.mart_benefits(s["enriched"], s["entries"], s["attrs"], s["lk"])
    got = sorted(tuple(r) for r in mart.collect())
    assert got == [
        ("q1", "Tipo de beneficio", "Libertad", "Resultado: Libertad", "Favorable", dt.date(2023, 6, 10), None, "17"),
        ("q1", "Tipo de beneficio", "Salida", None, None, dt.date(2023, 6, 10), None, "17"),
    ]
