"""Dashboard figures and data-quality reports over the loaded, linked and enriched tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.dates import days_between, month_start, parse_timestamp
from docmart.functions.ids import id_pieces
from docmart.operators.links import choose_request, list_pairs
from docmart.plans.enrichment import Lookups


def affected_by_band_gender_area(people: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct linked affected persons per parent area, gender and age band (NULL is a group)."""
    linked = people.where((F.col("tabla") == "afectada") & F.col("solicitud_id").isNotNull())
    areas = enriched.select(F.col("_id").alias("solicitud_id"), "parent_area")
    # A person has one linked row (one request), so counting rows counts distinct persons.
    return (linked.join(areas, "solicitud_id", "left")
            .groupBy("parent_area", "genero", "rango_etario")
            .agg(F.count(F.lit(1)).alias("personas")))


def responsible_group_load(requests: DataFrame, responsible: DataFrame, lk: Lookups) -> DataFrame:
    """Distinct requests and responsible persons per staff group, through the requests' lists."""
    pairs = list_pairs(requests, "responsables_ids")
    persons = responsible.select(F.col("_id").alias("person_id"), "agrupamiento_id")
    involved = pairs.join(persons, "person_id")
    groups = lk.catalog("agrupamientos").select(F.col("_id").alias("agrupamiento_id"), "nombre")
    counts = involved.groupBy("agrupamiento_id").agg(F.countDistinct("request_id").alias("solicitudes"),
                                                     F.countDistinct("person_id").alias("personas"))
    return counts.join(groups, "agrupamiento_id", "left").select("agrupamiento_id", "nombre", "solicitudes",
                                                                 "personas")


def requests_per_year(enriched: DataFrame, by: list[str]) -> DataFrame:
    """Requests per the given label columns and intake year (NULLs grouped)."""
    return (enriched.groupBy(*by, F.year("fechaIngreso").alias("anio"))
            .agg(F.count(F.lit(1)).alias("solicitudes")))


def attribute_type_usage(entry_attrs: DataFrame, request_attrs: DataFrame, lk: Lookups) -> DataFrame:
    """Attribute rows per attribute type in entries and in requests, and how many carry a date."""
    e = entry_attrs.select("tipometadato_id", F.lit(1).alias("_e"), F.lit(0).alias("_s"), "fecha")
    s = request_attrs.select("tipometadato_id", F.lit(0).alias("_e"), F.lit(1).alias("_s"), "fecha")
    counts = e.unionByName(s).groupBy("tipometadato_id").agg(
        F.sum("_e").cast("long").alias("en_avances"), F.sum("_s").cast("long").alias("en_solicitudes"),
        F.count("fecha").alias("con_fecha"))
    types = lk.side(lk.tipometadatos.select(F.col("_id").alias("tipometadato_id"), "nombre"), "tipometadatos")
    return counts.join(types, "tipometadato_id", "left").select("tipometadato_id", "nombre", "en_avances",
                                                                "en_solicitudes", "con_fecha")


def approx_distinct_persons_per_area(requests: DataFrame, enriched: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct persons named by each area's requests (0 when none).

    By default the count is exact: pairs are deduplicated per (area, person)
    before the shuffle and then counted, which keeps every group within any
    error bound, small groups included. With ``rsd`` set, a HyperLogLog++
    sketch is used instead; without a sparse mode it can lose a value to a
    register collision even in a group of a dozen, so it suits only large
    groups.
    """
    areas = enriched.select("_id", "area")
    pieces = requests.select("_id", F.explode_outer(F.filter(F.split(F.coalesce("afectadas_ids", F.lit("")), ","),
                                                             lambda x: x != "")).alias("persona"))
    j = pieces.join(areas, "_id")
    estimate = F.countDistinct("persona") if rsd is None else F.approx_count_distinct("persona", rsd)
    return j.groupBy("area").agg(estimate.cast("double").alias("personas_aprox"))


def entry_delay_quantiles(requests: DataFrame, entries: DataFrame, enriched: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of days from intake to the first dated entry, per parent area."""
    first = (entries.where(F.col("fecha").isNotNull() & F.col("solicitud_id").isNotNull())
             .groupBy("solicitud_id").agg(F.min("fecha").alias("primera")))
    r = (requests.where(F.col("fechaIngreso").isNotNull()).select("_id", "fechaIngreso")
         .join(first, requests["_id"] == first["solicitud_id"])
         .join(enriched.select(F.col("_id").alias("_e_id"), "parent_area"), F.col("_id") == F.col("_e_id"), "left"))
    r = r.withColumn("dias", days_between("primera", "fechaIngreso"))
    return r.groupBy("parent_area").agg(
        F.count(F.lit(1)).alias("solicitudes"),
        F.percentile_approx("dias", 0.5, accuracy).alias("p50"),
        F.percentile_approx("dias", 0.9, accuracy).alias("p90"))


def entries_per_user_month(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("usuario_id", month_start("fecha").alias("mes"))
            .agg(F.count(F.lit(1)).alias("avances")))


def interventions_per_user_month(interventions: DataFrame) -> DataFrame:
    return (interventions.groupBy("id_usuario", month_start("fecha").alias("mes"), "tipo_intervencion")
            .agg(F.max("nombre_usuario").alias("nombre_usuario"),
                 F.count(F.lit(1)).alias("intervenciones"))
            .select("id_usuario", "mes", "tipo_intervencion", "nombre_usuario", "intervenciones"))


def benefit_outcomes(benefits: DataFrame) -> DataFrame:
    return benefits.groupBy("pedido", "resultado").agg(F.countDistinct("solicitud_id").alias("solicitudes"))


def applicant_mix(requests: DataFrame, applicants: DataFrame) -> DataFrame:
    """Requests per applicant subtype and intake year."""
    a = applicants.select(F.col("_id").alias("solicitante_id"), "tipoSolicitante")
    return (requests.join(a, "solicitante_id", "left")
            .groupBy("tipoSolicitante", F.year("fechaIngreso").alias("anio"))
            .agg(F.count(F.lit(1)).alias("solicitudes")))


def contested_persons(requests: DataFrame) -> DataFrame:
    """Person ids listed by two or more requests, with the request the linking rule picks."""
    chosen = choose_request(list_pairs(requests, "afectadas_ids"))
    return chosen.where(F.col("requests") >= 2).select(
        F.col("person_id").alias("persona_id"), F.col("requests").alias("solicitudes"),
        F.col("request_id").alias("elegida"))


def persons_without_request(persons: DataFrame, requests: DataFrame) -> DataFrame:
    """Affected persons that no request's list names."""
    named = list_pairs(requests, "afectadas_ids").select(F.col("person_id").alias("_id")).distinct()
    return persons.join(named, "_id", "left_anti").select("_id", "identificacion", "nombre", "apellido",
                                                           "mongo_created_at")


DATE_COLUMNS = {"peticions": ("fecha", "fechaIngreso", "fechaUltimoAvance"), "avances": ("fecha",)}


def date_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and raw date column: present values and those the date rule maps to NULL."""
    parts = []
    for table, cols in DATE_COLUMNS.items():
        df = raw[table]
        aggs = []
        for c in cols:
            aggs.append(F.count(c).alias(f"{c}__valores"))
            aggs.append(F.count(F.when(F.col(c).isNotNull() & parse_timestamp(c).isNull(), 1)).alias(f"{c}__fallidos"))
        row = df.agg(*aggs)
        stacked = row.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("tabla"), F.lit(c).alias("columna"),
                     F.col(f"{c}__valores").alias("valores"), F.col(f"{c}__fallidos").alias("fallidos"))
            for c in cols])).alias("s")).select("s.*")
        parts.append(stacked)
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Staged rows per collection and extraction night."""
    parts = [df.groupBy(F.to_date("extraido_en").alias("corrida")).agg(F.count(F.lit(1)).alias("filas"))
             .select(F.lit(name).alias("coleccion"), "corrida", "filas") for name, df in raw.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def dimension_orphans(requests: DataFrame, entries: DataFrame, persons: DataFrame, lk: Lookups) -> DataFrame:
    """Stored rows whose reference matches no lookup row, per referencing table and column."""
    def ids(df: DataFrame, source: str) -> DataFrame:
        return lk.side(df.select(F.col("_id").alias("_ref")), source)

    areas = ids(lk.areas, "areas")
    users = ids(lk.usuarios, "usuarios")
    checks = [
        ("solicitudes", requests, "area_id", areas),
        ("solicitudes", requests, "subtipo_id", ids(lk.tipopeticions, "tipopeticions")),
        ("solicitudes", requests, "estado_id", lk.catalog("avanceestados").select(F.col("_id").alias("_ref"))),
        ("solicitudes", requests, "canal_id", lk.catalog("canals").select(F.col("_id").alias("_ref"))),
        ("solicitudes", requests, "tipolugar_id", lk.catalog("tipolugars").select(F.col("_id").alias("_ref"))),
        ("solicitudes", requests, "usuario_id", users),
        ("avances", entries, "estado", lk.catalog("avanceestados").select(F.col("_id").alias("_ref"))),
        ("avances", entries, "usuario_id", users),
        ("avances", entries, "solicitud_id", requests.select(F.col("_id").alias("_ref"))),
        ("afectada", persons, "tipoIdentificacionId",
         lk.catalog("tipoidentificacions").select(F.col("_id").alias("_ref"))),
        ("afectada", persons, "generoId", lk.catalog("generos").select(F.col("_id").alias("_ref"))),
        ("usuarios", lk.usuarios, "area", areas),
    ]
    parts = []
    for table, df, col, ref in checks:
        probe = df.where(F.col(col).isNotNull()).select("_id", F.col(col).alias("valor"))
        bad = probe.join(ref, probe["valor"] == ref["_ref"], "left_anti")
        parts.append(bad.select(F.lit(table).alias("tabla"), F.lit(col).alias("columna"), "_id", "valor"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def requests_without_entries(requests: DataFrame, entries: DataFrame, enriched: DataFrame) -> DataFrame:
    """Current requests that no current progress entry points to, with their area and intake date."""
    with_entries = entries.where(F.col("solicitud_id").isNotNull()).select(F.col("solicitud_id").alias("_id")).distinct()
    labels = enriched.select("_id", "area")
    return (requests.join(with_entries, "_id", "left_anti").join(labels, "_id", "left")
            .select("_id", "numero", "area", "fechaIngreso"))


def shared_case_numbers(requests: DataFrame) -> DataFrame:
    """Case numbers carried by two or more current requests, with how many and the smallest and greatest id."""
    return (requests.where(F.col("numero").isNotNull()).groupBy("numero")
            .agg(F.count(F.lit(1)).alias("solicitudes"), F.min("_id").alias("primera"), F.max("_id").alias("ultima"))
            .where(F.col("solicitudes") >= 2))


def distinct_persons_cube(requests: DataFrame, enriched: DataFrame, by: tuple[str, ...] = ("area", "estado", "canal")) -> DataFrame:
    """Requests and the distinct persons they name, for every combination of the labels in ``by`` and every subtotal.

    Counts of persons can't be added up, but the combinations in which a person occurs can be gathered in one place.
    So persons are shuffled once, for all levels. A person has at most one entry for each combination of labels.
    """
    labels = F.struct(*by)
    labelled = requests.select("_id", "afectadas_ids").join(enriched.select("_id", labels.alias("x")), "_id")
    levels = [[c for i, c in enumerate(by) if mask >> i & 1] for mask in reversed(range(1 << len(by)))]
    kind = enriched.select(labels.alias("x")).schema["x"].dataType

    def at(level: list[str]) -> Callable[[Column], Column]:
        """What a combination of all labels is at a level."""
        return lambda x: F.struct(F.lit(",".join(level)).alias("nivel"), *(
            (x[c] if c in level else F.lit(None).cast(kind[c].dataType)).alias(c) for c in by))

    named = (labelled.select("x", F.explode(id_pieces("afectadas_ids")).alias("persona")).groupBy("persona").agg(F.collect_set("x").alias("xs")))
    persons = named.select(F.explode(F.flatten(F.array(*(F.array_distinct(F.transform("xs", at(level))) for level in levels)))).alias("g"),
                           F.lit(0).alias("s"), F.lit(1).alias("p"))
    counted = labelled.groupBy("x").agg(F.count(F.lit(1)).alias("s"))
    totals = counted.select(F.explode(F.array(*(at(level)(F.col("x")) for level in levels))).alias("g"), "s", F.lit(0).alias("p"))
    return totals.unionByName(persons).groupBy("g").agg(F.sum("s").alias("solicitudes"), F.sum("p").alias("personas")).select("g.*", "solicitudes", "personas")
