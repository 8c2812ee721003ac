"""Entry points: one function per job, each taking ``(spark, source_dir)`` and returning a DataFrame.

``source_dir`` holds one Parquet export per collection (``<name>.parquet``).
Every call builds its own :class:`Warehouse` in a fresh run folder of the
session's table store, so runs never see each other's state; the returned
DataFrame reads the job's published result where the job writes one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.attributes import latest_attributes
from docmart.operators.links import backlink_limited as _backlink_limited
from docmart.operators.links import multi_id_rows
from docmart.operators.merge import change_log, upsert_columns, upsert_documents
from docmart.operators.normalize import coerce_audit_timestamps
from docmart.operators.similar import similar_names
from docmart.plans import histories, overlaps, reports, upkeep
from docmart.plans.enrichment import LABEL_COLUMNS
from docmart.plans.warehouse import Warehouse
from docmart.sources.files import export_jsonl, read_json_snapshot, scan_documents as _scan_documents
from docmart.sources.files import collection_path, null_sentinels, scan_parquet_prefix, split_json_lines
from docmart.sources.files import scan_schema_drift as _scan_schema_drift, snapshot_json as _snapshot_json
from docmart.sources.store import TableStore
from docmart.specs import DIMENSIONS, FACT_COLLECTIONS, LOOKUP_COLLECTIONS, RAW_SCHEMAS, TABLES


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


# -- extraction -----------------------------------------------------------------

def _stage(spark, source_dir, collection):
    return _wh(spark, source_dir).staged(collection)


def stage_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged request copy flattened into typed rows and written as the new stage."""
    return _stage(spark, source_dir, "peticions")


def stage_progress_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged progress-entry copy flattened and written as the new stage."""
    return _stage(spark, source_dir, "avances")


def stage_affected_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged affected-person copy flattened and written as the new stage."""
    return _stage(spark, source_dir, "personaafectadas")


def stage_responsible_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged responsible-person copy flattened and written as the new stage."""
    return _stage(spark, source_dir, "personaresponsables")


def stage_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged applicant copy flattened and written as the new stage."""
    return _stage(spark, source_dir, "solicitantes")


def extract_all_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the five fact collections and report rows staged per collection."""
    wh = _wh(spark, source_dir)
    for c in FACT_COLLECTIONS:
        wh.staged(c)
    rows = [(c, wh.rows_staged[c]) for c in FACT_COLLECTIONS]
    return spark.createDataFrame(rows, "coleccion string, filas bigint")


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request copies updated on or after 2025-06-01, fields ``_id, area, estado, updatedAt`` only."""
    cutoff = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    return _scan_documents(spark, collection_path(source_dir, "peticions"), RAW_SCHEMAS["peticions"],
                           where=F.col("updatedAt") >= cutoff, fields=["_id", "area", "estado", "updatedAt"])


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows per collection and extraction night."""
    wh = _wh(spark, source_dir)
    return reports.load_counts({c: wh.raw(c).select("extraido_en") for c in FACT_COLLECTIONS})


def date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date values and parse failures per table and column, before loading."""
    wh = _wh(spark, source_dir)
    return reports.date_parse_failures({t: wh.raw(t) for t in reports.DATE_COLUMNS})


def snapshot_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dump each lookup collection as a JSON snapshot, read it back with its schema, compare."""
    wh = _wh(spark, source_dir)
    parts = []
    for name in LOOKUP_COLLECTIONS:
        original = wh.raw(name)
        path = wh.store.new_version(f"snapshots/{name}")
        _snapshot_json(original, path)
        back = read_json_snapshot(spark, path, RAW_SCHEMAS[name])
        cols = original.columns
        # Multiset equality: every distinct row occurs equally often on both sides.
        a = original.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
        b = back.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
        j = a.join(b, [a[c].eqNullSafe(b[c]) for c in cols], "full")
        same = F.coalesce(F.col("_na"), F.lit(0)) == F.coalesce(F.col("_nb"), F.lit(0))
        parts.append(j.agg(F.coalesce(F.sum("_nb"), F.lit(0)).cast("long").alias("filas"),
                           (F.count(F.when(~same, 1)) == 0).alias("identico"))
                     .select(F.lit(name).alias("tabla"), "filas", "identico"))
    return reduce(lambda x, y: x.unionByName(y), parts)


# -- loading ----------------------------------------------------------------------

def load_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all staged request copies by ``_id`` with the version guard, in extraction order."""
    return _wh(spark, source_dir).current("peticions")


def load_progress_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all staged progress-entry copies by ``_id``; the latest staged copy wins."""
    return _wh(spark, source_dir).current("avances")


def load_affected_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all staged affected-person copies by ``_id`` with the version guard."""
    return _wh(spark, source_dir).current("personaafectadas")


def load_responsible_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all staged responsible-person copies by ``_id`` with the version guard."""
    return _wh(spark, source_dir).current("personaresponsables")


def load_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all staged applicant copies by ``_id`` with the version guard."""
    return _wh(spark, source_dir).current("solicitantes")


def load_entry_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed attributes of progress entries, one row per entry and position."""
    return _wh(spark, source_dir).attributes("avances")


def load_request_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed attributes of requests, one row per request and position."""
    return _wh(spark, source_dir).attributes("peticions")


def request_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each distinct staged request copy: inserted, updated or kept by the guarded merge."""
    spec = TABLES["peticions"]
    return change_log(_wh(spark, source_dir).staged("peticions"), spec.key, spec.order_col, spec.version_col)


def merge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge later request documents into the first night's collection by ``_id``.

    The stored collection is each request's copy from its first extraction
    night; the incoming documents are all later copies. In columnar exports
    an absent field reads as NULL, so a field counts as present when it is
    non-NULL.
    """
    raw = _wh(spark, source_dir).raw("peticions")
    first_night = raw.groupBy("_id").agg(F.min(F.to_date("extraido_en")).alias("_night"))
    tagged = raw.join(first_night, "_id").withColumn("_first", F.to_date("extraido_en") == F.col("_night"))
    cols = [c for c in raw.columns]
    stored = tagged.where("_first").groupBy("_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != "_id"]), "extraido_en").alias("_r")
    ).select("_id", "_r.*")
    incoming = tagged.where(~F.col("_first")).select(*cols)
    return upsert_documents(stored, incoming, "_id", "extraido_en")


# -- linking and enrichment ----------------------------------------------------------

def link_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Affected and responsible persons linked to requests, affected ones labelled and banded."""
    return _wh(spark, source_dir).people_links()


def age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current affected person's age text in the adult and child band schemes."""
    from docmart.functions.bands import age_band, child_age_band
    persons = _wh(spark, source_dir).current("personaafectadas")
    return persons.select("_id", "edad", age_band("edad").alias("rango_etario"),
                          child_age_band("edad").alias("rango_etario_infantil"))


def export_multi_id_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests whose person lists name several persons, written as JSON Lines for the linking step."""
    wh = _wh(spark, source_dir)
    req = wh.current("peticions")
    rows = multi_id_rows(req, "afectadas_ids", "afectada").unionByName(
        multi_id_rows(req, "responsables_ids", "responsable"))
    for field, table in (("afectadas_ids", "afectada"), ("responsables_ids", "responsable")):
        part = rows.where(F.col("campo") == field)
        export_jsonl(part, wh.store.new_version(f"export/{table}"), field, table, value_col="ids")
    return rows


def backlink_limited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link affected persons using only the first 1,000 single-person requests by id."""
    wh = _wh(spark, source_dir)
    return _backlink_limited(wh.current("personaafectadas"), wh.current("peticions"), "afectadas_ids", 1000)


def contested_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person ids named by several requests, how many, and the request the linking rule picks."""
    return reports.contested_persons(_wh(spark, source_dir).current("peticions"))


def persons_without_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current affected persons that no current request names."""
    wh = _wh(spark, source_dir)
    return reports.persons_without_request(wh.current("personaafectadas"), wh.current("peticions"))


def set_request_creator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request's creator: the author of its earliest progress entry."""
    from docmart.plans.enrichment import set_request_creator as _set
    wh = _wh(spark, source_dir)
    return _set(wh.current("peticions"), wh.current("avances")).select("_id", "usuario_id")


def enrich_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current requests with creator and labels; writes the enriched table and the legal-entity districts."""
    wh = _wh(spark, source_dir)
    wh.legal_entities()
    return wh.enriched().select("_id", *LABEL_COLUMNS)


def label_requests_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-pass labels on requests with their own user; misses clear labels."""
    from docmart.plans.enrichment import label_requests_all as _label
    wh = _wh(spark, source_dir)
    return _label(wh.current("peticions"), wh.lookups).select(
        "_id", "tipolugar", "area", "parent_area", "canal", "tipo", "subtipo", "usuario_carga", "area_carga")


def legal_entity_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each legal entity's judicial district, from its name."""
    return _wh(spark, source_dir).legal_entities()


# -- marts and figures ----------------------------------------------------------------

def mart_affected(spark: SparkSession, source_dir: str) -> DataFrame:
    """The affected-persons dashboard table, rebuilt in full."""
    return _wh(spark, source_dir).mart_affected()


def update_mart_affected(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """What the last night's extraction removes from and adds to the affected-persons table, applied to it.

    The nights before it are loaded first, as the stored state that the last one meets. All tables are thus written twice,
    so they are packed more tightly than usual.
    """
    store = store or TableStore.for_run(spark, compression="zstd")
    latest = [_wh(spark, source_dir).raw(c).agg(F.max("extraido_en").alias("t")) for c in ("peticions", "avances", "personaafectadas")]
    night = reduce(DataFrame.union, latest).agg(F.to_date(F.max("t"))).first()[0]
    start = F.lit(night).cast("date").cast("timestamp_ntz")
    Warehouse(spark, source_dir, store, copies=F.col("extraido_en") < start).mart_affected()
    return Warehouse(spark, source_dir, store, copies=F.col("extraido_en") >= start).update_mart_affected()


def mart_interventions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prison-population interventions table, rebuilt in full."""
    return _wh(spark, source_dir).mart_interventions()


def mart_benefits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benefits table of the two classification directorates, rebuilt in full."""
    return _wh(spark, source_dir).mart_benefits()


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly run end to end; returns one row per written table with its row count."""
    wh = _wh(spark, source_dir)
    tables = wh.build_all()
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def affected_by_band_gender_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct linked affected persons per parent area, gender and age band."""
    wh = _wh(spark, source_dir)
    return reports.affected_by_band_gender_area(wh.people_links(), wh.enriched())


def interventions_per_user_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interventions per user, month and type."""
    return reports.interventions_per_user_month(_wh(spark, source_dir).mart_interventions())


def benefit_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per requested benefit and outcome."""
    return reports.benefit_outcomes(_wh(spark, source_dir).mart_benefits())


def requests_by_status_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current requests per status label, channel label and intake year."""
    return reports.requests_per_year(_wh(spark, source_dir).enriched(), ["estado", "canal"])


def requests_per_complex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched requests per facility complex and intake year."""
    return reports.requests_per_year(_wh(spark, source_dir).enriched(), ["complejo"])


def entries_per_user_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current progress entries per author and month."""
    return reports.entries_per_user_month(_wh(spark, source_dir).current("avances"))


def applicant_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current requests per applicant subtype and intake year."""
    wh = _wh(spark, source_dir)
    return reports.applicant_mix(wh.current("peticions"), wh.current("solicitantes"))


def responsible_group_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests and responsible persons per staff group."""
    wh = _wh(spark, source_dir)
    return reports.responsible_group_load(wh.current("peticions"), wh.current("personaresponsables"), wh.lookups)


def attribute_type_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute use per attribute type over entries and requests."""
    wh = _wh(spark, source_dir)
    return reports.attribute_type_usage(wh.attributes("avances"), wh.attributes("peticions"), wh.lookups)


def approx_distinct_persons_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons named by each area's current requests."""
    wh = _wh(spark, source_dir)
    return reports.approx_distinct_persons_per_area(wh.current("peticions"), wh.enriched())


def entry_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th-percentile days from intake to the first entry, per parent area."""
    wh = _wh(spark, source_dir)
    return reports.entry_delay_quantiles(wh.current("peticions"), wh.current("avances"), wh.enriched())


# -- dimensions -----------------------------------------------------------------------

def refresh_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the users table in full; the previous state stays until the new one is complete."""
    return _wh(spark, source_dir).dimension("usuarios")


def refresh_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the twelve lookup tables, areas parents first; one summary row per target row."""
    wh = _wh(spark, source_dir)
    parts = []
    for spec in DIMENSIONS:
        d = wh.dimension(spec.table)
        ref = F.col(spec.ref_col) if spec.ref_col else F.lit(None).cast("string")
        parts.append(d.select(F.lit(spec.table).alias("tabla"), "_id", "nombre", ref.alias("ref")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def area_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The area tree with depth and orphan and cycle flags."""
    return _wh(spark, source_dir).area_hierarchy().select("_id", "nombre", "parent", "depth", "is_orphan",
                                                           "unreachable")


def area_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every area with each ancestor and the distance."""
    return _wh(spark, source_dir).area_ancestry()


def dimension_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored references that match no lookup row."""
    wh = _wh(spark, source_dir)
    return reports.dimension_orphans(wh.current("peticions"), wh.current("avances"),
                                     wh.current("personaafectadas"), wh.lookups)


# -- streaming --------------------------------------------------------------------------

def _stream(spark: SparkSession, source_dir: str, collection: str, store: TableStore | None, after_batch=None) -> DataFrame:
    from docmart.plans.staging import FLATTEN
    from docmart.streaming.incremental import stream_load
    store = store or TableStore.for_run(spark)
    return stream_load(spark, collection_path(source_dir, collection), RAW_SCHEMAS[collection], FLATTEN[collection],
                       TABLES[collection], store, store.table_dir(f"_checkpoints/{collection}"), after_batch=after_batch)


def load_incremental(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stream staged request copies into the requests table with a checkpoint; equals the batch load.

    Given the store of an earlier call, it resumes there: only files that have come since are read.
    """
    return _stream(spark, source_dir, "peticions", store)


def stream_progress_entries(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stream staged progress-entry copies into the entries table with a checkpoint; latest copy wins.

    Given the store of an earlier call, it resumes there, as :func:`load_incremental` does.
    """
    return _stream(spark, source_dir, "avances", store)


# -- data quality -------------------------------------------------------------------------

def requests_without_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current requests with no current progress entry, for follow-up."""
    wh = _wh(spark, source_dir)
    return reports.requests_without_entries(wh.current("peticions"), wh.current("avances"), wh.enriched())


def shared_case_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case numbers used by more than one current request."""
    return reports.shared_case_numbers(_wh(spark, source_dir).current("peticions"))


def match_affected_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Affected persons that were probably recorded more than once, graded by how well they match."""
    wh = _wh(spark, source_dir)
    return upkeep.match_persons(wh.current("personaafectadas"), wh.store)


# -- histories, replays and upkeep ----------------------------------------------------------

def status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request's statuses in turn, from when to when, from its progress entries."""
    wh = _wh(spark, source_dir)
    statuses = wh.lookup_table("catalogos").where("coleccion = 'avanceestados'")
    return upkeep.status_periods(wh.current("avances"), statuses)


def area_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests and affected persons of every area and of all areas below it."""
    wh = _wh(spark, source_dir)
    return upkeep.area_rollup(wh.current("peticions"), wh.lookup_table("areas"), wh.area_ancestry())


def reload_lookup_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the status lookup and empty every table that refers to it; rows before and after."""
    wh = _wh(spark, source_dir)
    for collection in FACT_COLLECTIONS:
        wh.current(collection)
    wh.attributes("avances")
    wh.attributes("peticions")
    fresh = wh.dimension("avanceestados")
    names = {"avanceestados": "dim/avanceestados", **{t: t for t in upkeep.REFERENCES}}
    before = {t: wh.store.read(n).count() for t, n in names.items()}
    upkeep.reload_table(wh.store, names["avanceestados"], "avanceestados", fresh, cascade=True)
    rows = [(t, before[t], wh.store.read(n).count()) for t, n in names.items()]
    return spark.createDataFrame(rows, "tabla string, filas_antes bigint, filas_despues bigint")


def set_single_person_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The only affected and only responsible person of each request, kept on the requests table."""
    wh = _wh(spark, source_dir)
    copies, spec = wh.staged("peticions"), TABLES["peticions"]
    single = upkeep.single_person_ids(copies, change_log(copies, spec.key, spec.order_col, spec.version_col))
    table = wh.store.publish(spec.table, wh.current("peticions").join(single, "_id", "left"))
    return table.select("_id", "afectada_id_single", "responsable_id_single")


def upsert_attribute_columns(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Entry attributes by their own id: type, detail and date follow the latest copy, the load time stays.

    Given the store of an earlier call, the copies are merged into the attributes it holds.
    """
    store, table = store or TableStore.for_run(spark), "atributos"
    fresh = latest_attributes(_wh(spark, source_dir).raw("avances"))
    if store.exists(table):
        fresh = upsert_columns(store.read(table), fresh, ["avance_id", "clave"], ["tipometadato_id", "detalle", "fecha"])
    return store.publish(table, fresh)


def clean_text_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """An export in which missing values and timestamps became text, cleaned and written to the stage."""
    raw = spark.read.parquet(collection_path(source_dir, "afectadas_texto"))
    cleaned = coerce_audit_timestamps(null_sentinels(raw))
    return TableStore.for_run(spark).publish("stage/afectadas_texto", cleaned)


def read_stage_in_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """All staged progress entries in order of arrival, numbered without gaps."""
    wh = _wh(spark, source_dir)
    schema = wh.staged("avances").schema
    staged = scan_parquet_prefix(spark, wh.store.current_path("stage/avances"), schema)
    return upkeep.number_rows(staged, wh.store, ["extraido_en", "_id"])


def scan_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Affected persons from two writers, one of which inferred numbers and ordered columns its own way."""
    files = [collection_path(source_dir, name) for name in ("personaafectadas", "afectadas_numeros")]
    return _scan_schema_drift(spark, files, RAW_SCHEMAS["personaafectadas"])


def quarantine_bad_json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of a JSON Lines export that load, and those set aside, counted."""
    lines = spark.read.parquet(collection_path(source_dir, "lineas_exportadas"))
    fields = "_id string, afectadas_ids string, responsables_ids string, tabla string"
    good, bad = split_json_lines(lines, "texto", fields)
    store = TableStore.for_run(spark)
    loaded, aside = store.publish("lineas", good), store.publish("lineas_apartadas", bad)
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias("lineas")).select(F.lit(name).alias("estado"), "lineas")
    return count(loaded, "cargada").unionByName(count(aside, "rechazada"))


# -- changes over time ------------------------------------------------------------------------

def entries_with_request_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged progress entry with its request's version, status and area as stored at the end of that night."""
    wh = _wh(spark, source_dir)
    return histories.entries_with_versions(wh.staged("avances"), wh.staged("peticions"), TABLES["peticions"], wh.store)


def changes_per_night(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows that each night's load added to or changed in the five fact tables, with the changed columns."""
    wh = _wh(spark, source_dir)
    return reduce(DataFrame.unionByName, [histories.nightly_changes(wh.staged(c), TABLES[c]) for c in FACT_COLLECTIONS])


def _closing(wh: Warehouse) -> DataFrame:
    return histories.closing_status_ids(wh.lookup_table("catalogos").where("coleccion = 'avanceestados'"))


def _open_days(wh: Warehouse) -> DataFrame:
    return wh.store.publish("solicitudes_abiertas", histories.open_days(wh.current("peticions"), wh.current("avances"), _closing(wh))
                            .select("_id", "area_id", "afectadas_ids", "abre", "cierra"))


def open_requests_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests opened, closed and still open per area and day, with the highest backlog so far."""
    return histories.backlog(_open_days(_wh(spark, source_dir)))


def simultaneous_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request, the others about one of its persons that were open at the same time."""
    wh = _wh(spark, source_dir)
    return overlaps.simultaneous_requests(_open_days(wh), wh.store)


def overdue_requests(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Open requests on which nobody worked for more than 90 days, watched while progress entries stream in.

    After each batch, the requests that are overdue by then are written to ``solicitudes_demoradas``. Given the store
    of an earlier call, the stream resumes there, as in :func:`load_incremental`.
    """
    wh = Warehouse(spark, source_dir, store)
    closing = wh.store.publish("estados_de_cierre", _closing(wh))
    report = lambda entries: wh.store.publish("solicitudes_demoradas", histories.overdue_now(entries, closing, wh.store))
    return histories.pauses(_stream(spark, source_dir, "avances", wh.store, report), closing, wh.store)


def similar_person_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Affected persons whose name differs from another's by one or two typing errors."""
    wh = _wh(spark, source_dir)
    return similar_names(wh.current("personaafectadas"), wh.store)


def distinct_persons_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct affected persons for every combination of area, status and channel and every subtotal."""
    wh = _wh(spark, source_dir)
    return reports.distinct_persons_cube(wh.current("peticions"), wh.enriched())
