"""The nightly dataflow as one object: each step is computed once, published, and reused.

``Warehouse(spark, source_dir)`` reads the collection exports under
``source_dir`` and writes every table it builds to a :class:`TableStore`.
Given a store that already holds loaded tables (last night's), the loads
merge the new copies into them; a fresh store starts from empty tables.
Exports may be loaded in any order, as long as the store still has the
stages of those loaded before.
Steps depend on each other only through published tables, so each step's
plan starts from Parquet and a failed step leaves earlier tables in place.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docmart.functions.ids import normalize_id
from docmart.operators.attributes import explode_attributes
from docmart.operators.hierarchy import ancestry, hierarchy_order
from docmart.operators.lookup import SizeBound
from docmart.operators.merge import fold_copies, latest_copy, upsert_by_key, upsert_if_changed
from docmart.plans import enrichment, marts
from docmart.plans.enrichment import Lookups
from docmart.plans.mart_changes import MartSources, update_mart_affected
from docmart.plans.staging import FLATTEN, derive_columns
from docmart.session import checkpoint_dir
from docmart.sources.files import read_collection
from docmart.sources.store import TableStore
from docmart.specs import (
    DIMENSIONS,
    FACT_COLLECTIONS,
    LOOKUP_COLLECTIONS,
    TABLES,
    BenefitsParams,
    InterventionsParams,
    LoadParams,
)

log = logging.getLogger(__name__)

# Reference columns of each lookup collection that hold ids.
LOOKUP_ID_COLUMNS = {
    "areas": ("_id", "parent"),
    "usuarios": ("_id", "area"),
    "tipopeticions": ("_id", "tipo"),
    "tipometadatos": ("_id",),
    "catalogos": ("_id", "ref"),
    "unidades": (),
}


class Warehouse:
    """Stage, load, link, enrich and build marts from one folder of collection exports."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 load: LoadParams = LoadParams(), interventions: InterventionsParams = InterventionsParams(),
                 benefits: BenefitsParams = BenefitsParams(), derive: dict | None = None, copies: Column | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store or TableStore.for_run(spark)
        self.load_params = load
        self.interventions_params = interventions
        self.benefits_params = benefits
        # Optional per-collection derive functions: DataFrame -> {column: Column}, applied after flattening.
        self.derive = dict(derive or {})
        # Optional condition on the staged copies to load, such as those of one night.
        self.copies = copies
        self._memo: dict[str, DataFrame] = {}
        self.rows_staged: dict[str, int] = {}
        self._staged_span: dict[str, tuple] = {}
        self.rows_submitted: dict[str, int] = {}

    # -- inputs ---------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        df = read_collection(self.spark, self.source_dir, name)
        return df if self.copies is None or name not in FACT_COLLECTIONS else df.where(self.copies)

    def lookup_table(self, name: str) -> DataFrame:
        """A lookup collection with its id columns normalised."""
        df = self.raw(name)
        cols = LOOKUP_ID_COLUMNS[name]
        return df.withColumns({c: normalize_id(c) for c in cols}) if cols else df

    @cached_property
    def bound(self) -> SizeBound:
        return SizeBound(self.spark, {n: self.raw(n) for n in LOOKUP_COLLECTIONS})

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(**{n: self.lookup_table(n) for n in LOOKUP_COLLECTIONS}, bound=self.bound)

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Cut lineage: checkpoint to the shared checkpoint folder, else write a scratch table."""
        if checkpoint_dir(self.spark):
            if not self.spark.sparkContext.getCheckpointDir():
                self.spark.sparkContext.setCheckpointDir(checkpoint_dir(self.spark))
            return df.checkpoint(eager=True)
        return self.store.publish(f"_scratch/{name}", df)

    # -- extraction and loading -----------------------------------------------
    def staged(self, collection: str) -> DataFrame:
        """Every copy of a collection flattened and written as its new stage (Snappy, bounded file size)."""
        def build():
            # The staged row count is observed while writing, with no extra job.
            seen = Observation(f"stage_{collection}")
            flat = derive_columns(FLATTEN[collection](self.raw(collection)), self.derive.get(collection))
            order = TABLES[collection].order_col
            flat = flat.observe(seen, F.count(F.lit(1)).alias("rows"), F.min(order).alias("first"), F.max(order).alias("last"))
            staged = self.store.publish(f"stage/{collection}", flat,
                                        max_records_per_file=self.load_params.max_records_per_file,
                                        compression=self.load_params.compression)
            self.rows_staged[collection] = int(seen.get["rows"])
            self._staged_span[collection] = seen.get["first"], seen.get["last"]
            return staged
        return self._once(f"stage/{collection}", build)

    def current(self, collection: str) -> DataFrame:
        """The stored table after merging every staged copy by key."""
        spec = TABLES[collection]

        def build():
            copies = self.staged(collection)
            stored = self.store.read(spec.table) if self.store.exists(spec.table) else None
            keep = lambda versions: self.store.publish(f"_scratch/{spec.table}_versions", versions)
            first, last = self._staged_span[collection]
            until = self.store.read(f"{spec.table}_hasta").first()[0] if self.store.exists(f"{spec.table}_hasta") else None
            if stored is not None and first is not None and (until is None or first <= until):
                merged = self._reloaded(collection, stored, keep)
            elif spec.version_col and stored is not None:
                merged = upsert_if_changed(stored, copies, spec.key, spec.version_col, spec.order_col, keep=keep)
            elif spec.version_col:
                merged = fold_copies(copies, spec.key, spec.order_col, spec.version_col, spec.columns, keep=keep)
            elif stored is not None:
                merged = upsert_by_key(stored, copies, spec.key, order=spec.order_col)
            else:
                merged = latest_copy(copies, spec.key, spec.order_col, spec.columns)
            table = self.store.publish(spec.table, merged)
            loaded = max((x for x in (until, last) if x is not None), default=None)
            self.store.publish(f"{spec.table}_hasta", self.spark.createDataFrame([(loaded,)], "hasta timestamp_ntz"))
            self.rows_submitted[spec.table] = self.rows_staged[collection]
            log.info("%s: %d staged rows submitted", spec.table, self.rows_submitted[spec.table])
            return table
        return self._once(spec.table, build)

    def _reloaded(self, collection: str, stored: DataFrame, keep) -> DataFrame:
        """The stored table after an export that isn't later than all before it.

        A copy that the merge once passed over may count now. So the rows of the export's keys are made afresh from
        all copies staged so far.
        """
        spec, copies = TABLES[collection], self.staged(collection)
        touched = copies.select(spec.key).distinct()
        staged = self.spark.read.schema(copies.schema).parquet(*self.store.versions(f"stage/{collection}")).join(touched, spec.key, "left_semi")
        fresh = (fold_copies(staged, spec.key, spec.order_col, spec.version_col, spec.columns, keep=keep) if spec.version_col
                 else latest_copy(staged, spec.key, spec.order_col, spec.columns))
        return stored.join(touched, spec.key, "left_anti").unionByName(fresh)

    def attributes(self, collection: str) -> DataFrame:
        """The child attribute table of ``avances`` (``metadatos``) or ``peticions`` (``solicitudmetadatos``)."""
        parent = "avance_id" if collection == "avances" else "solicitud_id"
        table = "metadatos" if collection == "avances" else "solicitudmetadatos"

        def build():
            copies = self.raw(collection).select("_id", "metadatos", "extraido_en")
            # The stored rows keep their copy's time, by which an older export that comes later is told.
            fresh = explode_attributes(copies, parent_alias=parent, keep_order=True)
            if self.store.exists(table):
                fresh = latest_copy(self.store.read(table).unionByName(fresh), [parent, "pos"], "extraido_en", fresh.columns)
            return self.store.publish(table, fresh).drop("extraido_en")
        return self._once(table, build)

    # -- linking and enrichment -----------------------------------------------
    def linked_affected(self) -> DataFrame:
        def build():
            people = enrichment.link_affected(self.current("personaafectadas"), self.current("peticions"),
                                              self.lookups)
            return self.store.publish("afectada_vinculada", people)
        return self._once("afectada_vinculada", build)

    def linked_responsible(self) -> DataFrame:
        def build():
            people = enrichment.link_responsible(self.current("personaresponsables"), self.current("peticions"))
            return self.store.publish("responsable_vinculado", people)
        return self._once("responsable_vinculado", build)

    def linked_requests(self) -> DataFrame:
        def build():
            return self.store.publish("solicitudes_vinculadas",
                                      enrichment.single_id_requests(self.current("peticions")))
        return self._once("solicitudes_vinculadas", build)

    def people_links(self) -> DataFrame:
        self.linked_requests()
        return enrichment.people_links(self.linked_affected(), self.linked_responsible())

    def enriched(self) -> DataFrame:
        def build():
            df = enrichment.enrich_requests(self.current("peticions"), self.current("avances"), self.lookups)
            return self.store.publish("solicitudes_enriquecidas", df)
        return self._once("solicitudes_enriquecidas", build)

    def legal_entities(self) -> DataFrame:
        def build():
            return self.store.publish("entidadesjuridicas_distritos",
                                      enrichment.legal_entity_districts(self.lookup_table("catalogos")))
        return self._once("entidadesjuridicas_distritos", build)

    # -- marts ----------------------------------------------------------------
    def mart_affected(self) -> DataFrame:
        def build():
            enriched = self.enriched()
            self.legal_entities()
            df = marts.mart_affected(enriched, self.linked_affected(), self.current("avances"),
                                     self.attributes("avances"), self.lookups)
            return self.store.publish("DA_AfectadaEdadGenero", df)
        return self._once("DA_AfectadaEdadGenero", build)

    def update_mart_affected(self) -> DataFrame:
        """Load this export into a store that has the mart, and change only the mart's rows that it affects.

        Returns the rows that the mart held a different number of times before (``antes``) and after (``despues``).
        """
        names = "solicitudes_enriquecidas", "afectada_vinculada", TABLES["avances"].table, "metadatos"
        stored, before = self.store.read("DA_AfectadaEdadGenero"), MartSources(*map(self.store.read, names))
        after = MartSources(self.enriched(), self.linked_affected(), self.current("avances"), self.attributes("avances"))
        return update_mart_affected(stored, before, after, self.lookups, self.store, "DA_AfectadaEdadGenero")

    def mart_interventions(self) -> DataFrame:
        def build():
            df = marts.mart_interventions(self.enriched(), self.current("avances"), self.attributes("avances"),
                                          self.lookups, self.interventions_params)
            return self.store.publish("Intervenciones_poblacion", df)
        return self._once("Intervenciones_poblacion", build)

    def mart_benefits(self) -> DataFrame:
        def build():
            df = marts.mart_benefits(self.enriched(), self.current("avances"), self.attributes("avances"),
                                     self.lookups, self.benefits_params,
                                     lambda part, name: self.store.publish(f"_scratch/{name}", part))
            return self.store.publish("beneficios_af", df)
        return self._once("beneficios_af", build)

    # -- dimensions -----------------------------------------------------------
    def area_hierarchy(self) -> DataFrame:
        def build():
            return self.store.publish("areas_jerarquia", hierarchy_order(self.lookup_table("areas"),
                                                                         self.materialize))
        return self._once("areas_jerarquia", build)

    def area_ancestry(self) -> DataFrame:
        def build():
            return self.store.publish("areas_ancestros", ancestry(self.lookup_table("areas"), self.materialize))
        return self._once("areas_ancestros", build)

    def dimension(self, table: str) -> DataFrame:
        """Reload one lookup table in full; ``areas`` is written parents first."""
        spec = next(d for d in DIMENSIONS if d.table == table)

        def build():
            src = self.lookup_table(spec.collection)
            if spec.catalog:
                src = src.where(F.col("coleccion") == spec.catalog)
            for old, new in spec.renames:
                src = src.withColumnRenamed(old, new)
            df = src.select(*spec.columns)
            if table == "areas":
                order = self.area_hierarchy().select("_id", "depth", "unreachable")
                # A global sort: part files come out in (depth, _id) order, parents first.
                df = (df.join(order, "_id")
                      .orderBy(F.col("unreachable"), F.col("depth").asc_nulls_last(), "_id")
                      .select(*spec.columns))
            return self.store.publish(f"dim/{table}", df)
        return self._once(f"dim/{table}", build)

    # -- everything -------------------------------------------------------------
    def build_all(self) -> dict[str, DataFrame]:
        """Stage and load every collection, then link, enrich and rebuild the marts."""
        out = {}
        for c in FACT_COLLECTIONS:
            out[TABLES[c].table] = self.current(c)
        out["metadatos"] = self.attributes("avances")
        out["solicitudmetadatos"] = self.attributes("peticions")
        out["solicitudes_vinculadas"] = self.linked_requests()
        out["afectada_vinculada"] = self.linked_affected()
        out["responsable_vinculado"] = self.linked_responsible()
        out["solicitudes_enriquecidas"] = self.enriched()
        out["entidadesjuridicas_distritos"] = self.legal_entities()
        out["DA_AfectadaEdadGenero"] = self.mart_affected()
        out["Intervenciones_poblacion"] = self.mart_interventions()
        out["beneficios_af"] = self.mart_benefits()
        return out
