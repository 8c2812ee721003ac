"""Physical plans: no Python evaluation, no Cartesian products, lookups broadcast, filters pushed down."""

from __future__ import annotations

import re
import tempfile

import pytest

from docmart.plans import enrichment, marts
from docmart.plans.warehouse import Warehouse
from docmart.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return Warehouse(spark, small_dir, TableStore.for_run(spark, tempfile.mkdtemp(prefix="docmart-plan-")))


def test_heavy_jobs_stay_in_the_jvm(wh):
    plans = [
        enrichment.enrich_requests(wh.current("peticions"), wh.current("avances"), wh.lookups),
        enrichment.link_affected(wh.current("personaafectadas"), wh.current("peticions"), wh.lookups),
        marts.mart_affected(wh.enriched(), wh.linked_affected(), wh.current("avances"), wh.attributes("avances"),
                            wh.lookups),
        marts.mart_benefits(wh.enriched(), wh.current("avances"), wh.attributes("avances"), wh.lookups),
        marts.mart_interventions(wh.enriched(), wh.current("avances"), wh.attributes("avances"), wh.lookups),
    ]
    for df in plans:
        p = _plan(df)
        assert not re.search(r"EvalPython|CartesianProduct|BroadcastNestedLoopJoin", p), p


def test_lookups_are_broadcast(wh):
    p = _plan(enrichment.label_requests(wh.current("peticions"), wh.lookups))
    assert p.count("BroadcastHashJoin") >= 8


def test_filters_and_projections_reach_the_scan(wh):
    p = _plan(wh.current("peticions").where("area_id = 'x'").select("_id"))
    assert "PushedFilters: [IsNotNull(area_id), EqualTo(area_id,x)]" in p
    assert "ReadSchema: struct<_id:string,area_id:string>" in p


def test_loading_into_a_stored_table_changes_nothing_on_a_second_night(spark, small_dir):
    store = TableStore.for_run(spark, tempfile.mkdtemp(prefix="docmart-nightly-"))
    first = {r["_id"]: tuple(r) for r in Warehouse(spark, small_dir, store).current("peticions").collect()}
    again = {r["_id"]: tuple(r) for r in Warehouse(spark, small_dir, store).current("peticions").collect()}
    assert first == again
    entries = Warehouse(spark, small_dir, store).current("avances").count()
    assert Warehouse(spark, small_dir, store).current("avances").count() == entries
