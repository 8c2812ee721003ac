"""Estimating jobs against exact answers computed by brute force on the same tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from docmart.plans import queries
from docmart.plans.warehouse import Warehouse
from tests.conftest import data_root

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if (data_root() / f).is_dir()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_persons_within_five_percent(spark, folder):
    path = str(data_root() / folder)
    got = {r.area: r.personas_aprox for r in queries.approx_distinct_persons_per_area(spark, path).collect()}
    wh = Warehouse(spark, path)
    area = {r["_id"]: r.area for r in wh.enriched().select("_id", "area").collect()}
    exact = defaultdict(set)
    for r in wh.current("peticions").select("_id", "afectadas_ids").collect():
        exact[area[r["_id"]]]  # every area with requests appears, even with no pieces
        for piece in (r.afectadas_ids or "").split(","):
            if piece:
                exact[area[r["_id"]]].add(piece)
    assert set(got) == set(exact)
    for a, people in exact.items():
        assert abs(got[a] - len(people)) <= 0.05 * len(people), (a, got[a], len(people))


@pytest.mark.parametrize("folder", FOLDERS)
def test_entry_delay_quantiles_within_one_percent_of_rank(spark, folder):
    path = str(data_root() / folder)
    got = {r.parent_area: r for r in queries.entry_delay_quantiles(spark, path).collect()}
    wh = Warehouse(spark, path)
    parent = {r["_id"]: r.parent_area for r in wh.enriched().select("_id", "parent_area").collect()}
    first = {}
    for r in wh.current("avances").select("solicitud_id", "fecha").collect():
        if r.solicitud_id is not None and r.fecha is not None:
            first[r.solicitud_id] = min(first.get(r.solicitud_id, r.fecha), r.fecha)
    days = defaultdict(list)
    for r in wh.current("peticions").select("_id", "fechaIngreso").collect():
        if r.fechaIngreso is not None and r["_id"] in first:
            days[parent[r["_id"]]].append((first[r["_id"]] - r.fechaIngreso).total_seconds() / 86400)
    assert set(got) == set(days)
    for key, values in days.items():
        values.sort()
        n = len(values)
        assert got[key].solicitudes == n
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, abs_tol=1e-9)]
            assert ranks, (key, value)
            assert min(abs(rank - q * n) for rank in ranks) <= max(1.0, 0.01 * n) + 1, (key, q, ranks, n)
