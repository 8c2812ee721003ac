"""Whole-table normalisation and the derive hook."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from docmart.operators.normalize import audit_columns, coerce_audit_timestamps, normalize_ids
from docmart.plans.warehouse import Warehouse
from docmart.sources.files import null_sentinels
from docmart.sources.store import TableStore

WRAPPED = '{"$oid": "5de9e050210000000000007d"}'


def test_normalize_ids_at_any_depth(spark):
    df = spark.createDataFrame(
        [(WRAPPED, ("x", WRAPPED), [WRAPPED, None, "plain"], [(WRAPPED, 1)], 7),
         (None, None, None, None, None)],
        "a string, s struct<t: string, u: string>, l array<string>, m array<struct<_id: string, n: int>>, k int")
    first, second = normalize_ids(df).collect()
    plain = "5de9e050210000000000007d"
    assert first.a == plain and first.s.u == plain and first.s.t == "x"
    assert first.l == [plain, None, "plain"] and first.m[0]["_id"] == plain and first.k == 7
    assert second.a is None and second.s is None and second.l is None and second.m is None


def test_coerce_audit_timestamps_by_name(spark):
    df = spark.createDataFrame([("2023-05-02T10:00:00Z", "NaT", "keep")], "createdAt string, updatedAt string, x string")
    assert audit_columns(df) == ["createdAt", "updatedAt"]
    row = coerce_audit_timestamps(df).first()
    assert row.createdAt == dt.datetime(2023, 5, 2, 10) and row.updatedAt is None and row.x == "keep"


def test_null_sentinels(spark):
    df = spark.createDataFrame([("NaT", float("nan"), "ok"), ("NaN", 1.5, None)], "a string, b double, c string")
    rows = null_sentinels(df).collect()
    assert (rows[0].a, rows[0].b, rows[0].c) == (None, None, "ok")
    assert (rows[1].a, rows[1].b) == (None, 1.5)


def test_derive_hook_adds_columns_to_the_stage(spark, small_dir):
    store = TableStore.for_run(spark, tempfile.mkdtemp(prefix="docmart-derive-"))
    wh = Warehouse(spark, small_dir, store,
                   derive={"solicitantes": lambda df: {"es_judicial": F.col("tipoSolicitante") == "SolicitanteJudicial"}})
    staged = wh.staged("solicitantes")
    assert "es_judicial" in staged.columns
    assert staged.where("es_judicial").count() == staged.where("tipoSolicitante = 'SolicitanteJudicial'").count()
