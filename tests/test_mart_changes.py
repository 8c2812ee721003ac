"""The updated mart and its differences against marts built in full before and after the last night."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docmart.plans import queries
from docmart.plans.marts import AFFECTED_COLUMNS
from docmart.plans.mart_changes import row_differences
from docmart.plans.warehouse import Warehouse
from docmart.sources.store import TableStore
from tests.conftest import data_root


@pytest.mark.parametrize("folder", [f for f in ("sf0.001", "odd") if (data_root() / f).is_dir()])
def test_update_equals_a_full_rebuild(spark, folder):
    path, store = str(data_root() / folder), TableStore(spark, tempfile.mkdtemp(prefix="mart-"))
    got = {tuple(r)[:-2]: (r.antes, r.despues) for r in queries.update_mart_affected(spark, path, store).collect()}
    night = F.lit(spark.read.parquet(f"{path}/avances.parquet").agg(F.to_date(F.max("extraido_en"))).first()[0])
    rows = lambda df: Counter(map(tuple, df.select(*AFFECTED_COLUMNS).collect()))
    before = rows(Warehouse(spark, path, copies=F.to_date("extraido_en") < night).mart_affected())
    after = rows(queries.mart_affected(spark, path))
    assert got == {r: (before[r], after[r]) for r in before.keys() | after.keys() if before[r] != after[r]} and got
    assert rows(store.read("DA_AfectadaEdadGenero")) == after


def test_repeated_and_null_rows_are_counted(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, b int")
    got = row_differences(table([("x", 1), ("x", 1), (None, None)]), table([("x", 1), (None, None), ("y", None)]), ["a", "b"])
    assert sorted(map(tuple, got.collect())) == [("x", 1, 2, 1), ("y", None, 0, 1)]
