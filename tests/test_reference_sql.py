"""Every job with reference SQL returns the same multiset of rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from docmart.plans import queries
from docmart.plans.reference_sql import reference_sql
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root, duck_views

FOLDERS = [f for f in ("sf0.001", "odd") if (data_root() / f).is_dir()]
NAMES = sorted(reference_sql())
if os.environ.get("DOCMART_TEST_JOBS"):
    NAMES = [n for n in NAMES if n in os.environ["DOCMART_TEST_JOBS"].split(",")]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    path = str(data_root() / folder)
    df = getattr(queries, name)(spark, path)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck_views(path), reference_sql()[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} / sql-only {only_sql}"
