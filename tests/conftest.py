"""Shared fixtures: one local Spark session, the test-data folders, DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from docmart.session import build_session

TABLES = ("peticions", "avances", "personaafectadas", "personaresponsables", "solicitantes", "areas", "usuarios",
          "tipopeticions", "tipometadatos", "catalogos", "unidades", "afectadas_texto")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="docmart-tests-")
    session = build_session(
        "local[8]", app="docmart-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.docmart.warehouse": f"{scratch}/warehouse",
           "spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
