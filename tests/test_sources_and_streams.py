"""File sources and sinks, the table store, the area tree and streaming loads."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.hierarchy import ancestry, hierarchy_order
from docmart.plans import queries
from docmart.plans.staging import flatten_requests
from docmart.sources.files import (
    conform_columns,
    read_collection,
    read_jsonl_lenient,
    scan_parquet_prefix,
    scan_schema_drift,
    scan_skip_bad_files,
    write_parquet_chunks,
)
from docmart.sources.store import TableStore
from docmart.specs import RAW_SCHEMAS, TABLES
from docmart.streaming.incremental import CopyLogMerge, stream_load


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="docmart-t-")


def _materialize(store):
    return lambda df, name: store.publish(f"_scratch/{name}", df)


def test_store_publishes_versions_and_keeps_the_last_complete(spark):
    store = TableStore(spark, _fresh())
    store.publish("t", spark.range(3))
    store.publish("t", spark.range(5))
    assert len(store.versions("t")) == 2
    assert TableStore(spark, store.root).read("t").count() == 5


def test_store_packs_tables_as_told(spark):
    texts = spark.range(20_000).selectExpr("sha2(CAST(id % 5000 AS STRING), 256) AS texto", "id").coalesce(1)
    size = {}
    for codec in ("snappy", "zstd"):
        store = TableStore(spark, _fresh(), codec)
        assert store.publish("t", texts).count() == 20_000
        folder = store.current_path("t")
        size[codec] = sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(f".{codec}.parquet"))
    assert 0 < size["zstd"] < size["snappy"]


def test_stage_files_are_bounded_and_replace_the_previous_stage(spark, small_dir):
    store = TableStore(spark, _fresh())
    raw = read_collection(spark, small_dir, "avances")
    first = store.publish("stage/avances", raw.select("_id", "extraido_en"), max_records_per_file=100)
    files = first.select(F.input_file_name()).distinct().count()
    assert files >= raw.count() // 100
    second = store.publish("stage/avances", raw.select("_id", "extraido_en").limit(10), max_records_per_file=100)
    assert TableStore(spark, store.root).read("stage/avances").count() == 10
    assert second.count() == 10


def test_scan_parquet_prefix_missing_folder_is_empty(spark):
    df = scan_parquet_prefix(spark, _fresh() + "/nothing", RAW_SCHEMAS["areas"], with_arrival=True)
    assert df.count() == 0 and "_file" in df.columns


def test_schema_drift_conforms_files(spark):
    root = _fresh()
    spark.createDataFrame([("a", 30)], "_id string, edad bigint").write.parquet(f"{root}/long")
    spark.createDataFrame([("b", "8 meses")], "_id string, edad string").write.parquet(f"{root}/text")
    spark.createDataFrame([("c", "x")], "_id string, extra string").write.parquet(f"{root}/absent")
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("edad", T.StringType())])
    got = sorted(tuple(r) for r in scan_schema_drift(spark, [f"{root}/long", f"{root}/text", f"{root}/absent"],
                                                     schema).collect())
    assert got == [("a", "30"), ("b", "8 meses"), ("c", None)]


def test_conform_columns_orders_and_fills(spark):
    df = spark.createDataFrame([("1", "x")], "b string, extra string")
    out = conform_columns(df, RAW_SCHEMAS["unidades"])
    assert out.columns == ["nombre", "complejo"] and out.first()["nombre"] is None


def test_skip_bad_files_reports_them(spark):
    root = _fresh() + "/stage"
    write_parquet_chunks(spark.range(25).selectExpr("CAST(id AS STRING) AS _id"), root, max_records_per_file=10)
    # Made up for the test: bytes that are not Parquet, under a Parquet name.
    with open(f"{root}/part-junk.parquet", "wb") as fh:
        fh.write(b"PAR1 junk")
    rows, report = scan_skip_bad_files(spark, root, spark.range(1).selectExpr("CAST(id AS STRING) AS _id").schema)
    assert rows.count() == 25
    skipped = [r.archivo for r in report.where("omitido").collect()]
    assert len(skipped) == 1 and skipped[0].endswith("part-junk.parquet")


def test_skip_bad_files_tells_damaged_from_empty_files(spark):
    root = _fresh()
    data = spark.range(200_000).selectExpr("CAST(id AS STRING) AS _id", "sha2(CAST(id AS STRING), 256) AS texto").coalesce(1)
    data.write.option("parquet.block.size", 1 << 20).parquet(f"{root}/whole")
    data.limit(0).write.parquet(f"{root}/none")
    part = lambda name: next(f"{root}/{name}/{f}" for f in os.listdir(f"{root}/{name}") if f.endswith(".parquet"))
    os.makedirs(f"{root}/stage")
    shutil.copyfile(part("whole"), f"{root}/stage/whole.parquet")
    shutil.copyfile(part("none"), f"{root}/stage/none.parquet")
    # Made up for the test: a file whose middle is overwritten.
    content = bytearray(open(part("whole"), "rb").read())
    content[len(content) // 2:len(content) // 2 + 200_000] = b"x" * 200_000
    with open(f"{root}/stage/damaged.parquet", "wb") as fh:
        fh.write(content)
    _, report = scan_skip_bad_files(spark, f"{root}/stage", data.schema)
    rows = {os.path.basename(r.archivo): r for r in report.collect()}
    assert (rows["whole.parquet"].filas, rows["whole.parquet"].omitido) == (200_000, False)
    assert (rows["none.parquet"].filas, rows["none.parquet"].filas_archivo, rows["none.parquet"].omitido) == (0, 0, False)
    assert rows["damaged.parquet"].filas < rows["damaged.parquet"].filas_archivo == 200_000 and rows["damaged.parquet"].omitido


def test_jsonl_lenient_splits_bad_lines(spark):
    root = _fresh()
    # Made up for the test: one good line, one truncated object, one line that is not JSON.
    with open(f"{root}/part-0.json", "w", encoding="utf-8") as fh:
        fh.write('{"_id": "1", "ids": "a,b", "tabla": "afectada"}\n{"_id": "2", "ids": "a\nnot json\n')
    schema = spark.createDataFrame([], "_id string, ids string, tabla string").schema
    good, bad = read_jsonl_lenient(spark, root, schema)
    assert [r["_id"] for r in good.collect()] == ["1"]
    assert bad.count() == 2


def test_area_tree(spark):
    store = TableStore(spark, _fresh())
    nodes = spark.createDataFrame([
        ("c", "child first", "b"), ("b", "mid", "a"), ("a", "root", None), ("o", "orphan", "zz"),
        ("o2", "under orphan", "o"), ("x", "cycle", "y"), ("y", "cycle", "x"), ("u", "under cycle", "x"),
    ], "_id string, nombre string, parent string")
    h = {r["_id"]: (r.depth, r.is_orphan, r.unreachable) for r in hierarchy_order(nodes, _materialize(store)).collect()}
    assert h == {"a": (0, False, False), "b": (1, False, False), "c": (2, False, False), "o": (0, True, False),
                 "o2": (1, False, False), "x": (None, False, True), "y": (None, False, True),
                 "u": (None, False, True)}
    anc = {(r["_id"], r.ancestro_id): r.distancia for r in ancestry(nodes, _materialize(store)).collect()}
    assert anc[("c", "a")] == 2 and anc[("c", "c")] == 0 and ("o", "zz") not in anc
    assert anc[("u", "y")] == 2 and anc[("x", "y")] == 1 and anc[("y", "y")] == 0


def _split_by_night(spark, small_dir) -> list[str]:
    """The request export as one Parquet file per extraction night, newest night first."""
    root = _fresh()
    raw = read_collection(spark, small_dir, "peticions")
    nights = sorted({r.d for r in raw.select(F.to_date("extraido_en").alias("d")).distinct().collect()}, reverse=True)
    files = []
    for i, night in enumerate(nights):
        raw.where(F.to_date("extraido_en") == F.lit(night)).coalesce(1).write.parquet(f"{root}/n{i}")
        part = next(f for f in os.listdir(f"{root}/n{i}") if f.endswith(".parquet"))
        files.append(f"{root}/n{i}/{part}")
    return files


def _drop_in(folder: str, files: list[str]) -> None:
    for f in files:
        shutil.copyfile(f, f"{folder}/night-{os.path.basename(os.path.dirname(f))}.parquet")


def test_stream_equals_batch_load_and_resumes(spark, small_dir):
    folder = _fresh()
    _drop_in(folder, _split_by_night(spark, small_dir))
    batch = {r["_id"]: tuple(r) for r in queries.load_requests(spark, small_dir).collect()}
    store = TableStore(spark, _fresh())
    checkpoint = store.table_dir("_checkpoint")
    spec = TABLES["peticions"]
    out = stream_load(spark, folder, RAW_SCHEMAS["peticions"], flatten_requests, spec, store, checkpoint)
    assert {r["_id"]: tuple(r) for r in out.collect()} == batch
    # A restart from the same checkpoint finds nothing new and leaves the table as it was.
    again = stream_load(spark, folder, RAW_SCHEMAS["peticions"], flatten_requests, spec, store, checkpoint)
    assert {r["_id"]: tuple(r) for r in again.collect()} == batch


def test_stream_stopped_after_one_batch_resumes_without_loss(spark, small_dir):
    nights = _split_by_night(spark, small_dir)
    batch = {r["_id"]: tuple(r) for r in queries.load_requests(spark, small_dir).collect()}
    store = TableStore(spark, _fresh())
    checkpoint = store.table_dir("_checkpoint")
    spec = TABLES["peticions"]
    folder = _fresh()
    _drop_in(folder, nights[:1])
    stream_load(spark, folder, RAW_SCHEMAS["peticions"], flatten_requests, spec, store, checkpoint)
    _drop_in(folder, nights[1:])
    out = stream_load(spark, folder, RAW_SCHEMAS["peticions"], flatten_requests, spec, store, checkpoint)
    assert {r["_id"]: tuple(r) for r in out.collect()} == batch


@pytest.mark.parametrize(("files_a_batch", "batches"), [(None, 1), (4, 3)])
def test_many_waiting_files_are_drained_in_few_batches(spark, small_dir, files_a_batch, batches):
    folder, store, spec = _fresh() + "/export", TableStore(spark, _fresh()), TABLES["peticions"]
    read_collection(spark, small_dir, "peticions").repartition(12).write.parquet(folder)
    seen = []
    out = stream_load(spark, folder, RAW_SCHEMAS["peticions"], flatten_requests, spec, store, store.table_dir("_checkpoint"),
                      files_a_batch, after_batch=lambda table: seen.append(table.count()))
    assert len(seen) == batches and seen == sorted(seen)
    want = {r["_id"]: tuple(r) for r in queries.load_requests(spark, small_dir).collect()}
    assert {r["_id"]: tuple(r) for r in out.collect()} == want


def test_in_order_batches_merge_onto_the_table_without_reading_the_log(spark, small_dir):
    nights = list(reversed(_split_by_night(spark, small_dir)))
    assert len(nights) >= 2
    spec = TABLES["peticions"]
    store = TableStore(spark, _fresh())
    batches = [flatten_requests(spark.read.schema(RAW_SCHEMAS["peticions"]).parquet(f)) for f in nights]
    sink = CopyLogMerge(store, spec, batches[0].schema)
    for i, b in enumerate(batches):
        sink(b, i)
    assert sink.in_order_batches == list(range(1, len(nights)))
    # Only the rows of touched keys were written; the state is the same before and after it is published whole.
    assert not store.exists(spec.table)
    want = {r["_id"]: tuple(r) for r in queries.load_requests(spark, small_dir).collect()}
    assert {r["_id"]: tuple(r) for r in sink.state().collect()} == want
    # Replaying the last batch, as after a stop before its commit was recorded, changes nothing.
    sink = CopyLogMerge(store, spec, batches[0].schema)
    sink(batches[-1], len(nights) - 1)
    assert {r["_id"]: tuple(r) for r in sink.state().collect()} == want
    sink.compact()
    assert {r["_id"]: tuple(r) for r in store.read(spec.table).collect()} == want


@pytest.mark.parametrize(("collection", "stream", "load"), [
    ("peticions", queries.load_incremental, queries.load_requests),
    ("avances", queries.stream_progress_entries, queries.load_progress_entries)])
def test_streams_read_folder_exports_and_resume_in_their_store(spark, small_dir, collection, stream, load):
    root = _fresh()
    raw = read_collection(spark, small_dir, collection)
    raw.where("pmod(hash(_id, extraido_en), 3) > 0").repartition(3).write.parquet(f"{root}/{collection}.parquet")
    store = TableStore(spark, _fresh())
    first = stream(spark, root, store).count()
    raw.where("pmod(hash(_id, extraido_en), 3) = 0").write.mode("append").parquet(f"{root}/{collection}.parquet")
    got = {r["_id"]: tuple(r) for r in stream(spark, root, store).collect()}
    assert got == {r["_id"]: tuple(r) for r in load(spark, small_dir).collect()} and 0 < first <= len(got)


def test_build_warehouse_twice_gives_the_same_marts(spark, small_dir):
    a = {r.tabla: r.filas for r in queries.build_warehouse(spark, small_dir).collect()}
    b = {r.tabla: r.filas for r in queries.build_warehouse(spark, small_dir).collect()}
    assert a == b and a["DA_AfectadaEdadGenero"] > 0


def test_scan_documents_equals_filtered_full_read(spark, small_dir):
    got = sorted(tuple(r) for r in queries.scan_documents(spark, small_dir).collect())
    full = read_collection(spark, small_dir, "peticions")
    want = sorted(tuple(r) for r in full.where(F.col("updatedAt") >= F.lit(dt.datetime(2025, 6, 1)))
                  .select("_id", "area", "estado", "updatedAt").collect())
    assert got == want
