"""Jobs whose results SQL doesn't state: folds over copies, reloads, and lines of text."""

import json
import random
import tempfile

import pytest

from docmart.plans import queries, upkeep
from docmart.plans.staging import flatten_requests
from docmart.plans.warehouse import Warehouse
from docmart.sources.files import split_json_lines
from docmart.sources.store import TableStore


def test_single_person_ids_follow_the_merge_copy_by_copy(spark, small_dir):
    copies = {(r["_id"], r.extraido_en): r for r in flatten_requests(spark.read.parquet(f"{small_dir}/peticions.parquet")).collect()}
    version, single = {}, {}
    for (key, _), row in sorted(copies.items(), key=lambda x: x[0][1]):
        if key in version and (row.mongo_updated_at is None or version[key] in (None, row.mongo_updated_at)):
            stored = False
        else:
            version[key], stored = row.mongo_updated_at, True
        ids = single.setdefault(key, [None, None])
        for i, text in enumerate((row.afectadas_ids, row.responsables_ids)):
            if stored and text and "," not in text:
                ids[i] = text
    got = {r["_id"]: [r.afectada_id_single, r.responsable_id_single] for r in queries.set_single_person_ids(spark, small_dir).collect()}
    assert got == single


def test_matched_persons_equal_a_comparison_of_all_pairs(spark):
    # Made-up persons with few values, so that every level and many ties occur.
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    people = [(f"p{i:03d}", pick("1", " 1", "2", "3", "4x", "4X ", "", None, str(i), str(i)), pick("Ana", "ana ", "Eva", "Zoé", " ", None),
               pick("Paz", "PAZ", "Gil", "Sol", None)) for i in range(120)]
    plain = lambda x: (x or "").strip().lower() or None
    want = {}
    for key, *mine in people:
        found = {}
        for other, *theirs in people:
            same = [plain(a) is not None and plain(a) == plain(b) for a, b in zip(mine, theirs)]
            level = "cien" if all(same) else "alta" if same[0] else "baja" if same[1] and same[2] else None
            if other != key and level:
                found.setdefault(level, []).append(other)
        best = next((level for level in ("cien", "alta", "baja") if level in found), None)
        if best:
            want[key] = (best, len(found[best]), min(found[best]))
    df = spark.createDataFrame(people, "_id string, identificacion string, nombre string, apellido string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="persons-"))
    got = {r["_id"]: (r.nivel, r.coincidencias, r.candidata) for r in upkeep.match_persons(df, store).collect()}
    assert got == want and {v[0] for v in want.values()} == {"cien", "alta", "baja"}


def test_reload_empties_what_refers_to_the_table_only_on_request(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="reload-"))
    tables = ["dim/avanceestados", *upkeep.REFERENCES]
    for name in tables:
        store.publish(name, spark.range(3))
    rows = lambda: {n: store.read(n).count() for n in tables}
    assert upkeep.reload_table(store, tables[0], "avanceestados", spark.range(5)) == []
    assert rows() == {n: 5 if n == tables[0] else 3 for n in tables}
    with pytest.raises(Exception):
        upkeep.reload_table(store, tables[0], "avanceestados", spark.range(1).selectExpr("raise_error('no') AS id"), cascade=True)
    assert rows() == {n: 5 if n == tables[0] else 3 for n in tables}
    upkeep.reload_table(store, tables[0], "avanceestados", spark.range(4), cascade=True)
    assert rows() == {n: 4 if n == tables[0] else 3 if n == "solicitante" else 0 for n in tables}


def test_attributes_merged_again_change_nothing(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="attributes-"))
    once = sorted(map(str, queries.upsert_attribute_columns(spark, small_dir, store).collect()))
    assert once and sorted(map(str, queries.upsert_attribute_columns(spark, small_dir, store).collect())) == once


def test_json_lines_are_good_where_a_strict_parser_takes_them(spark, small_dir):
    good = 0
    for row in spark.read.parquet(f"{small_dir}/lineas_exportadas.parquet").collect():
        try:
            good += isinstance(json.loads(row.texto or ""), dict)
        except ValueError:
            pass
    got = {r.estado: r.lineas for r in queries.quarantine_bad_json_lines(spark, small_dir).collect()}
    total = spark.read.parquet(f"{small_dir}/lineas_exportadas.parquet").count()
    assert got == {"cargada": good, "rechazada": total - good}


def test_malformed_json_lines_are_told_by_a_strict_parser(spark):
    # Made-up lines, most of them deliberately damaged.
    texts = ['{"_id":"a"}', '\t{"_id":"a"} \r', '{"_id":"a"}] garbage', '{"_id":"a"}]', '{"_id":"a"},{"_id":"b"}', '{"_id":"a"}{"_id":"b"}', '{"_id":"a"',
             '{"_id":"a', '{"_id":"a"}}', "{'_id':'a'}", '{"_id":"a",}', '{"_id":"a\tb"}', '["a"]', '"a"', "", " ", None, "{}", '{"other":[1,{"x":"]"}]}',
             '{"_id":"a"},{"_fin":1}] x', '{"_id":null}', "\u00a0{}", '{"_id":"a"} // x']
    good, bad = split_json_lines(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), "text", "_id string")
    want = {}
    for n, text in enumerate(texts):
        try:
            if isinstance(row := json.loads(text or ""), dict):
                want[n] = row.get("_id")
        except ValueError:
            pass
    assert {r.n: r["_id"] for r in good.collect()} == want and len(want) == 5
    assert {r.n: r.text for r in bad.collect()} == {n: t for n, t in enumerate(texts) if n not in want}


def test_exports_load_in_any_order(spark, small_dir):
    exports, nights = {}, range(6, 10)
    for night in nights:
        exports[night] = tempfile.mkdtemp(prefix="export-")
        for c in ("peticions", "avances"):
            spark.read.parquet(f"{small_dir}/{c}.parquet").where(f"day(extraido_en) = {night}").write.mode("overwrite").parquet(f"{exports[night]}/{c}.parquet")
    tables = lambda wh: [sorted(map(str, df.collect())) for df in (wh.current("peticions"), wh.current("avances"), wh.attributes("avances"))]
    want = tables(Warehouse(spark, small_dir, TableStore(spark, tempfile.mkdtemp(prefix="whole-"))))
    for order in ((6, 7, 8, 9), (7, 8, 9, 6), (9, 7, 6, 8)):
        store = TableStore(spark, tempfile.mkdtemp(prefix="nights-"))
        for night in order:
            got = tables(Warehouse(spark, exports[night], store))
        assert got == want, order


def test_documents_merge_field_by_field(spark, small_dir):
    rows = {(r["_id"], r.extraido_en): r.asDict(recursive=True) for r in spark.read.parquet(f"{small_dir}/peticions.parquet").collect()}
    want, night = {}, {}
    for (key, when), row in sorted(rows.items(), key=lambda x: x[0][1]):
        first = night.setdefault(key, when.date()) == when.date()
        want[key] = row if first else want[key] | {k: v for k, v in row.items() if v is not None}
    got = {r["_id"]: r.asDict(recursive=True) for r in queries.merge_documents(spark, small_dir).collect()}
    assert "metadatos" in next(iter(got.values()))
    assert {k: {c: v[c] for c in v if c != "extraido_en"} for k, v in got.items()} == \
        {k: {c: v[c] for c in got[k] if c != "extraido_en"} for k, v in want.items()}


def test_drifting_files_keep_their_values(spark, small_dir):
    got = {r["_id"]: r for r in queries.scan_schema_drift(spark, small_dir).collect()}
    numbers = spark.read.parquet(f"{small_dir}/afectadas_numeros.parquet").collect()
    for r in numbers:
        age = r.infoDemografica.edad if r.infoDemografica else None
        found = got[r["_id"]]
        assert (found.infoDemografica.edad if found.infoDemografica else None) == (None if age is None else str(age))
        assert found.identificacion == (None if r.identificacion is None else str(r.identificacion))
