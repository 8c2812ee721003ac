"""Values carried along keys, similar names, nightly changes, backlogs and overlaps against plain versions."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docmart.operators.merge import fold_copies, latest_copy
from docmart.operators.running import asof_join, last_before
from docmart.operators.similar import similar_names
from docmart.plans import histories, overlaps, queries
from docmart.plans.staging import FLATTEN
from docmart.sources.files import read_collection
from docmart.sources.store import TableStore
from docmart.specs import FACT_COLLECTIONS, TABLES


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="histories-"))


def rows_of_one_large_key(size=600):
    rng = random.Random(5)
    return [(i, rng.choice(("a", "b", "b", "b", "b", "c", None)), rng.randint(0, 40), rng.choice((None, None, i))) for i in range(size)]


def test_last_value_is_carried_over_the_parts_of_a_key(spark, store):
    rows = rows_of_one_large_key()
    df = spark.createDataFrame(rows, "id long, k string, t int, v long")
    for current in (False, True):
        for sign, order in ((1, [F.col("t"), F.col("id")]), (-1, [F.desc("t"), F.desc("id")])):
            got = {r.id: r.found for r in last_before(df, "k", order, F.col("v"), store, "found", with_current=current).collect()}
            for i, k, t, _ in rows:
                place = (sign * t, sign * i)
                before = [(sign * u, sign * j, v) for j, x, u, v in rows
                          if x == k and v is not None and ((sign * u, sign * j) < place or current and j == i)]
                assert got[i] == (max(before)[2] if before else None) or k is None


def test_asof_join_takes_the_last_row_that_is_not_later(spark, store):
    left, right = rows_of_one_large_key(), {(k, t): v for _, k, t, v in rows_of_one_large_key(90) if k}
    got = asof_join(spark.createDataFrame(left, "id long, k string, t int, v long"),
                    spark.createDataFrame([(*kt, v) for kt, v in right.items()], "k string, at int, w long"), "k", "t", "at", ["w"], "id", store, "x")
    assert got.columns == ["id", "k", "t", "v", "w"]
    got = {r.id: r.w for r in got.collect()}
    assert len(got) == len(left)
    for i, k, t, _ in left:
        earlier = [at for x, at in right if x == k and at <= t]
        assert got[i] == (right[k, max(earlier)] if earlier else None)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark, store):
    # Made-up names: variants of short, middling and very long ones, with repeats and blanks.
    rng = random.Random(8)
    bases = ["Ana Paz", "Zoé Gil", "María José Núñez de la Torre", "B C", "Juan Ignacio Maximiliano Fernández", "x" * 30 + " " + "yz" * 20]
    people = [("p-1", None, "Paz"), ("p-2", " ", "Paz"), ("p-3", "Ana", "")]
    for i in range(260):
        name = list(rng.choice(bases))
        for _ in range(rng.choice((0, 0, 1, 2, 3))):
            at = rng.randrange(len(name))
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "e", "É", "😀"])
        first, _, last = "".join(name).partition(" ")
        people.append((f"p{i:03d}", f" {first.upper()}" if i % 7 == 0 else first, last))
    names = {i: f"{a.strip(' ').lower()} {b.strip(' ').lower()}" for i, a, b in people if (a or "").strip(" ") and (b or "").strip(" ")}
    want = {}
    for i, x in names.items():
        near = [(d, j) for j, y in names.items() if abs(len(x) - len(y)) < 3 and 1 <= (d := edits(x, y)) <= 2]
        if near:
            want[i] = (len(near), *min(near))
    got = {r["_id"]: (r.parecidas, r.distancia, r.candidata) for r in similar_names(
        spark.createDataFrame(people, "_id string, nombre string, apellido string"), store).collect()}
    assert got == want and len(want) > 150


def test_nightly_changes_are_what_successive_loads_differ_in(spark, small_dir):
    got = defaultdict(dict)
    for r in queries.changes_per_night(spark, small_dir).collect():
        assert (r.noche, r["_id"]) not in got[r.tabla]
        got[r.tabla][r.noche, r["_id"]] = (r.cambio, r.columnas)
    for collection in FACT_COLLECTIONS:
        spec = TABLES[collection]
        copies = FLATTEN[collection](read_collection(spark, small_dir, collection)).cache()
        before, want = {}, {}
        for (night,) in sorted(copies.select(F.to_date("extraido_en")).distinct().collect()):
            known = copies.where(F.to_date("extraido_en") <= F.lit(night))
            table = fold_copies(known, "_id", "extraido_en", spec.version_col, spec.columns) if spec.version_col else latest_copy(known, "_id", "extraido_en", spec.columns)
            now = {r["_id"]: r.asDict() for r in table.collect()}
            for key, row in now.items():
                differ = sorted(c for c in row if key in before and row[c] != before[key][c])
                if key not in before or differ:
                    want[night, key] = ("cambio", ",".join(differ)) if key in before else ("alta", None)
            before = now
        assert got[spec.table] == want and want


def test_crowded_persons_are_counted_like_others(spark, store):
    rng = random.Random(1)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = []
    for i in range(160):
        start = rng.randint(0, 60)
        people = {rng.choice(("h1", "h1", "h2", "h3", f"p{rng.randint(0, 30)}")) for _ in range(rng.randint(0, 4))}
        rows.append((f"r{i:03d}", day(start), rng.choice((None, day(start), day(start + rng.randint(0, 20)))), ",".join(people) or None))
    want = {}
    for key, a, b, people in rows:
        mine = set((people or "").split(",")) - {""}
        met = [mine & set((p or "").split(",")) for k, x, y, p in rows if k != key and (b is None or x <= b) and (y is None or a <= y)]
        want[key] = (sum(map(bool, met)), len(set().union(*met)))
    df = spark.createDataFrame(rows, "_id string, abre date, cierra date, afectadas_ids string")
    for crowded in (1000, 25):
        got = {r["_id"]: (r.simultaneas, r.personas) for r in overlaps.simultaneous_requests(df, store, crowded).collect()}
        assert got == want


def test_overdue_requests_are_reported_while_the_stream_runs_and_survive_a_stop(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="overdue-"))
    first = sorted(map(tuple, queries.overdue_requests(spark, small_dir, store).collect()), key=str)
    assert sorted(map(tuple, queries.overdue_requests(spark, small_dir, store).collect()), key=str) == first
    reported = {tuple(r) for r in store.read("solicitudes_demoradas").collect()}
    assert reported == {(s, start) for s, start, end in first if end is None} and reported


def test_histories_of_empty_tables(spark, store):
    entries = spark.createDataFrame([], "_id string, solicitud_id string, estado string, fecha timestamp_ntz")
    closing = spark.createDataFrame([], "estado string")
    assert histories.pauses(entries, closing, store).count() == histories.overdue_now(entries, closing, store).count() == 0
