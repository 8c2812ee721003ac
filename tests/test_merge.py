"""Merges by key: the guarded fold against a brute-force sequential apply, modes, updates, documents."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from docmart.operators.merge import (
    change_log,
    fold_copies,
    latest_copy,
    update_from,
    update_where,
    upsert_by_key,
    upsert_columns,
    upsert_documents,
    upsert_if_changed,
)

SCHEMA = "k string, ts timestamp_ntz, v bigint, payload string"


def _t(i):
    return dt.datetime(2026, 1, 6) + dt.timedelta(hours=i)


def brute_force(rows, mode="changed"):
    """Apply each key's copies in order, one by one."""
    state = {}
    for k, ts, v, payload in sorted(rows, key=lambda r: (r[0], r[1])):
        if k not in state:
            state[k] = (k, v, payload)
            continue
        old_v = state[k][1]
        if mode == "changed":
            ok = old_v is not None and v is not None and old_v != v
        elif mode == "null_safe":
            ok = old_v != v
        else:
            ok = old_v is not None and v is not None and v > old_v
        if ok:
            state[k] = (k, v, payload)
    return sorted(state.values())


def random_copies(seed, keys=12, max_copies=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        for i in range(rnd.randint(1, max_copies)):
            v = rnd.choice([None, 1, 2, 3])
            rows.append((f"k{k}", _t(i), v, f"k{k}-c{i}-v{v}"))
            if rnd.random() < 0.2:  # an identical copy staged twice in one run
                rows.append((f"k{k}", _t(i), v, f"k{k}-c{i}-v{v}"))
    return rows


@pytest.mark.parametrize("mode", ["changed", "null_safe", "newer"])
@pytest.mark.parametrize("seed", range(6))
def test_fold_matches_sequential_apply(spark, mode, seed):
    rows = random_copies(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in fold_copies(df, "k", "ts", "v", ["k", "v", "payload"], mode).collect())
    assert got == brute_force(rows, mode)


def test_fold_scans_its_copies_three_times_at_most(spark, tmp_path):
    spark.createDataFrame(random_copies(5), SCHEMA).write.parquet(f"{tmp_path}/copies")
    scans = []

    def count_scans(df):
        scans.append(df._jdf.queryExecution().optimizedPlan().toString().count("parquet"))

    def keep(df):
        count_scans(df)
        df.write.parquet(f"{tmp_path}/versions")
        return spark.createDataFrame(spark.read.parquet(f"{tmp_path}/versions").collect(), df.schema)

    count_scans(fold_copies(spark.read.parquet(f"{tmp_path}/copies"), "k", "ts", "v", ["k", "v", "payload"], keep=keep))
    assert sum(scans) == 3


def test_fold_does_not_depend_on_partitioning(spark):
    rows = random_copies(42, keys=40)
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(tuple(r) for r in fold_copies(df.repartition(1), "k", "ts", "v", ["k", "v", "payload"]).collect())
    b = sorted(tuple(r) for r in fold_copies(df.repartition(7, "payload"), "k", "ts", "v",
                                             ["k", "v", "payload"]).collect())
    assert a == b


# The guard table: stored version, incoming version -> replaced under each mode.
GUARD = [
    (1, 2, True, True, True), (2, 1, True, True, False), (1, 1, False, False, False),
    (None, 1, False, True, False), (1, None, False, True, False), (None, None, False, False, False),
]


@pytest.mark.parametrize("stored,incoming,changed,null_safe,newer", GUARD)
def test_guard_table(spark, stored, incoming, changed, null_safe, newer):
    target = spark.createDataFrame([("a", stored, "old")], "k string, v bigint, payload string")
    source = spark.createDataFrame([("a", _t(1), incoming, "new"), ("b", _t(1), 5, "inserted")], SCHEMA)
    for mode, want in (("changed", changed), ("null_safe", null_safe), ("newer", newer)):
        out = {r.k: r.payload for r in upsert_if_changed(target, source, "k", "v", "ts", mode).collect()}
        assert out["a"] == ("new" if want else "old"), mode
        assert out["b"] == "inserted"


def test_loading_again_changes_nothing(spark):
    rows = random_copies(7)
    df = spark.createDataFrame(rows, SCHEMA)
    once = fold_copies(df, "k", "ts", "v", ["k", "v", "payload"])
    again = upsert_if_changed(once, df, "k", "v", "ts")
    # A second load applies the same copies after the stored row; each key ends where it was.
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_latest_copy(spark):
    df = spark.createDataFrame([("a", _t(1), 1, "x"), ("a", _t(3), 2, "y"), ("a", _t(2), 3, "z"),
                                ("b", _t(1), None, "w")], SCHEMA)
    assert sorted(map(tuple, latest_copy(df, "k", "ts", ["k", "payload"]).collect())) == [("a", "y"), ("b", "w")]


@pytest.mark.parametrize("hot_rows,bucket", [(100_000, "hour"), (100_000, "day"), (4, "hour"), (0, "day")])
def test_change_log_matches_sequential_apply(spark, hot_rows, bucket):
    rows = random_copies(3, keys=20)
    df = spark.createDataFrame(rows, SCHEMA)
    # A low hot_rows cuts the keys with more copies into order ranges instead of time slices.
    log = {(r["k"], r["ts"]): (r["accion"], r["version_anterior"], r["version_nueva"])
           for r in change_log(df, "k", "ts", "v", bucket=bucket, hot_rows=hot_rows, pieces=3).collect()}
    state = {}
    for k, ts, v, _ in sorted(set(rows), key=lambda r: (r[0], r[1])):
        if k not in state:
            want = ("insert", None, v)
            state[k] = v
        else:
            ok = state[k] is not None and v is not None and state[k] != v
            want = ("update" if ok else "keep", state[k], v)
            if ok:
                state[k] = v
        assert log[(k, ts)] == want
    assert sum(1 for a, _, _ in log.values() if a == "insert") == len(state)


def test_change_log_with_one_key_crowding_one_hour(spark):
    # Made-up copies: key "hot" holds a third of all rows, all within one hour, seconds apart.
    rnd = random.Random(17)
    base = dt.datetime(2026, 1, 6)
    rows = [("hot", base + dt.timedelta(seconds=i), rnd.choice([None, 1, 2]), "p") for i in range(1500)]
    rows += [(f"k{k}", _t(i), rnd.choice([None, 1, 2]), "p") for k in range(300) for i in range(10)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    out = change_log(df, "k", "ts", "v", hot_rows=500, pieces=16)
    got = {(r["k"], r["ts"]): (r["accion"], r["version_anterior"], r["version_nueva"]) for r in out.collect()}
    state, want = {}, {}
    for k, ts, v, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        if k not in state:
            want[(k, ts)] = ("insert", None, v)
            state[k] = (v, v is None)
            continue
        cur, frozen = state[k]
        ok = not frozen and cur is not None and v is not None and cur != v
        want[(k, ts)] = ("update" if ok else "keep", None if frozen else cur, v)
        if ok:
            state[k] = (v, False)
    assert got == want


def test_update_from_sets_null_on_match_and_keeps_unmatched(spark):
    t = spark.createDataFrame([("a", "old"), ("b", "old")], "k string, c string")
    s = spark.createDataFrame([("a", None)], "k string, c string")
    out = {r.k: r.c for r in update_from(t, s, "k", ["c"]).collect()}
    assert out == {"a": None, "b": "old"}


def test_update_where(spark):
    t = spark.createDataFrame([("a", 1), ("b", 5)], "k string, n int")
    out = {r.k: r.n for r in update_where(t, {"n": F.col("n") * 10}, F.col("n") > 2).collect()}
    assert out == {"a": 1, "b": 50}


def test_upsert_by_key_last_duplicate_wins_and_keeps_other_columns(spark):
    t = spark.createDataFrame([("a", "x", "keep"), ("b", "y", "keep")], "k string, c string, other string")
    s = spark.createDataFrame([("a", None, 1), ("a", "late", 2), ("z", "new", 1)], "k string, c string, o int")
    out = {r.k: (r.c, r.other) for r in upsert_by_key(t, s, "k", ["c"], order="o").collect()}
    assert out == {"a": ("late", "keep"), "b": ("y", "keep"), "z": ("new", None)}


def test_upsert_columns_updates_only_listed(spark):
    t = spark.createDataFrame([("a", "t1", "d1", "keep")], "k string, tipo string, detalle string, extra string")
    s = spark.createDataFrame([("a", "t2", "d2", "changed"), ("b", "t3", "d3", "new")],
                              "k string, tipo string, detalle string, extra string")
    out = {r.k: tuple(r)[1:] for r in upsert_columns(t, s, "k", ["tipo", "detalle"]).collect()}
    assert out == {"a": ("t2", "d2", "keep"), "b": ("t3", "d3", "new")}


def test_upsert_documents_present_fields(spark):
    stored = spark.createDataFrame([("1", 1, 2)], "id string, a int, b int")
    incoming = spark.createDataFrame([("1", 3, None, 1, ["a"]), ("2", None, 7, 1, ["b"]), (None, 9, 9, 1, ["a", "b"])],
                                     "id string, a int, b int, o int, present array<string>")
    out = {r.id: (r.a, r.b) for r in upsert_documents(stored, incoming, "id", "o", present="present").collect()}
    assert out == {"1": (3, 2), "2": (None, 7)}
    explicit_null = spark.createDataFrame([("1", None, None, 1, ["b"])],
                                          "id string, a int, b int, o int, present array<string>")
    out = {r.id: (r.a, r.b) for r in upsert_documents(stored, explicit_null, "id", "o", present="present").collect()}
    assert out == {"1": (1, None)}


def test_fold_with_one_key_holding_a_third_of_the_copies(spark):
    # Made-up copies: key "hot" holds a third of all rows, spread over many partitions.
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        rows.append(("hot", _t(i), rnd.choice([None, 1, 2, 3, 4]), f"hot-{i}"))
    for k in range(600):
        for i in range(10):
            rows.append((f"k{k}", _t(i), rnd.choice([None, 1, 2]), f"k{k}-{i}"))
    df = spark.createDataFrame(rows, SCHEMA).repartition(16)
    for mode in ("changed", "null_safe", "newer"):
        got = sorted(tuple(r) for r in fold_copies(df, "k", "ts", "v", ["k", "v", "payload"], mode).collect())
        assert got == brute_force(rows, mode), mode


def test_product_join_equals_plain_join_for_crowded_keys(spark):
    from docmart.operators.skew import hot_keys, product_join

    # Made-up rows: "hot" is crowded on both sides, "wide" on one, and hundreds of keys have a few rows each.
    left = spark.createDataFrame([("hot", i) for i in range(90)] + [("wide", 1)] + [(f"k{i % 200}", i) for i in range(400)] + [(None, 0)],
                                 "k string, a int")
    right = spark.createDataFrame([("hot", i, "x") for i in range(80)] + [("wide", i, "w") for i in range(500)]
                                  + [(f"k{i % 220}", i, "y") for i in range(600)] + [(None, 1, "z")], "k string, b int, c string")
    want = sorted(tuple(r) for r in left.join(right, "k").collect())
    # Made in one piece, cut into pieces of 100 rows, and with every key crowded.
    for piece, keys in ((10**7, 10_000), (100, 10_000), (1, 10_000), (1, 3)):
        out = product_join(left, right, "k", ["a"], ["b", "c"], piece_rows=piece, max_keys=keys)
        assert sorted(tuple(r) for r in out.collect()) == want
    assert [r.k for r in hot_keys(right, "k", min_rows=100).collect()] == ["wide"]
    assert hot_keys(right, "k", min_rows=1000).isEmpty()
    # More keys pass the first bound than may be kept: the second bound, a share of all rows, leaves the largest.
    assert [r.k for r in hot_keys(right, "k", min_rows=1, max_keys=3).collect()] == ["wide"]
