"""Table mutations expressed as functions from the old table state to the new.

Parquet tables cannot be updated in place, so every merge here returns the
next state as a DataFrame; the caller publishes it. Folds over the copies of
one key are written as aggregations (map-side partial aggregation, then a
shuffle on the key) and joins against per-key summaries, never as a window
over all copies of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions.ids import as_col

MODES = ("changed", "null_safe", "newer")

Keep = Callable[[DataFrame], DataFrame]


def _as_is(df: DataFrame) -> DataFrame:
    return df


def _row(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _as_order(order) -> Column:
    """Order column as a sortable number when it is a timestamp (used to negate it)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, as_col(order))


def latest_copy(copies: DataFrame, key, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the copy with the greatest ``order``. Equal orders must be identical copies."""
    keys = _keys(key)
    agg = copies.groupBy(*keys).agg(F.max_by(_row(columns), F.col(order)).alias("_r"))
    return agg.select("_r.*")


def fold_copies(copies: DataFrame, key, order: str, version: str, columns: Sequence[str],
                mode: str = "changed", keep: Keep = _as_is) -> DataFrame:
    """Final state after applying every copy of each key in ``order``, with a version guard.

    The first copy inserts the row. A later copy replaces the whole row when
    the guard passes against the stored version:

    * ``changed`` (default): both versions non-NULL and unequal, so an older
      version wins too and a NULL on either side blocks the update;
    * ``null_safe``: versions differ, NULL counting as a value;
    * ``newer``: both non-NULL and the incoming one is greater.

    Copies with equal ``order`` must be identical. ``columns`` lists the
    output columns and must include the key and the version.

    Which copy survives is found from keys, versions and orders alone. Whole
    rows are read once, to fetch that copy by key and order, so a key holding
    a large share of all copies is spread over many tasks. ``keep`` may store
    the summary of each key's versions and return it read back; the copies are
    then read three times in all, and otherwise five.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    keys = _keys(key)
    narrow = copies.select(*keys, F.col(version).alias("_v"), F.col(order).alias("_t"))
    v, first, last = F.col("_v"), F.col("_from"), F.col("_to")
    versions = keep(narrow.groupBy(*keys, "_v").agg(F.min("_t").alias("_from"), F.max("_t").alias("_to")))
    counts = F.lit(True) if mode == "null_safe" else v.isNotNull()
    # A version that only ever grows ends on its greatest value; otherwise the last one that could pass the guard stays.
    final = F.max_by(v, F.when(counts, v if mode == "newer" else last))
    per_key = versions.groupBy(*keys).agg(final.alias("_final"), F.min(first).alias("_first"), F.min_by(v, first).alias("_first_v"))
    # A first copy without a version can't be replaced, unless NULL counts as a value.
    frozen = F.lit(False) if mode == "null_safe" else F.col("_first_v").isNull()
    if mode == "newer":
        start = versions.select(*keys, v.alias("_final"), first.alias("_start"))
    else:
        # The row was last written by the earliest copy of the final version after all copies of other versions.
        others = (versions.join(per_key.select(*keys, "_final"), keys).where(counts & ~v.eqNullSafe(F.col("_final")))
                  .groupBy(*keys).agg(F.max(last).alias("_until")))
        wanted = per_key.join(others, keys, "left").select(
            *(F.col(k).alias(f"_w_{k}") for k in keys), F.col("_final").alias("_w_v"), "_until")
        matched = [*(F.col(k) == F.col(f"_w_{k}") for k in keys), F.col("_v").eqNullSafe(F.col("_w_v"))]
        start = (narrow.join(wanted, matched).where(F.col("_until").isNull() | (F.col("_t") > F.col("_until")))
                 .groupBy(*keys).agg(F.min("_t").alias("_start")))
    joined = per_key.join(start, [*keys, "_final"] if mode == "newer" else keys, "left")
    chosen = joined.select(*(F.col(k).alias(f"_w_{k}") for k in keys),
                           F.when(frozen, F.col("_first")).otherwise(F.col("_start")).alias("_at"))
    rows = copies.select(*columns, F.col(order).alias("_order_"))
    found = [*(F.col(k) == F.col(f"_w_{k}") for k in keys), F.col("_order_") == F.col("_at")]
    return rows.join(chosen, found, "left_semi").dropDuplicates([*keys, "_order_"]).drop("_order_")


def upsert_if_changed(target: DataFrame, source: DataFrame, key: str, version: str, order: str,
                      mode: str = "changed", keep: Keep = _as_is) -> DataFrame:
    """Merge a batch of copies into a stored table with the version guard.

    The stored row acts as the earliest copy of its key; the batch's copies
    follow in ``order``. Keys only in the target are kept, keys only in the
    batch are inserted, nothing is deleted. Columns are the target's.
    """
    columns = target.columns
    floor = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    stored = target.withColumn("_order", floor)
    incoming = source.select(*columns, F.col(order).alias("_order"))
    return fold_copies(stored.unionByName(incoming), key, "_order", version, columns, mode, keep)


def upsert_by_key(target: DataFrame, source: DataFrame, key, columns: Sequence[str] | None = None,
                  order: str | None = None) -> DataFrame:
    """Insert new keys and overwrite the listed columns of existing ones, NULLs included.

    Other target columns are kept and nothing is deleted. With several source
    rows per key the one with the greatest ``order`` wins (the last in
    arrival order). ``columns`` defaults to every non-key source column.
    """
    keys = _keys(key)
    src_cols = [c for c in source.columns if c != order]
    columns = [c for c in (columns or src_cols) if c not in keys]
    if order is not None:
        source = latest_copy(source, keys, order, [*keys, *columns])
    else:
        source = source.select(*keys, *columns)
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_in_src"))
    joined = target.join(src, keys, "full")
    matched = F.col("_in_src").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    extra = [F.col(f"_s_{c}").alias(c) for c in columns if c not in target.columns]
    return joined.select(*out, *extra)


def upsert_columns(target: DataFrame, source: DataFrame, key, update_cols: Sequence[str],
                   order: str | None = None) -> DataFrame:
    """Insert whole new rows; for existing keys update only ``update_cols``."""
    keys = _keys(key)
    all_cols = [c for c in target.columns]
    if order is not None:
        source = latest_copy(source, keys, order, all_cols)
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in all_cols if c not in keys],
                        F.lit(True).alias("_in_src"))
    joined = target.withColumn("_in_tgt", F.lit(True)).join(src, keys, "full")
    out = []
    for c in all_cols:
        if c in keys:
            out.append(F.col(c))
            continue
        s = F.col(f"_s_{c}")
        t = F.col(c)
        if c in update_cols:
            out.append(F.when(F.col("_in_src").isNotNull(), s).otherwise(t).alias(c))
        else:
            out.append(F.when(F.col("_in_tgt").isNotNull(), t).otherwise(s).alias(c))
    return joined.select(*out)


def update_from(target: DataFrame, source: DataFrame, key, assignments: Mapping[str, str] | Sequence[str],
                source_key=None) -> DataFrame:
    """``UPDATE target SET c = s.x FROM source s WHERE key matches``.

    ``source`` must hold at most one row per key. Matched rows take the new
    value even when it is NULL, unmatched rows keep the old one, and the row
    count never changes. ``assignments`` maps target column to source column.
    """
    keys = _keys(key)
    src_keys = _keys(source_key) if source_key is not None else keys
    if not isinstance(assignments, Mapping):
        assignments = {c: c for c in assignments}
    src = source.select(*[F.col(s).alias(t) for s, t in zip(src_keys, keys)],
                        *[F.col(s).alias(f"_new_{t}") for t, s in assignments.items()],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, keys, "left")
    hit = F.col("_matched").isNotNull()
    out = [F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
           for c in target.columns]
    out += [F.when(hit, F.col(f"_new_{c}")).alias(c) for c in assignments if c not in target.columns]
    return joined.select(*out)


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column | None = None) -> DataFrame:
    """``UPDATE df SET c = expr [WHERE predicate]``: rows failing the predicate keep their values."""
    cols = {}
    for c, expr in assignments.items():
        if predicate is None:
            cols[c] = expr
        else:
            old = F.col(c) if c in df.columns else F.lit(None).cast("string")
            cols[c] = F.when(predicate, expr).otherwise(old)
    return df.withColumns(cols)


def upsert_documents(stored: DataFrame, incoming: DataFrame, key: str, order: str,
                     present: str | None = None) -> DataFrame:
    """Merge documents by a unique key: present top-level fields replace stored ones.

    Absent fields keep the stored value, stored documents without incoming
    ones stay, and incoming documents without a key are skipped. Among
    several incoming documents for one key, each field takes the last value
    (by ``order``) of a document carrying that field. A field is present
    when it is listed in the array column ``present`` or, without one, when
    it is non-NULL.
    """
    fields = [c for c in stored.columns if c != key]
    inc = incoming.where(F.col(key).isNotNull())

    def carries(c: str) -> Column:
        if present is None:
            return F.col(c).isNotNull()
        return F.array_contains(F.col(present), c)

    aggs = []
    for c in fields:
        aggs.append(F.max_by(F.col(c), F.when(carries(c), F.col(order))).alias(f"_v_{c}"))
        aggs.append(F.max(carries(c).cast("int")).alias(f"_p_{c}"))
    folded = inc.groupBy(key).agg(*aggs).withColumn("_in_src", F.lit(True))
    joined = stored.withColumn("_in_tgt", F.lit(True)).join(folded, key, "full")
    out = [F.col(key)]
    for c in fields:
        out.append(F.when(F.col(f"_p_{c}") == 1, F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out)


# Widths of the time buckets the change log's first level works in.
BUCKET_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def change_log(copies: DataFrame, key: str, order: str, version: str, bucket: str = "hour",
               hot_rows: int = 100_000, pieces: int = 64) -> DataFrame:
    """What the ``changed`` guard did with each distinct copy: insert, update or keep.

    One row per distinct (key, order) with ``accion``, ``version_anterior``
    (the stored version just before the copy; NULL for an insert) and
    ``version_nueva`` (the copy's version).

    The stored version before a copy is the last non-NULL version among the
    earlier copies, unless the first copy had none (the row is then frozen).
    That running value is computed in two levels so that no window holds all
    copies of a key: within each (key, bucket) window, and across a key's
    per-bucket summaries (one row per bucket). Buckets are ``bucket``-wide
    time slices, except for keys with more than ``hot_rows`` copies: those
    are cut into ``pieces`` ranges of ``order`` at approximate quantiles, so
    even a key whose copies crowd into one hour is spread over many windows.
    The cuts only decide where rows go; the result is exact for any cuts.
    """
    from pyspark.sql import Window

    from docmart.operators.skew import hot_keys

    v = F.col(version)
    micros = _as_order(order)
    distinct = copies.select(key, order, version).dropDuplicates([key, order]).withColumn("_micros", micros)
    slice_no = F.floor(F.col("_micros") / F.lit(BUCKET_MICROS[bucket])).cast("long")
    hot = hot_keys(copies.select(key), key, min_rows=hot_rows)
    if hot.isEmpty():
        distinct = distinct.withColumn("_bucket", slice_no)
    else:
        quantiles = [i / pieces for i in range(1, pieces)]
        found = (distinct.join(F.broadcast(hot), key, "left_semi").groupBy(key)
                 .agg(F.percentile_approx("_micros", quantiles, 10_000).alias("_cuts")).collect())
        cut_schema = T.StructType([distinct.schema[key], T.StructField("_cuts", T.ArrayType(T.LongType()))])
        cuts = F.broadcast(copies.sparkSession.createDataFrame([tuple(r) for r in found], cut_schema))
        piece_no = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_micros"))).cast("long")
        distinct = (distinct.join(cuts, key, "left")
                    .withColumn("_bucket", F.when(F.col("_cuts").isNotNull(), piece_no).otherwise(slice_no))
                    .drop("_cuts"))
    distinct = distinct.drop("_micros")
    firsts = distinct.groupBy(key).agg(F.min(order).alias("_first_ts"), F.min_by(v, F.col(order)).alias("_first_v"))
    inside = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = distinct.withColumn("_prev_in", F.last(v, ignorenulls=True).over(inside))
    per_bucket = distinct.groupBy(key, "_bucket").agg(F.max_by(v, F.when(v.isNotNull(), F.col(order))).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_prev_out", F.last("_last", ignorenulls=True).over(across)).drop("_last")
    j = within.join(carried, [key, "_bucket"]).join(firsts, key)
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_out"))
    is_first = F.col(order) == F.col("_first_ts")
    before = F.when(is_first | F.col("_first_v").isNull(), F.lit(None)).otherwise(prev)
    accion = (F.when(is_first, F.lit("insert"))
              .when(F.col("_first_v").isNotNull() & v.isNotNull() & (v != prev), F.lit("update"))
              .otherwise(F.lit("keep")))
    return j.select(key, order, accion.alias("accion"), before.alias("version_anterior"), v.alias("version_nueva"))
