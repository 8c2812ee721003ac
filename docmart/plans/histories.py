"""How stored tables and requests changed over time: versions, nightly changes, pauses and backlogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.operators.merge import change_log
from docmart.operators.running import asof_join, last_before
from docmart.sources.store import TableStore
from docmart.specs import TableSpec

CLOSED_STATUSES = ("Cerrada", "Archivada")


def written_copies(copies: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct staged copies that were the stored row at some time; the merge passed over the others."""
    distinct = copies.dropDuplicates([spec.key, spec.order_col])
    if not spec.version_col:
        return distinct
    log = change_log(copies, spec.key, spec.order_col, spec.version_col)
    return distinct.join(log.where("accion != 'keep'").select(spec.key, spec.order_col), [spec.key, spec.order_col], "left_semi")


def entries_with_versions(entries: DataFrame, requests: DataFrame, spec: TableSpec, store: TableStore) -> DataFrame:
    """Each distinct staged entry with its request as it was stored at the end of the entry's night.

    ``entries`` and ``requests`` are the staged copies. Requests loaded on later nights change nothing.
    """
    versions = written_copies(requests, spec).select(
        F.col("_id").alias("solicitud_id"), F.col("extraido_en").alias("desde"), F.col("mongo_updated_at").alias("version"), "estado_id", "area_id")
    night_end = F.to_date("extraido_en").cast("timestamp_ntz") + F.expr("interval '0 23:59:59.999999' day to second")
    rows = entries.select("_id", "extraido_en", "solicitud_id").dropDuplicates(["_id", "extraido_en"]).withColumn("_night_end", night_end)
    joined = asof_join(rows, versions.withColumn("_from", F.col("desde")), "solicitud_id", "_night_end", "_from",
                       ["version", "estado_id", "area_id", "desde"], "_id", store, "version_solicitud")
    return joined.drop("_night_end")


def nightly_changes(copies: DataFrame, spec: TableSpec) -> DataFrame:
    """Per night and key, whether the stored row is new or which of its columns differ from the night before.

    A key has at most one row a night, so the window over a key holds as many rows as there were nights.
    """
    columns = [c for c in spec.columns if c != spec.key]
    row = F.struct(*columns)
    nights = written_copies(copies, spec).groupBy(spec.key, F.to_date(spec.order_col).alias("noche")).agg(F.max_by(row, spec.order_col).alias("now"))
    before = nights.withColumn("before", F.lag("now").over(Window.partitionBy(spec.key).orderBy("noche")))
    differ = F.array_compact(F.array(*(F.when(~F.col("now")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(columns))))
    new = F.col("before").isNull()
    return before.where(new | (F.size(differ) > 0)).select(
        "noche", F.lit(spec.table).alias("tabla"), F.col(spec.key).alias("_id"), F.when(new, "alta").otherwise("cambio").alias("cambio"),
        F.when(~new, F.array_join(differ, ",")).alias("columnas"))


def closing_status_ids(statuses: DataFrame, names: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """``(estado)``: the ids of the statuses that close a request."""
    return statuses.where(F.col("nombre").isin(*names)).select(F.col("_id").alias("estado")).distinct()


def _before_latest(dated: DataFrame, days: int) -> Column:
    """The time ``days`` days before the latest ``fecha``."""
    return F.lit(str(dated.agg(F.max("fecha")).first()[0])).try_cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))


def pauses(entries: DataFrame, closing: DataFrame, store: TableStore, days: int = 90) -> DataFrame:
    """``(solicitud_id, desde, hasta)``: open requests on which nobody worked for more than ``days`` days of 24 hours.

    A pause begins with an entry that leaves the request open, and ends with the next one by date and id. The last one
    is measured up to the latest date of all entries, and has no end.
    """
    dated = entries.dropna(subset=["solicitud_id", "fecha"]).select("_id", "solicitud_id", "estado", "fecha")
    following = last_before(dated, "solicitud_id", [F.desc("fecha"), F.desc("_id")], F.col("fecha"), store, "hasta")
    ended = F.col("hasta") > F.col("fecha") + F.make_dt_interval(F.lit(days))
    over = F.when(F.col("hasta").isNotNull(), ended).otherwise(F.col("fecha") < _before_latest(dated, days))
    return following.where(over).join(closing, "estado", "left_anti").select("solicitud_id", F.col("fecha").alias("desde"), "hasta")


def overdue_now(entries: DataFrame, closing: DataFrame, store: TableStore, days: int = 90) -> DataFrame:
    """``(solicitud_id, desde)``: the pauses without an end so far, from one aggregation over the entries."""
    last = store.publish("ultimos_avances", entries.dropna(subset=["solicitud_id", "fecha"]).groupBy("solicitud_id")
                         .agg(F.max(F.struct("fecha", "_id", "estado")).alias("last")).select("solicitud_id", "last.fecha", "last.estado"))
    return (last.where(F.col("fecha") < _before_latest(last, days)).join(closing, "estado", "left_anti")
            .select("solicitud_id", F.col("fecha").alias("desde")))


def open_days(requests: DataFrame, entries: DataFrame, closing: DataFrame) -> DataFrame:
    """``requests`` that have an intake date, with the days on which they opened and closed (``abre``, ``cierra``).

    A request closes with the first entry from which on all its entries have a closing status, though not before it
    opens; ``cierra`` is NULL while it is open.
    """
    used = entries.dropna(subset=["solicitud_id", "estado", "fecha"]).select(F.col("solicitud_id").alias("_id"), "estado", F.struct("fecha", F.col("_id").alias("e")).alias("at"))
    marked = used.join(closing.withColumn("closes", F.lit(True)), "estado", "left")
    last_open = marked.where("closes is null").groupBy("_id").agg(F.max("at").alias("open_at"))
    closed = (marked.where("closes").join(last_open, "_id", "left").where("open_at is null or at > open_at")
              .groupBy("_id").agg(F.min("at.fecha").alias("closed_at")))
    opened = F.to_date("fechaIngreso")
    return (requests.where("fechaIngreso is not null").join(closed, "_id", "left")
            .withColumn("abre", opened).withColumn("cierra", F.when(F.col("closed_at").isNotNull(), F.greatest(F.to_date("closed_at"), opened))).drop("closed_at"))


def backlog(dated: DataFrame) -> DataFrame:
    """Per area and day with a change: requests opened, closed and still open, and the most open so far.

    Changes are summed up by day first, so the window over an area holds one row a day at most.
    """
    both = dated.select("area_id", F.explode(F.array(F.struct(F.col("abre").alias("dia"), F.lit(1).alias("n"), F.lit(0).alias("c")),
                                                     F.struct(F.col("cierra").alias("dia"), F.lit(0).alias("n"), F.lit(1).alias("c")))).alias("x"))
    daily = both.where("x.dia is not null").groupBy("area_id", "x.dia").agg(F.sum("x.n").alias("nuevas"), F.sum("x.c").alias("cerradas"))
    so_far = Window.partitionBy("area_id").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("abiertas", F.sum(F.col("nuevas") - F.col("cerradas")).over(so_far))
            .withColumn("maximo", F.max("abiertas").over(so_far)))
