"""Jobs that keep stored tables in order: duplicate persons, status periods, area totals, replays and reloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.dates import days_between
from docmart.functions.ids import id_pieces, is_single_id
from docmart.sources.store import TableStore

# Which tables hold ids of which, for a reload that empties what refers to the reloaded table.
REFERENCES: dict[str, tuple[str, ...]] = {
    "solicitudes": ("avanceestados",),
    "avances": ("avanceestados", "solicitudes"),
    "metadatos": ("avances",),
    "solicitudmetadatos": ("solicitudes",),
    "afectada": ("solicitudes",),
    "responsable": ("solicitudes",),
    "solicitante": (),
}


def match_persons(persons: DataFrame, store: TableStore, key: str = "_id") -> DataFrame:
    """Persons probably recorded more than once, with the best level of agreement, its count and a candidate.

    ``cien``: document number and both names agree; ``alta``: the document only; ``baja``: the names only. Case
    and outer spaces don't matter, and NULL or blank agrees with nothing. Groups are counted, never paired: a
    person whose best level is the document shares it with every other member of that group, so the group's size
    and its two smallest ids say all that is asked.
    """
    def plain(c: str) -> Column:
        text = F.lower(F.trim(c))
        return F.when(text != "", text)

    named = persons.select(key, plain("identificacion").alias("documento"), F.struct(
        plain("nombre").alias("nombre"), plain("apellido").alias("apellido")).alias("nombres"))
    known = F.col("nombres.nombre").isNotNull() & F.col("nombres.apellido").isNotNull()
    rows = named.withColumn("nombres", F.when(known, F.to_json("nombres")))
    levels = {"cien": ["documento", "nombres"], "alta": ["documento"], "baja": ["nombres"]}
    out = rows
    for level, by in levels.items():
        present = rows.dropna(subset=by)
        groups = store.publish(f"grupos_{level}", present.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), F.min(key).alias("first")).where("n > 1"))
        others = present.join(groups, by).where(F.col(key) != F.col("first"))
        second = store.publish(f"segundos_{level}", others.groupBy(*by).agg(F.min(key).alias("second")))
        both = groups.join(second, by).select(*by, *(F.col(c).alias(f"{level}_{c}") for c in ("n", "first", "second")))
        out = out.join(both, by, "left")
    best = {level: F.col(f"{level}_n").isNotNull() for level in levels}
    pick = lambda value: F.coalesce(*(F.when(best[level], value(level)) for level in levels))
    return out.select(
        key, pick(F.lit).alias("nivel"), pick(lambda x: F.col(f"{x}_n") - 1).alias("coincidencias"),
        pick(lambda x: F.when(F.col(key) == F.col(f"{x}_first"), F.col(f"{x}_second")).otherwise(F.col(f"{x}_first")))
        .alias("candidata")).where("nivel is not null")


def status_periods(entries: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each request's periods of one status, from its dated entries in order of date and id."""
    used = entries.dropna(subset=["solicitud_id", "estado", "fecha"])
    within = Window.partitionBy("solicitud_id").orderBy("fecha", "_id")
    before = F.lag("estado").over(within)
    turned = used.select("solicitud_id", "_id", "estado", "fecha", F.when(before == F.col("estado"), 0).otherwise(1).alias("turn"))
    numbered = turned.withColumn("orden", F.sum("turn").over(within.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    periods = numbered.groupBy("solicitud_id", "orden").agg(
        F.min("estado").alias("estado_id"), F.min("fecha").alias("desde"), F.count(F.lit(1)).alias("avances"))
    until = F.lead("desde").over(Window.partitionBy("solicitud_id").orderBy("orden"))
    names = statuses.select(F.col("_id").alias("estado_id"), F.col("nombre").alias("estado"))
    return periods.withColumn("hasta", until).join(names, "estado_id", "left").select(
        "solicitud_id", "orden", "estado_id", "estado", "desde", "hasta", days_between("hasta", "desde").alias("dias"), "avances")


def area_rollup(requests: DataFrame, areas: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Per area: its own requests, those of all areas below it too, and the distinct persons these name."""
    own = requests.groupBy(F.col("area_id").alias("_id")).agg(F.count(F.lit(1)).alias("propias"))
    up = ancestry.select("_id", "ancestro_id")
    total = up.join(own, "_id").groupBy(F.col("ancestro_id").alias("_id")).agg(F.sum("propias").alias("total"))
    named = requests.select(F.col("area_id").alias("_id"), F.explode(id_pieces("afectadas_ids")).alias("persona")).distinct()
    persons = (named.join(up, "_id").select("ancestro_id", "persona").distinct()
               .groupBy(F.col("ancestro_id").alias("_id")).agg(F.count(F.lit(1)).alias("personas")))
    joined = areas.select("_id", "nombre").join(own, "_id", "left").join(total, "_id", "left").join(persons, "_id", "left")
    return joined.select("_id", "nombre", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("propias", "total", "personas")))


def dependants(table: str, references: Mapping[str, Sequence[str]] = REFERENCES) -> list[str]:
    """The tables that refer to ``table``, directly or through each other."""
    found: list[str] = []
    todo = [table]
    while todo:
        now = todo.pop()
        new = [t for t, refs in references.items() if now in refs and t not in found]
        found += new
        todo += new
    return found


def reload_table(store: TableStore, name: str, table: str, fresh: DataFrame, *, cascade: bool = False) -> list[str]:
    """Replace a lookup in full; with ``cascade`` also empty every table that refers to it. Returns those.

    No other table changes by default, and none at all if the reload fails: the lookup is written first. Should
    emptying fail half way, the tables changed by then get their old rows back.
    """
    old = {n: store.read(n) for n in [name, *(dependants(table) if cascade else [])] if store.exists(n)}
    changed: list[str] = []
    try:
        store.publish(name, fresh)
        changed.append(name)
        for other in [n for n in old if n != name]:
            store.publish(other, old[other].limit(0))
            changed.append(other)
    except Exception:
        for n in changed:
            if n in old:
                store.publish(n, old[n])
        raise
    return [n for n in changed if n != name]


def single_person_ids(copies: DataFrame, log: DataFrame, key: str = "_id", order: str = "extraido_en") -> DataFrame:
    """Per request, the last list of one affected and of one responsible person that its stored row has had.

    ``log`` says which copies the guarded merge applied; a copy that it passed over never was the stored row.
    """
    applied = log.where(F.col("accion").isin("insert", "update")).select(key, order)
    stored = copies.select(key, order, "afectadas_ids", "responsables_ids").dropDuplicates([key, order]).join(applied, [key, order])
    last = lambda c: F.max_by(c, F.when(is_single_id(c), F.col(order)))
    return stored.groupBy(key).agg(last("afectadas_ids").alias("afectada_id_single"), last("responsables_ids").alias("responsable_id_single"))


def number_rows(df: DataFrame, store: TableStore, order: Sequence[str], name: str = "posicion") -> DataFrame:
    """``df`` with gapless numbers from 1 in the given order.

    Rows are range-partitioned and sorted, each part is numbered by itself, and a part's numbers start after the
    rows of the parts before it, so no task sees all rows. Rows equal in ``order`` stay together.
    """
    placed = store.publish(f"{name}_ordenado", df.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for p, n in sizes:
        starts.append((p, total))
        total += n
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, "_part long, _start long"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(offsets, part == F.col("_part")).select((F.col("_start") + within + 1).alias(name), *df.columns)
