"""Requests about the same person that were open at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.ids import id_pieces
from docmart.operators.running import asof_join
from docmart.sources.store import TableStore

#: A person in more requests than this is counted by day, without forming pairs.
CROWDED = 1000
FOREVER = "9999-12-31"


def _up_to(members: DataFrame, day: Column, name: str) -> DataFrame:
    """Per group and day, how many of its members had come up by then: one row a day at most."""
    so_far = Window.partitionBy("grupo").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return (members.groupBy("grupo", day.alias("dia")).agg(F.count(F.lit(1)).alias("n")).where("dia is not null")
            .select("grupo", "dia", F.sum("n").over(so_far).alias(name)))


def _open_with(asks: DataFrame, members: DataFrame, store: TableStore) -> DataFrame:
    """``asks`` with ``abiertas``: the members of ``grupo`` that were open on a day from ``abre`` to ``cierra``.

    Those that opened by the last of these days, less those that had closed before the first.
    """
    opened = _up_to(members, F.col("abre"), "opened")
    closed = _up_to(members, F.when(F.col("cierra") < FOREVER, F.date_add("cierra", 1)), "closed")
    asks = asof_join(asks, opened, "grupo", "cierra", "dia", ["opened"], "_id", store, "hasta_cierre")
    asks = asof_join(asks, closed, "grupo", "abre", "dia", ["closed"], "_id", store, "antes_de_abrir")
    return asks.withColumn("abiertas", F.col("opened") - F.coalesce("closed", F.lit(0))).drop("opened", "closed")


def simultaneous_requests(dated: DataFrame, store: TableStore, crowded: int = CROWDED) -> DataFrame:
    """Per request of ``dated``, how many others shared a person and an open day with it, and how many such persons.

    ``dated`` holds each request with ``abre``, ``cierra`` (NULL: still open) and ``afectadas_ids``. Persons in up to
    ``crowded`` requests link these in pairs, so a pair that shares several is counted once. For other persons that
    would be too many pairs. Requests are grouped by all the crowded persons that they name, so each is in one group,
    and the groups that name one of a request's persons are counted by day. Pairs that share a crowded person are
    left out of the former.
    """
    ends = F.coalesce("cierra", F.lit(FOREVER).cast("date")).alias("cierra")
    named = store.publish("solicitud_persona", dated.select("_id", "abre", ends, F.explode(F.array_distinct(id_pieces("afectadas_ids"))).alias("persona")))
    crowd = store.publish("personas_frecuentes", named.groupBy("persona").count().where(F.col("count") > crowded).select("persona"))
    few = named.join(crowd, "persona", "left_anti")
    other = few.select("persona", F.col("_id").alias("otra"), F.col("abre").alias("o_abre"), F.col("cierra").alias("o_cierra"))
    links = store.publish("coincidencias", few.join(other, "persona").where("_id != otra and abre <= o_cierra and o_abre <= cierra")
                          .select("_id", "otra", "persona"))
    pairs, persons = links.select("_id", "otra").distinct(), links.select("_id", "persona").distinct()
    counts = [persons.select("_id", F.lit(0).alias("s"), F.lit(1).alias("p"))]
    if not crowd.isEmpty():
        many = store.publish("solicitud_frecuentes", named.join(crowd, "persona", "left_semi"))
        sets = store.publish("grupos_frecuentes", many.groupBy("_id", "abre", "cierra").agg(F.sort_array(F.collect_set("persona")).alias("crowd")))
        of = lambda key, name: sets.select(F.col("_id").alias(key), F.col("crowd").alias(name))
        pairs = pairs.join(of("_id", "a"), "_id", "left").join(of("otra", "b"), "otra", "left").where(~F.coalesce(F.arrays_overlap("a", "b"), F.lit(False)))
        person = many.withColumn("grupo", F.col("persona")).drop("persona")
        group = sets.withColumn("grupo", F.array_join("crowd", ","))
        holders = group.select("grupo", F.explode("crowd").alias("persona")).distinct()
        asks = many.join(holders, "persona").select("_id", "abre", "cierra", "grupo").distinct()
        # A request is among those that were open with it.
        counts += [_open_with(person, person, store).where("abiertas > 1").select("_id", F.lit(0).alias("s"), F.lit(1).alias("p")),
                   _open_with(asks, group.drop("crowd"), store).select("_id", F.col("abiertas").alias("s"), F.lit(0).alias("p")),
                   sets.select("_id", F.lit(-1).alias("s"), F.lit(0).alias("p"))]
    counts += [pairs.select("_id", F.lit(1).alias("s"), F.lit(0).alias("p")), dated.select("_id", F.lit(0).alias("s"), F.lit(0).alias("p"))]
    every = counts[0]
    for part in counts[1:]:
        every = every.unionByName(part)
    return every.groupBy("_id").agg(F.sum("s").alias("simultaneas"), F.sum("p").alias("personas"))
