"""Texts that differ by a few typing errors, found without comparing all pairs.

Two texts at most k edits apart become equal once up to k characters are left out of each. So every distinct text emits
what is left of it after each way to leave out k characters or fewer, and texts that share a remainder are compared. A
long text has too many remainders. It is cut into k + 1 pieces of even length instead: one of them stands unchanged in
any text within k edits, at most k places further on or back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.sources.store import TableStore

EDITS = 2
#: The longest text, in characters, whose remainders are formed.
SHORT = 40


def _remainders(text: Column) -> Column:
    """Hashes of a text without any two, one or none of its characters."""
    n = F.length(text)
    without = lambda t, i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, n))
    places = F.sequence(F.lit(1), n)
    twice = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda j: j >= i), lambda j: F.xxhash64(F.when(j == n, without(text, i)).otherwise(without(without(text, i), j))))))
    # A sequence from 1 to 0 would run backwards.
    return F.when(n == 0, F.array(F.xxhash64(text))).otherwise(F.array_distinct(F.concat(F.array(F.xxhash64(text)), twice)))


def _piece(text: Column, n: Column, i: int, at: Column | int) -> Column:
    """The ``i``-th piece of a text of ``n`` characters, or what stands in its place ``at`` characters further on."""
    start, end = F.floor(n * i / (EDITS + 1)), F.floor(n * (i + 1) / (EDITS + 1))
    return F.xxhash64(F.lit(i), n, F.substring(text, (start + at + 1).cast("int"), (end - start).cast("int")))


def similar_texts(texts: DataFrame, text: str, key: str, store: TableStore) -> DataFrame:
    """``(a, b, distancia)``: the keys of every two texts that are one or two edits apart, each pair both ways.

    An edit inserts, deletes or replaces one character. ``texts`` must hold each text once, with a key of its own.
    """
    named = texts.select(F.col(key).alias("key"), F.col(text).alias("text"), F.length(text).alias("n"))
    short = named.where(F.col("n") <= SHORT).select("key", F.explode(_remainders(F.col("text"))).alias("h"))
    # Texts within two characters of the bound may pair with longer ones, so they take part in both ways.
    long = named.where(F.col("n") > SHORT - EDITS)
    own = long.select("key", F.explode(F.array(*(_piece(F.col("text"), F.col("n"), i, 0) for i in range(EDITS + 1)))).alias("h"))
    shifts = range(-EDITS, EDITS + 1)
    seen = long.select("key", F.explode(F.array(*(
        _piece(F.col("text"), F.col("n") + longer, i, at) for longer in shifts for i in range(EDITS + 1) for at in shifts))).alias("h")).distinct()
    meet = lambda x, y: x.select(F.col("key").alias("a"), "h").join(y.select(F.col("key").alias("b"), "h"), "h")
    short = store.publish("restos", short)
    pairs = meet(short, short).where("a < b").select("a", "b").unionByName(
        meet(own, seen).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    found = store.publish("candidatos", pairs.distinct())
    side = lambda x: named.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}"))
    near = (found.join(side("a"), "a").join(side("b"), "b").withColumn("distancia", F.levenshtein("text_a", "text_b", EDITS))
            .where(F.col("distancia").between(1, EDITS)).select("a", "b", "distancia"))
    near = store.publish("parecidos", near)
    return near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distancia"))


def similar_names(persons: DataFrame, store: TableStore) -> DataFrame:
    """Per person with a similarly named one: how many there are, the smallest distance, and the smallest id there.

    A name is ``nombre`` and ``apellido`` without outer spaces and in lower case; persons who lack either have none.
    Equal names are compared once, and don't count as similar.
    """
    first, last = F.lower(F.trim("nombre")), F.lower(F.trim("apellido"))
    named = persons.where((first != "") & (last != "")).select("_id", F.concat(first, F.lit(" "), last).alias("name"))
    names = store.publish("nombres", named.groupBy("name").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n")))
    near = similar_texts(names, "name", "first", store).join(names.select(F.col("first").alias("b"), "n"), "b")
    best = near.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("parecidas"), F.min(F.struct("distancia", "b")).alias("best"))
    found = store.publish("nombres_parecidos", names.select("first", "name").join(best, "first").select(
        "name", "parecidas", F.col("best.distancia").alias("distancia"), F.col("best.b").alias("candidata")))
    return named.join(found, "name").select("_id", "parecidas", "distancia", "candidata")
