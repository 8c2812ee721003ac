"""Inverting comma-joined id lists into person-to-request links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.ids import id_pieces, is_multi_id, is_single_id


def list_pairs(requests: DataFrame, list_col: str, request_key: str = "_id") -> DataFrame:
    """Distinct ``(person_id, request_id, multi)`` for each piece of each request's list.

    Pieces are split on commas, untrimmed, empty pieces dropped; ``multi``
    says whether the request's list contains a comma.
    """
    p = requests.select(F.col(request_key).alias("request_id"), is_multi_id(list_col).alias("multi"),
                        id_pieces(list_col).alias("_pieces"))
    return (p.select("request_id", "multi", F.explode("_pieces").alias("person_id"))
            .dropDuplicates(["person_id", "request_id"]))


def choose_request(pairs: DataFrame) -> DataFrame:
    """Per person, the request the linking rule picks.

    Lists that contain a comma win over those that don't, then the
    greatest request id. One aggregation, partially combined before the
    shuffle, so a person named by very many requests costs no more than
    any other.
    """
    rank = F.struct("multi", "request_id")
    # Pairs are distinct, so a plain count is the number of distinct requests.
    return pairs.groupBy("person_id").agg(F.max_by("request_id", rank).alias("request_id"),
                                          F.count(F.lit(1)).alias("requests"))


def link_to_requests(people: DataFrame, requests: DataFrame, list_col: str, person_key: str = "_id",
                     link_col: str = "solicitud_id") -> DataFrame:
    """People with ``link_col`` set to the chosen listing request, NULL when none lists them."""
    chosen = choose_request(list_pairs(requests, list_col)).select(
        F.col("person_id").alias("_link_person"), F.col("request_id").alias("_link_request"))
    j = people.join(chosen, people[person_key] == chosen["_link_person"], "left")
    kept = [F.col(c) for c in people.columns if c != link_col]
    return j.select(*kept, F.col("_link_request").alias(link_col))


def multi_id_rows(requests: DataFrame, list_col: str, table: str, request_key: str = "_id") -> DataFrame:
    """Requests whose list names several ids, tagged with the target table."""
    return (requests.where(is_multi_id(list_col))
            .select(F.col(request_key).alias("_id"), F.lit(list_col).alias("campo"),
                    F.col(list_col).alias("ids"), F.lit(table).alias("tabla")))


def set_single_id(requests: DataFrame, list_col: str, single_col: str) -> DataFrame:
    """Copy the list into ``single_col`` when it is one id; other rows keep their old value."""
    old = F.col(single_col) if single_col in requests.columns else F.lit(None).cast("string")
    return requests.withColumn(single_col, F.when(is_single_id(list_col), F.col(list_col)).otherwise(old))


def backlink_limited(people: DataFrame, requests: DataFrame, list_col: str, limit: int = 1000,
                     person_key: str = "_id", link_col: str = "solicitud_id") -> DataFrame:
    """Link people to single-id requests using only the ``limit`` candidates with the smallest id.

    The limit is the feature (a bounded first pass); candidates are a
    top-``limit`` by id, which Spark computes with a per-partition top-k and
    one small merge.
    """
    candidates = (requests.where(is_single_id(list_col)).select("_id", list_col)
                  .orderBy("_id").limit(limit))
    best = candidates.groupBy(F.col(list_col).alias("_person")).agg(F.max("_id").alias("_request"))
    j = people.join(best, people[person_key] == best["_person"], "left")
    return j.select(F.col(person_key).alias("_id"), F.col("_request").alias(link_col))
