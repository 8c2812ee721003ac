"""Object ids and comma-joined id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended-JSON object id text, e.g. {"$oid": "5de9..."}.
WRAPPED_ID = r'^\{\s*"\$oid"\s*:\s*"([^"]*)"\s*\}$'


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(c) -> Column:
    """An id as plain text: ``{"$oid": "X"}`` becomes ``X``; other text and NULL pass through."""
    c = as_col(c)
    return F.when(c.startswith("{") & c.rlike(WRAPPED_ID), F.regexp_extract(c, WRAPPED_ID, 1)).otherwise(c)


def join_id_list(c) -> Column:
    """Non-NULL elements joined with commas, in list order; NULL or empty list gives ''."""
    return F.coalesce(F.array_join(as_col(c), ","), F.lit(""))


def count_elements(c) -> Column:
    """Array length as decimal text, NULL elements counted; NULL array gives '0'."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit("0")).otherwise(F.size(c).cast("string"))


def id_pieces(c) -> Column:
    """Pieces of a comma-joined id list, untrimmed, empty pieces dropped; NULL gives an empty array."""
    parts = F.split(F.coalesce(as_col(c), F.lit("")), ",")
    return F.filter(parts, lambda x: x != "")


def is_multi_id(c) -> Column:
    """The list text is non-NULL, non-empty and holds a comma."""
    c = as_col(c)
    return c.isNotNull() & (c != "") & c.contains(",")


def is_single_id(c) -> Column:
    """The list text is non-empty and has no comma (one id)."""
    c = as_col(c)
    return c.isNotNull() & (c != "") & ~c.contains(",")
