"""Text helpers for labels and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.ids import as_col


def split_name_part(c, sep: str = "-", n: int = 2) -> Column:
    """The ``n``-th ``sep``-separated piece, with spaces trimmed at both ends.

    '' when the text has fewer pieces; NULL stays NULL. Only the space
    character is trimmed, other whitespace is kept.
    """
    return F.trim(F.split_part(as_col(c), F.lit(sep), F.lit(n)))


def concat_skip_nulls(*parts) -> Column:
    """Concatenation where a NULL part counts as '' (literal separators stay)."""
    return F.concat(*[F.coalesce(as_col(p), F.lit("")) for p in parts])


def full_name(first, last) -> Column:
    """``first ' ' last`` with NULL parts as ''."""
    return concat_skip_nulls(first, F.lit(" "), last)
