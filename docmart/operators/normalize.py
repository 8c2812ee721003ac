"""Whole-table normalisation: ids at any depth, audit timestamps by name, string sentinels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions.dates import parse_timestamp
from docmart.functions.ids import normalize_id


def _walk(c: Column, dtype: T.DataType) -> Column:
    """``c`` with every string inside it normalised as an id; structure and NULLs kept."""
    if isinstance(dtype, T.StringType):
        return normalize_id(c)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _walk(e, dtype.elementType))
    if isinstance(dtype, T.StructType):
        if not dtype.fields:
            return c
        rebuilt = F.struct(*[_walk(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(rebuilt)
    return c


def normalize_ids(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unwrap ``{"$oid": "X"}`` text to ``X`` at any depth of the listed columns (default: all).

    Strings nested in structs and arrays are rewritten with ``transform`` and
    rebuilt structs; text that is not a wrapped id passes through unchanged.
    """
    wanted = set(columns) if columns is not None else {f.name for f in df.schema.fields}
    cols = [(_walk(F.col(f"`{f.name}`"), f.dataType) if f.name in wanted else F.col(f"`{f.name}`")).alias(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def audit_columns(df: DataFrame, marker: str = "tedat") -> list[str]:
    """Top-level columns whose lower-cased name contains ``marker`` (``createdAt``, ``updatedAt``)."""
    return [f.name for f in df.schema.fields if marker in f.name.lower()]


def coerce_audit_timestamps(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Coerce audit columns to UTC ``timestamp_ntz``; text that does not parse becomes NULL.

    ``columns`` defaults to :func:`audit_columns`. Timestamp columns are cast,
    text goes through the date rule, other types become NULL.
    """
    chosen = list(columns) if columns is not None else audit_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for name in chosen:
        c = F.col(f"`{name}`")
        t = types[name]
        if isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            out[name] = c.cast("timestamp_ntz") if not isinstance(t, T.TimestampType) else \
                F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        elif isinstance(t, T.StringType):
            out[name] = parse_timestamp(c)
        else:
            out[name] = F.lit(None).cast("timestamp_ntz")
    return df.withColumns(out) if out else df
