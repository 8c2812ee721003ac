"""File sources and sinks: collections, staged Parquet, JSON snapshots and JSON Lines exports."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.specs import RAW_SCHEMAS

log = logging.getLogger(__name__)


def collection_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_collection(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A collection export read with its declared schema (no inference)."""
    return spark.read.schema(schema or RAW_SCHEMAS[name]).parquet(collection_path(source_dir, name))


def scan_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                   where: Column | None = None, fields: Sequence[str] | None = None,
                   options: dict | None = None) -> DataFrame:
    """Read a document collection with an optional filter and projection.

    Both are plain DataFrame operations, so Catalyst pushes the filter into
    the scan and reads only the listed fields.
    """
    df = spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)
    if where is not None:
        df = df.where(where)
    if fields:
        df = df.select(*fields)
    return df


def write_parquet_chunks(df: DataFrame, path: str, max_records_per_file: int = 50_000,
                         compression: str = "snappy", mode: str = "errorifexists") -> None:
    """Write Snappy Parquet with at most ``max_records_per_file`` rows per file.

    Replacing a collection's stage is done by publishing a new version
    (see :class:`docmart.sources.store.TableStore`), never by deleting files.
    """
    (df.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .option("compression", compression).parquet(path))


def scan_parquet_prefix(spark: SparkSession, prefix: str, schema: T.StructType,
                        with_arrival: bool = False) -> DataFrame:
    """Every ``*.parquet`` file under ``prefix``; a missing folder gives zero rows.

    With ``with_arrival`` the file name and row index within the file are
    exposed as ``_file`` and ``_row`` (arrival order).
    """
    try:
        df = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(prefix)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
        if with_arrival:
            return df.withColumn("_file", F.lit(None).cast("string")).withColumn("_row", F.lit(None).cast("long"))
        return df
    if with_arrival:
        df = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return df


def _conformed(c: Column, have: T.DataType, want: T.DataType) -> Column:
    """``c`` in the wanted type; fields of a struct are matched by name, and missing ones are NULL."""
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        fields = {f.name: f.dataType for f in have.fields}
        built = F.struct(*((_conformed(c[f.name], fields[f.name], f.dataType) if f.name in fields
                            else F.lit(None).cast(f.dataType)).alias(f.name) for f in want.fields))
        return F.when(c.isNotNull(), built)
    return c if have == want else c.try_cast(want)


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the declared columns in order, cast to the declared type; missing ones become NULL."""
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*((_conformed(F.col(f"`{f.name}`"), present[f.name], f.dataType) if f.name in present
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields))


def null_sentinels(df: DataFrame, sentinels: Sequence[str] = ("NaT", "NaN")) -> DataFrame:
    """Top-level string sentinels and float NaN become NULL; other types pass through."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(*sentinels), c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def scan_schema_drift(spark: SparkSession, files: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read Parquet files whose column sets and types differ, conformed to one schema.

    Files are grouped by their physical schema (footers only, read
    concurrently), each group is read as one scan and conformed with
    :func:`conform_columns`, and the groups are unioned by name. Merging the
    schemas instead fails when a column is a string in one file and a number
    in another.
    """
    files = list(files)
    with ThreadPoolExecutor(max_workers=max(1, min(32, len(files)))) as pool:
        footers = list(pool.map(lambda path: spark.read.parquet(path).schema.json(), files))
    groups: dict[str, list[str]] = {}
    for path, key in zip(files, footers):
        groups.setdefault(key, []).append(path)
    parts = [conform_columns(spark.read.parquet(*paths), schema) for paths in groups.values()]
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def _readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the files whose Parquet footer can be read."""
    for b in batches:
        good = []
        for path, content in zip(b.column("archivo").to_pylist(), b.column("content").to_pylist()):
            try:
                pq.read_metadata(pa.BufferReader(content))
                good.append(path)
            except (pa.ArrowInvalid, OSError):
                continue
        yield pa.RecordBatch.from_pydict({"archivo": pa.array(good, pa.string())})


def scan_skip_bad_files(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Load a staged folder, skipping corrupt files, and report per file what was loaded.

    Returns ``(rows, report)``. ``report`` has one row per ``*.parquet`` file of the folder: ``archivo``,
    ``filas`` (rows loaded from it), ``filas_archivo`` (rows that its footer declares; NULL if it can't be read)
    and ``omitido`` (true when the file, or the part of it after some damage, was skipped).
    """
    rows = (spark.read.schema(schema).option("ignoreCorruptFiles", "true")
            .option("pathGlobFilter", "*.parquet").parquet(folder)
            .withColumn("_file", F.col("_metadata.file_path")))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).withColumnRenamed("path", "archivo")
    # Comparing a hash of all columns makes the scan decode them; a plain count would trust the footers.
    decoded = F.xxhash64(*(F.col(f"`{c}`") for c in schema.names)) >= F.lit(-2**63)
    loaded = rows.groupBy(F.col("_file").alias("archivo")).agg(F.count_if(decoded).alias("filas"))
    declared = rows.groupBy(F.col("_file").alias("archivo")).agg(F.count(F.lit(1)).alias("filas_archivo"))
    # Only files that gave no row are opened to tell an empty one from a damaged one. Their names are found first.
    silent = [re.sub(r"([\\\[\]{}*?])", r"\\\1", r[0]) for r in files.select("archivo").join(declared, "archivo", "left_anti").collect()]
    opened = spark.read.format("binaryFile").load(silent).select(F.col("path").alias("archivo"), "content") if silent else files.select("archivo", "content").limit(0)
    empty = opened.mapInArrow(_readable, "archivo string").select("archivo", F.lit(0).cast("long").alias("vacio"))
    report = (files.select("archivo").join(loaded, "archivo", "left").join(declared, "archivo", "left").join(empty, "archivo", "left")
              .select("archivo", F.coalesce("filas", F.lit(0)).alias("filas"), F.coalesce("filas_archivo", "vacio").alias("filas_archivo")))
    return rows.drop("_file"), report.withColumn(
        "omitido", F.col("filas_archivo").isNull() | (F.col("filas") < F.col("filas_archivo")))


def snapshot_json(df: DataFrame, path: str) -> None:
    """Dump a collection as UTF-8 JSON Lines into a new folder; NULL fields are written."""
    df.write.mode("errorifexists").option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path)


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read a JSON snapshot with its declared schema (JSON Lines, or one array with ``multiline``)."""
    return spark.read.schema(schema).option("multiLine", multiline).option("encoding", "UTF-8").json(path)


def export_jsonl(df: DataFrame, path: str, field: str, table: str, id_col: str = "_id",
                 value_col: str | None = None) -> None:
    """Write ``{_id, <field>, tabla}`` JSON Lines, one object per row."""
    out = df.select(F.col(id_col).alias("_id"), F.col(value_col or field).alias(field), F.lit(table).alias("tabla"))
    out.write.mode("errorifexists").json(path)


def read_jsonl_lenient(spark: SparkSession, path: str, fields: str | T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines, splitting good rows from malformed and blank lines.

    Returns ``(good, rejected)``; ``rejected`` holds ``line`` (the raw text) and ``file``.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    good, rejected = split_json_lines(lines, "line", fields)
    return good.drop("file"), rejected


def split_json_lines(lines: DataFrame, text_col: str, fields: str | T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows whose text is exactly one JSON object, with its fields in place of the text, and all other rows.

    White space around the object doesn't matter. Each text is parsed as the first element of a list, and a closing
    element has to come back as the second one. So a further object makes the line bad, and so does anything after a
    bracket that would end the list. The closing element depends on the text, which therefore can't hold it.
    """
    schema = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    text = F.btrim(F.coalesce(text_col, F.lit("")), F.lit(" \t\n\r"))
    mark = F.xxhash64(text)
    options = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_fin", T.LongType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_fin":'), mark.cast("string"), F.lit("}]")), marked, options)
    rows = lines.withColumn("_parsed", parsed)
    ok = F.coalesce(text.startswith("{") & (F.size("_parsed") == 2) & F.get("_parsed", 0).isNotNull() & (F.get("_parsed", 1)["_fin"] == mark), F.lit(False))
    rest = [c for c in lines.columns if c != text_col]
    good = rows.where(ok).select(*rest, F.get("_parsed", 0).alias("_o")).select(*rest, *(F.col("_o")[f.name].alias(f.name) for f in schema.fields))
    return good, rows.where(~ok).select(*lines.columns)
