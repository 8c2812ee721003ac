"""Relational databases through Spark's JDBC source and sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a SQL query result, in parallel ranges of ``partition_column`` when one is given."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 50_000, num_partitions: int | None = None) -> None:
    """Append rows in batches with no conflict handling (one insert batch per ``batch_size`` rows)."""
    if num_partitions:
        df = df.coalesce(num_partitions)
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 50_000) -> None:
    """Empty the table and reload it, keeping its definition (``truncate``)."""
    (df.write.format("jdbc").mode("overwrite").option("truncate", "true").option("url", url)
     .option("dbtable", table).option("batchsize", batch_size).options(**(properties or {})).save())
