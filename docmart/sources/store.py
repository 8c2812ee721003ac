"""Publishing table states so that readers only ever see complete ones.

Each write of a table goes to a new version folder ``<root>/<table>/v=<id>``.
Spark's output committer writes ``_SUCCESS`` only when the job has finished,
so a reader takes the newest version that has it; a failed reload leaves the
previous state in place, and a plan may read the current state of a table
while writing its next one. Older versions are never removed by the library.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from docmart.session import store_root


def _version_id() -> str:
    now = time.time_ns()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}-" + uuid.uuid4().hex[:8]


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, compression: str = "snappy"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compression = compression
        self._published: dict[str, str] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, root: str | None = None, compression: str = "snappy") -> "TableStore":
        """A store in a fresh run folder under ``root`` (default: the session's store root)."""
        base = (root or store_root(spark)).rstrip("/")
        return cls(spark, f"{base}/runs/{_version_id()}", compression)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[str]:
        """Committed version folders of ``name``, oldest first."""
        p, fs = self._fs(self.table_dir(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName().startswith("v=") and fs.exists(child.suffix("/_SUCCESS")):
                out.append(child.toString())
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        if name in self._published:
            return self._published[name]
        found = self.versions(name)
        return found[-1] if found else None

    def new_version(self, name: str) -> str:
        """A folder for the next state of ``name``, for writers that don't go through :meth:`publish`."""
        return f"{self.table_dir(name)}/v={_version_id()}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema=None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def publish(self, name: str, df: DataFrame, *, max_records_per_file: int | None = None,
                compression: str | None = None, sort_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next state of ``name`` and return that state read back."""
        path = self.new_version(name)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        writer = df.write.mode("errorifexists").option("compression", compression or self.compression)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(path)
        self._published[name] = path
        return self.spark.read.schema(df.schema).parquet(path)
