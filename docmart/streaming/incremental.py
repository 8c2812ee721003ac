"""Loading staged copies into a table batch by batch with Structured Streaming.

The stream reads staged files and commits each micro-batch with
``foreachBatch``. A batch may have to look at all that was loaded before it, so
batches are sized by bytes and grow with the folder: however many files wait,
about ``BACKLOG_BATCHES`` batches drain them. A batch does this:

1. the batch's flattened copies are appended to a copy log under
   ``log/batch=<id>`` (skipped when that batch was already logged, so a
   replayed batch adds nothing);
2. the rows of the keys that the batch touches are recomputed from all their
   logged copies with the table's merge rule and written as the batch's
   changes. No other row is written.

The table is its last published state with the later changes laid over it.
A new state is published when changes have piled up (``COMPACT_AFTER``
batches) and when the stream is drained.

Because each key is recomputed from all of its copies, the final table
equals the batch load of the same copies whatever the order in which files
arrive, and a stop and restart from the checkpoint gives the same table.

When files arrive in order (every copy of the batch is later than every copy
logged before, known from the order bounds observed while each batch is
logged), the stored rows already hold the result of all earlier copies, so
the batch is merged onto them directly and the log is not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.merge import Keep, fold_copies, latest_copy, upsert_by_key, upsert_if_changed
from docmart.sources.store import TableStore
from docmart.specs import TableSpec


def merge_rule(spec: TableSpec, keep: Keep) -> Callable[[DataFrame], DataFrame]:
    """The table's merge of all copies of some keys: guarded fold, or latest copy wins."""
    if spec.version_col:
        return lambda copies: fold_copies(copies, spec.key, spec.order_col, spec.version_col, spec.columns, keep=keep)
    return lambda copies: latest_copy(copies, spec.key, spec.order_col, spec.columns)


#: Batches whose changes may wait before the table is written as a whole.
COMPACT_AFTER = 20

#: Bytes of files that a batch takes at least, and how many batches a folder of any size makes.
MIN_BATCH_BYTES = 512 << 20
BACKLOG_BATCHES = 4


class CopyLogMerge:
    """The ``foreachBatch`` function: log the batch, recompute touched keys, write their rows.

    What earlier batches left is listed once, when the first batch comes; later ones are remembered.
    """

    def __init__(self, store: TableStore, spec: TableSpec, log_schema: T.StructType):
        self.store = store
        self.spec = spec
        self.log_schema = log_schema
        self.keep = lambda versions: store.publish(f"_scratch/{spec.table}_versions", versions)
        self.merge = merge_rule(spec, self.keep)
        self.batches: list[int] = []
        self.in_order_batches: list[int] = []
        self._known: dict[str, dict[int, str]] = {}

    def _name(self, kind: str, batch_id: int) -> str:
        return f"{self.spec.table}_{kind}/batch={batch_id:012d}"

    def _written(self, kind: str) -> dict[int, str]:
        """The first complete folder of every batch that wrote ``copies``, ``bounds`` or ``changes``."""
        if kind not in self._known:
            found: dict[int, str] = {}
            p, fs = self.store._fs(self.store.table_dir(f"{self.spec.table}_{kind}"))
            for st in fs.listStatus(p) if fs.exists(p) else []:
                label = st.getPath().getName()
                versions = self.store.versions(f"{self.spec.table}_{kind}/{label}") if label.startswith("batch=") else []
                if versions:
                    found[int(label.removeprefix("batch="))] = versions[0]
            self._known[kind] = found
        return self._known[kind]

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> None:
        name = self._name(kind, batch_id)
        self.store.publish(name, df)
        self._written(kind)[batch_id] = self.store.current_path(name)

    def _bounds(self, batch_id: int, lo, hi) -> DataFrame:
        schema = T.StructType([T.StructField("batch", T.LongType()), T.StructField("lo", T.TimestampNTZType()),
                               T.StructField("hi", T.TimestampNTZType())])
        return self.store.spark.createDataFrame([(batch_id, lo, hi)], schema)

    def _log(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's copies unless they are there already, and the earliest and latest order in them."""
        order = self.spec.order_col
        ends = F.min(order).alias("lo"), F.max(order).alias("hi")
        if batch_id not in self._written("copies"):
            seen = Observation(f"bounds_{self.spec.table}_{batch_id}_{uuid.uuid4().hex[:8]}")
            self._write("copies", batch_id, batch.observe(seen, *ends))
            self._write("bounds", batch_id, self._bounds(batch_id, seen.get["lo"], seen.get["hi"]))
        logged = self.store.spark.read.schema(self.log_schema).parquet(self._written("copies")[batch_id])
        if batch_id not in self._written("bounds"):
            row = logged.agg(*ends).first()
            self._write("bounds", batch_id, self._bounds(batch_id, row["lo"], row["hi"]))
        return logged

    def _in_order(self, batch_id: int) -> bool:
        """Whether every copy of the batch is later than all copies of the batches before it."""
        ends = {r["batch"]: r for r in self.store.spark.read.parquet(*self._written("bounds").values()).collect()}
        lo = ends.pop(batch_id)["lo"]
        before = [r["hi"] for r in ends.values() if r["hi"] is not None]
        return lo is not None and bool(before) and lo > max(before)

    def _compacted(self) -> int:
        """The last batch that the published table includes."""
        name = f"{self.spec.table}_compacted"
        return self.store.read(name).first()["batch"] if self.store.exists(name) else -1

    def state(self) -> DataFrame | None:
        """The table as it stands after the last batch."""
        spark, spec = self.store.spark, self.spec
        table = self.store.read(spec.table) if self.store.exists(spec.table) else None
        later = {b: path for b, path in self._written("changes").items() if b > self._compacted()}
        if not later:
            return table
        parts = [spark.read.parquet(path).withColumn("_batch", F.lit(b)) for b, path in sorted(later.items())]
        changes = reduce(DataFrame.unionByName, parts)
        rest = [c for c in changes.columns if c not in (spec.key, "_batch")]
        # One batch's changes hold each key once.
        newest = changes.drop("_batch") if len(parts) == 1 else (
            changes.groupBy(spec.key).agg(F.max_by(F.struct(*rest), "_batch").alias("_r"))
            .select(spec.key, *(F.col("_r")[c].alias(c) for c in rest)))
        if table is None:
            return newest
        return table.join(newest.select(spec.key), spec.key, "left_anti").unionByName(newest)

    def compact(self) -> None:
        """Publish the table with all changes in it."""
        last = max(self._written("changes"), default=-1)
        if last > self._compacted():
            self.store.publish(self.spec.table, self.state())
            self.store.publish(f"{self.spec.table}_compacted", self.store.spark.createDataFrame([(last,)], "batch long"))

    def _merge_onto(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        spec = self.spec
        if spec.version_col:
            return upsert_if_changed(stored, batch, spec.key, spec.version_col, spec.order_col, keep=self.keep)
        return upsert_by_key(stored, batch, spec.key, order=spec.order_col)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = self.spec.key
        logged = self._log(batch, batch_id)
        if batch_id not in self._written("changes"):
            touched = logged.select(key).distinct()
            stored = self.state()
            if self._written("copies").keys() == {batch_id}:
                fresh = self.merge(logged)
            elif stored is not None and self._in_order(batch_id):
                # The stored rows hold all that came before, so the log needn't be read.
                fresh = self._merge_onto(stored.join(touched, key, "left_semi"), logged)
                self.in_order_batches.append(batch_id)
            else:
                log = self.store.spark.read.schema(self.log_schema).parquet(*self._written("copies").values())
                fresh = self.merge(log.join(touched, key, "left_semi"))
            self._write("changes", batch_id, fresh)
        if len([b for b in self._written("changes") if b > self._compacted()]) >= COMPACT_AFTER:
            self.compact()
        self.batches.append(batch_id)


def stream_load(spark: SparkSession, source: str, raw_schema: T.StructType,
                flatten: Callable[[DataFrame], DataFrame], spec: TableSpec, store: TableStore,
                checkpoint: str, max_files_per_trigger: int | None = None, file_glob: str = "*.parquet",
                after_batch: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Drain the staged files of ``source`` into ``spec``'s table and return its final state.

    ``source`` is a single Parquet file, or a folder in which files match ``file_glob``.
    Runs with ``trigger(availableNow=True)``: every file present when the query starts is processed, in
    batches, and the query stops. Running it again with the same ``checkpoint`` resumes after the last
    committed batch. A batch takes ``max_files_per_trigger`` files where that is given, else files of a share of the
    folder's bytes. ``after_batch`` is called with the table as it stands after each batch.
    """
    path, fs = store._fs(source)
    if max_files_per_trigger:
        limit = "maxFilesPerTrigger", max_files_per_trigger
    else:
        waiting = fs.getContentSummary(path).getLength() if fs.exists(path) else 0
        limit = "maxBytesPerTrigger", max(MIN_BATCH_BYTES, -(-waiting // BACKLOG_BATCHES))
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        # A stream reads folders, so a single file is picked out of its own.
        source, file_glob = source.rstrip("/").rsplit("/", 1)
    stream = (spark.readStream.schema(raw_schema).option(*limit)
              .option("pathGlobFilter", file_glob).parquet(source))
    flat = flatten(stream)
    sink = CopyLogMerge(store, spec, flat.schema)

    def load(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        if after_batch:
            after_batch(sink.state())

    query = (flat.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sink.compact()
    if not store.exists(spec.table):
        empty = spark.createDataFrame([], flat.schema)
        store.publish(spec.table, sink.merge(empty))
    return store.read(spec.table)
