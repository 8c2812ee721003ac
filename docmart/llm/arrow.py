"""Small helpers for stages that read document texts as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of every text of a batch; a NULL text is empty."""
    return [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """Every text of a batch; a NULL text is empty."""
    return [v or "" for v in batch.column(column).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text, so that work arrays stay small.

    A single longer text forms a slice of its own.
    """
    for batch in batches:
        rows = batch.num_rows
        step = max(1, rows * max_bytes // max(1, batch.column(text).nbytes))
        for start in range(0, rows, step):
            yield batch.slice(start, min(step, rows - start))
