"""Texts in pieces of bounded size, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that a task turns into arrays at once. A longer text comes alone.
CHUNK_BYTES = 4_000_000


def bounded_chunks(batch: pa.RecordBatch, column: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``CHUNK_BYTES`` at most."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end
