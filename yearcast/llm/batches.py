"""Bounded memory for Python workers, which live on from one job to the next."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa


def small(batches: Iterator[pa.RecordBatch], rows: int = 500, after: Callable[[], None] | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of few rows, so that what Python holds at once doesn't depend on Spark's batches.

    After the last one, ``after`` is called and free memory given back.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    if after:
        after()
    release()


def release() -> None:
    """Give memory that is free again back to the system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
