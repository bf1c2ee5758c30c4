"""Memory of Python workers between tasks.

Spark keeps its Python workers for later tasks. Memory that a task has freed
stays with the worker's allocators, where neither the next stage's JVM nor
another worker can use it, so heavy stages hand it back when they end.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def give_back_memory() -> None:
    """Return freed memory to the system, as far as the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Run) -> Run:
    """``run``, followed by ``give_back_memory`` at the end of each task."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()

    return task
