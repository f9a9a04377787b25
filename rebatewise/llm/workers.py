"""Memory of the Python workers that executors keep from one task to the next."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def give_back() -> None:
    """Returns freed memory to the system, which allocators otherwise keep for later use."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def frugal(work: Work) -> Work:
    """`work` for `mapInArrow`, which leaves no memory behind in its worker.

    Workers outlive their tasks. What one stage has freed but not returned would otherwise
    count against the executor in all later stages, those without Python included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            give_back()
    return run
