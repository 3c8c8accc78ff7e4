"""Memory of tasks that hand whole texts to Python.

A batch has a fixed number of rows, which for texts can be a lot of bytes, on both
sides. And Python workers stay for later tasks, with all the memory that they ever used.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 2000


def short_batches(docs: DataFrame) -> None:
    """Let the session pass at most ``BATCH_ROWS`` rows to Python at once; a lower limit stays."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))


def release() -> None:
    """Give freed memory back to the system, where its C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function over Arrow batches, followed by ``release``."""

    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        release()

    return run
