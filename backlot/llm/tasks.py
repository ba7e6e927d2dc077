"""Helpers for running NumPy and Arrow code on DataFrame partitions."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing freed memory to the OS at the end of each task.

    Python workers are reused across stages, so their allocators would otherwise retain peak memory in later stages.
    """

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        _release_free_memory()

    return df.mapInArrow(run_and_release, schema)
