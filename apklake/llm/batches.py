"""Helpers for running Python UDFs over text in chunks of bounded byte size."""

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**20


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a string or binary array, each holding at most ``max_bytes`` bytes excluding its last value."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (lengths.cumsum() - lengths) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def make_chunk_udf(
    func: Callable[..., list | pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one list per column, chunked by the first column's byte size."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        """Yield results per chunk so that neither Python nor the JVM buffers the output of a whole batch."""
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(columns[0]):
                yield pa.array(
                    func(*(column[chunk].to_pylist() for column in columns)), arrow_type
                )
            release_memory()

    # Mark as nondeterministic, or the optimizer duplicates the call in every filter and expression using its result.
    return arrow_udf(apply, data_type).asNondeterministic()


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    return make_chunk_udf(lambda *columns: list(map(func, *columns)), return_type)


def apply_per_group(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on groups of bounded size, releasing unused memory after each large group."""

    def apply(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes >= CHUNK_BYTES:
            release_memory()
        return result

    return grouped.applyInArrow(apply, schema)


def release_memory() -> None:
    """Return freed memory to the operating system.

    Spark reuses Python workers across tasks, and their allocators retain freed memory. Without this, a worker would
    stay at its peak memory usage for the lifetime of the executor.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))
