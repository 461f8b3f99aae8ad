"""Arrow-based helpers for applying Python functions to rows that contain entire files."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apklake.session import setting

_INPUT_BATCH_BYTES = 4 * 2**20
_OUTPUT_BATCH_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 1024


def limit_input_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batches sent to Python at a few megabytes for queries run or started in the ``with`` block.

    Rows containing entire files fill Spark's default 64 MiB batch, and a Python worker then uses several times that.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _INPUT_BATCH_BYTES
    )


def flat_map_rows(
    df: DataFrame, input_col: str, func: Callable[..., Iterable[tuple]], added_ddl: str
) -> DataFrame:
    """Apply ``func`` to each value of ``input_col`` and return one row per tuple it yields.

    ``added_ddl`` is the DDL schema of the yielded columns, which follow the remaining input columns. ``input_col``
    is dropped. Output is batched by byte size, so one row can expand to far more data than fits in memory.
    """
    passthrough_schema = df.drop(input_col).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_output_rows() -> Iterator[tuple]:
            for batch in batches:
                passthrough_cols = [
                    column.to_pylist()
                    for column in batch.drop_columns(input_col).columns
                ]
                for value, *passthrough_values in zip(
                    batch[input_col], *passthrough_cols
                ):
                    for added_values in func(value.as_py()):
                        yield (*passthrough_values, *added_values)

        for chunk in _chunk_by_size(iter_output_rows()):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain the batches' memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(expand_batches, schema)


def for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Run ``func`` on the Arrow batches of each partition. It must be idempotent, as tasks may be retried."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        func(batches)
        return []

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _chunk_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, size_bytes = [], 0
    for row in rows:
        chunk.append(row)
        size_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if size_bytes >= _OUTPUT_BATCH_BYTES:
            yield chunk
            chunk, size_bytes = [], 0
    if chunk:
        yield chunk
