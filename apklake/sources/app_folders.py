"""Read and write the legacy corpus layout, ``BASE/APP_ID/content_mode=MODE/*.parquet``, with one folder per app.

Spark's Parquet reader cannot load it. The app folders are not ``key=value`` pairs, which breaks partition discovery,
and each file's schema was inferred from its own rows, so a version name may be numeric and an empty column null-typed.
Instead, Spark distributes the folders across tasks, which read them with Arrow and cast them to the declared schema.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apklake.functions.content import CONTENT_MODES
from apklake.functions.globs import ALL_APPS
from apklake.operators.filters import of_apps
from apklake.operators.row_expansion import flat_map_rows, for_each_partition
from apklake.schemas import CORPUS_SCHEMA, FILE_ID
from apklake.sources.filesystem import Folder, resolve_filesystem, write_file_atomically
from apklake.sources.folders import list_files, repartition_paths

_DATA_FILE_PATTERN = r"/content_mode=([^/]+)/[^/._][^/]*\.parquet\z"
_READ_BATCH_ROWS = 1024


def read_app_folders(
    spark: SparkSession,
    base: str,
    apps: Sequence[str] = ALL_APPS,
    modes: Sequence[str] = CONTENT_MODES,
    columns: Sequence[str] = tuple(CORPUS_SCHEMA.names),
) -> DataFrame:
    """Read the corpus rows for the given apps and content modes. The mode is parsed from each file's folder name."""
    base_df = spark.range(1, numPartitions=1).select(
        lit(Folder(spark, base).uri).alias("base")
    )
    folders = of_apps(
        flat_map_rows(
            base_df, "base", _list_app_folders, "app_id string, folder string"
        ),
        apps,
    )
    mode = regexp_extract("file_path", _DATA_FILE_PATTERN, 1)
    mode_filter = (
        mode != "" if set(modes) == set(CONTENT_MODES) else mode.isin(list(modes))
    )
    files = (
        list_files(spark, folders.select("folder"))
        .where(mode_filter)
        .select("file_path", mode.alias("mode"))
    )
    schema = StructType([CORPUS_SCHEMA[name] for name in columns])
    return repartition_paths(files, "file_path").mapInArrow(
        partial(_read_files, to_arrow_schema(schema)), schema
    )


def write_app_folders(corpus: DataFrame, base: str) -> None:
    """Export a corpus for tools that still expect the legacy layout. Large apps are split across multiple tasks."""
    folder = Folder(corpus.sparkSession, base)
    if folder.visible_children():
        raise FileExistsError(f"{base} is not empty")
    folder.create()
    sorted_df = (
        corpus.select(*CORPUS_SCHEMA.names)
        .hint("rebalance", "app_id")
        .sortWithinPartitions("content_mode", *FILE_ID)
    )
    for_each_partition(sorted_df, partial(_write_partition_files, folder.uri))


def _list_app_folders(base: str) -> Iterator[tuple]:
    filesystem, path = resolve_filesystem(base)
    for entry in filesystem.get_file_info(arrow_fs.FileSelector(path)):
        if not entry.is_file:
            yield unquote(entry.base_name), f"{base}/{entry.base_name}"


def _read_files(
    schema: pa.Schema, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    data_columns = [name for name in schema.names if name != "content_mode"]
    for listing in listings:
        for location, mode in zip(
            listing["file_path"].to_pylist(), listing["mode"].to_pylist()
        ):
            filesystem, path = resolve_filesystem(location)
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                for batch in file.iter_batches(
                    _READ_BATCH_ROWS, columns=data_columns, use_threads=False
                ):
                    batch_with_mode = batch.append_column(
                        "content_mode", pa.repeat(unquote(mode), batch.num_rows)
                    )
                    yield batch_with_mode.select(schema.names).cast(schema)


def _write_partition_files(base: str, batches: Iterator[pa.RecordBatch]) -> None:
    """Write a sorted partition. File names derive from the partition ID and batch index, so retries are idempotent."""
    filesystem, base_path = resolve_filesystem(base)
    for batch_index, batch in enumerate(batches):
        file_name = f"part-{TaskContext.get().partitionId()}-{batch_index}.parquet"
        offset = 0
        for (app_id, mode), group in itertools.groupby(
            zip(batch["app_id"].to_pylist(), batch["content_mode"].to_pylist())
        ):
            rows = batch.slice(offset, len(list(group))).drop_columns("content_mode")
            offset += rows.num_rows
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.table(rows), buffer)
            path = f"{base_path}/{_escape_folder_name(app_id)}/content_mode={_escape_folder_name(mode)}/{file_name}"
            write_file_atomically(filesystem, path, buffer.getvalue())


def _escape_folder_name(value: str) -> str:
    """Percent-encode a folder name, guarding against path traversal and empty names."""
    return re.sub(r"\A\.", "%2E", quote(value or " ", safe=""))
