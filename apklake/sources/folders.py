"""Convert between folders of plain files and DataFrames with one row per file.

Spark's ``binaryFile`` source silently skips empty files and names that start with ``.`` or ``_``, all
of which occur in packages. The executors therefore list folders and read files directly.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from apklake import schemas
from apklake.operators.row_expansion import flat_map_rows, for_each_partition
from apklake.session import materialize
from apklake.sources.filesystem import Folder, resolve_filesystem, write_file_atomically


def list_decoded_trees(
    spark: SparkSession, roots: DataFrame | Sequence[str]
) -> DataFrame:
    """List ``file_path`` and ``tree_root`` for every file under the roots. Each root is named after its package's hash.

    ``roots`` is a list of absolute paths or, for many trees, a single-column DataFrame of them. Given this listing,
    ingest opens only the files that it needs.
    """
    return list_files(spark, roots).selectExpr("file_path", "root AS tree_root")


def read_decoded_trees(
    spark: SparkSession, roots: DataFrame | Sequence[str]
) -> DataFrame:
    """Read every file under the given roots as ``decoded_files`` rows."""
    return with_content(list_decoded_trees(spark, roots))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as ``package_files`` or ``tree_archives`` rows."""
    return with_content(list_files(spark, [folder])).select(
        *schemas.LANDED_FILES_SCHEMA.names
    )


def with_content(files: DataFrame) -> DataFrame:
    """Add a ``content`` column with the bytes at each ``file_path``, unless the column already exists."""
    if "content" in files.columns:
        return files
    files_to_read = repartition_paths(files, "file_path").selectExpr(
        "*", "file_path AS location"
    )
    return flat_map_rows(
        files_to_read, "location", _read_file_content, "content binary"
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each (relative path, content) row as a file. Path traversal outside ``folder`` fails the job."""
    location = Folder(files.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        filesystem, base_path = resolve_filesystem(location)
        for batch in batches:
            for relative_path, content in zip(batch[0].to_pylist(), batch[1]):
                if ".." in relative_path.split("/"):
                    raise ValueError(f"{relative_path} leads out of {location}")
                write_file_atomically(
                    filesystem,
                    f"{base_path}/{relative_path.lstrip('/')}",
                    content.as_py(),
                )

    for_each_partition(files, write_partition)


def list_files(spark: SparkSession, roots: DataFrame | Sequence[str]) -> DataFrame:
    """List ``root``, ``file_path`` and ``landed_at`` for every file under the roots. Each root must be a folder."""
    if not isinstance(roots, DataFrame):
        roots = spark.createDataFrame([(root,) for root in roots], "root string")
    roots = (
        roots.toDF("root")
        .selectExpr("regexp_replace(root, '(?<=.)/+$', '') AS root")
        .distinct()
    )
    roots_to_list = repartition_paths(roots, "root").selectExpr(
        "root", "root AS location"
    )
    listing = materialize(
        flat_map_rows(
            roots_to_list,
            "location",
            _list_files_recursively,
            "file_path string, landed_at timestamp",
        )
    )
    if invalid_row := listing.where("file_path IS NULL").first():
        raise NotADirectoryError(f"{invalid_row.root} is not a folder")
    return listing


def repartition_paths(paths: DataFrame, column: str) -> DataFrame:
    """Repartition to a fixed count. Path rows are tiny relative to their I/O, so tasks must not be sized by bytes."""
    return paths.repartition(
        2 * paths.sparkSession.sparkContext.defaultParallelism, column
    )


def _list_files_recursively(root: str) -> Iterator[tuple]:
    filesystem, path = resolve_filesystem(root)
    if filesystem.get_file_info(path).type != arrow_fs.FileType.Directory:
        yield None, None
        return
    for entry in filesystem.get_file_info(arrow_fs.FileSelector(path, recursive=True)):
        if entry.is_file:
            yield root + entry.path.removeprefix(path), entry.mtime


def _read_file_content(location: str) -> Iterator[tuple]:
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield (stream.read(),)
