"""Streaming source for empty files in a folder. Spark's file sources skip them, but failed downloads must count."""

from collections.abc import Iterator
from datetime import datetime
from fnmatch import fnmatchcase

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from apklake.schemas import LANDED_FILES_SCHEMA
from apklake.sources.filesystem import Folder, resolve_filesystem


def read_empty_file_stream(spark: SparkSession, folder: str, names: str) -> DataFrame:
    spark.dataSource.register(EmptyFilesDataSource)
    return (
        spark.readStream.format(EmptyFilesDataSource.name())
        .options(folder=Folder(spark, folder).uri, names=names)
        .load()
    )


class EmptyFilesDataSource(DataSource):
    def schema(self) -> StructType:
        return LANDED_FILES_SCHEMA

    def simpleStreamReader(self, schema: StructType) -> SimpleDataSourceStreamReader:
        return _EmptyFilesStreamReader(self.options["folder"], self.options["names"])


class _EmptyFilesStreamReader(SimpleDataSourceStreamReader):
    """Each offset maps empty file paths to modification times, so a batch can be replayed from its offsets alone."""

    def __init__(self, folder: str, names: str):
        self._folder, self._names = folder, names

    def initialOffset(self) -> dict:
        return {}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        filesystem, path = resolve_filesystem(self._folder)
        end = {}
        for file_info in filesystem.get_file_info(
            arrow_fs.FileSelector(path, recursive=True)
        ):
            relative_path = file_info.path.removeprefix(path)
            is_hidden = "/." in relative_path or "/_" in relative_path
            if (
                file_info.size == 0
                and not is_hidden
                and fnmatchcase(file_info.base_name, self._names)
            ):
                end[self._folder + relative_path] = file_info.mtime.isoformat()
        return self.readBetweenOffsets(start, end), dict(sorted(end.items()))

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter(
            [
                (path, datetime.fromisoformat(mtime), b"")
                for path, mtime in end.items()
                if path not in start
            ]
        )
