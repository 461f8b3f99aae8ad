"""Read the service's input tables (one Parquet file or folder each) and write Parquet and JSON outputs."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from apklake import schemas

TABLE_SCHEMAS = {
    "corpus_files": schemas.CORPUS_SCHEMA,
    "package_files": schemas.LANDED_FILES_SCHEMA,
    "decoded_files": schemas.DECODED_FILES_SCHEMA,
    "tree_archives": schemas.LANDED_FILES_SCHEMA,
    "download_records": schemas.DOWNLOAD_RECORDS_SCHEMA,
    "store_records": schemas.STORE_RECORDS_SCHEMA,
    "service_tasks": schemas.SERVICE_TASKS_SCHEMA,
    "trackers": schemas.TRACKERS_SCHEMA,
    "permission_levels": schemas.PERMISSION_LEVELS_SCHEMA,
}


@dataclass(frozen=True)
class TableReader:
    """``TableReader(spark, folder).trackers`` reads ``folder/trackers.parquet`` with its declared schema."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(f"no input table is called {name!r}")
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_value(spark: SparkSession, value: object, path: str) -> None:
    """Write a small value to an output folder as a single line of JSON."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(value))).write.text(path)
