"""Readers and writers for the two analyst-maintained JSON lookup files: tracker lists and permission levels.

Each file is a single JSON value with a few hundred entries, regardless of corpus size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from apklake import schemas


def read_tracker_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of tracker entries. Array order determines priority, so it is preserved in ``list_pos``."""
    entries = posexplode(
        _parse_json_strict(ArrayType(schemas.TRACKER_ENTRY_SCHEMA))
    ).alias("position", "entry")
    return (
        spark.read.text(path, wholetext=True)
        .select(entries)
        .select(col("position").cast("long").alias("list_pos"), "entry.*")
    )


def write_tracker_lists(trackers: DataFrame, path: str) -> None:
    entry = struct(*schemas.TRACKER_ENTRY_SCHEMA.names).alias("entry")
    _write_aggregate_as_json(
        trackers, sort_array(collect_list(struct("list_pos", entry)))["entry"], path
    )


def read_permission_levels(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object that maps each permission to its protection level."""
    entries = explode(_parse_json_strict(MapType(StringType(), StringType()))).alias(
        *schemas.PERMISSION_LEVELS_SCHEMA.names
    )
    return spark.read.text(path, wholetext=True).select(entries)


def write_permission_levels(levels: DataFrame, path: str) -> None:
    entries = sort_array(collect_list(struct(*schemas.PERMISSION_LEVELS_SCHEMA.names)))
    _write_aggregate_as_json(levels, map_from_entries(entries), path)


def _parse_json_strict(data_type: DataType) -> Column:
    """Parse JSON in FAILFAST mode, since treating a malformed file as empty would make every app look clean."""
    return from_json("value", data_type, {"mode": "FAILFAST"})


def _write_aggregate_as_json(df: DataFrame, agg_expr: Column, path: str) -> None:
    df.agg(to_json(agg_expr, {"ignoreNullFields": "false"})).write.text(path)
