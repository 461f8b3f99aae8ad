"""Schemas for all input tables, and the key columns that identify releases and files.

A *release* is one package file. The *corpus* has one row per file per release.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Leading columns of every per-release result, in sort order.
RELEASE_KEY = ["app_id", "version_name", "version_code", "apk_sha256"]
# Join key: uniquely identifies a release and is never null.
RELEASE_ID = ["app_id", "apk_sha256"]
# Sort key that orders an app's releases from oldest to latest.
RELEASE_ORDER = ["version_code", "apk_sha256"]
# Deduplication key: corpus rows with the same values are duplicates of one file.
FILE_ID = [*RELEASE_ID, "relative_path"]


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CORPUS_SCHEMA = _build_struct(
    app_id=StringType(),
    version_code=LongType(),
    version_name=StringType(),
    apk_sha256=StringType(),
    relative_path=StringType(),
    filename=StringType(),
    extension=StringType(),
    content_text=StringType(),
    content_blob=BinaryType(),
    content_mode=StringType(),
    file_sha256=StringType(),
)

# Raw packages and zipped decoded trees share this schema.
LANDED_FILES_SCHEMA = _build_struct(
    file_path=StringType(), landed_at=TimestampType(), content=BinaryType()
)

DECODED_FILES_SCHEMA = _build_struct(
    file_path=StringType(), tree_root=StringType(), content=BinaryType()
)

DOWNLOAD_RECORDS_SCHEMA = _build_struct(
    record_id=LongType(),
    app_id=StringType(),
    created_at=TimestampType(),
    base_filename=StringType(),
    apk_sha256=StringType(),
)

STORE_RECORDS_SCHEMA = _build_struct(
    record_id=LongType(),
    app_id=StringType(),
    retrieved_at=TimestampType(),
    listing=_build_struct(
        title=StringType(),
        developer=StringType(),
        genre=StringType(),
        version=StringType(),
        installs=LongType(),
        score=DoubleType(),
        ad_supported=BooleanType(),
    ),
)

SERVICE_TASKS_SCHEMA = _build_struct(
    task_id=StringType(),
    action_name=StringType(),
    arguments_json=StringType(),
    priority=IntegerType(),
    created_at=TimestampType(),
)

TRACKER_ENTRY_SCHEMA = _build_struct(
    name=StringType(),
    domain_names=ArrayType(StringType()),
    class_signatures=ArrayType(StringType()),
    source=StringType(),
)

TRACKERS_SCHEMA = StructType(
    [StructField("list_pos", LongType()), *TRACKER_ENTRY_SCHEMA]
)

PERMISSION_LEVELS_SCHEMA = _build_struct(
    permission=StringType(), protection_level=StringType()
)
