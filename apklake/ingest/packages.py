"""Catalog the raw packages in the download buffer, ingest them into the corpus, and archive them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, octet_length, struct, when

from apklake.functions.content import sha256_hex
from apklake.functions.paths import last_segment
from apklake.ingest.trees import DUPLICATE, INVALID, TreeBatch, assign_tree_status
from apklake.operators.joins import (
    skew_safe_left_join,
    materialize_with_size,
    with_group_aggregates,
)
from apklake.operators.ordering import with_first_row_flag
from apklake.session import materialize
from apklake.signing.verification import summarize_signing
from apklake.sources.corpus_store import CorpusStore
from apklake.sources.folders import write_files

STORED = "stored"
NOT_DECODED = "not_decoded"

# Archived file names consist of the app ID, the version code and a 12-character hash prefix.
ARCHIVE_NAME_FORMAT = "%s-%d-%.12s.apk"


def hash_packages(packages: DataFrame) -> DataFrame:
    """Replace ``content`` with its hash and size, so that packages can be shuffled without their bytes."""
    return packages.withColumns(
        {
            "apk_sha256": sha256_hex(col("content")),
            "size_bytes": octet_length("content").cast("long"),
        }
    ).drop("content")


def build_package_catalog(packages: DataFrame) -> DataFrame:
    """Return each file's name, hash, size and number of identical ``copies``, including itself."""
    hashed = materialize(hash_packages(packages))
    return with_group_aggregates(
        hashed, ["apk_sha256"], count("*").alias("copies")
    ).select(
        col("file_path").alias("full_filename"),
        last_segment(col("file_path")).alias("base_filename"),
        col("apk_sha256").alias("file_sha256"),
        "size_bytes",
        "copies",
    )


def archive_name() -> Column:
    return format_string(ARCHIVE_NAME_FORMAT, "app_id", "version_code", "apk_sha256")


def convert_packages(
    packages: DataFrame,
    trees: TreeBatch,
    store: CorpusStore,
    archive_folder: str,
    precedence: Sequence[str] = ("landed_at", "file_path"),
) -> DataFrame:
    """Store the tree of each new package, archive the package, and return one status row per file.

    ``status`` is ``not_decoded``, ``invalid``, ``duplicate`` or ``stored``; signing details are reported but
    never affect it. Identical files are deduplicated, keeping the first by ``precedence``. The corpus is
    written last, so a rerun after an earlier failure still treats the packages as new. The download buffer is
    not modified.
    """
    store.check()
    statuses = materialize_with_size(
        _assign_package_status(packages, trees, store, precedence)
    )
    new_packages = statuses.join_side.where(col("status") == STORED)
    signing = materialize(summarize_signing(packages))
    write_files(
        packages.join(new_packages, "file_path").select("archive_name", "content"),
        archive_folder,
    )
    store.append(trees.corpus_rows(new_packages))
    return statuses.rows.drop("tree_root").join(signing, "file_path")


def _assign_package_status(
    packages: DataFrame, trees: TreeBatch, store: CorpusStore, precedence: Sequence[str]
) -> DataFrame:
    valid_tree = when(
        col("status") != INVALID,
        struct("tree_root", "app_id", "version_code", "version_name", "status"),
    )
    tree_by_hash = (
        assign_tree_status(trees.identities(), store.releases())
        .groupBy("apk_sha256")
        .agg(F.min(valid_tree).alias("tree"), count("*").alias("trees"))
    )
    flagged_packages = with_first_row_flag(
        hash_packages(packages), ["apk_sha256"], struct(*precedence)
    )
    status = (
        when(col("trees").isNull(), NOT_DECODED)
        .when(col("tree").isNull(), INVALID)
        .when((col("tree.status") == DUPLICATE) | ~col("is_first"), DUPLICATE)
        .otherwise(STORED)
    )
    statuses = skew_safe_left_join(
        flagged_packages, tree_by_hash, ["apk_sha256"]
    ).select(
        "file_path",
        "apk_sha256",
        status.alias("status"),
        "tree.app_id",
        "tree.version_code",
        "tree.version_name",
        "tree.tree_root",
    )
    is_stored = col("status") == STORED
    return statuses.withColumns(
        {
            "archive_name": when(is_stored, archive_name()),
            "dataset_path": when(is_stored, store.location_of(col("app_id"))),
        }
    )
