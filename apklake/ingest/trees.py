"""Identify, validate and deduplicate decoded trees, and convert them to corpus rows.

A *tree* is the folder that a decoder wrote for one package. Ingest reads trees in two passes. The first
keeps two small metadata files per tree to identify releases and detect duplicates. The second converts only
the accepted trees to rows, and is the only pass that moves file contents.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    raise_error,
    regexp_replace,
    substr,
    when,
)

from apklake.functions import paths, version_info
from apklake.functions.content import (
    BLOB,
    PART,
    TEXT,
    decoded_text,
    sha256_hex,
    stored_text,
)
from apklake.functions.manifest import MANIFEST_PATH, manifest_root
from apklake.functions.version_info import VERSION_FILE_PATH
from apklake.operators.archives import MATCH_NO_MEMBERS, is_header, unpack_archives
from apklake.operators.joins import materialize_with_size
from apklake.operators.ordering import with_first_row_flag
from apklake.operators.row_expansion import limit_input_batch_size
from apklake.schemas import CORPUS_SCHEMA, RELEASE_ID, RELEASE_KEY
from apklake.session import materialize
from apklake.sources.folders import with_content

NEW = "new"
DUPLICATE = "duplicate"
INVALID = "invalid"

# App IDs are used in file names, so only these characters are allowed.
APP_ID_PATTERN = r"^[A-Za-z][A-Za-z0-9_.]*\z"


class TreeBatch(Protocol):
    """Interface for a batch of trees, independent of the input format."""

    def identities(self) -> DataFrame:
        """Return one row per ``tree_root`` with its release key and ``problem``, which is null for a valid tree."""

    def corpus_rows(self, selected_trees: DataFrame) -> DataFrame:
        """Return the corpus rows for ``selected_trees``, a subset of ``identities()``."""

    def relative_paths(self) -> DataFrame:
        """Return the ``tree_root`` and ``relative_path`` of every file."""


@dataclass(frozen=True)
class DecodedTrees:
    """Trees represented as one row per file. The last segment of ``tree_root`` is the package hash.

    If there is no ``content`` column, files are read from ``file_path`` on demand.
    """

    files: DataFrame

    def identities(self) -> DataFrame:
        trees = self.files.select(
            "tree_root",
            paths.last_segment(col("tree_root")).alias("apk_sha256"),
            lit(None).cast("string").alias("error"),
        )
        return _identify_releases(trees.distinct(), self.with_relative_path())

    def corpus_rows(self, selected_trees: DataFrame) -> DataFrame:
        files = self.with_relative_path().join(
            selected_trees.select("tree_root", *RELEASE_KEY), "tree_root"
        )
        return derive_file_columns(with_content(files)).select(*CORPUS_SCHEMA.names)

    def relative_paths(self) -> DataFrame:
        return self.with_relative_path().select("tree_root", "relative_path")

    def with_relative_path(self) -> DataFrame:
        return self.files.withColumn(
            "relative_path", substr("file_path", length("tree_root") + 1)
        )


@dataclass(frozen=True)
class ZippedTrees:
    """Trees represented as one ZIP each, named ``<package hash>.zip``. An archive's path is its ``tree_root``.

    Members with a ``..`` path segment are skipped. If member names are duplicated, the last entry is kept.
    """

    archives: DataFrame

    def identities(self) -> DataFrame:
        members = self._first_pass
        apk_sha256 = regexp_replace(
            paths.last_segment(col("tree_root")), r"\.zip\z", ""
        )
        trees = members.where(is_header()).select(
            "tree_root", apk_sha256.alias("apk_sha256"), "error"
        )
        return _identify_releases(trees, self._files(members))

    def corpus_rows(self, selected_trees: DataFrame) -> DataFrame:
        archives = self._delivered_once().join(
            selected_trees.select("tree_root", *RELEASE_KEY), "tree_root"
        )
        # These archives were readable in the first pass. Fail on errors, since skipping one would lose an accepted release.
        modified_error = raise_error(
            concat_ws(": ", "tree_root", lit("changed while it was ingested"), "error")
        )
        is_last = when(col("error").isNotNull(), modified_error).otherwise(
            col("is_last_of_name")
        )
        members = unpack_archives(
            archives, digests=["sha256"], with_parts=True
        ).withColumn("is_last_of_name", is_last)
        is_part = col("part_no") > 0
        content_cols = {
            "part": when(is_part, col("content")),
            "content": when(~is_part, col("content")),
        }
        part_overrides = {
            "filename": format_string("%s.%06d", "filename", "part_no"),
            "content_blob": col("part"),
            "content_mode": lit(PART),
        }
        return (
            derive_file_columns(self._files(members).withColumns(content_cols))
            .withColumns(
                {
                    name: when(is_part, value).otherwise(col(name))
                    for name, value in part_overrides.items()
                }
            )
            .withColumn("file_sha256", lower(F.hex("sha256")))
            .select(*CORPUS_SCHEMA.names)
        )

    def relative_paths(self) -> DataFrame:
        return self._files(
            unpack_archives(self._rooted(), keep_content=MATCH_NO_MEMBERS)
        ).select("tree_root", "relative_path")

    @cached_property
    def _first_pass(self) -> DataFrame:
        """The header row and the two metadata files of each archive."""
        metadata_pattern = "|".join(
            re.escape(path.lstrip("/")) for path in (MANIFEST_PATH, VERSION_FILE_PATH)
        )
        with limit_input_batch_size(self.archives.sparkSession):
            return materialize(
                unpack_archives(self._rooted(), metadata_pattern).where(
                    is_header() | col("content").isNotNull()
                )
            )

    def _delivered_once(self) -> DataFrame:
        """Deduplicate archives by path, shuffling only the contents of those whose path is duplicated."""
        archives = self._rooted()
        duplicate_paths = materialize_with_size(
            self._first_pass.where(is_header())
            .groupBy("tree_root")
            .count()
            .where("count > 1")
        )
        if not duplicate_paths.count:
            return archives
        unique, duplicates = (
            archives.join(duplicate_paths.join_side, "tree_root", how)
            for how in ("left_anti", "left_semi")
        )
        return unique.union(duplicates.dropDuplicates(["tree_root"]))

    def _rooted(self) -> DataFrame:
        return self.archives.select(col("file_path").alias("tree_root"), "content")

    @staticmethod
    def _files(members: DataFrame) -> DataFrame:
        valid_members = members.where(
            col("is_last_of_name") & ~paths.has_path_traversal(col("member_name"))
        )
        return valid_members.withColumn(
            "relative_path", concat(lit("/"), "member_name")
        )


def assign_tree_status(
    identities: DataFrame, stored_releases: DataFrame | None = None
) -> DataFrame:
    """Add each tree's ``status``: ``invalid``, ``duplicate`` or ``new``.

    A tree is a duplicate if its release is in ``stored_releases`` or has a valid tree whose root sorts earlier.
    """
    is_valid = col("problem").isNull()
    trees = with_first_row_flag(
        identities, RELEASE_ID, when(is_valid, col("tree_root"))
    )
    is_new = col("is_first")
    if stored_releases is not None:
        stored_keys = (
            stored_releases.select(*RELEASE_ID)
            .distinct()
            .withColumn("is_stored", lit(True))
        )
        trees = trees.join(stored_keys, RELEASE_ID, "left")
        is_new &= col("is_stored").isNull()
    status = when(~is_valid, INVALID).when(is_new, NEW).otherwise(DUPLICATE)
    return trees.select(*identities.columns, status.alias("status"))


def derive_file_columns(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the corpus columns derived from it and from ``relative_path``."""
    path = col("relative_path")
    content = col("content")
    is_text = col("content_text").isNotNull()
    return (
        files.withColumns(
            {"filename": paths.last_segment(path), "extension": paths.extension(path)}
        )
        .withColumn("content_text", stored_text(content, col("extension")))
        .withColumns(
            {
                "content_blob": when(~is_text, content),
                "content_mode": when(is_text, TEXT).otherwise(BLOB),
                "file_sha256": sha256_hex(content),
            }
        )
        .drop("content")
    )


def _identify_releases(trees: DataFrame, files: DataFrame) -> DataFrame:
    """Extract and validate each tree's app ID (from the manifest) and version (always from ``apktool.yml``)."""
    path = col("relative_path")
    content = col("content")
    is_manifest = path == MANIFEST_PATH
    version_text = when(~is_manifest, decoded_text(content))
    metadata = with_content(
        files.where(path.isin(MANIFEST_PATH, VERSION_FILE_PATH))
    ).select(
        "tree_root",
        when(is_manifest, manifest_root(when(is_manifest, content))).alias("manifest"),
        when(~is_manifest, version_info.version_scalars(version_text)).alias(
            "versions"
        ),
    )
    identities = (
        trees.unionByName(metadata, allowMissingColumns=True)
        .groupBy("tree_root")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("apk_sha256", "error", "manifest", "versions")
            )
        )
        .withColumns(
            {
                "app_id": col("manifest.package"),
                "version_code": version_info.version_code(col("versions")),
                "version_name": version_info.version_name(col("versions")),
            }
        )
    )
    problem = (
        when(col("error").isNotNull(), concat(lit("unreadable: "), "error"))
        .when(col("manifest").isNull(), "no_manifest")
        .when(~col("manifest.well_formed"), "bad_manifest")
        .when(
            col("app_id").isNull() | ~col("app_id").rlike(APP_ID_PATTERN), "bad_app_id"
        )
        .when(col("version_code").isNull(), "no_version")
    )
    return identities.select(
        "tree_root",
        "apk_sha256",
        "app_id",
        "version_code",
        "version_name",
        problem.alias("problem"),
    )
