"""Reconcile packages across the download log, the download buffer, the decoder output and the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from apklake.functions.content import sha256_hex
from apklake.ingest.trees import TreeBatch
from apklake.operators.archives import MATCH_NO_MEMBERS, is_header, unpack_archives
from apklake.operators.projections import union_by_name
from apklake.session import materialize

_COUNT_COLUMNS = ("downloads", "packages", "trees", "valid_trees", "stored_files")


def reconcile_packages(
    downloads: DataFrame, packages: DataFrame, corpus: DataFrame, *batches: TreeBatch
) -> DataFrame:
    """Return one row per package hash found in any input, with its app, ``state`` and per-input counts.

    ``state`` is the furthest stage reached: ``partly_stored`` (a valid tree has a file missing from the corpus),
    ``stored``, ``awaits_ingest``, ``bad_tree``, ``awaits_decoding``, ``bad_package`` or ``lost``. Each input is
    projected to a few narrow columns before any shuffle, and a single aggregation combines the results.
    """
    logged = downloads.groupBy("apk_sha256").agg(
        count_distinct("record_id").alias("downloads"),
        F.min("app_id").alias("logged_app"),
    )
    hashed = packages.select(sha256_hex(col("content")).alias("apk_sha256"), "content")
    buffered = (
        unpack_archives(hashed, MATCH_NO_MEMBERS)
        .where(is_header())
        .selectExpr("apk_sha256", "1 AS packages", "error")
    )

    identity_dfs = [materialize(trees.identities()) for trees in batches]
    is_valid = col("problem").isNull()
    decoded = union_by_name(*identity_dfs).select(
        "apk_sha256",
        lit(1).alias("trees"),
        is_valid.cast("int").alias("valid_trees"),
        when(is_valid, col("app_id")).alias("decoded_app"),
    )
    expected_file_dfs = [
        trees.relative_paths()
        .join(identity_df.where(is_valid), "tree_root")
        .select("apk_sha256", "relative_path")
        for trees, identity_df in zip(batches, identity_dfs)
    ]
    files = (
        union_by_name(
            corpus.select("apk_sha256", "relative_path", "app_id"), *expected_file_dfs
        )
        .groupBy("apk_sha256", "relative_path")
        .agg(F.max(col("app_id").isNotNull().cast("int")).alias("stored_files"))
    )
    stored = corpus.select("apk_sha256", col("app_id").alias("stored_app")).distinct()
    completeness = files.groupBy("apk_sha256").agg(
        F.sum("stored_files").alias("stored_files"),
        (F.min("stored_files") == 0).alias("lacks_files"),
    )

    state = (
        when(
            F.sum("stored_files") > 0,
            when(bool_or("lacks_files"), "partly_stored").otherwise("stored"),
        )
        .when(F.sum("valid_trees") > 0, "awaits_ingest")
        .when(F.sum("trees") > 0, "bad_tree")
        .when(F.sum("packages") > count("error"), "awaits_decoding")
        .when(F.sum("packages") > 0, "bad_package")
        .otherwise("lost")
    )
    return (
        union_by_name(logged, buffered, decoded, stored, completeness)
        .where(col("apk_sha256").isNotNull())
        .groupBy("apk_sha256")
        .agg(
            coalesce(*map(F.min, ("stored_app", "decoded_app", "logged_app"))).alias(
                "app_id"
            ),
            state.alias("state"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
        )
    )
