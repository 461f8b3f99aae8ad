"""Load trees into the corpus store: append, overwrite, repair, compaction, and migration from the legacy layout.

Each job commits a single batch, so it can be interrupted at any point and safely rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when

from apklake.functions.content import row_digest, content_size_bytes
from apklake.ingest.trees import NEW, TreeBatch, assign_tree_status
from apklake.operators.joins import SizedDataFrame, materialize_with_size
from apklake.schemas import FILE_ID, RELEASE_ID
from apklake.sources.app_folders import read_app_folders
from apklake.sources.corpus_store import CorpusStore
from apklake.sources.tables import write_json_value


class RejectedTreeError(ValueError):
    """Raised when a strict append encounters an invalid or duplicate tree."""


def append_trees(
    trees: TreeBatch, store: CorpusStore, strict: bool = False
) -> DataFrame:
    """Append the releases that are not yet stored. Return each tree's identity, ``problem`` and ``status``.

    Invalid and duplicate trees are reported and skipped. With ``strict``, they raise an error and nothing is written.
    """
    store.check()
    report = materialize_with_size(
        assign_tree_status(trees.identities(), store.releases())
    )
    if strict and (rejected := report.rows.where(col("status") != NEW).first()):
        raise RejectedTreeError(
            f"{rejected.tree_root}: {rejected.problem or rejected.status}"
        )
    store.append(get_new_tree_rows(trees, report))
    return report.rows


def overwrite_apps(trees: TreeBatch, store: CorpusStore) -> DataFrame:
    """Replace all stored releases of each app that has a valid tree. Return the per-tree status report."""
    report = materialize_with_size(assign_tree_status(trees.identities()))
    store.replace_apps(get_new_tree_rows(trees, report))
    return report.rows


def resume_ingest(trees: TreeBatch, store: CorpusStore) -> DataFrame:
    """Rewrite releases whose stored rows differ from the trees' rows, and report the outcome per release.

    A partially written release looks like a duplicate, so a plain append would never complete it. This compares
    the stored rows with the expected rows instead: ``state`` is ``complete``, ``repaired`` or ``added``.
    """
    report = materialize_with_size(assign_tree_status(trees.identities()))
    releases = report.rows.where(col("status") == NEW).select(*RELEASE_ID)
    expected = get_new_tree_rows(trees, report)
    states = materialize_with_size(
        _compare_by_digest(expected, store.read_releases(releases))
    )
    incomplete_releases = states.join_side.where(col("state") != "complete")
    store.replace_releases(expected.join(incomplete_releases, RELEASE_ID, "left_semi"))
    counts_after = (
        store.read_releases(releases)
        .groupBy(*RELEASE_ID)
        .agg(count("*").alias("rows_after"))
    )
    return states.rows.join(counts_after, RELEASE_ID, "left").fillna({"rows_after": 0})


def migrate_app_folders(base_path: str, store: CorpusStore) -> DataFrame:
    """Copy a corpus from plain app folders into ``store``, deduplicating rows. ``base_path`` is not modified.

    Return the source row count and the resulting store totals per app and content mode.
    """
    store.replace_releases(read_app_folders(store.spark, base_path), drop_repeats=True)
    group_cols = ["app_id", "content_mode"]
    source_counts = (
        read_app_folders(store.spark, base_path, columns=group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("rows_before"))
    )
    store_totals = (
        store.read()
        .groupBy(*group_cols, "apk_sha256")
        .agg(count("*").alias("rows"), F.sum(content_size_bytes()).alias("bytes"))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("rows_after"),
            count("*").alias("releases"),
            F.sum("bytes").alias("content_bytes"),
        )
    )
    return source_counts.join(store_totals, group_cols, "left")


def compact(store: CorpusStore, target: CorpusStore, usage_path: str) -> DataFrame:
    """Copy the live rows to a new store. Return per-app totals of the live rows and the retired rows dropped.

    The disk usage (files and bytes) of both stores is written as JSON to ``usage_path``.
    """
    store.compact_into(target)
    write_json_value(
        store.spark, {"old": store.disk_usage(), "new": target.disk_usage()}, usage_path
    )
    live_totals = (
        target.read()
        .groupBy(*RELEASE_ID)
        .agg(count("*").alias("rows"), F.sum(content_size_bytes()).alias("bytes"))
        .groupBy("app_id")
        .agg(
            count("*").alias("releases"),
            F.sum("rows").alias("live_rows"),
            F.sum("bytes").alias("live_bytes"),
        )
    )
    retired_aggs = F.sum("rows").alias("retired_rows"), F.sum("bytes").alias(
        "freed_bytes"
    )
    return live_totals.join(
        store.retirements().groupBy("app_id").agg(*retired_aggs), "app_id", "left"
    ).fillna(0)


def get_new_tree_rows(trees: TreeBatch, report: SizedDataFrame) -> DataFrame:
    """Return the corpus rows of the trees that ``assign_tree_status`` marked as new."""
    return trees.corpus_rows(report.join_side.where(col("status") == NEW))


def _compare_by_digest(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare expected and stored rows by digest to avoid shuffling file contents."""
    digest_dfs = [
        df.select(
            *FILE_ID, lit(is_stored).alias("is_stored"), row_digest().alias("digest")
        )
        for df, is_stored in ((expected, False), (stored, True))
    ]
    is_stored = col("is_stored")
    is_one_to_one = (count_if(is_stored) == 1) & (count("*") == 2)
    files = (
        digest_dfs[0]
        .unionByName(digest_dfs[1])
        .groupBy(*FILE_ID)
        .agg(
            count_if(is_stored).alias("rows"),
            (is_one_to_one & (F.min("digest") == F.max("digest"))).alias("sound"),
        )
    )
    state = (
        when(F.sum("rows") == 0, "added")
        .when(bool_and("sound"), "complete")
        .otherwise("repaired")
    )
    return files.groupBy(*RELEASE_ID).agg(
        state.alias("state"),
        F.sum("rows").alias("rows_before"),
        count_if(col("rows") == 0).alias("missing_files"),
    )
