"""Release-level operators: aggregating files by release, selecting latest releases and ordering release history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit, struct

from apklake.functions.aggregates import collect_sorted_set
from apklake.operators.joins import (
    SizedDataFrame,
    materialize_with_size,
    apply_bloom_filter,
)
from apklake.operators.ordering import with_row_number
from apklake.operators.projections import union_by_name
from apklake.schemas import RELEASE_ID, RELEASE_KEY, RELEASE_ORDER

# A transformation from corpus rows to findings.
ScanFunction = Callable[[DataFrame], DataFrame]


def aggregate_by_release(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per release with the given aggregates, such as those in ``functions.aggregates``.

    The grouping key includes the APK hash, so even the largest app's releases are distributed across all tasks.
    """
    return df.groupBy(*RELEASE_KEY).agg(*aggregates)


def count_hits_by_group(
    hits: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    """Count each group's distinct hits as ``name``, along with the ``releases`` and ``apps`` that have a hit."""
    by_release = hits.distinct().groupBy(*group_cols, *RELEASE_ID).count()
    return by_release.groupBy(*group_cols).agg(
        F.sum("count").alias(name),
        count("*").alias("releases"),
        count_distinct("app_id").alias("apps"),
    )


def limit_releases(results: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by release key, or all rows if ``limit`` is zero or negative."""
    return results.orderBy(*RELEASE_KEY).limit(limit) if limit > 0 else results


def get_distinct_releases(files: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``app_id``, ``version_code`` and ``apk_sha256``."""
    return files.select("app_id", *RELEASE_ORDER).distinct()


def get_latest_releases(files: DataFrame) -> DataFrame:
    latest = (
        get_distinct_releases(files)
        .groupBy("app_id")
        .agg(F.max(struct(*RELEASE_ORDER)).alias("latest"))
    )
    return latest.select("app_id", "latest.*")


def with_latest_flag(df: DataFrame, latest_releases: DataFrame) -> DataFrame:
    """Add an ``is_latest`` flag that is true for rows belonging to one of ``latest_releases``."""
    flags = latest_releases.select(*RELEASE_ID, lit(True).alias("is_latest"))
    return df.join(flags, RELEASE_ID, "left").fillna({"is_latest": False})


def with_release_position(releases: DataFrame) -> DataFrame:
    """Add each release's 1-based ``position`` within its app. The input must have one row per release."""
    return with_row_number(releases, "app_id", RELEASE_ORDER, "position")


def with_adjacent_releases(releases: DataFrame) -> DataFrame:
    """Add the same app's ``previous`` and ``next`` release rows as structs, or null where there is none.

    Each row is replicated to its own position and both adjacent ones, then grouped by position. Unlike ``lag`` and
    ``lead``, this does not force all releases of an app into one task.
    """
    offsets = {"this": 0, "previous": 1, "next": -1}
    replicated = releases.select(
        struct("*").alias("row"), explode(lit(list(offsets.values()))).alias("step")
    )
    return (
        replicated.groupBy("row.app_id", expr("row.position + step"))
        .agg(
            *(
                expr(f"any_value(row) FILTER (WHERE step = {step}) AS {name}")
                for name, step in offsets.items()
            )
        )
        .where("this IS NOT NULL")
        .select("this.*", "previous", "next")
    )


def scan_releases(
    corpus: DataFrame, releases: SizedDataFrame, scan_fn: ScanFunction
) -> DataFrame:
    """Apply ``scan_fn`` to the files of the given releases. Its output must include ``app_id`` and ``apk_sha256``.

    Other releases are filtered out before the scan, so file contents are never shuffled. If ``releases`` is too
    large to broadcast, a Bloom filter is used and its false positives are removed by a join after the scan.
    """
    findings = scan_fn(apply_bloom_filter(corpus, releases, RELEASE_ID))
    return (
        findings
        if releases.is_small
        else findings.join(releases.join_side.select(*RELEASE_ID), RELEASE_ID)
    )


class LatestCorpus:
    """A view of the corpus restricted to the latest release of each app."""

    def __init__(self, corpus: DataFrame):
        self._corpus = corpus
        self._latest = materialize_with_size(get_latest_releases(corpus))
        self.releases = self._latest.rows
        self.app_count = self._latest.count

    def scan(self, scan_fn: ScanFunction) -> DataFrame:
        return scan_releases(self._corpus, self._latest, scan_fn)


def collect_finding_sets(releases: DataFrame, **findings: DataFrame) -> DataFrame:
    """Return one row per release with a sorted, possibly empty array of distinct values for each keyword argument.

    Each findings DataFrame must have ``app_id`` and ``apk_sha256``, with the value in its last column. The
    inputs are unioned and then grouped, which takes a single shuffle regardless of how many there are.
    """
    value_dfs = [
        df.select(*RELEASE_ID, col(df.columns[-1]).alias(name))
        for name, df in findings.items()
    ]
    return (
        union_by_name(releases.select(*RELEASE_ID, "version_code"), *value_dfs)
        .groupBy(*RELEASE_ID)
        .agg(
            F.max("version_code").alias("version_code"),
            *(collect_sorted_set(name).alias(name) for name in findings),
        )
        .select("app_id", *RELEASE_ORDER, *findings)
    )
