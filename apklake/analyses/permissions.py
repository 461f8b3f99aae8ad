"""Extract the permissions requested or declared in a release's manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from apklake.functions.aggregates import collect_in_file_order
from apklake.functions.globs import ALL_APPS
from apklake.functions.manifest import (
    PERMISSION_LINE_MARKERS,
    is_manifest,
    extract_permission_name,
)
from apklake.operators.filters import find_matching_lines, of_apps
from apklake.operators.releases import aggregate_by_release
from apklake.schemas import RELEASE_KEY

DANGEROUS = "dangerous"
UNIDENTIFIED = "unidentified"


def find_permission_hits(corpus: DataFrame) -> DataFrame:
    """Return one row per permission line in a root manifest.

    Lines are matched as plain text, so malformed XML is still processed and lines inside XML comments
    are included.
    """
    lines = find_matching_lines(
        corpus.where(is_manifest()), PERMISSION_LINE_MARKERS, case_sensitive=True
    )
    return lines.withColumn("permission", extract_permission_name(col("line")))


def named_permissions(corpus: DataFrame) -> DataFrame:
    """Return the release key and ``permission`` of each hit with a parseable name, keeping duplicates."""
    return (
        find_permission_hits(corpus)
        .where(col("permission") != "")
        .select(*RELEASE_KEY, "permission")
    )


def with_protection_level(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``protection_level`` by joining on ``permission``. Spark auto-broadcasts the lookup based on file size."""
    level_lookup = levels.select("permission", "protection_level")
    return df.join(level_lookup, "permission", "left").select(
        *df.columns,
        coalesce("protection_level", lit(UNIDENTIFIED)).alias("protection_level")
    )


def filter_dangerous_permissions(levels: DataFrame) -> DataFrame:
    """Filter to dangerous permissions, which the user must grant explicitly."""
    return levels.where(col("protection_level") == DANGEROUS)


def permission_scan(
    corpus: DataFrame, levels: DataFrame, apps: Sequence[str] = ALL_APPS
) -> DataFrame:
    """Return the parallel arrays ``permissions`` and ``protection_levels`` for each release, in line order."""
    hits = with_protection_level(find_permission_hits(of_apps(corpus, apps)), levels)
    sorted_hits = collect_in_file_order("permission", "protection_level")
    return aggregate_by_release(
        hits,
        sorted_hits["permission"].alias("permissions"),
        sorted_hits["protection_level"].alias("protection_levels"),
    )
