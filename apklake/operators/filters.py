"""Row filters for the corpus. The extension, path and package filters are no-ops when given None or an empty value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower

from apklake.functions.globs import matches_any_glob
from apklake.functions.text import contains_all
from apklake.operators.projections import explode_lines


def of_apps(rows: DataFrame, apps: Sequence[str]) -> DataFrame:
    """Return rows whose ``app_id`` matches any of the given names or glob patterns."""
    return rows.where(matches_any_glob(col("app_id"), apps))


def filter_by_sql(rows: DataFrame, condition: str) -> DataFrame:
    """Return rows that satisfy a SQL predicate. It runs with the session's privileges, so it must be trusted input."""
    return rows.where(expr(condition))


def filter_by_extension(
    files: DataFrame, extensions: Sequence[str] | None, case_sensitive: bool = False
) -> DataFrame:
    if not extensions:
        return files
    if case_sensitive:
        return files.where(col("extension").isin(*extensions))
    return files.where(
        lower("extension").isin([lower(lit(extension)) for extension in extensions])
    )


def filter_by_path(
    files: DataFrame, substring: str | None, case_sensitive: bool = False
) -> DataFrame:
    """Return files whose path contains ``substring``."""
    if not substring:
        return files
    return files.where(contains_all(col("relative_path"), [substring], case_sensitive))


def filter_by_package(
    files: DataFrame, package: str | None, case_sensitive: bool = False
) -> DataFrame:
    """Return files whose path contains the dotted ``package`` in path form. The match need not end on a segment boundary."""
    return filter_by_path(files, package and package.replace(".", "/"), case_sensitive)


def filter_by_text(
    files: DataFrame, terms: Sequence[str], case_sensitive: bool = False
) -> DataFrame:
    """Return files whose text contains all of ``terms``."""
    return files.where(contains_all(col("content_text"), terms, case_sensitive))


def find_matching_lines(
    files: DataFrame, terms: Sequence[str], case_sensitive: bool = False
) -> DataFrame:
    """Return lines that contain all of ``terms``.

    Spark cannot push a line-level predicate down through the explode, so whole files are prefiltered and most
    are never split into lines.
    """
    lines = explode_lines(filter_by_text(files, terms, case_sensitive))
    return lines.where(contains_all(col("line"), terms, case_sensitive))
