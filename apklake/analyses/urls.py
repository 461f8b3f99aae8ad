"""Extract URLs from the string constants in a release's code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, when

from apklake.functions import aggregates
from apklake.functions.content import is_smali
from apklake.functions.globs import ALL_APPS
from apklake.functions.smali import STRING_OPCODE
from apklake.functions.text import any_of
from apklake.functions.urls import (
    SCHEMES,
    extract_first_url,
    is_valid_domain,
    extract_domain,
)
from apklake.operators.filters import find_matching_lines, of_apps
from apklake.operators.projections import with_column_evaluated_once
from apklake.operators.releases import count_hits_by_group, aggregate_by_release
from apklake.schemas import FILE_ID


def find_http_string_constants(corpus: DataFrame) -> DataFrame:
    """Return the smali lines that load a string and contain ``http``. Used by both the URL and domain scans."""
    return find_matching_lines(
        corpus.where(is_smali()), ["http", STRING_OPCODE], case_sensitive=True
    )


def with_url(lines: DataFrame) -> DataFrame:
    """Add the first ``url`` of each line and its ``domain``; either may be empty."""
    lines = with_column_evaluated_once(lines, "url", extract_first_url(col("line")))
    return with_column_evaluated_once(lines, "domain", extract_domain(col("url")))


def has_scheme() -> Column:
    return any_of(col("line").contains(scheme) for scheme in SCHEMES)


def has_valid_url() -> Column:
    return is_valid_domain(col("domain"))


def find_url_candidates(corpus: DataFrame) -> DataFrame:
    """Return the string constants that contain a URL scheme, with their ``url`` and ``domain``."""
    return with_url(find_http_string_constants(corpus).where(has_scheme()))


def url_hits(corpus: DataFrame) -> DataFrame:
    """Return the URL candidates whose domain is a plain lowercase domain name followed by a slash."""
    return find_url_candidates(corpus).where(has_valid_url())


def url_extraction(corpus: DataFrame, apps: Sequence[str] = ALL_APPS) -> DataFrame:
    """Return the distinct ``urls`` and ``domains`` for each release, plus the class and line of every hit."""
    return aggregate_by_release(
        url_hits(of_apps(corpus, apps)),
        aggregates.collect_sorted_set("url").alias("urls"),
        aggregates.collect_sorted_set("domain").alias("domains"),
        aggregates.collect_class_list(),
        aggregates.lines(),
    )


def rejected_urls(corpus: DataFrame) -> DataFrame:
    """Return the URLs dropped by ``url_extraction`` with a rejection ``reason``, to audit gaps in its coverage."""
    url, domain = col("url"), col("domain")
    reason = (
        when(url.isin(*SCHEMES), "bare_scheme")
        .when(domain == "", "no_domain")
        .when(domain.rlike("[@:]"), "user_or_port")
        .when(is_valid_domain(lower(domain)), "upper_case")
        .otherwise("bad_domain")
    )
    rejected = find_url_candidates(corpus).where(~has_valid_url())
    lines = rejected.select(*FILE_ID, "line_no", "url", reason.alias("reason"))
    return count_hits_by_group(lines, ["url", "reason"], "line_count")
