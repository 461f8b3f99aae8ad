"""Plans that produce per-release reports."""

from pyspark.sql import DataFrame, SparkSession

from apklake.analyses import inventory, permissions, search, trackers, urls
from apklake.analyses.tracker_rules import flatten_rules
from apklake.plans.inputs import PRIMARY_TRACKER_LIST, resolve_output_folder
from apklake.sources.lookups import read_tracker_lists, write_tracker_lists
from apklake.sources.tables import TableReader

CONSENT_TERMS = ("Privacy", "consent")
DEVICE_ID_TERMS = ("invoke-virtual", "getDeviceId")
AD_LIBRARY = "com.adzuvo"


def permission_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's permissions with their protection levels."""
    tables = TableReader(spark, data_dir)
    return permissions.permission_scan(tables.corpus_files, tables.permission_levels)


def url_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hard-coded URLs and domains from each release."""
    return urls.url_extraction(TableReader(spark, data_dir).corpus_files)


def rejected_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hard-coded URLs that URL extraction rejects, with the reason for each."""
    return urls.rejected_urls(TableReader(spark, data_dir).corpus_files)


def tracker_class_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the tracker libraries in each release."""
    tables = TableReader(spark, data_dir)
    return trackers.tracker_class_scan(
        tables.corpus_files, tables.trackers, PRIMARY_TRACKER_LIST
    )


def tracker_domain_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the tracker domains in each release's string constants."""
    tables = TableReader(spark, data_dir)
    return trackers.tracker_domain_scan(
        tables.corpus_files, tables.trackers, PRIMARY_TRACKER_LIST
    )


def tracker_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the tracker lists as JSON, write a report of unusable rules and return all the flattened rules."""
    output_dir = resolve_output_folder(spark, out_dir)
    write_tracker_lists(
        TableReader(spark, data_dir).trackers, f"{output_dir}/tracker_lists"
    )
    rules = flatten_rules(read_tracker_lists(spark, f"{output_dir}/tracker_lists"))
    rules.where("NOT usable").write.json(f"{output_dir}/unusable_rules")
    return rules


def tracker_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tracker rules match, which are shadowed by earlier rules and which never match."""
    tables = TableReader(spark, data_dir)
    return trackers.compute_rule_coverage(
        tables.corpus_files, tables.trackers, PRIMARY_TRACKER_LIST
    )


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text files that mention both privacy and consent."""
    return search.text_search(TableReader(spark, data_dir).corpus_files, CONSENT_TERMS)


def text_search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find XML and HTML assets that may link to a privacy policy."""
    return search.text_search(
        TableReader(spark, data_dir).corpus_files,
        ["Privacy", "https://"],
        extensions=["XML", "html"],
        path_fragment="/assets/",
        case_sensitive=True,
    )


def code_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code that reads the device ID, along with its classes and developers."""
    return search.code_scan(TableReader(spark, data_dir).corpus_files, DEVICE_ID_TERMS)


def code_scan_in_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs in the code of a single ad library."""
    return search.code_scan(
        TableReader(spark, data_dir).corpus_files,
        ["const-string", "http"],
        package=AD_LIBRARY,
        with_developers=False,
        with_classes=False,
        case_sensitive=True,
    )


def search_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every reference to ``getLastKnownLocation``, with the surrounding lines and enclosing method."""
    return search.search_with_context(
        TableReader(spark, data_dir).corpus_files, ["getLastKnownLocation"]
    )


def filter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize native or compressed binaries and the assets of non-beta releases, selected by a SQL predicate."""
    condition = (
        "(content_mode = 'blob' AND extension IN ('so', 'gz'))"
        " OR (relative_path LIKE '/assets/%' AND version_name NOT LIKE '%beta%')"
    )
    return inventory.summarize_matching_rows(
        TableReader(spark, data_dir).corpus_files, condition
    )


def class_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes in each release."""
    return inventory.list_classes_per_release(TableReader(spark, data_dir).corpus_files)


def developer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the developers whose code appears in each release."""
    return inventory.count_developers(TableReader(spark, data_dir).corpus_files)
