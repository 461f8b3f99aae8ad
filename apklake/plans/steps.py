"""Individual ingestion and analysis steps, each exposed as a plan.

They return the intermediate rows behind a result, which helps debug why a release is or is not reported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from apklake.analyses import permissions, search, trackers, urls
from apklake.functions import aggregates, paths
from apklake.functions.content import is_smali, is_text
from apklake.ingest import packages
from apklake.ingest.trees import DecodedTrees, assign_tree_status, derive_file_columns
from apklake.operators import filters, projections
from apklake.operators.joins import broadcast_if_small
from apklake.operators.releases import limit_releases, aggregate_by_release
from apklake.plans.analyses import AD_LIBRARY, CONSENT_TERMS, DEVICE_ID_TERMS
from apklake.plans.inputs import compile_primary_rules, resolve_output_folder
from apklake.schemas import FILE_ID, RELEASE_KEY
from apklake.sources.envelopes import DEFAULT_LIMIT
from apklake.sources.lookups import read_permission_levels, write_permission_levels
from apklake.sources.tables import TableReader

_LINE_ID = [*FILE_ID, "line_no"]


def path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded file's tree-relative path, filename and extension."""
    return _describe_decoded_files(spark, data_dir).select(
        "file_path", "relative_path", "filename", "extension"
    )


def file_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 hash of each decoded file's raw bytes."""
    return _describe_decoded_files(spark, data_dir).select("file_path", "file_sha256")


def classify_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each decoded file as text or blob and return the content that would be stored."""
    return _describe_decoded_files(spark, data_dir).select(
        "file_path", "content_mode", "content_text", "content_blob"
    )


def attach_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files of all valid trees with their release key."""
    trees = DecodedTrees(TableReader(spark, data_dir).decoded_files)
    valid_identities = broadcast_if_small(
        trees.identities().where(col("problem").isNull())
    )
    return trees.corpus_rows(valid_identities).select(*RELEASE_KEY, "relative_path")


def new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tree as new, duplicate or invalid, as a dry run of an append."""
    tables = TableReader(spark, data_dir)
    return assign_tree_status(
        DecodedTrees(tables.decoded_files).identities(), tables.corpus_files
    )


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive filename of each stored release's package."""
    releases = (
        _corpus(spark, data_dir)
        .select("app_id", "version_code", "apk_sha256")
        .distinct()
    )
    return releases.withColumn("archive_name", packages.archive_name())


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each text file into one row per line."""
    return projections.explode_lines(_corpus(spark, data_dir).where(is_text())).select(
        *_LINE_ID, "line"
    )


def filter_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files matched by the text search."""
    return _find_text_hits(spark, data_dir).select(*FILE_ID)


def filter_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines matched by the code scan."""
    return _find_code_hits(spark, data_dir).select(*_LINE_ID, "line")


def filter_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML and JavaScript files bundled in each release."""
    return filters.filter_by_extension(
        _corpus(spark, data_dir), ["HTM", "html", "js"]
    ).select(*FILE_ID, "extension")


def filter_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files under an assets folder."""
    return filters.filter_by_path(_corpus(spark, data_dir), "/Assets/").select(*FILE_ID)


def filter_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in the ``AD_LIBRARY`` package."""
    return filters.filter_by_package(_corpus(spark, data_dir), AD_LIBRARY).select(
        *FILE_ID
    )


def class_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class name of each smali file."""
    return projections.with_class_name(
        _corpus(spark, data_dir).where(is_smali()).select(*FILE_ID)
    )


def inferred_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the developer of each smali file from its path."""
    developer = paths.inferred_developer(col("relative_path")).alias(
        "inferred_developer"
    )
    return _corpus(spark, data_dir).where(is_smali()).select(*FILE_ID, developer)


def permission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest lines matched by the permission scan."""
    return permissions.find_permission_hits(_corpus(spark, data_dir)).select(
        *_LINE_ID, "line"
    )


def extract_permission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the permission name from each matched manifest line."""
    return permissions.find_permission_hits(_corpus(spark, data_dir)).select(
        *_LINE_ID, "permission"
    )


def permission_level_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the protection levels to a JSON lookup file and use it to enrich each permission hit."""
    path = f"{resolve_output_folder(spark, out_dir)}/permission_levels"
    write_permission_levels(TableReader(spark, data_dir).permission_levels, path)
    return permissions.with_protection_level(
        extract_permission(spark, data_dir), read_permission_levels(spark, path)
    )


def url_literal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string constants that contain a web URL scheme."""
    return urls.find_url_candidates(_corpus(spark, data_dir)).select(*_LINE_ID, "line")


def extract_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first URL from each string constant that contains a web URL scheme."""
    return urls.find_url_candidates(_corpus(spark, data_dir)).select(*_LINE_ID, "url")


def extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain from each distinct URL, whether valid or not."""
    return (
        urls.find_url_candidates(_corpus(spark, data_dir))
        .select("url", "domain")
        .distinct()
    )


def filter_valid_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that pass validation, one row per source line."""
    return urls.url_hits(_corpus(spark, data_dir)).select(*_LINE_ID, "url", "domain")


def tracker_class_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes that match any tracker rule."""
    return _find_class_hits(spark, data_dir).select(*FILE_ID, "class_name")


def tracker_domain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that match any tracker domain rule."""
    return _find_domain_hits(spark, data_dir).select(*_LINE_ID, "line")


def first_matching_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching rule for each distinct matched line."""
    return _find_domain_hits(spark, data_dir).select("line", "rule").distinct()


def tracker_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching rule and its tracker for each distinct matched class."""
    return (
        _find_class_hits(spark, data_dir)
        .select("class_name", "rule", "tracker")
        .distinct()
    )


def group_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text rows and code rows per release."""
    count_exprs = count_if(is_text()).alias("text_rows"), count_if(is_smali()).alias(
        "code_rows"
    )
    return aggregate_by_release(_corpus(spark, data_dir), *count_exprs)


def agg_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count code scan hits per release."""
    return aggregate_by_release(
        _find_code_hits(spark, data_dir), aggregates.row_count()
    )


def agg_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the lines matched by the code scan per release."""
    return aggregate_by_release(_find_code_hits(spark, data_dir), aggregates.lines())


def agg_class_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the class name of every code scan hit per release."""
    return aggregate_by_release(
        _find_code_hits(spark, data_dir), aggregates.collect_class_list()
    )


def agg_class_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct class names of code scan hits per release."""
    return aggregate_by_release(
        _find_code_hits(spark, data_dir), aggregates.collect_class_set()
    )


def agg_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the inferred developers of code scan hits per release."""
    return aggregate_by_release(
        _find_code_hits(spark, data_dir), aggregates.collect_developers()
    )


def agg_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the file paths of code scan hits per release."""
    return aggregate_by_release(_find_code_hits(spark, data_dir), aggregates.paths())


def array_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the developers whose code reads the device ID, per release."""
    developer_count = aggregates.length("inferred_developers").alias("developers")
    return agg_developers(spark, data_dir).select(*RELEASE_KEY, developer_count)


def limit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default release limit to the URL extraction results."""
    return limit_releases(urls.url_extraction(_corpus(spark, data_dir)), DEFAULT_LIMIT)


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).corpus_files


def _describe_decoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_file_columns(
        DecodedTrees(TableReader(spark, data_dir).decoded_files).with_relative_path()
    )


def _find_text_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_by_text(
        _corpus(spark, data_dir).where(is_text()), CONSENT_TERMS
    )


def _find_code_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.find_code_hits(_corpus(spark, data_dir), DEVICE_ID_TERMS)


def _find_class_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return trackers.find_class_hits(tables.corpus_files, compile_primary_rules(tables))


def _find_domain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return trackers.find_domain_hits(tables.corpus_files, compile_primary_rules(tables))
