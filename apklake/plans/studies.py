"""Plans for corpus-wide studies. Tracker detection uses the primary tracker list."""

from pyspark.sql import DataFrame, SparkSession

from apklake.ingest.loading import get_new_tree_rows
from apklake.ingest.trees import DecodedTrees, assign_tree_status
from apklake.operators.joins import materialize_with_size
from apklake.plans.inputs import (
    PRIMARY_TRACKER_LIST,
    SECONDARY_TRACKER_LIST,
    get_latest_corpus,
    compile_primary_rules,
    resolve_output_folder,
)
from apklake.sources.tables import TableReader, write_table
from apklake.studies import (
    code,
    domains,
    exposure,
    history,
    kinship,
    libraries,
    listings,
    permissions,
    privacy,
    storage,
    trackers,
)

SENSITIVE_METHODS = (
    "getDeviceId",
    "getLastKnownLocation",
    "getInstalledPackages",
    "getAccounts",
)
CAPABILITIES = [
    exposure.Capability(
        name,
        method,
        [f"android.permission.{permission}" for permission in permission_names],
    )
    for name, method, *permission_names in (
        ("phone", "getDeviceId", "READ_PHONE_STATE"),
        (
            "location",
            "getLastKnownLocation",
            "ACCESS_FINE_LOCATION",
            "ACCESS_COARSE_LOCATION",
        ),
        ("accounts", "getAccounts", "GET_ACCOUNTS"),
        ("network", "openConnection", "INTERNET"),
    )
]


def release_privacy_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table summarizing permissions, domains and trackers, with one row per release."""
    tables = TableReader(spark, data_dir)
    report = privacy.build_release_privacy_report(
        tables.corpus_files, compile_primary_rules(tables), tables.permission_levels
    )
    return write_table(
        report, f"{resolve_output_folder(spark, out_dir)}/privacy_report"
    )


def refresh_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the table of each app's current findings, then upsert the findings from the decoded trees."""
    tables = TableReader(spark, data_dir)
    findings = privacy.FindingsTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/findings",
        compile_primary_rules(tables),
    )
    findings.merge(tables.corpus_files)
    trees = DecodedTrees(tables.decoded_files)
    outcomes = findings.merge(
        get_new_tree_rows(
            trees, materialize_with_size(assign_tree_status(trees.identities()))
        )
    )
    return (
        findings.read()
        .join(outcomes, "app_id", "left")
        .fillna({"outcome": "unchanged"})
    )


def permission_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank permissions by the share of apps whose latest release requests them."""
    tables = TableReader(spark, data_dir)
    return permissions.compute_permission_prevalence(
        get_latest_corpus(tables), tables.permission_levels
    )


def permission_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of permissions that are frequently requested together."""
    return permissions.find_frequent_permission_sets(
        get_latest_corpus(TableReader(spark, data_dir))
    )


def permission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each app's permissions are for its genre."""
    tables = TableReader(spark, data_dir)
    return permissions.permission_outliers(
        get_latest_corpus(tables), tables.store_records, tables.permission_levels
    )


def tracker_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trackers by the share of apps whose latest release contains them."""
    tables = TableReader(spark, data_dir)
    return trackers.compute_tracker_prevalence(
        tables.corpus_files, compile_primary_rules(tables)
    )


def tracker_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence graph of trackers that appear in the same apps."""
    tables = TableReader(spark, data_dir)
    return trackers.compute_tracker_cooccurrence(
        get_latest_corpus(tables), compile_primary_rules(tables)
    )


def tracker_permission_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift between trackers and the dangerous permissions they co-occur with."""
    tables = TableReader(spark, data_dir)
    return trackers.tracker_permission_lift(
        get_latest_corpus(tables),
        compile_primary_rules(tables),
        tables.permission_levels,
    )


def tracker_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between class-based and domain-based detection for each tracker."""
    tables = TableReader(spark, data_dir)
    return trackers.compare_detection_methods(
        tables.corpus_files, compile_primary_rules(tables)
    )


def tracker_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trackers detected in each release by the primary and secondary lists."""
    tables = TableReader(spark, data_dir)
    return trackers.compare_tracker_lists(
        tables.corpus_files,
        tables.trackers,
        PRIMARY_TRACKER_LIST,
        SECONDARY_TRACKER_LIST,
    )


def trackers_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tracker usage per store genre, by app count and by installs."""
    tables = TableReader(spark, data_dir)
    return trackers.summarize_trackers_by_genre(
        get_latest_corpus(tables), compile_primary_rules(tables), tables.store_records
    )


def tracker_adoption_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracker's share of apps per quarter."""
    tables = TableReader(spark, data_dir)
    return trackers.tracker_adoption_by_quarter(
        tables.corpus_files, compile_primary_rules(tables), tables.download_records
    )


def sensitive_api_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers of the APIs that read the device ID, location, installed apps and accounts."""
    tables = TableReader(spark, data_dir)
    return trackers.sensitive_api_callers(
        tables.corpus_files, compile_primary_rules(tables), SENSITIVE_METHODS
    )


def permission_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the permissions in each release that are unused, missing or used only by trackers."""
    tables = TableReader(spark, data_dir)
    return exposure.permission_usage(
        tables.corpus_files, compile_primary_rules(tables), CAPABILITIES
    )


def manifest_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's manifest components, flagging those that are exported or belong to trackers."""
    tables = TableReader(spark, data_dir)
    return exposure.manifest_components(
        tables.corpus_files, compile_primary_rules(tables)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty domain findings per tracker for manual review, with sampling weights."""
    tables = TableReader(spark, data_dir)
    return trackers.review_sample(tables.corpus_files, compile_primary_rules(tables))


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 hard-coded domains by app count."""
    return domains.find_top_domains(TableReader(spark, data_dir).corpus_files)


def unlisted_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find widely used domains that are not on the tracker list."""
    tables = TableReader(spark, data_dir)
    return domains.find_unlisted_domains(
        tables.corpus_files, compile_primary_rules(tables)
    )


def cleartext_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the domains that each app's latest release references in cleartext URLs."""
    return domains.find_cleartext_endpoints(
        get_latest_corpus(TableReader(spark, data_dir))
    )


def permission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the permissions that each update adds or removes."""
    tables = TableReader(spark, data_dir)
    return history.permission_changes(tables.corpus_files, tables.permission_levels)


def tracker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trackers that each update adds, removes or reintroduces."""
    tables = TableReader(spark, data_dir)
    return history.tracker_changes(tables.corpus_files, compile_primary_rules(tables))


def domain_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranges of consecutive releases in which each app hard-codes each domain."""
    return history.domain_lifespans(TableReader(spark, data_dir).corpus_files)


def signer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose signer certificates differ from those of the previous release."""
    return history.find_signer_changes(TableReader(spark, data_dir).corpus_files)


def release_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files that each update adds, removes, modifies or leaves unchanged."""
    return history.release_file_diff(TableReader(spark, data_dir).corpus_files)


def code_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a line-level diff of the classes that each update changes."""
    return history.code_line_diff(TableReader(spark, data_dir).corpus_files)


def listing_at_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each release to its store listing as of its first download."""
    tables = TableReader(spark, data_dir)
    return listings.join_listing_at_download(
        tables.corpus_files, tables.download_records, tables.store_records
    )


def outdated_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps whose current store version is not in the corpus."""
    tables = TableReader(spark, data_dir)
    return listings.find_outdated_apps(tables.store_records, tables.corpus_files)


def corpus_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored releases that are duplicated, incomplete or corrupt."""
    return storage.audit_integrity(TableReader(spark, data_dir).corpus_files)


def corpus_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents and storage size of the corpus."""
    return storage.compute_storage_footprint(TableReader(spark, data_dir).corpus_files)


def shared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical files shipped by multiple apps."""
    return storage.find_shared_files(TableReader(spark, data_dir).corpus_files)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find app versions that map to multiple distinct packages."""
    return storage.version_conflicts(TableReader(spark, data_dir).corpus_files)


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly growth of distinct content in the corpus."""
    tables = TableReader(spark, data_dir)
    return storage.estimate_content_growth(tables.corpus_files, tables.download_records)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of file size per extension."""
    return storage.estimate_file_size_quantiles(
        TableReader(spark, data_dir).corpus_files
    )


def class_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root base class of each class."""
    return code.resolve_class_ancestry(TableReader(spark, data_dir).corpus_files)


def tracker_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish reachable tracker code from bundled but unreachable code in each release."""
    tables = TableReader(spark, data_dir)
    return code.compute_tracker_reachability(
        tables.corpus_files, compile_primary_rules(tables)
    )


def frequent_string_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent string constants, as candidates for search terms and tracker rules."""
    return code.frequent_string_constants(TableReader(spark, data_dir).corpus_files)


def developer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how widely each developer's code is used in other developers' apps."""
    return libraries.compute_developer_reach(TableReader(spark, data_dir).corpus_files)


def library_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the builds of each shared library and the apps that ship them."""
    return libraries.find_library_versions(TableReader(spark, data_dir).corpus_files)


def library_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank code packages by how heavily the corpus depends on them."""
    return libraries.library_rank(TableReader(spark, data_dir).corpus_files)


def renamed_library_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each obfuscated package to a known library and build."""
    tables = TableReader(spark, data_dir)
    return libraries.match_renamed_libraries(
        tables.corpus_files, compile_primary_rules(tables)
    )


def app_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group apps by shared certificates and developer names."""
    tables = TableReader(spark, data_dir)
    return kinship.find_app_families(tables.corpus_files, tables.store_records)


def repackaged_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of apps with near-duplicate code."""
    return kinship.find_repackaged_apps(get_latest_corpus(TableReader(spark, data_dir)))


def similar_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each app's five nearest neighbors by permissions and trackers."""
    tables = TableReader(spark, data_dir)
    return kinship.find_similar_apps(
        get_latest_corpus(tables), compile_primary_rules(tables)
    )
