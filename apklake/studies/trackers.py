"""Tracker prevalence, co-occurrence and detection quality.

Windows and pairwise combinations here operate on tracker names, whose cardinality is bounded by the tracker list
rather than the corpus size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_except,
    array_intersect,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    make_ym_interval,
    median,
    rank,
    row_number,
    sequence,
    size,
    struct,
    trunc,
    try_divide,
    when,
)

from apklake.analyses.permissions import filter_dangerous_permissions
from apklake.analyses.tracker_rules import CLASS, DOMAIN, TrackerRules
from apklake.analyses.trackers import (
    find_domain_hits,
    find_attributed_trackers,
    with_tracker,
)
from apklake.functions.aggregates import collect_sorted_set
from apklake.functions.content import is_smali, sha256_hex
from apklake.functions.dates import utc_date
from apklake.functions.text import any_of
from apklake.operators.joins import materialize_with_size
from apklake.operators.projections import explode_lines, with_class_name
from apklake.operators.releases import (
    LatestCorpus,
    count_hits_by_group,
    get_distinct_releases,
    collect_finding_sets,
    with_latest_flag,
    scan_releases,
)
from apklake.schemas import FILE_ID, RELEASE_ID, RELEASE_ORDER
from apklake.session import materialize
from apklake.studies.listings import get_first_seen_times, with_genre
from apklake.studies.profiles import build_app_profiles, get_latest_trackers


def compute_tracker_prevalence(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Rank trackers by the number of apps whose latest release has them, with all-time app and release counts."""
    latest = LatestCorpus(corpus)
    release_trackers = (
        find_attributed_trackers(corpus, rules)
        .select(*RELEASE_ID, "tracker")
        .distinct()
    )
    return (
        with_latest_flag(release_trackers, latest.releases)
        .groupBy("tracker")
        .agg(
            count("*").alias("releases"),
            count_distinct("app_id").alias("apps_ever"),
            count_if("is_latest").alias("apps_now"),
        )
        .withColumn("share_now", col("apps_now") / latest.app_count)
        .withColumn(
            "rank_now", rank().over(Window.orderBy(desc("apps_now"))).cast("long")
        )
    )


def compute_tracker_cooccurrence(
    latest: LatestCorpus, rules: TrackerRules
) -> DataFrame:
    """Compute the ``jaccard`` similarity and ``lift`` of each pair of trackers that co-occur in an app."""
    tracker_set_counts = (
        get_latest_trackers(latest, rules)
        .groupBy("app_id")
        .agg(collect_sorted_set("tracker").alias("trackers"))
        .groupBy("trackers")
        .count()
    )
    cooccurrence = (
        tracker_set_counts.withColumn("tracker_a", explode("trackers"))
        .withColumn("tracker_b", explode("trackers"))
        .groupBy("tracker_a", "tracker_b")
        .agg(F.sum("count").alias("apps_both"))
    )
    # A tracker's app count is its diagonal entry in the co-occurrence matrix, the maximum of its row and column.
    apps_a = col("apps_a")
    apps_b = col("apps_b")
    apps_both = col("apps_both")
    return (
        cooccurrence.withColumns(
            {
                f"apps_{side}": F.max(apps_both).over(
                    Window.partitionBy(f"tracker_{side}")
                )
                for side in "ab"
            }
        )
        .where(col("tracker_a") < col("tracker_b"))
        .select(
            "tracker_a",
            "tracker_b",
            apps_a,
            apps_b,
            apps_both,
            (apps_both / (apps_a + apps_b - apps_both)).alias("jaccard"),
            (apps_both * latest.app_count / (apps_a * apps_b)).alias("lift"),
        )
    )


def tracker_permission_lift(
    latest: LatestCorpus, rules: TrackerRules, protection_levels: DataFrame
) -> DataFrame:
    """Compare the request rate of each dangerous permission between apps with and without each tracker."""
    wildcard = lit(None).cast("string")
    # A null tracker or permission means "any", so the same aggregation also produces the marginal totals.
    counts = (
        build_app_profiles(
            latest, rules, filter_dangerous_permissions(protection_levels)
        )
        .withColumn("tracker", explode(array_append("trackers", wildcard)))
        .withColumn("permission", explode(array_append("permissions", wildcard)))
        .groupBy("tracker", "permission")
        .agg(count("*").alias("apps_both"))
    )
    apps_both = col("apps_both")
    tracker_apps, permission_apps = (
        F.max(apps_both).over(Window.partitionBy(key))
        for key in ("tracker", "permission")
    )
    return (
        counts.withColumns(
            {
                "share_with": apps_both / tracker_apps,
                "share_without": try_divide(
                    permission_apps - apps_both, latest.app_count - tracker_apps
                ),
            }
        )
        .withColumn("ratio", try_divide("share_with", "share_without"))
        .dropna(subset=["tracker", "permission"])
    )


def compare_detection_methods(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Count the releases in which each tracker is detected by class only, by domain only, and by both."""
    by_class, by_domain = col(CLASS), col(DOMAIN)
    return (
        find_attributed_trackers(corpus, rules)
        .groupBy("tracker", *RELEASE_ID)
        .agg(*(bool_or(col("kind") == kind).alias(kind) for kind in (CLASS, DOMAIN)))
        .groupBy("tracker")
        .agg(
            count_if(~by_domain).alias("class_only"),
            count_if(~by_class).alias("domain_only"),
            count_if(by_class & by_domain).alias("by_both"),
            (count_if(by_class & by_domain) / count("*")).alias("agreement"),
        )
    )


def compare_tracker_lists(
    corpus: DataFrame, trackers: DataFrame, first_list: str, second_list: str
) -> DataFrame:
    """Return, per release, the trackers detected by both lists (``in_both``) and by only one (``only_<list>``)."""
    hits = find_attributed_trackers(
        corpus, TrackerRules.compile(trackers, [first_list, second_list])
    )
    in_first, in_second = (
        collect_sorted_set(when(col("tracker_list") == list_name, col("tracker")))
        for list_name in (first_list, second_list)
    )
    return hits.groupBy(*RELEASE_ID).agg(
        array_intersect(in_first, in_second).alias("in_both"),
        array_except(in_first, in_second).alias(f"only_{first_list}"),
        array_except(in_second, in_first).alias(f"only_{second_list}"),
    )


def summarize_trackers_by_genre(
    latest: LatestCorpus, rules: TrackerRules, store_records: DataFrame
) -> DataFrame:
    """Summarize trackers per app and the share of installs with a tracker, by store genre."""
    apps = collect_finding_sets(
        latest.releases, trackers=get_latest_trackers(latest, rules)
    )
    tracker_count = size("trackers")
    tracked_installs = F.sum(when(tracker_count > 0, col("installs")).otherwise(0))
    return (
        with_genre(apps, store_records)
        .groupBy("genre")
        .agg(
            count("*").alias("apps"),
            count_if(tracker_count > 0).alias("tracked_apps"),
            avg(tracker_count).alias("mean_trackers"),
            # The exact median keeps one counter per distinct value, not one value per app.
            median(tracker_count).alias("median_trackers"),
            try_divide(tracked_installs, F.sum("installs")).alias(
                "tracked_install_share"
            ),
        )
    )


def tracker_adoption_by_quarter(
    corpus: DataFrame, rules: TrackerRules, download_records: DataFrame
) -> DataFrame:
    """Compute each tracker's share of known apps per quarter, using each app's highest release as of that quarter."""
    release_ranges = materialize_with_size(
        _latest_release_quarter_ranges(
            get_distinct_releases(corpus).join(
                get_first_seen_times(download_records), "apk_sha256"
            )
        )
    )
    hits = scan_releases(
        corpus, release_ranges, lambda files: find_attributed_trackers(files, rules)
    )
    tracker_ranges = release_ranges.rows.join(
        hits.select(*RELEASE_ID, "tracker").distinct(), RELEASE_ID
    )
    # Rows with a null tracker count all known apps. Ranges are aggregated before being exploded into quarters.
    range_counts = (
        tracker_ranges.unionByName(release_ranges.rows, allowMissingColumns=True)
        .groupBy("tracker", "first", "last")
        .count()
    )
    quarters = sequence("first", "last", make_ym_interval(months=lit(3)))
    return (
        range_counts.withColumn("quarter_start", explode(quarters))
        .groupBy("quarter_start", "tracker")
        .agg(F.sum("count").alias("apps"))
        .withColumn(
            "known_apps", F.max("apps").over(Window.partitionBy("quarter_start"))
        )
        .withColumn("share", col("apps") / col("known_apps"))
        .where(col("tracker").isNotNull())
    )


def sensitive_api_callers(
    corpus: DataFrame, rules: TrackerRules, methods: Sequence[str]
) -> DataFrame:
    """Count calls to the given platform methods by caller: a ``tracker``, the app's ``own`` code or ``other`` code."""
    return count_hits_by_group(
        platform_calls(corpus, rules, methods),
        ["api_method", "party", "tracker"],
        "calls",
    )


def platform_calls(
    corpus: DataFrame, rules: TrackerRules, methods: Sequence[str]
) -> DataFrame:
    """Return one row per code line and called ``api_method``, with its ``party`` and ``tracker``. Keeps duplicates."""

    def contains_call(col_name: str, method: str) -> Column:
        return col(col_name).contains(f"->{method}(")

    candidate_files = corpus.where(
        is_smali() & any_of(contains_call("content_text", method) for method in methods)
    )
    called_methods = array(
        *(when(contains_call("line", method), method) for method in methods)
    )
    party = (
        when(col("tracker").isNotNull(), "tracker")
        .when(col("class_name").startswith(concat("app_id", lit("."))), "own")
        .otherwise("other")
    )
    return (
        explode_lines(
            with_tracker(with_class_name(candidate_files), rules.classes, "class_name")
        )
        .where(col("line").contains("invoke-"))
        .select(
            *FILE_ID,
            "line_no",
            explode(called_methods).alias("api_method"),
            party.alias("party"),
            "tracker",
        )
        .where(col("api_method").isNotNull())
    )


def review_sample(
    corpus: DataFrame, rules: TrackerRules, sample_size: int = 20
) -> DataFrame:
    """Draw a deterministic sample of domain hits for manual review, stratified by tracker, with sampling weights.

    Hits are ranked by a hash of their location, so the sample does not depend on row order. Spark keeps only
    each task's top ``sample_size`` hits per tracker before the shuffle.
    """
    hits = materialize(
        find_domain_hits(corpus, rules)
        .select("tracker", *FILE_ID, "line_no", "line")
        .distinct()
    )
    location_hash = sha256_hex(concat_ws(":", "apk_sha256", "relative_path", "line_no"))
    ranked_hits = hits.withColumn(
        "draw", row_number().over(Window.partitionBy("tracker").orderBy(location_hash))
    )
    population_sizes = hits.groupBy("tracker").agg(count("*").alias("population"))
    return (
        ranked_hits.where(col("draw") <= sample_size)
        .drop("draw")
        .join(population_sizes, "tracker")
        .withColumn("weight", col("population") / least("population", lit(sample_size)))
    )


def _latest_release_quarter_ranges(dated_releases: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` quarter in which each release is its app's highest known release."""
    quarterly_releases = materialize(
        dated_releases.groupBy(
            "app_id", trunc(utc_date(col("first_seen")), "quarter").alias("first")
        ).agg(F.max(struct(*RELEASE_ORDER)).alias("release"))
    )
    app_window = Window.partitionBy("app_id").orderBy("first")
    max_quarter = lit(quarterly_releases.agg(F.max("first")).first()[0])
    end_quarter = coalesce(add_months(lead("first").over(app_window), -3), max_quarter)
    return (
        quarterly_releases.withColumn("highest", F.max("release").over(app_window))
        .where(col("release") == col("highest"))
        .select("app_id", "release.apk_sha256", "first", end_quarter.alias("last"))
    )
