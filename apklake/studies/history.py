"""Change detection between consecutive releases of an app.

Releases are never self-joined on the app ID, which would be quadratic for an app with many releases. Instead, each
release is assigned its position within the app. A window partitioned by app and item (such as a path or permission)
then finds gaps and adjacent releases, which also spreads a large app across many window partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from apklake.analyses.permissions import named_permissions, with_protection_level
from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import find_attributed_trackers
from apklake.analyses.urls import url_hits
from apklake.functions.aggregates import collect_sorted_set
from apklake.functions.content import is_smali
from apklake.functions.manifest import is_manifest
from apklake.functions.text import split_lines
from apklake.operators.joins import (
    broadcast_if_small,
    skew_safe_left_join,
    materialize_with_size,
    apply_bloom_filter,
)
from apklake.operators.releases import (
    get_distinct_releases,
    with_adjacent_releases,
    with_release_position,
)
from apklake.schemas import RELEASE_ID, RELEASE_ORDER
from apklake.session import materialize
from apklake.signing.certificates import release_fingerprints

_UPDATE_KEY = ["app_id", *RELEASE_ORDER, "previous_sha256"]


def permission_changes(corpus: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the permissions that each update ``added`` or ``removed``. Releases without a manifest are skipped."""
    presence = _mark_presence_runs(
        named_permissions(corpus), "permission", corpus.where(is_manifest())
    )
    changes = _changes(
        presence, "permission", gained="added", regained="added", lost="removed"
    )
    return with_protection_level(changes, levels).select(
        *_UPDATE_KEY, "permission", "protection_level", "direction"
    )


def tracker_changes(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Return each update's tracker changes (``adopted``, ``dropped`` or ``returned``), among releases with code."""
    presence = _mark_presence_runs(
        find_attributed_trackers(corpus, rules), "tracker", corpus.where(is_smali())
    )
    return _changes(
        presence, "tracker", gained="adopted", regained="returned", lost="dropped"
    )


def domain_lifespans(corpus: DataFrame) -> DataFrame:
    """Return each run of an app's consecutive releases that hard-code a domain, among releases with code."""
    run_no = count_if("starts_run").over(
        Window.partitionBy("app_id", "domain").orderBy("position")
    )
    return (
        _mark_presence_runs(url_hits(corpus), "domain", corpus.where(is_smali()))
        .withColumn("run_no", run_no)
        .groupBy("app_id", "domain", "run_no")
        .agg(
            F.min("version_code").alias("first_version_code"),
            F.max("version_code").alias("last_version_code"),
            count("*").alias("releases"),
            bool_or(col("next_sha256").isNull()).alias("still_present"),
        )
    )


def find_signer_changes(corpus: DataFrame) -> DataFrame:
    """Return the updates whose certificates differ from those of the previous signed release."""
    certificates = release_fingerprints(corpus)
    signed_releases = certificates.groupBy("app_id", *RELEASE_ORDER).agg(
        collect_sorted_set("fingerprint").alias("fingerprints")
    )
    return (
        _with_release_sequence(signed_releases)
        .select(
            *_UPDATE_KEY,
            "fingerprints",
            col("previous.fingerprints").alias("previous_fingerprints"),
        )
        .where(col("fingerprints") != col("previous_fingerprints"))
    )


def release_file_diff(corpus: DataFrame) -> DataFrame:
    """Count the files each update ``added``, ``removed``, ``changed`` or left ``unchanged``, by path and hash."""
    release_sequence = _build_release_sequence(corpus)
    counts = (
        _detect_file_changes(corpus, release_sequence)
        .groupBy("app_id", "position")
        .agg(
            count("*").alias("files"),
            count_if("is_changed").alias("changed"),
            count_if(~col("is_changed")).alias("unchanged"),
        )
    )
    common_file_count = col("changed") + col("unchanged")
    return (
        with_adjacent_releases(counts)
        .where(col("previous").isNotNull())
        .withColumns(
            {
                "added": col("files") - common_file_count,
                "removed": col("previous.files") - common_file_count,
            }
        )
        .join(release_sequence, ["app_id", "position"])
        .select(*_UPDATE_KEY, "added", "removed", "changed", "unchanged")
    )


def code_line_diff(corpus: DataFrame) -> DataFrame:
    """Return the non-empty lines added to and removed from each class changed by an update.

    Lines are compared as a multiset, ignoring order. Changed classes are first detected by hash. Their contents are
    deduplicated by version, and each distinct version pair is diffed once, regardless of how many apps share it.
    """
    # Hash the text as well: rows with the same file hash can still differ if one is missing its text.
    smali_files = corpus.where(is_smali()).withColumn(
        "version", struct("file_sha256", xxhash64("content_text"))
    )
    release_sequence = _build_release_sequence(corpus)
    file_changes = _detect_file_changes(smali_files, release_sequence, "version")
    changed_files = materialize(
        file_changes.where("is_changed").join(release_sequence, ["app_id", "position"])
    )
    pair_key = ["version", "previous_version"]
    diff_sides = explode(
        create_map(lit(1), "version", lit(-1), "previous_version")
    ).alias("sign", "side")
    required_versions = materialize_with_size(
        changed_files.select(*pair_key).distinct().select(*pair_key, diff_sides)
    )
    contents = apply_bloom_filter(
        smali_files.selectExpr("version AS side", "content_text"),
        required_versions,
        ["side"],
    )

    def collect_lines(repeat_count: Column) -> Column:
        return sort_array(
            flatten(
                collect_list(
                    when(
                        repeat_count > 0, array_repeat("line", repeat_count.cast("int"))
                    )
                )
            )
        )

    line_diffs = (
        contents.dropDuplicates(["side"])
        .join(required_versions.join_side, "side")
        .repartition(*pair_key)
        .withColumn("line", explode(split_lines(col("content_text"))))
        .groupBy(*pair_key, "line")
        .agg(F.sum("sign").alias("balance"))
        .where("balance != 0 AND line != ''")
        .groupBy(*pair_key)
        .agg(
            collect_lines(col("balance")).alias("added_lines"),
            collect_lines(-col("balance")).alias("removed_lines"),
        )
    )
    line_cols = [
        coalesce(name, array()).alias(name) for name in ("added_lines", "removed_lines")
    ]
    return skew_safe_left_join(changed_files, line_diffs, pair_key).select(
        *RELEASE_ID, "previous_sha256", "relative_path", *line_cols
    )


def _with_release_sequence(releases: DataFrame) -> DataFrame:
    return with_adjacent_releases(with_release_position(releases)).withColumn(
        "previous_sha256", col("previous.apk_sha256")
    )


def _build_release_sequence(files: DataFrame) -> DataFrame:
    """Return the position and adjacent releases of each release in ``files``, for joining to files or findings."""
    next_release_exprs = [
        "next.apk_sha256 AS next_sha256",
        "next.version_code AS next_version_code",
    ]
    return broadcast_if_small(
        _with_release_sequence(get_distinct_releases(files)).selectExpr(
            *_UPDATE_KEY, "position", *next_release_exprs
        )
    )


def _mark_presence_runs(
    findings: DataFrame, item_col: str, eligible_files: DataFrame
) -> DataFrame:
    """Return one row per release and item, flagging where each run of consecutive releases starts and ends.

    Only releases with a row in ``eligible_files`` are assigned a position.
    """
    position = col("position")
    item_window = Window.partitionBy("app_id", item_col).orderBy(position)
    return (
        findings.select(*RELEASE_ID, item_col)
        .distinct()
        .join(_build_release_sequence(eligible_files), RELEASE_ID)
        .withColumns(
            {
                "seen_before": lag(position).over(item_window).isNotNull(),
                "starts_run": ~lag(position).over(item_window).eqNullSafe(position - 1),
                "ends_run": ~lead(position).over(item_window).eqNullSafe(position + 1),
            }
        )
    )


def _changes(
    presence: DataFrame, item_col: str, gained: str, regained: str, lost: str
) -> DataFrame:
    """Convert runs to change events: an addition in a run's first release, and a removal in the one after its last."""
    added_event = struct(
        *RELEASE_ORDER,
        "previous_sha256",
        when(col("seen_before"), regained).otherwise(gained).alias("direction"),
    )
    removed_event = struct(
        col("next_version_code").alias("version_code"),
        col("next_sha256").alias("apk_sha256"),
        col("apk_sha256").alias("previous_sha256"),
        lit(lost).alias("direction"),
    )
    events = array(
        when(col("starts_run"), added_event), when(col("ends_run"), removed_event)
    )
    return (
        presence.select("app_id", item_col, explode(events).alias("event"))
        .select("app_id", item_col, "event.*")
        .dropna(subset=["apk_sha256", "previous_sha256"])
        .select(*_UPDATE_KEY, item_col, "direction")
    )


def _detect_file_changes(
    files: DataFrame, release_sequence: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each distinct file with ``is_changed``, which is null if the previous release has no such path.

    Each column in ``extra_cols`` is returned along with its previous value, as ``previous_<name>``.
    Duplicate rows have a position gap of 0, so the same window also deduplicates.
    """
    position = col("position")
    path_window = Window.partitionBy("app_id", "relative_path").orderBy(position)
    gap = position - lag(position).over(path_window)
    is_changed = when(
        gap == 1, col("file_sha256") != lag("file_sha256").over(path_window)
    )
    current_and_previous_cols = [
        *extra_cols,
        *(lag(name).over(path_window).alias(f"previous_{name}") for name in extra_cols),
    ]
    return (
        files.join(release_sequence.select(*RELEASE_ID, position), RELEASE_ID)
        .select(
            "app_id",
            position,
            "relative_path",
            *current_and_previous_cols,
            is_changed.alias("is_changed"),
            gap.alias("gap"),
        )
        .where(~col("gap").eqNullSafe(0))
    )
