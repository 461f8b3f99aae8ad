"""App profiles: the permissions and trackers of each app's latest release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, transform

from apklake.analyses.permissions import named_permissions
from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import find_attributed_trackers
from apklake.operators.releases import LatestCorpus, collect_finding_sets
from apklake.schemas import RELEASE_ID


def get_latest_permissions(
    latest: LatestCorpus, protection_levels: DataFrame | None = None
) -> DataFrame:
    """Return the permission hits of the latest releases, filtered to those in ``protection_levels`` if given."""
    hits = latest.scan(named_permissions)
    if protection_levels is not None:
        hits = hits.join(protection_levels, "permission", "left_semi")
    return hits.select(*RELEASE_ID, "permission")


def get_latest_trackers(latest: LatestCorpus, rules: TrackerRules) -> DataFrame:
    return latest.scan(lambda files: find_attributed_trackers(files, rules)).select(
        *RELEASE_ID, "tracker"
    )


def build_app_profiles(
    latest: LatestCorpus,
    rules: TrackerRules,
    protection_levels: DataFrame | None = None,
) -> DataFrame:
    """Return one row per app with sorted, possibly empty ``permissions`` and ``trackers`` arrays."""
    return collect_finding_sets(
        latest.releases,
        permissions=get_latest_permissions(latest, protection_levels),
        trackers=get_latest_trackers(latest, rules),
    )


def to_prefixed_tokens(*array_cols: str) -> Column:
    """Concatenate array columns, prefixing each element with its column name to avoid collisions."""

    def add_prefix(col_name: str) -> Column:
        return transform(col_name, lambda item: concat(lit(f"{col_name}:"), item))

    return concat(*map(add_prefix, array_cols))
