"""Compare a release's manifest with its code: exposed components, and declared versus used permissions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline_outer,
    lit,
    nullif,
    sort_array,
    when,
)

from apklake.analyses.permissions import named_permissions
from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import with_tracker
from apklake.functions.aggregates import collect_sorted_set
from apklake.functions.json_values import nested_literal
from apklake.functions.manifest import extract_components, is_manifest
from apklake.operators.projections import union_by_name
from apklake.schemas import RELEASE_ID
from apklake.studies.trackers import platform_calls


class Capability(NamedTuple):
    """A platform API method and its permissions, at least one of which is required to call it."""

    name: str
    method: str
    permissions: Sequence[str]


def manifest_components(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Return each release's components with their intent actions, exported flag, required permission and tracker.

    A component without an ``android:exported`` attribute is ``exported`` if it has an intent filter, and one without a
    permission inherits the application's. A malformed manifest yields no components.
    """
    name = nullif("name", lit(""))
    app_id = col("app_id")
    qualified_name = (
        when(name.startswith("."), concat(app_id, name))
        .when(name.contains("."), name)
        .otherwise(concat(app_id, lit("."), name))
    )
    parsed = corpus.where(is_manifest()).withColumn(
        "declared", extract_components(col("content_text"))
    )
    declared = parsed.select(*RELEASE_ID, inline_outer("declared")).dropna(
        subset="component_no"
    )
    components = declared.select(
        *RELEASE_ID,
        "component_no",
        "kind",
        qualified_name.alias("class_name"),
        sort_array(array_distinct(array_compact("actions"))).alias("actions"),
        coalesce(col("exported") == "true", "has_filter").alias("exported"),
        coalesce("permission", "application_permission").alias("permission"),
    )
    return with_tracker(components.distinct(), rules.classes, "class_name").select(
        *components.columns, "tracker"
    )


def permission_usage(
    corpus: DataFrame, rules: TrackerRules, capabilities: Sequence[Capability]
) -> DataFrame:
    """Count calls by party and classify usage for each capability that a release declares or calls.

    The ``verdict`` column is one of ``undeclared``, ``unused``, ``trackers_only`` or ``used``.
    """

    def explode_capabilities(key_col: str, pairs: list[tuple[str, str]]) -> Column:
        names_by_key = {
            key: [name for pair_key, name in pairs if pair_key == key]
            for key, _ in pairs
        }
        return explode(
            nested_literal(names_by_key, "map<string, array<string>>")[col(key_col)]
        ).alias("capability")

    permission_pairs = [
        (permission, capability.name)
        for capability in capabilities
        for permission in capability.permissions
    ]
    method_pairs = [(capability.method, capability.name) for capability in capabilities]
    declared = named_permissions(corpus).select(
        *RELEASE_ID, explode_capabilities("permission", permission_pairs)
    )
    calls = platform_calls(corpus, rules, sorted(dict(method_pairs))).distinct()
    party = col("party")
    verdict = (
        when(~col("declared"), "undeclared")
        .when(col("own_calls") + col("other_calls") > 0, "used")
        .when(col("tracker_calls") > 0, "trackers_only")
        .otherwise("unused")
    )
    return (
        union_by_name(
            declared,
            calls.select(
                *RELEASE_ID,
                explode_capabilities("api_method", method_pairs),
                "party",
                "tracker",
            ),
        )
        .groupBy(*RELEASE_ID, "capability")
        .agg(
            bool_or(party.isNull()).alias("declared"),
            *(
                count_if(party == name).alias(f"{name}_calls")
                for name in ("own", "tracker", "other")
            ),
            collect_sorted_set("tracker").alias("trackers"),
        )
        .withColumn("verdict", verdict)
    )
