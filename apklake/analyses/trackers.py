"""Detect trackers in a release by class name or by domains in string constants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit, posexplode, when

from apklake.analyses.tracker_rules import CLASS, DOMAIN, TrackerRules, flatten_rules
from apklake.analyses.urls import find_http_string_constants
from apklake.functions import aggregates
from apklake.functions.content import is_smali
from apklake.functions.globs import ALL_APPS
from apklake.operators.filters import of_apps
from apklake.operators.projections import with_class_name
from apklake.operators.rule_matching import RuleMatcher
from apklake.schemas import FILE_ID, RELEASE_KEY

# Placeholder tracker for a hit that passes a rule's initial filter but matches no rule during attribution.
UNATTRIBUTED = "(not detected for None)"


def find_class_hits(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Return one row per tracker class and matching tracker list. Does not read file contents."""
    return _with_attribution(
        rules.classes.match(with_class_name(corpus.where(is_smali())), "class_name")
    )


def find_domain_hits(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Return one row per smali line containing a tracker domain and matching tracker list."""
    return _with_attribution(
        rules.domains.match(find_http_string_constants(corpus), "line")
    )


def with_tracker(df: DataFrame, matcher: RuleMatcher, text_col: str) -> DataFrame:
    """Add the tracker match columns to every row, with nulls where ``text_col`` does not match."""
    return _with_attribution(matcher.match(df, text_col, keep_misses=True))


def find_attributed_trackers(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Return the release key, ``tracker_list``, ``kind`` and ``tracker`` of each attributed hit, keeping duplicates."""
    return _union_class_and_domain_hits(
        corpus, rules, *RELEASE_KEY, "tracker_list", "tracker"
    ).where(col("tracker") != UNATTRIBUTED)


def summarize_class_hits(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Compute the ``tracker_class_scan`` result for every list in ``rules`` in a single pass."""
    return _aggregate_by_release_and_list(
        find_class_hits(corpus, rules),
        aggregates.collect_sorted_set("tracker").alias("trackers"),
    )


def summarize_domain_hits(corpus: DataFrame, rules: TrackerRules) -> DataFrame:
    """Compute the ``tracker_domain_scan`` result for every list in ``rules`` in a single pass."""
    return _aggregate_by_release_and_list(
        find_domain_hits(corpus, rules),
        aggregates.collect_class_list(),
        aggregates.lines(),
        aggregates.collect_sorted_set("tracker").alias("trackers"),
        aggregates.collect_sorted_set("rule").alias("domains"),
    )


def tracker_class_scan(
    corpus: DataFrame, trackers: DataFrame, source: str, apps: Sequence[str] = ALL_APPS
) -> DataFrame:
    """Return the ``trackers`` from the ``source`` list whose libraries are bundled in each release."""
    return summarize_class_hits(
        of_apps(corpus, apps), TrackerRules.compile(trackers, [source])
    )


def tracker_domain_scan(
    corpus: DataFrame, trackers: DataFrame, source: str, apps: Sequence[str] = ALL_APPS
) -> DataFrame:
    """Return the lines containing a tracker domain, per release. ``domains`` lists top-priority rules, not hosts."""
    return summarize_domain_hits(
        of_apps(corpus, apps), TrackerRules.compile(trackers, [source])
    )


def compute_rule_coverage(
    corpus: DataFrame, trackers: DataFrame, source: str
) -> DataFrame:
    """For each usable rule in a list, count the hits attributed to it and those shadowed by higher-priority rules."""
    rules = TrackerRules.compile(trackers, [source])
    hits = _union_class_and_domain_hits(
        corpus, rules, *FILE_ID, "line_no", col("found.priority").alias("priorities")
    )
    rule_matches = hits.distinct().select(
        "*", posexplode("priorities").alias("place", "priority")
    )
    is_top_match = col("place") == 0
    counts = rule_matches.groupBy("kind", "priority").agg(
        count_if(is_top_match).alias("won_hits"),
        count_if(~is_top_match).alias("lost_hits"),
        count_distinct(when(is_top_match, col("app_id"))).alias("apps"),
    )
    state = (
        when(col("won_hits") > 0, "active")
        .when(col("lost_hits") > 0, "shadowed")
        .otherwise("unused")
    )
    return (
        flatten_rules(trackers.where(col("source") == source))
        .where("usable")
        .join(counts, ["kind", "priority"], "left")
        .select(
            "kind",
            "rule",
            "tracker",
            "priority",
            "won_hits",
            "lost_hits",
            "apps",
            state.alias("state"),
        )
        .fillna(0, ["won_hits", "lost_hits", "apps"])
    )


def _with_attribution(matches: DataFrame) -> DataFrame:
    """Add the highest-priority matching ``rule`` and its ``tracker``."""
    return matches.selectExpr(
        "*",
        "get(found, 0).rule AS rule",
        f"CASE WHEN found IS NOT NULL THEN coalesce(get(found, 0).tracker, '{UNATTRIBUTED}') END AS tracker",
    )


def _union_class_and_domain_hits(
    corpus: DataFrame, rules: TrackerRules, *columns: Column | str
) -> DataFrame:
    class_hits = find_class_hits(corpus, rules).withColumn(
        "line_no", lit(None).cast("long")
    )
    return class_hits.select(*columns, lit(CLASS).alias("kind")).unionByName(
        find_domain_hits(corpus, rules).select(*columns, lit(DOMAIN).alias("kind"))
    )


def _aggregate_by_release_and_list(hits: DataFrame, *agg_exprs: Column) -> DataFrame:
    aggregated = hits.groupBy(*RELEASE_KEY, "tracker_list").agg(*agg_exprs)
    return aggregated.select(
        *(name for name in aggregated.columns if name != "tracker_list"), "tracker_list"
    )
