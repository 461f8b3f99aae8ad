"""Compile tracker lists into prioritized matching rules.

Each list entry has a tracker name, domain rules and class rules. Dots in a rule are always literal,
even when the rest of the rule is a regular expression.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from apklake.operators.rule_matching import (
    LITERAL_CHAR_PATTERN,
    CompiledRule,
    RuleMatcher,
)

CLASS = "class"
DOMAIN = "domain"

# A rule containing any of these markers is matched as a regular expression instead of as plain text.
REGEX_MARKERS = (
    "..",
    "*",
    "\\",
    "?",
    "{",
    "}",
    "[",
    "]",
    "+",
    "^",
    "$",
    "=",
    ">",
    "!",
    "&",
)


def flatten_rules(trackers: DataFrame) -> DataFrame:
    """Explode tracker lists into one row per source, kind and distinct rule.

    A rule's first occurrence determines its ``tracker`` and ``priority``. If its ``pattern`` does not
    compile, ``usable`` is false and scans ignore the rule.
    """
    rules_by_kind_sql = f"map('{DOMAIN}', domain_names, '{CLASS}', class_signatures)"
    deduplicated_rules = (
        trackers.selectExpr(
            "source",
            "list_pos",
            "name",
            f"explode({rules_by_kind_sql}) AS (kind, rules)",
        )
        .selectExpr("*", "posexplode(rules) AS (rule_pos, rule)")
        .where("name IS NOT NULL AND source IS NOT NULL AND rule != ''")
        .repartition("source", "kind")
        .groupBy("source", "kind", "rule")
        .agg(expr("min(struct(list_pos, rule_pos, name)) AS claim"))
    )
    return deduplicated_rules.selectExpr(
        "source",
        "kind",
        "rule",
        "claim.name AS tracker",
        "bigint(row_number() OVER (PARTITION BY source, kind ORDER BY claim)) AS priority",
        r"replace(rule, '.', r'\.') AS pattern",
        f"rule RLIKE r'{'|'.join(map(re.escape, REGEX_MARKERS))}' AS is_regex",
    ).selectExpr("*", f"{_valid_regex_or_null_sql('pattern')} IS NOT NULL AS usable")


@dataclass(frozen=True)
class TrackerRules:
    """The usable rules from one or more tracker lists, compiled for scanning."""

    classes: RuleMatcher
    domains: RuleMatcher

    @classmethod
    def compile(
        cls, trackers: DataFrame, sources: Sequence[str] | None = None
    ) -> "TrackerRules":
        """Compile the lists named in ``sources``, or all lists by default. Unknown sources add no rules.

        A domain rule without a dot never selects a line itself, but it can still be the top-priority
        match on a line selected by another rule.
        """
        if sources is not None:
            trackers = trackers.where(col("source").isin(list(sources)))
        anchored_pattern_sql = _valid_regex_or_null_sql("'^(?:' || pattern || ')'")
        compiled_rules = (
            flatten_rules(trackers)
            .where("usable")
            .selectExpr(
                "kind",
                f"""struct(
                priority, rule, tracker, source,
                rule RLIKE r'^{LITERAL_CHAR_PATTERN}+\\z' AS is_plain,
                CASE WHEN kind = '{CLASS}' THEN {anchored_pattern_sql} WHEN contains(rule, '.') THEN pattern END AS gate,
                CASE WHEN NOT is_regex THEN lower(rule) END AS search_text,
                CASE WHEN is_regex THEN {_valid_regex_or_null_sql("lower(pattern)")} END AS search_pattern)""",
            )
        )
        # Collect the rules to inline them in the query plan. Lists are hand-curated and do not grow with the corpus.
        rows = compiled_rules.collect()

        def get_rules(target_kind: str) -> list[CompiledRule]:
            return [
                CompiledRule(**rule.asDict())
                for kind, rule in rows
                if kind == target_kind
            ]

        return cls(
            classes=RuleMatcher(get_rules(CLASS), for_domains=False),
            domains=RuleMatcher(get_rules(DOMAIN), for_domains=True),
        )


def _valid_regex_or_null_sql(pattern_sql: str) -> str:
    """Build a SQL expression that returns the pattern if it compiles as a Java regex, otherwise null."""
    return f"try_reflect('java.util.regex.Pattern', 'compile', {pattern_sql})"
