"""Match strings against an ordered list of literal and regex rules, entirely in the JVM.

Matching has two stages with different predicates. *Detection* uses each rule's ``gate`` pattern to decide
whether a string is a hit. *Attribution* then finds every rule that occurs in the string, ignoring case and
position. The hit is attributed to the first of these by priority, which may not be the rule that detected it.

Evaluating every rule on every string would cost O(strings x rules). Instead, rules are indexed by *required
substrings*: literals of which every match contains at least one. A single trie-shaped regex over these
substrings acts as a prefilter, rejecting most strings in one pass and selecting a few candidate rules for
the rest. There are no joins or shuffles, so this also works on streaming DataFrames.
"""

import itertools
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    transform,
    when,
)

from apklake.functions.json_values import nested_literal
from apklake.functions.text import any_of

LITERAL_CHAR_PATTERN = "[A-Za-z0-9_./:-]"

_RULES_TYPE = (
    "array<struct<priority: bigint, rule: string, tracker: string, source: string,"
    " is_plain: boolean, gate: string, search_text: string, search_pattern: string>>"
)
_RULE_MATCH_SQL = """
    transform(
        array_distinct(filter(_candidates, r -> r.gate IS NOT NULL AND {admits}).source),
        source -> struct(
            source,
            sort_array(array_distinct(filter(
                _candidates,
                r -> r.source = source
                     AND coalesce(contains(_lowered, r.search_text), _lowered RLIKE r.search_pattern))))))
"""


@dataclass(frozen=True)
class CompiledRule:
    """A rule compiled for matching.

    ``gate`` is the detection regex, or None if the rule never triggers a hit. When ``is_plain`` is true, a
    literal string comparison is used instead. Attribution searches the lowercased string for ``search_text``,
    or for ``search_pattern`` if ``search_text`` is None.
    """

    priority: int
    rule: str
    tracker: str
    source: str
    is_plain: bool
    gate: str | None
    search_text: str | None
    search_pattern: str | None


class RuleMatcher:
    """Matches either class rules or domain rules. Rules from different sources are evaluated independently.

    Class rules are case-sensitive and anchored at the start of the string. Domain rules (``for_domains``) match
    anywhere in the lowercased string. Because domains share suffixes rather than prefixes, their trie is built
    from reversed substrings and matched against the reversed string.
    """

    def __init__(self, rules: Sequence[CompiledRule], for_domains: bool):
        self._for_domains = for_domains
        self._without_needle = [
            rule for rule in rules if not extract_required_substrings(rule.rule)
        ]
        self._by_needle: dict[str, list[CompiledRule]] = defaultdict(list)
        for rule in rules:
            for substring in extract_required_substrings(rule.rule):
                self._by_needle[substring[::-1] if for_domains else substring].append(
                    rule
                )
        self._any_needle = build_trie_regex(self._by_needle)

    def match(
        self, df: DataFrame, text_col: str, keep_misses: bool = False
    ) -> DataFrame:
        """Return one row per input row and rule source that detects a hit in ``text_col``.

        Adds the source as ``tracker_list`` and the attributed rules, sorted by priority, as ``found``. With
        ``keep_misses``, unmatched rows are also returned, with nulls in both columns.
        """
        lowered = lower(text_col)
        trie_input, detection_input = (
            (reverse(lowered), lowered)
            if self._for_domains
            else (lowered, df[text_col])
        )
        unindexed_checks = [
            detection_input.rlike(rule.gate)
            for rule in self._without_needle
            if rule.gate is not None
        ]
        prefilter = any_of([trie_input.rlike(self._any_needle), *unindexed_checks])
        candidates = self._candidates(trie_input)
        if keep_misses:
            candidates = when(prefilter, candidates)
            generator = "inline_outer"
        else:
            df, generator = df.where(prefilter), "inline"
        if self._for_domains:
            detection_sql = (
                "if(r.is_plain, contains(_lowered, r.rule), _lowered RLIKE r.gate)"
            )
        else:
            detection_sql = f"if(r.is_plain, startswith({text_col}, r.rule), {text_col} RLIKE r.gate)"
        return (
            df.withColumns({"_lowered": lowered, "_candidates": candidates})
            .selectExpr(
                "*",
                f"{generator}({_RULE_MATCH_SQL.format(admits=detection_sql)}) AS (tracker_list, found)",
            )
            .drop("_lowered", "_candidates")
        )

    def _candidates(self, trie_input: Column) -> Column:
        # The regex only returns the longest substring at each position, so include the rules for its prefixes too.
        index = {
            substring: [
                rule
                for prefix in itertools.accumulate(substring)
                for rule in self._by_needle.get(prefix, ())
            ]
            for substring in self._by_needle
        }
        rules_by_substring = nested_literal(index, f"map<string, {_RULES_TYPE}>")
        matched_substrings = array_distinct(
            regexp_extract_all(trie_input, lit(f"(?=({self._any_needle}))"))
        )
        indexed_rules = flatten(
            transform(
                matched_substrings, lambda substring: rules_by_substring[substring]
            )
        )
        return concat(indexed_rules, nested_literal(self._without_needle, _RULES_TYPE))


def extract_required_substrings(rule: str) -> list[str]:
    """Return lowercase substrings of which every match of ``rule`` contains at least one, or ``[]`` if unknown.

    Dots are literal in rules, so the literal prefix or suffix of each alternative qualifies.
    """
    if "\\" in rule or "(" in rule or ("|" in rule and "[" in rule):
        return []
    substrings = []
    for alternative in rule.split("|"):
        literals = re.findall(
            rf"\A{LITERAL_CHAR_PATTERN}+(?![*?{{])|{LITERAL_CHAR_PATTERN}+\Z",
            alternative,
        )
        if not literals:
            return []
        substrings.append(max(literals, key=len).lower())
    return substrings


def build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex for the longest match among ``words``, with common prefixes factored out."""
    words = sorted(words)
    if not words:
        return "(?!)"
    if len(words) == 1:
        return re.escape(words[0])
    prefix = os.path.commonprefix(words)
    suffixes = [word[len(prefix) :] for word in words]
    groups = itertools.groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
    branches = "|".join(build_trie_regex(group) for _, group in groups)
    return f"{re.escape(prefix)}(?:{branches}){'?' if '' in suffixes else ''}"
