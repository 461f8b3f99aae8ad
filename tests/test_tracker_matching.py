"""Test tracker filtering and attribution on hand-written cases and against brute-force rule matching."""

import random
import re

import pytest

from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import UNATTRIBUTED, with_tracker
from apklake.operators.rule_matching import (
    extract_required_substrings,
    build_trie_regex,
)
from tests.support.build import make_dataframe, make_tracker_rows


def match_trackers(spark, kind: str, rules: list[str], texts: list[str]) -> dict:
    """Map each text to its matched tracker, using one tracker per rule, named after that rule."""
    trackers_df = make_dataframe(
        spark,
        "trackers",
        make_tracker_rows(*((rule, [rule], [rule]) for rule in rules)),
    )
    matcher = getattr(TrackerRules.compile(trackers_df), kind)
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(
        with_tracker(texts_df, matcher, "text").select("text", "tracker").collect()
    )


@pytest.mark.parametrize(
    ("kind", "rules", "text", "expected"),
    [
        pytest.param(
            "classes",
            ["com.ad", "com.ad.video"],
            "com.ad.video.P",
            "com.ad",
            id="first, not longest",
        ),
        pytest.param(
            "classes", ["com.ad"], "com.address.P", "com.ad", id="no segment boundary"
        ),
        pytest.param(
            "classes", ["com.ad"], "Com.Ad.P", None, id="the class gate minds case"
        ),
        pytest.param(
            "classes", ["com.ad"], "x.com.ad.P", None, id="the class gate is anchored"
        ),
        pytest.param(
            "classes",
            [".VIDEO.", "com.ad"],
            "com.ad.video.P",
            ".VIDEO.",
            id="attribution is neither",
        ),
        pytest.param(
            "classes",
            ["com.a|com.b"],
            "com.b.P",
            UNATTRIBUTED,
            id="admitted but not found",
        ),
        pytest.param(
            "classes", ["com.(a", "com"], "com.(a", "com", id="a broken rule is ignored"
        ),
        pytest.param(
            "domains",
            ["ad.example"],
            "http://BAD.example/",
            "ad.example",
            id="no host boundary",
        ),
        pytest.param(
            "domains",
            ["Ad.example"],
            "http://Ad.example/",
            None,
            id="the gate does not lower rules",
        ),
        pytest.param(
            "domains",
            ["http", "ad.example"],
            "http://ad.example/",
            "http",
            id="a dotless rule wins",
        ),
        pytest.param(
            "domains",
            ["http"],
            "http://ad.example/",
            None,
            id="a dotless rule does not admit",
        ),
        pytest.param(
            "domains",
            ["ad[0-9]+.example"],
            "http://ad7.example/",
            "ad[0-9]+.example",
            id="regex",
        ),
        pytest.param(
            "domains",
            [r"ad\.example"],
            "http://ad.example/",
            None,
            id="an escaped dot is escaped again",
        ),
        pytest.param(
            "domains",
            ["[Z-a]x.y"],
            "_x.y",
            UNATTRIBUTED,
            id="a regex that lowering breaks",
        ),
        pytest.param("domains", [], "http://ad.example/", None, id="no rules"),
    ],
)
def test_tracker_matching_edge_cases(spark, kind, rules, text, expected):
    assert match_trackers(spark, kind, rules, [text]) == {text: expected}


@pytest.mark.parametrize("kind", ["classes", "domains"])
@pytest.mark.parametrize("seed", range(4))
def test_substring_prefilter_has_no_false_negatives(spark, kind, seed):
    rng = random.Random(seed)
    regex_fragments = [
        *"aabbcc..Aé",
        "b*",
        "c?",
        "a+",
        "[ab]",
        "(a|b)",
        "c{0,2}",
        "|ca",
    ]
    rules = sorted(
        {
            rng.choice("abc")
            + "".join(rng.choices(regex_fragments, k=rng.randint(2, 5)))
            for _ in range(40)
        }
    )
    rng.shuffle(rules)
    texts = [
        "".join(rng.choices("abc.AÉ", [4, 4, 4, 3, 1, 1], k=rng.randint(0, 9)))
        for _ in range(3000)
    ]

    def find_expected_tracker(text: str) -> str | None:
        filter_patterns = {rule: rule.replace(".", r"\.") for rule in rules}
        if kind == "classes":
            passes_filter = any(
                re.match(pattern, text) for pattern in filter_patterns.values()
            )
        else:
            passes_filter = any(
                "." in pattern and re.search(pattern, text.lower())
                for pattern in filter_patterns.values()
            )
        attribution_patterns = {
            rule: (
                filter_patterns[rule]
                if re.search(r"\.\.|[*?+\[{]", rule)
                else re.escape(rule)
            )
            for rule in rules
        }
        matching_rules = (
            rule
            for rule in rules
            if re.search(attribution_patterns[rule].lower(), text.lower())
        )
        return next(matching_rules, UNATTRIBUTED) if passes_filter else None

    assert match_trackers(spark, kind, rules, texts) == {
        text: find_expected_tracker(text) for text in texts
    }


def test_extract_required_substrings():
    assert extract_required_substrings("Com.Ad.") == ["com.ad."]
    assert extract_required_substrings("[a-z]+.ad.example") == [".ad.example"]
    assert extract_required_substrings("metrics?[0-9]") == ["metric"]
    assert extract_required_substrings("a.one|b.two") == ["a.one", "b.two"]
    assert (
        extract_required_substrings("a.one|")
        == extract_required_substrings("(a|b).c")
        == extract_required_substrings(r"\d.c")
        == []
    )


def test_trie_regex_prefers_longest_match():
    pattern = build_trie_regex(["a.b", "a.bcd", "a.x", "z"])
    assert re.findall(pattern, "a.bcd a.bc aXb z a.x") == ["a.bcd", "a.b", "z", "a.x"]
