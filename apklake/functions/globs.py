"""Glob patterns for app names: ``*`` matches any sequence, ``?`` matches one character, and the rest is literal."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from apklake.functions.text import any_of, isin_with_pushdown

ALL_APPS = ("*",)

_MAX_NAMES = 10_000
_MAX_PREFIXES = 100


def is_literal(pattern: str) -> bool:
    return "*" not in pattern and "?" not in pattern


def literal_prefix(pattern: str) -> str:
    """Return the text before the first wildcard. Every match starts with this prefix."""
    return re.match(r"[^*?]*", pattern)[0]


def globs_to_regex(patterns: Iterable[str]) -> str:
    """Build a Java regex that matches any of the glob patterns.

    Segments between ``*`` wildcards are matched left to right in atomic groups to prevent catastrophic backtracking.
    """

    def translate_segment(segment: str) -> str:
        return "".join(
            "." if char == "?" else char if char.isalnum() else rf"\x{{{ord(char):x}}}"
            for char in segment
        )

    def translate_glob(pattern: str) -> str:
        first, *rest = map(translate_segment, pattern.split("*"))
        middle = "".join(f"(?>.*?{segment})" for segment in rest[:-1] if segment)
        return f"{first}{middle}.*{rest[-1]}" if rest else first

    return rf"(?s)\A(?:{'|'.join(map(translate_glob, patterns))})\z"


def matches_any_glob(name: Column, patterns: Sequence[str]) -> Column:
    """Match any glob. Exact names and prefixes are separate predicates so that Parquet can skip row groups."""
    if "*" in patterns:
        return lit(True)
    globs = [pattern for pattern in patterns if not is_literal(pattern)]
    is_exact_match = isin_with_pushdown(name, list(filter(is_literal, patterns)))
    pushdown_filter = is_exact_match | any_of(
        map(name.startswith, remove_redundant_prefixes(map(literal_prefix, globs)))
    )
    if all(glob == f"{literal_prefix(glob)}*" for glob in globs):
        return pushdown_filter
    # Use greatest() instead of OR, or the optimizer would merge both sides into one predicate it cannot push down.
    return pushdown_filter & greatest(is_exact_match, name.rlike(globs_to_regex(globs)))


def remove_redundant_prefixes(prefixes: Iterable[str]) -> list[str]:
    """Sort the prefixes and drop any that start with another prefix."""
    minimal_prefixes = []
    for prefix in sorted(prefixes):
        if not minimal_prefixes or not prefix.startswith(minimal_prefixes[-1]):
            minimal_prefixes.append(prefix)
    return minimal_prefixes


def get_pushdown_patterns(patterns: Iterable[str]) -> list[str]:
    """Return exact names and prefix globs that match a superset of the apps and are few enough to push down."""
    patterns = set(patterns)
    names = sorted(filter(is_literal, patterns))
    names = names if len(names) <= _MAX_NAMES else []
    prefixes = remove_redundant_prefixes(
        map(literal_prefix, patterns.difference(names))
    )
    while len(prefixes) > _MAX_PREFIXES:
        max_length = max(map(len, prefixes)) * 3 // 4
        prefixes = remove_redundant_prefixes(prefix[:max_length] for prefix in prefixes)
    return [
        *(name for name in names if not name.startswith(tuple(prefixes))),
        *(f"{prefix}*" for prefix in prefixes),
    ]
