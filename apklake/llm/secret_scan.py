"""Detect and mask credentials using regex patterns and entropy checks on candidate strings.

Implemented entirely as column expressions, so it runs in a single scan with no shuffle or Python UDFs.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from apklake.llm.expressions import indices, let, cumulative_sum
from apklake.llm.rows import sanitized_text


@dataclass(frozen=True)
class SecretPattern:
    """Flags a match of ``pattern`` if capture group ``value_group`` has at least ``min_length`` characters.

    The capture group must be at the end of the match.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags a run of ``alphabet`` characters if any sliding ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# About 95% of random strings exactly one window long reach these thresholds; longer ones almost always do.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    EntropyRule(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.75,
    ),
)

# Known false positives: high-entropy strings that are not secrets. Each pattern must match the entire candidate.
ALLOW_LIST = (
    r"[0-9_/+-]+",  # numbers, dates and phone numbers
    r"[A-Z_/+-]+[0-9]{0,4}",  # constants and uppercase words
    r"(?:[A-Z]?[a-z]{2,}+|[A-Za-z](?![A-Za-z0-9])|[0-9]{1,8}+(?![A-Za-z0-9])|[_/+-])++",  # words, identifiers and paths
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"(?i).*(?:example|placeholder|changeme|xxxxxx).*",  # documentation placeholders
    r"(?i).*(?:abcdefghij|0123456789).*",  # sequential letters or digits
    r"sha(?:1|256|384|512)-.*",  # Subresource Integrity (SRI) hashes
)

MASK = "[REDACTED]"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of structs with ``kind``, ``start``, ``end``, ``value_start`` and ``entropy``.

    Offsets are zero-based code point indices with exclusive ends. Findings are sorted by start, then by rule order;
    findings of different kinds may overlap. Only entropy findings are ever suppressed, either by the allow-list or
    because an earlier rule matched the same value span. Null or empty text has no findings, and long texts are not
    truncated. Only ``text`` is read, so duplicate rows get identical results. Empty input gives empty output.
    """

    def scan_text(text: Column) -> Column:
        findings_by_rule = [
            *(
                _find_pattern_matches(text, rule, rank)
                for rank, rule in enumerate(patterns)
            ),
            *(
                _find_high_entropy_matches(text, rule, allow_list, rank)
                for rank, rule in enumerate(entropy_rules, len(patterns))
            ),
        ]
        return _sort_by_offset(
            let(sort_array(concat(*findings_by_rule)), _deduplicate_findings)
        )

    return docs.withColumn("secrets", let(sanitized_text(), scan_text))


def mask_secrets(scanned_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace the value of each finding in ``text`` with ``mask``. Overlapping values are merged into one mask.

    Text without findings, including null text, is left unchanged.
    """
    secrets = col("secrets")

    def apply_mask(chars: Column) -> Column:
        # With starts and ends sorted independently, the span from an end to the next start is outside every value.
        ends = array_prepend(sort_array(secrets["end"]), lit(0).cast("long"))
        starts = array_append(
            sort_array(secrets["value_start"]), size(chars).cast("long")
        )

        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            return when(
                prev_end <= next_start,
                array_join(F.slice(chars, prev_end + 1, next_start - prev_end), ""),
            )

        return array_join(zip_with(ends, starts, extract_gap), mask)

    masked_text = when(
        size(secrets) > 0, let(split(sanitized_text(), ""), apply_mask)
    ).otherwise(col("text"))
    return scanned_df.withColumn("text", masked_text)


def max_window_entropy(candidate: Column, rule: EntropyRule) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

    ``candidate`` must be at least one window long. A window of w characters with counts c has entropy
    log2(w) - sum(c * log2(c)) / w. Each step changes two counts, so the sum is updated incrementally with two
    precomputed deltas.
    """
    window = rule.window
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def build_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
        return struct(
            counts.alias("counts"),
            term_sum.alias("weight"),
            min_term_sum.alias("least"),
        )

    def compute_min_term_sum(symbols: Column) -> Column:
        def advance_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[position]
            outgoing = when(position >= window, symbols[position - window]).otherwise(
                -1
            )
            outgoing_delta = when(
                position >= window, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            term_sum = (
                acc["weight"]
                - outgoing_delta
                + term_deltas[counts[incoming] - (incoming == outgoing).cast("int")]
            )
            return build_state(
                transform(
                    counts,
                    lambda n, symbol: n
                    + (symbol == incoming).cast("int")
                    - (symbol == outgoing).cast("int"),
                ),
                term_sum,
                when(position >= window - 1, least(acc["least"], term_sum)),
            )

        initial_state = build_state(
            array_repeat(lit(0), len(rule.alphabet)), lit(0.0), lit(None).cast("double")
        )
        return aggregate(indices(size(symbols)), initial_state, advance_window)["least"]

    symbols = transform(
        split(candidate, ""), lambda char: F.position(char, lit(rule.alphabet)) - 1
    )
    return F.round(math.log2(window) - let(symbols, compute_min_term_sum) / window, 6)


def _matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``string`` and ``end``.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def with_end_offsets(match_strings: Column) -> Column:
        gaps = when(
            size(match_strings) > 0,
            F.slice(split(text, pattern), 1, size(match_strings)),
        ).otherwise(match_strings)
        ends = cumulative_sum(
            zip_with(
                gaps, match_strings, lambda gap, match: length(gap) + length(match)
            )
        )
        return zip_with(
            match_strings,
            ends,
            lambda match, end: struct(match.alias("string"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_end_offsets)


def _build_finding(
    match: Column, value: Column, kind: str, rank: int, entropy: Column
) -> Column:
    """Build a finding struct. Field order matters: it sorts findings by value span, then by rule order."""
    return struct(
        (match["end"] - length(value)).alias("value_start"),
        match["end"].alias("end"),
        lit(rank).alias("rank"),
        lit(kind).alias("kind"),
        (match["end"] - length(match["string"])).alias("start"),
        entropy.cast("double").alias("entropy"),
    )


def _find_pattern_matches(text: Column, rule: SecretPattern, rank: int) -> Column:
    def to_finding(match: Column) -> Column:
        value = regexp_extract(
            match["string"],
            rule.pattern if rule.value_group else "(?s).*",
            rule.value_group,
        )
        return _build_finding(match, value, rule.kind, rank, lit(None))

    findings = transform(_matches(text, rule.pattern), to_finding)
    return F.filter(
        findings,
        lambda finding: finding["end"] - finding["value_start"] >= rule.min_length,
    )


def _find_high_entropy_matches(
    text: Column, rule: EntropyRule, allow_list: Sequence[str], rank: int
) -> Column:
    def to_finding(match: Column) -> Column:
        return _build_finding(
            match,
            match["string"],
            rule.kind,
            rank,
            max_window_entropy(match["string"], rule),
        )

    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
    candidates = _matches(text, f"[{re.escape(rule.alphabet)}]{{{rule.window},}}")
    filtered_candidates = F.filter(
        candidates, lambda match: ~match["string"].rlike(rf"\A(?:{allow_regex})\z")
    )
    return F.filter(
        transform(filtered_candidates, to_finding),
        lambda finding: finding["entropy"] >= rule.min_bits,
    )


def _deduplicate_findings(by_value: Column) -> Column:
    def should_keep(finding: Column, index: Column) -> Column:
        previous = get(by_value, index - 1)
        is_same_span = previous["value_start"].eqNullSafe(finding["value_start"]) & (
            previous["end"] == finding["end"]
        )
        return finding["entropy"].isNull() | ~is_same_span

    return F.filter(by_value, should_keep)


def _sort_by_offset(findings: Column) -> Column:
    def with_sort_key(finding: Column) -> Column:
        output_struct = struct(
            *(
                finding[field].alias(field)
                for field in ("kind", "start", "end", "value_start", "entropy")
            )
        )
        return struct(
            finding["start"].alias("start"),
            finding["rank"].alias("rank"),
            output_struct.alias("shown"),
        )

    return sort_array(transform(findings, with_sort_key))["shown"]
