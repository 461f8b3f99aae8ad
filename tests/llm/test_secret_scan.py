"""All credentials in these tests are synthetic and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from apklake.llm import plans
from apklake.llm.secret_scan import (
    ENTROPY_RULES,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.results import table

HEX_SECRET = "9c8b45435718dcc700c184a7e303cdc6"
HIGH_ENTROPY_SECRET = "q7Zp2LmX9vK4tR8wB1nYc6HsJ3dF"
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'😀é token = "{HEX_SECRET}" and {HEX_SECRET[:23]} and x{HEX_SECRET}',
    "PassWord:hunter2! api_key='abcde' APIKEY\"  =  'a+b/c_d.e=f-g'",
    "token: token: abcdefgh secret=secret=abc",
    "ſecret=abcdefgh toKen=abcdefgh",
    "AKIA" + "A1" * 7 + "B AKIAAKIA" + "Q7" * 8 + "x",
    f"key {HIGH_ENTROPY_SECRET} and {HEX_SECRET.upper()}",
    " ".join(f"é{i} passwd={i:06d}" for i in range(700)),
    "lorem ipsum " * 100_000 + f"token={HIGH_ENTROPY_SECRET}",
]


def known_shapes(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def highest_entropy(text: str, window_size: int) -> float:
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    return max(
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    )


def get_secret_spans(row: dict) -> list[tuple]:
    return [
        (secret["kind"], secret["start"], secret["end"]) for secret in row["secrets"]
    ]


def test_known_pattern_spans_match_regex_reference(spark):
    docs_df = documents(spark, TEXTS * 2, ids=[None, *range(1, len(TEXTS))] * 2)
    rows = collect_sorted_by_id(
        find_secrets(with_conflicting_columns(docs_df, "secrets"))
    )
    assert len(rows) == 2 * len(TEXTS)
    assert_preserves_other_columns(rows)
    for row in rows:
        assert [
            span for span in get_secret_spans(row) if not span[0].startswith("entropy")
        ] == known_shapes(row["text"])


@pytest.mark.parametrize("characters", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng = random.Random(1)
    window_size = characters.window
    alphabets = [
        characters.alphabet[-size:] for size in (1, 2, 5, 16, 66) for _ in range(8)
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([window_size, window_size + 1, 90])))
        for alphabet in alphabets
    ]
    for row in collect_sorted_by_id(
        documents(spark, texts).withColumn(
            "peak", max_window_entropy(col("text"), characters)
        )
    ):
        assert row["peak"] == pytest.approx(
            highest_entropy(row["text"], window_size), abs=1e-5
        )


def test_entropy_detects_keys_without_known_pattern(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(100)
    ]
    padded_key = "a" * 200 + HIGH_ENTROPY_SECRET + "a" * 200
    rows = collect_sorted_by_id(
        find_secrets(
            documents(
                spark, [f"é {key}." for key in [*keys, padded_key, HEX_SECRET.upper()]]
            )
        )
    )
    expected = [
        [("entropy_base64", 2, 34)] * (highest_entropy(key, 20) >= 3.75) for key in keys
    ]
    assert [get_secret_spans(row) for row in rows[:100]] == expected and expected.count(
        []
    ) <= 1
    assert get_secret_spans(rows[100]) == [
        ("hex", 2, 202),
        ("entropy_base64", 2, 430),
        ("hex", 230, 430),
    ]
    assert get_secret_spans(rows[101]) == [("entropy_hex", 2, 34)]


def test_scans_long_candidate_without_truncation(spark):
    candidate = "Word_" * 20_000 + HIGH_ENTROPY_SECRET
    (row,) = collect_sorted_by_id(find_secrets(documents(spark, [candidate])))
    assert get_secret_spans(row) == [("entropy_base64", 0, len(candidate))]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "AbstractSingletonProxyFactoryBuilder",
        "wiki/quick-brown-fox-jumps-2024",
        "zwoelfboxkaempferjagdquiz",
        "3f2b8c1d-9a47-4e60-b5d3-7c1e08f9a2b6",
        "q7Zp2LmX9vK4tR8wB1nYEXAMPLEKEY",
        string.ascii_letters + string.digits,
    ]
    docs_df = documents(
        spark, [*false_positives, "password=EXAMPLE_PASSWORD_GOES_HERE"]
    )
    assert [
        get_secret_spans(row) for row in collect_sorted_by_id(find_secrets(docs_df))
    ] == [[]] * len(false_positives) + [[("assign", 0, 35)]]
    assert all(
        row["secrets"]
        for row in collect_sorted_by_id(find_secrets(docs_df, allow_list=()))
    )


def test_masking_redacts_secrets_and_preserves_other_text(spark):
    masked_texts = [
        row["text"]
        for row in collect_sorted_by_id(
            mask_secrets(find_secrets(documents(spark, TEXTS)))
        )
    ]
    assert masked_texts[: len(EDGE_CASE_TEXTS)] == EDGE_CASE_TEXTS
    assert masked_texts[len(EDGE_CASE_TEXTS)].startswith(
        '😀é token = "[REDACTED]" and '
    )
    assert masked_texts[-3] == "key [REDACTED] and [REDACTED]"
    assert masked_texts[-1] == "lorem ipsum " * 100_000 + "token=[REDACTED]"
    assert not any(map(known_shapes, masked_texts))


def test_empty_input_returns_no_rows(spark):
    assert mask_secrets(find_secrets(documents(spark, []))).count() == 0


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    report_df = plans.secret_scan(spark, sample_dir)
    assert not uses_python_udf(report_df)
    for row, doc in zip(
        collect_sorted_by_id(report_df), table(sample_dir, "documents"), strict=True
    ):
        expected = known_shapes(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert row["spans"] == serialized_spans
