"""Tests for column expressions, using explicit cases and pure-Python reference implementations."""

import fnmatch
import json
import re
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat, lit

from apklake.functions import (
    content,
    json_values,
    manifest,
    paths,
    smali,
    urls,
    version_info,
)
from apklake.functions.dates import utc_date
from apklake.functions.globs import get_pushdown_patterns, matches_any_glob
from apklake.session import setting
from tests.support.build import at

# Each Hypothesis example runs a Spark job, so use a few examples with a large batch of values in each.
batch_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)


def string_batch_strategy(*fragments: str):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=9).map("".join),
        min_size=150,
        max_size=150,
    )


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def assert_expected_outputs(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases)))) == cases


def test_extracts_class_name_from_path(spark):
    cases = {
        "/smali/com/acme/Main.smali": "com.acme.Main",
        "/smali_classes2/org/x/A$1.smali": "org.x.A$1",
        "/smali/a/B.SMALI": "a.B.SMALI",
        "/smali/a.smali/B.smali.smali": "a.smali.B",
        "/Top.smali": None,
    }
    assert_expected_outputs(spark, paths.class_name, cases)


def test_infers_developer_from_path(spark):
    cases = {
        "/smali/com/acme/Main.smali": "acme",
        "/smali/io/beacon/B.smali": None,
        "/smali/android/net/Uri.smali": "Uri.smali",
        "/smali/Com/acme/org": None,
    }
    assert_expected_outputs(spark, paths.inferred_developer, cases)


@batch_settings
@given(string_batch_strategy("/", "/", "com", "net", ".smali", ".", "é", "\n", "B"))
def test_path_functions_match_reference(spark, values):
    def reference(path: str) -> list:
        segments = path.split("/")
        *directories, filename = [segment for segment in segments if segment][1:] or [
            None
        ]
        segments_after_tld = [
            current
            for previous, current in zip(segments, segments[1:])
            if previous in ("com", "net")
        ]
        class_name = filename and ".".join(
            [*directories, filename.replace(".smali", "")]
        )
        return [
            class_name,
            next(iter(segments_after_tld), None),
            re.split("[/.]", path)[-1],
        ]

    column_fns = paths.class_name, paths.inferred_developer, paths.extension
    actual = evaluate(
        spark,
        lambda path: array(*(column_fn(path) for column_fn in column_fns)),
        values,
    )
    assert actual == list(map(reference, values))


@batch_settings
@given(
    string_batch_strategy(
        "a",
        "\r",
        "\n",
        "\xc3",
        "\xa9",
        "\xef\xbb\xbf",
        "\xed\xa0\x80",
        "\xc0\x80",
        "\0",
    )
)
def test_decodes_strict_utf8_and_normalizes_line_endings(spark, values):
    def reference(raw: bytes) -> str | None:
        try:
            return re.sub("\r\n?", "\n", raw.decode())
        except UnicodeDecodeError:
            return None

    raw_values = [value.encode("latin-1") for value in values]
    assert evaluate(spark, content.decoded_text, raw_values) == list(
        map(reference, raw_values)
    )


@batch_settings
@given(string_batch_strategy("a", "7", "bc", "-", ".", ".", "A", "\n", "x" * 31))
def test_domain_validation_matches_reference(spark, values):
    def reference(domain: str) -> bool:
        labels = domain.split(".")
        labels_valid = all(
            re.fullmatch("[a-z0-9-]{1,63}", label) and label.strip("-") == label
            for label in labels
        )
        return labels_valid and len(labels) > 1 and len(labels[-1]) > 1

    values = [*values, "a." * 100_000 + "example"]
    assert evaluate(spark, urls.is_valid_domain, values) == list(map(reference, values))


@batch_settings
@given(
    string_batch_strategy(
        "\n    const-string v0, ", "const-string", '"', '"', "a", "\n", "\u2028", "\\"
    )
)
def test_string_constants_match_reference(spark, values):
    def reference(text: str) -> list[str]:
        lines = [
            line
            for line in text.split("\n")
            if "const-string" in line and line.count('"') > 1
        ]
        return [line[line.index('"') + 1 : line.rindex('"')] for line in lines]

    assert evaluate(spark, smali.string_constants, values) == list(
        map(reference, values)
    )


def test_parent_class_uses_first_full_line_match(spark):
    cases = {
        ".class La;\n.super La/B$1;\n.super Lc;": "a.B$1",
        " .super La;\n.super Lb; \n.super Lc;": "c",
        "x\u2028.super La;\u0085": None,
        ".super La\nb;": None,
    }
    assert_expected_outputs(spark, smali.parent_class, cases)


@pytest.mark.parametrize(
    "patterns",
    [[], ["*"], ["a.b"], ["a*", "a.b"], ["?.?"], ["a_*"], ["%"], ["*\\*"], ["A*"]],
)
def test_glob_matching_agrees_with_fnmatch(spark, patterns):
    names = ["a.b", "aXb", "a_b", "a", "%", "a\\b", "😀.b", "a\n"]
    expected = [
        any(fnmatch.fnmatchcase(name, pattern) for pattern in patterns)
        for name in names
    ]
    assert (
        evaluate(spark, lambda name: matches_any_glob(name, patterns), names)
        == expected
    )


def test_glob_matching_avoids_catastrophic_backtracking(spark):
    pathological_patterns = ["*?" * 40 + "#", "*a" * 40 + "*b?"]
    assert evaluate(
        spark,
        lambda name: matches_any_glob(name, pathological_patterns),
        ["a" * 200, "a" * 200 + "bc"],
    ) == [False, True]


@settings(deadline=None)
@given(st.lists(st.text("ab*?", max_size=12), max_size=400), st.text("ab", max_size=12))
def test_pushdown_patterns_have_no_false_negatives(patterns, name):
    extra_patterns = [
        f"b{i:09b}*".replace("0", "a").replace("1", "b") for i in range(0, 512, 2)
    ]
    for input_patterns in (patterns, patterns + extra_patterns):
        pushdown_patterns = get_pushdown_patterns(input_patterns)
        assert sum("*" in pattern for pattern in pushdown_patterns) <= 100
        if any(fnmatch.fnmatchcase(name, pattern) for pattern in input_patterns):
            assert any(
                fnmatch.fnmatchcase(name, pattern) for pattern in pushdown_patterns
            )


def test_parses_version_name(spark):
    cases = {
        "1.10": "1.10",
        "1.0 β # comment": "1.0 β",
        "a#b  ": "a#b",
        "'it''s # kept'": "it's # kept",
        "''": "",
        "'null'": "null",
        r'"a\"b\\x41\x41\u03b2"': 'a"b\\x41Aβ',
        r'"\U0001F600"': "😀",
        '"no\\\n    space\\\n    \\ here"': "nospace here",
        "null": None,
        "~": None,
        "": None,
        "'cut": None,
        "a long\n    name\n  other: 1": "a long name",
        r'"1.0\_b\L\N\e"': "1.0\xa0b\u2028\x85\x1b",
        r'"\q"': None,
        "|-\n    1.0\n": "1.0",
        ">\n    1.0\n    beta\n\n    two\n\nlast: 1": "1.0 beta\ntwo\n",
        "!!str 1.0": "1.0",
        "!!str null": "null",
        "'one\n\n    two'": "one\ntwo",
        "[1.0]": None,
        "a: b": None,
    }

    def parse_version_name(yaml_value):
        return version_info.version_name(
            version_info.version_scalars(concat(lit(yaml_prefix), yaml_value))
        )

    yaml_prefix = "other:\n  versionName: wrong\nversionInfo:\n!!tag\n  versionCode: 1\n\n  versionName: "
    assert_expected_outputs(spark, parse_version_name, cases)


def test_parses_version_code(spark):
    cases = {
        "versionInfo:\n  versionCode: '12'\n": 12,
        '\ufeffversionInfo:\n    versionCode: "-3"': -3,
        "versionInfo:\n  versionCode: 9223372036854775807": 2**63 - 1,
        "versionInfo:\n  versionCode: 9223372036854775808": None,
        "versionInfo: {versionName: 'a, b', versionCode: 7}\n": 7,
        "versionInfo:\n  versionCode: 1.0": None,
        "versionInfo:\n  versionCode: 0x10": None,
        "versionInfo:\n  versionName: 1\nother:\n  versionCode: 1": None,
        "outer:\n  versionInfo:\n    versionCode: 1": None,
        "versionInfo:\n  split:\n    versionCode: 1\n  versionCode: 7": 7,
        "a: [unclosed\nversionInfo:\n  versionCode: 7": None,
        "---\nlist:\n- a\n- b: &code 7\n  c: {}\n? long key\n: 1\nversionInfo:\n  versionCode: *code\n...\n": 7,
    }
    assert_expected_outputs(
        spark,
        lambda text: version_info.version_code(version_info.version_scalars(text)),
        cases,
    )


def test_parses_version_name_with_commas_and_colons_in_flow_mapping(spark):
    cases = {
        "versionInfo: {versionCode: '7', versionName: 'a, b: c'}": ["7", "a, b: c"],
        None: [None, None],
    }
    assert_expected_outputs(spark, version_info.version_scalars, cases)


def test_manifest_root_requires_well_formed_xml(spark):
    cases = {
        b"\xef\xbb\xbf<manifest package='a&#46;b'/>": (True, "a.b"),
        '<?xml version="1.0" encoding="utf-16"?><m package="a"/>'.encode("utf-16"): (
            True,
            "a",
        ),
        b'<manifest><child package="a"/></manifest>': (True, None),
        b'<manifest package="a"/>trailing': (False, None),
        b'<manifest package="a" unbound:name="b"/>': (False, None),
        b'<?xml version="1.0" encoding="unheard-of"?><m/>': (False, None),
        b"\3\0\x08\0": (False, None),
        b"": (False, None),
    }
    assert [
        tuple(root.values())
        for root in evaluate(spark, manifest.manifest_root, list(cases))
    ] == [*cases.values()]


def test_object_keys_requires_single_valid_json_object(spark):
    valid_inputs = ["{}", ' {"b": null, "a": {"c": [1]}, "b": 2}\n', '{"\\u00e9": ""}']
    invalid_inputs = [None, "", "null", "[{}]", "{} x", "{},{}", "{}]", "{},{}]"]
    invalid_inputs += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": "\n"}']
    expected = {
        text: sorted(json.loads(text)) for text in valid_inputs
    } | dict.fromkeys(invalid_inputs)
    assert_expected_outputs(spark, json_values.object_keys, expected)


def test_duplicate_json_keys_resolve_to_last_value(spark):
    cases = {
        '{"a": "x", "a": "y"}': "y",
        '{"a": "x", "a": 1}': None,
        '{"A": "x"}': None,
    }
    assert_expected_outputs(
        spark, lambda text: json_values.extract_string_field(text, "a"), cases
    )


def test_utc_date_ignores_session_time_zone(spark):
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        assert_expected_outputs(
            spark,
            utc_date,
            {at(microseconds=-1): date(2023, 12, 31), at(hours=23): date(2024, 1, 1)},
        )
