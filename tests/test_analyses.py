"""Tests for the options and physical plans of the six analyses."""

import pytest

from apklake import analyses
from apklake.analyses.inventory import summarize_matching_rows
from apklake.analyses.search import search_with_context
from apklake.functions import aggregates
from apklake.operators.filters import filter_by_extension
from apklake.plans import analyses as plans
from tests.support.build import constant, make_dataframe, make_release_rows
from tests.support.results import assert_same_rows


@pytest.fixture(scope="module")
def corpus(spark):
    files = {
        "/smali/com/acme/A.smali": "Alpha\nbeta",
        "/res/a.XML": "Alpha ΟΔΟΣ İ",
        "/b.png": b"alpha beta",
    }
    return make_dataframe(
        spark,
        "corpus_files",
        make_release_rows("com.acme", 1, files)
        + make_release_rows("org.other", 1, {"/c.txt": "alpha"}),
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"terms": ["alpha", "BETA"]}, ["/smali/com/acme/A.smali"]),
        ({"terms": ["alpha", "beta"], "case_sensitive": True}, []),
        (
            {"terms": ["Alpha"], "extensions": ["xml"], "case_sensitive": True},
            ["/res/a.XML"],
        ),
        ({"terms": ["alpha"], "path_fragment": "RES/A"}, ["/res/a.XML"]),
        (
            {
                "terms": ["alpha"],
                "apps": ["org.*", "absent"],
                "extensions": [],
                "path_fragment": "",
            },
            ["/c.txt"],
        ),
        ({"terms": ["οδος i\u0307"]}, ["/res/a.XML"]),
        ({"terms": ["a.*"]}, []),
        ({"terms": []}, []),
        ({"terms": None}, []),
    ],
)
def test_text_search(corpus, options, expected):
    assert [
        path
        for row in analyses.text_search(corpus, **options).collect()
        for path in row.paths
    ] == expected


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"terms": ["alpha", "beta"]}, []),
        ({"terms": ["a"], "package": "COM.acme"}, ["Alpha", "beta"]),
        ({"terms": ["a"], "package": "COM.acme", "case_sensitive": True}, []),
        ({"terms": []}, []),
    ],
)
def test_code_scan(corpus, options, expected):
    assert [
        line
        for row in analyses.code_scan(corpus, **options).collect()
        for line in row.lines
    ] == expected


def test_extension_filter_supports_case_sensitive_matching(corpus):
    assert filter_by_extension(corpus, ["xml", "png"], case_sensitive=True).count() == 1


def test_summary_accepts_custom_predicate_and_aggregates(corpus):
    summary_df = summarize_matching_rows(
        corpus,
        "length(content_text) > 5",
        aggregates.row_count("n"),
        aggregates.collect_class_set(),
    )
    assert_same_rows(
        summary_df.select("app_id", "n", "classes"),
        [("com.acme", 2, ["a.XML", "com.acme.A"])],
    )


def test_finds_match_at_end_of_very_long_line(spark):
    line = constant("x " * 1_000_000 + "https://far.example/end")
    corpus_df = make_dataframe(
        spark,
        "corpus_files",
        make_release_rows("com.acme", 1, {"/smali/A.smali": f"first\n{line}"}),
    )
    assert analyses.url_extraction(corpus_df).first().urls == [
        "https://far.example/end"
    ]
    assert search_with_context(corpus_df, ["FAR.example"]).first()[3:] == (
        2,
        line,
        ["first"],
        [],
        None,
    )


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", analyses.__all__)
def test_analysis_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_dir, capsys, name
):
    plan = get_physical_plan(getattr(plans, name)(spark, sample_dir), capsys)
    assert plan.count("corpus_files.parquet") == plan.count("hashpartitioning") == 1
    assert "EqualTo(content_mode,text)" in plan
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "NestedLoop", "Cartesian", "content_blob")
        if keyword in plan
    ]


def test_tracker_class_scan_prunes_content_column(spark, sample_dir, capsys):
    assert "content_text" not in get_physical_plan(
        plans.tracker_class_scan(spark, sample_dir), capsys
    )
