"""Test studies on a small set of releases against hand-computed expected rows."""

import math
from datetime import date

import pytest

from apklake.plans.catalog import discover_plans
from tests.support.build import (
    at,
    make_invoke_instruction,
    constant,
    manifest,
    make_release_rows,
    make_smali_class,
    make_tracker_rows,
    write_tables,
)
from tests.support.results import assert_same_rows
from tests.support.shuffles import executed

CAMERA, INTERNET, PHONE = (
    f"android.permission.{name}" for name in ("CAMERA", "INTERNET", "READ_PHONE_STATE")
)
MAIN = "/smali/com/shop/Main.smali"
AD_LIBRARY = make_smali_class(
    "com.ads.Banner", make_invoke_instruction("android.Phone", "getDeviceId")
)
API_URL_INSTRUCTION = constant("https://api.shop.test/v1")
EDGE_CASE_URL_INSTRUCTIONS = [
    constant(url)
    for url in (
        "http://",
        "http://a.test",
        "http://a.test:80/",
        "http://A.test/",
        "http://a/",
    )
]


def make_shop_release(
    version_code: int,
    permissions: list[str],
    *instructions: str,
    more: dict | None = None,
) -> list[dict]:
    files = {
        "/AndroidManifest.xml": manifest("com.shop", *permissions),
        **make_smali_class("com.shop.Main", *instructions),
    }
    return make_release_rows(
        "com.shop",
        version_code,
        {**files, "/icon.png": b"png", **(more or {})},
        sha=f"shop{version_code}",
    )


def make_game_release(sha: str, files: dict) -> list[dict]:
    return make_release_rows(
        "com.game",
        1,
        {"/AndroidManifest.xml": manifest("com.game", INTERNET), **files},
        sha=sha,
    )


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    """Write a corpus where com.shop removes and re-adds its ad library, com.game has two APKs for one version, and org.notes has no code."""
    edge_case_class = make_smali_class(
        "com.game.Main",
        *EDGE_CASE_URL_INSTRUCTIONS,
        make_invoke_instruction("android.Accounts", "getAccounts"),
    )
    (blob_row,) = make_release_rows("com.game", 1, {"/icon.png": b"png"}, sha="gameB")
    download_day_by_sha = {"shop1": 0, "gameB": 10, "shop2": 100, "shop3": 300}
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        corpus_files=[
            *make_shop_release(
                1, [INTERNET], API_URL_INSTRUCTION, "nop", "nop", more=AD_LIBRARY
            )
            * 2,
            *make_shop_release(2, [INTERNET, CAMERA], "nop"),
            *make_shop_release(
                3, [CAMERA, PHONE], "nop", API_URL_INSTRUCTION, more=AD_LIBRARY
            ),
            *make_game_release("gameA", {**edge_case_class, "/level.txt": "1"}),
            *make_game_release("gameB", {**edge_case_class, "/level.txt": "2"}),
            blob_row | {"content_blob": b"p", "filename": "other.png"},
            *make_release_rows("org.notes", 1, {"/readme.txt": None}, sha="notes"),
        ],
        trackers=make_tracker_rows(
            ("Ads", ["ads.test"], ["com.ads."]), ("Late", [], ["com.ads.Ban"])
        ),
        permission_levels=[
            {"permission": name, "protection_level": level}
            for name, level in {
                CAMERA: "dangerous",
                PHONE: "dangerous",
                INTERNET: "normal",
            }.items()
        ],
        download_records=[
            {"record_id": day, "apk_sha256": sha, "created_at": at(days=day)}
            for sha, day in download_day_by_sha.items()
        ],
    )


EXPECTED = {
    "permission_changes": [
        ("com.shop", 2, "shop2", "shop1", CAMERA, "dangerous", "added"),
        ("com.shop", 3, "shop3", "shop2", PHONE, "dangerous", "added"),
        ("com.shop", 3, "shop3", "shop2", INTERNET, "normal", "removed"),
    ],
    "tracker_changes": [
        ("com.shop", 2, "shop2", "shop1", "Ads", "dropped"),
        ("com.shop", 3, "shop3", "shop2", "Ads", "returned"),
    ],
    "domain_lifespans": [
        ("com.shop", "api.shop.test", 1, 1, 1, 1, False),
        ("com.shop", "api.shop.test", 2, 3, 3, 1, True),
    ],
    "release_file_diff": [
        ("com.shop", 2, "shop2", "shop1", 0, 1, 2, 1),
        ("com.shop", 3, "shop3", "shop2", 1, 0, 2, 1),
        ("com.game", 1, "gameB", "gameA", 1, 0, 1, 2),
    ],
    "code_line_diff": [
        (
            "com.shop",
            "shop2",
            "shop1",
            MAIN,
            [],
            [f"    {API_URL_INSTRUCTION}", "    nop"],
        ),
        ("com.shop", "shop3", "shop2", MAIN, [f"    {API_URL_INSTRUCTION}"], []),
    ],
    "tracker_adoption_by_quarter": [
        (date(2024, 1, 1), "Ads", 1, 2, 0.5),
        (date(2024, 10, 1), "Ads", 1, 2, 0.5),
    ],
    "tracker_rule_coverage": [
        ("class", "com.ads.", "Ads", 1, 2, 0, 1, "active"),
        ("class", "com.ads.Ban", "Late", 2, 0, 2, 0, "shadowed"),
        ("domain", "ads.test", "Ads", 1, 0, 0, 0, "unused"),
    ],
    "rejected_urls": [
        ("http://", "bare_scheme", 2, 2, 1),
        ("http://a.test", "no_domain", 2, 2, 1),
        ("http://a.test:80/", "user_or_port", 2, 2, 1),
        ("http://A.test/", "upper_case", 2, 2, 1),
        ("http://a/", "bad_domain", 2, 2, 1),
    ],
    "permission_outliers": [
        ("com.shop", "unknown", 2 * math.log(5 / 2), CAMERA),
        ("com.game", "unknown", math.log(5 / 2), INTERNET),
        ("org.notes", "unknown", 0.0, None),
    ],
    "tracker_permission_lift": [
        ("Ads", CAMERA, 1, 1.0, 0.0, None),
        ("Ads", PHONE, 1, 1.0, 0.0, None),
    ],
    "corpus_integrity_audit": [
        ("com.shop", "shop1", "repeated_rows", 4),
        ("com.game", "gameA", "no_blobs", 1),
        ("com.game", "gameB", "hash_mismatch", 1),
        ("com.game", "gameB", "wrong_name", 1),
        *(
            ("org.notes", "notes", problem, 1)
            for problem in ("no_manifest", "no_blobs", "wrong_content")
        ),
    ],
    "version_conflicts": [
        ("com.game", 1, ["gameA", "gameB"], ["/icon.png", "/level.txt"], 2)
    ],
    "permission_usage": [
        ("com.shop", "shop1", "network", True, 0, 0, 0, [], "unused"),
        ("com.shop", "shop1", "phone", False, 0, 1, 0, ["Ads"], "undeclared"),
        ("com.shop", "shop2", "network", True, 0, 0, 0, [], "unused"),
        ("com.shop", "shop3", "phone", True, 0, 1, 0, ["Ads"], "trackers_only"),
        *(
            ("com.game", sha, "network", True, 0, 0, 0, [], "unused")
            for sha in ("gameA", "gameB")
        ),
        *(
            ("com.game", sha, "accounts", False, 1, 0, 0, [], "undeclared")
            for sha in ("gameA", "gameB")
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, tiny_dir, name):
    assert_same_rows(discover_plans()[name](spark, tiny_dir), EXPECTED[name])


def test_footprint_of_empty_corpus_has_zero_totals(spark, tmp_path):
    footprint_df = discover_plans()["corpus_footprint"](spark, write_tables(tmp_path))
    assert_same_rows(footprint_df, [("all", None, None, 0, 0, 0, 0, 0, None)])


def test_manifest_components(spark, tmp_path):
    manifest_xml = """﻿<?xml version="1.0" encoding="latin-1"?><manifest><activity android:name="outside"/>
        <application android:permission="app.P"><!-- <service android:name="a.Comment"/> -->
          <activity android:name=".Maïn"><intent-filter><action android:name="b"/><action/></intent-filter>
            <intent-filter><action android:name="a"/><action android:name="b"/></intent-filter></activity>
          <meta-data><service android:name="too.Deep"/></meta-data>
          <service android:name="Sync" android:exported="True" android:permission=""><intent-filter/></service>
        </application>
        <application><receiver android:name="com.ads.Wake" android:exported="true"/><provider a:name="x"/></application>
        </manifest>"""
    manifest_by_sha = {"good": manifest_xml, "cut": manifest_xml[:-3], "null": None}
    data_dir = write_tables(
        tmp_path,
        corpus_files=[
            make_release_rows(
                "c.x", 1, {"/AndroidManifest.xml": manifest_by_sha[sha]}, sha=sha
            )[0]
            for sha in manifest_by_sha
        ]
        * 2,
        trackers=make_tracker_rows(("Ads", [], ["com.ads."])),
    )
    assert_same_rows(
        discover_plans()["manifest_components"](spark, data_dir),
        [
            ("c.x", "good", 1, "activity", "c.x.Maïn", ["a", "b"], True, "app.P", None),
            ("c.x", "good", 2, "service", "c.x.Sync", [], False, "", None),
            ("c.x", "good", 3, "receiver", "com.ads.Wake", [], True, None, "Ads"),
            ("c.x", "good", 4, "provider", None, [], False, None, None),
        ],
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("genre_classifier", ["content_text", "token"]),
        ("tracker_code_classifier", ["content_text"]),
        ("frequent_string_constants", ["content_text", "value", "string_value"]),
        ("library_rank", ["content_text"]),
        ("code_line_diff", ["line"]),
    ],
)
def test_large_columns_are_not_shuffled_without_broadcast_joins(
    spark, tiny_dir, name, staying
):
    with executed(spark) as queries:
        discover_plans()[name](spark, tiny_dir).collect()
    assert queries.shuffles_of("app_id") or queries.shuffles_of("apk_sha256")
    assert [column for column in staying if queries.shuffles_of(column)] == []
    assert not queries.steps("ShuffledHashJoin")
    if "content_text" in staying:
        assert not any("content_text" in step for step in queries.steps("Sort"))
