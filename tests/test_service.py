"""Test individual service requests and the response envelopes and directories written by the queue jobs."""

import json

import pytest

from apklake.plans import service as plans
from apklake.plans.definitions import load_plan_sql
from apklake.service.conversions import run_conversion_requests
from apklake.session import get_checkpoint_dir
from apklake.sources.corpus_store import CorpusStore
from apklake.sources.filesystem import Folder
from apklake.sources.tables import TableReader
from tests.support.build import (
    make_analysis_request_row,
    make_decoded_file_rows,
    make_archive_row,
    make_release_rows,
    make_request_row,
    sha256,
    make_decoded_tree,
    write_tables,
    make_zip,
)
from tests.support.results import assert_same_rows, read_json_lines, table
from tests.support.shuffles import executed


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "apps", [["com.one", "org.t?o"], ["*"], ["*.one", "*?" * 30 + "#"]]
)
def test_app_filter_is_pushed_down_without_shuffling_text_or_app_lists(
    spark, tmp_path, apps
):
    search_tasks = ("task_text_search", "task_code_scan")
    data_dir = write_tables(
        tmp_path / "tables",
        corpus_files=[
            row
            for app in ("com.one", "org.two", "x" * 90)
            for row in make_release_rows(app, 1, {"/a.smali": "x"})
        ],
        service_tasks=[
            make_analysis_request_row(
                task, task, search_terms=["x"], app_parquet_basenames=apps
            )
            for task in search_tasks
        ],
    )
    with executed(spark) as queries:
        totals = {
            row.total for row in plans.run_analysis_requests(spark, data_dir).collect()
        }
    assert totals == {{"com.one": 2, "*": 3, "*.one": 1}[apps[0]]}
    scans = [
        scan
        for scan in queries.steps("Scan parquet")
        if "apk_sha256" in scan or "app_id" in scan
    ]
    assert len(scans) == 2 and all("content_text" in scan for scan in scans), scans
    assert queries.shuffles_of("app_id") and not queries.shuffles_of("content_text")
    if apps[0] == "com.one":
        assert all(
            "Or(EqualTo(app_id,com.one),StringStartsWith(app_id,org.t))" in scan
            for scan in scans
        )


def test_large_app_is_not_materialized_once_per_request(spark, tmp_path):
    long_line = "x" * 600_000
    small_app_lines = {"com.a": "x a", "com.z": "x z"}
    limits = [0, 2, 3, 4, 500] * 4
    releases = [
        ("com.a", 0),
        *(("com.hot", version_code) for version_code in range(4)),
        ("com.z", 0),
    ]
    request_args = [
        {"limit": limit, "app_parquet_basenames": ["com.*", f"org.n{i}"]}
        for i, limit in enumerate(limits)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        corpus_files=[
            row
            for app, version_code in releases
            for row in make_release_rows(
                app, version_code, {"/a.smali": small_app_lines.get(app, long_line)}
            )
        ],
        service_tasks=[
            make_analysis_request_row(
                str(i), "task_code_scan", search_terms=["x"], **kwargs
            )
            for i, kwargs in enumerate(request_args)
        ],
    )
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    envelopes_dir = Folder(spark, str(tmp_path / "envelopes"))
    size_before = checkpoint_dir.size()
    plans.run_analysis_requests(spark, data_dir, str(tmp_path))
    assert checkpoint_dir.size() - size_before + envelopes_dir.size() < 16 * len(
        long_line
    )

    expected_records = [
        (app, version_code, [small_app_lines.get(app, long_line)])
        for app, version_code in releases
    ]
    envelopes_df = spark.read.json(envelopes_dir.uri, mode="FAILFAST")
    assert_same_rows(
        envelopes_df.selectExpr(
            "task_id",
            "transform(records, each -> (each.app_id, each.version_code, each.lines))",
        ),
        [(str(i), expected_records[: limit or None]) for i, limit in enumerate(limits)],
    )


def test_only_requested_packages_are_converted_and_every_request_gets_a_receipt(
    spark, tmp_path
):
    packages = {
        name: make_zip({"classes.dex": name})
        for name in ("new", "stored", "bad", "raw", "unasked")
    }
    packages["copy"] = packages["new"]
    decoded_trees = {
        "new": make_decoded_tree("com.new", 2),
        "stored": make_decoded_tree("com.old", 1),
        "bad": {"/a": "a"},
        "unasked": make_decoded_tree("com.no", 1),
    }

    def make_conversion_request(
        task_id: str, filename: str | None, priority: int | None = None
    ) -> dict:
        return make_request_row(
            task_id,
            "convert_and_move_apk",
            {"apk_filename": filename},
            priority=priority,
        )

    requests = [
        make_conversion_request("a", "new", 5),
        make_conversion_request("b", "copy"),
        make_conversion_request("c", "copy"),
        make_conversion_request("d", None),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        service_tasks=[
            *requests,
            *(
                make_conversion_request(name, name)
                for name in ("stored", "bad", "raw", "absent")
            ),
        ]
        * 2,
        package_files=[
            make_archive_row(f"/srv/buffer/{name}", content)
            for name, content in packages.items()
        ],
        decoded_files=[
            row
            for name, files in decoded_trees.items()
            for row in make_decoded_file_rows(f"/w/{sha256(packages[name])}", files)
        ],
        corpus_files=make_release_rows(
            "com.old", 1, {"/a.txt": "a"}, sha=sha256(packages["stored"])
        ),
    )
    receipts_df = plans.run_conversion_requests(spark, data_dir, str(tmp_path))
    assert_same_rows(
        receipts_df.selectExpr(
            "task_id",
            "status",
            "app_id",
            "signature_verified",
            "stored_rows",
            "error_text > ''",
        ),
        [
            ("b", "stored", "com.new", False, 2, None),
            ("a", "duplicate", "com.new", False, 0, True),
            ("c", "repeat", None, None, 0, True),
            ("d", "bad_request", None, None, 0, True),
            ("stored", "duplicate", "com.old", False, 0, True),
            ("bad", "invalid", None, False, 0, True),
            ("raw", "not_decoded", None, False, 0, True),
            ("absent", "missing_file", None, None, 0, True),
        ],
    )
    assert_same_rows(receipts_df, read_json_lines(tmp_path / "receipts"))
    assert [path.read_bytes() for path in (tmp_path / "archive").iterdir()] == [
        packages["new"]
    ]

    tables = TableReader(spark, data_dir)
    store = CorpusStore(spark, str(tmp_path / "corpus"))
    input_dfs = tables.service_tasks, tables.package_files, tables.decoded_files
    rerun_receipts_df = run_conversion_requests(
        *input_dfs, store, plans.BUFFER_FOLDER, str(tmp_path / "archive")
    )
    assert rerun_receipts_df.where("status = 'stored' OR stored_rows > 0").isEmpty()
    assert_same_rows(
        store.read().select("app_id"), [("com.old",), ("com.new",), ("com.new",)]
    )


def test_requests_are_partitioned_by_action_or_quarantined(
    spark, awkward_dir, tmp_path
):
    validated_df = plans.validate_requests(spark, awkward_dir, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted_df.select(validated_df.columns),
        validated_df.where("status = 'accepted'"),
    )
    assert_same_rows(
        quarantined_df.select(validated_df.columns),
        validated_df.where("status != 'accepted'"),
    )
    assert (tmp_path / "accepted/action_name=retrieve_apk").is_dir()
    assert (
        quarantined_df.where("task_id = 'cut'").first().arguments_json
        == '{"appid": "com.acme.app"'
    )
