"""Tests for corpus ingestion: append, repair, conversion, compaction, migration and reconciliation."""

from collections import Counter

import pytest

from apklake.ingest import loading
from apklake.ingest.packages import convert_packages
from apklake.ingest.trees import DecodedTrees, ZippedTrees
from apklake.operators import archives
from apklake.plans import ingest as plans
from apklake.signing.digests import audit_digests
from apklake.sources.app_folders import write_app_folders
from apklake.sources.corpus_store import CorpusStore
from apklake.sources.filesystem import Folder
from apklake.sources.folders import list_decoded_trees, write_files
from apklake.sources.tables import TableReader
from tests.support import models
from tests.support.build import (
    make_decoded_file_rows,
    make_dataframe,
    make_archive_row,
    make_release_rows,
    sha256,
    make_decoded_tree,
    write_tables,
    make_zip,
)
from tests.support.results import assert_same_rows, read_json_lines, query_rows, table
from tests.support.shuffles import executed

TREE = make_decoded_tree("com.one", 1, files={"/icon.png": b"png"})
TREE_ROWS = make_release_rows("com.one", 1, TREE, sha="hash")


@pytest.fixture
def store(spark, tmp_path) -> CorpusStore:
    return CorpusStore(spark, str(tmp_path / "store"))


@pytest.fixture
def trees(spark) -> DecodedTrees:
    return DecodedTrees(
        make_dataframe(
            spark,
            "decoded_files",
            make_decoded_file_rows("/w/hash", TREE)
            + make_decoded_file_rows("/w/bad", {"/x": "x"}),
        )
    )


def count_statuses(report_df, column: str = "status") -> Counter:
    return Counter(row[column] for row in report_df.collect())


def test_append_is_idempotent(trees, store):
    assert count_statuses(loading.append_trees(trees, store)) == {
        "new": 1,
        "invalid": 1,
    }
    files_before = store.read().inputFiles()
    assert count_statuses(loading.append_trees(trees, store)) == {
        "duplicate": 1,
        "invalid": 1,
    }
    assert sorted(store.read().inputFiles()) == sorted(files_before)
    assert_same_rows(store.read(), TREE_ROWS)


def test_strict_append_writes_nothing_if_any_tree_is_rejected(trees, store):
    with pytest.raises(loading.RejectedTreeError, match="no_manifest"):
        loading.append_trees(trees, store, strict=True)
    assert not store.exists()


def test_duplicate_zipped_tree_yields_same_rows_as_decoded_tree(spark, store):
    skipped_members = [("icon.png", b"hidden"), ("a/../b", b"x"), ("dir/", b"")]
    archive = make_archive_row(
        "/landing/hash.zip", make_zip([*skipped_members, *TREE.items()])
    )
    loading.append_trees(
        ZippedTrees(make_dataframe(spark, "tree_archives", [archive] * 2)), store
    )
    assert_same_rows(store.read(), TREE_ROWS)


@pytest.mark.parametrize(
    "damaged",
    [
        pytest.param(TREE_ROWS[:1], id="half written"),
        pytest.param(TREE_ROWS + TREE_ROWS[:1], id="a row repeated"),
        pytest.param(
            TREE_ROWS[:2] + [TREE_ROWS[2] | {"content_blob": b"p"}], id="a blob cut"
        ),
        pytest.param(
            TREE_ROWS + [TREE_ROWS[2] | {"relative_path": "/stray.png"}],
            id="a row too many",
        ),
    ],
)
def test_resume_repairs_corrupt_release(spark, trees, store, damaged):
    other_release_rows = make_release_rows("com.one", 2, {"/a.txt": "a"}) * 2
    store.append(make_dataframe(spark, "corpus_files", damaged + other_release_rows))
    assert count_statuses(loading.resume_ingest(trees, store), "state") == {
        "repaired": 1
    }
    assert_same_rows(store.read(), TREE_ROWS + other_release_rows)


def test_resume_recovers_from_second_interruption(spark, trees, store, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    store.append(make_dataframe(spark, "corpus_files", TREE_ROWS[:1]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_as", raise_interrupted)
        loading.resume_ingest(trees, store)
    assert_same_rows(store.read(), TREE_ROWS[:1])
    assert_same_rows(
        loading.resume_ingest(trees, store), [("com.one", "hash", "repaired", 1, 2, 3)]
    )
    assert_same_rows(
        loading.resume_ingest(trees, store), [("com.one", "hash", "complete", 3, 0, 3)]
    )


def test_migration_deduplicates_and_is_idempotent(spark, store, tmp_path):
    write_app_folders(
        make_dataframe(spark, "corpus_files", TREE_ROWS + TREE_ROWS[2:]),
        str(tmp_path / "old"),
    )
    with executed(spark) as queries:
        loading.migrate_app_folders(
            str(tmp_path / "old"), CorpusStore(spark, str(tmp_path / "first"))
        )
    assert queries.shuffles_of("content_blob") == 1
    for _ in range(2):
        report_df = loading.migrate_app_folders(str(tmp_path / "old"), store)
        assert_same_rows(
            report_df.where("content_mode = 'blob'"), [("com.one", "blob", 2, 1, 1, 3)]
        )
        assert_same_rows(store.read(), TREE_ROWS)


def test_conversion_writes_receipts_archive_and_corpus(spark, data_dir, tmp_path):
    receipts_df = plans.convert_packages(spark, data_dir, str(tmp_path))
    expected_receipts_sql = """
        SELECT file_path, apk_sha256,
               CASE WHEN trees IS NULL THEN 'not_decoded'
                    WHEN app_id IS NULL THEN 'invalid'
                    WHEN has_code IS NOT NULL THEN 'duplicate'
                    WHEN row_number() OVER (PARTITION BY apk_sha256 ORDER BY landed_at, file_path) > 1 THEN 'duplicate'
                    ELSE 'stored'
               END AS status,
               app_id, valid.version_code, version_name,
               if(status = 'stored', app_id || '-' || valid.version_code || '-' || apk_sha256[:12] || '.apk', NULL)
        FROM (SELECT *, sha256(content) AS apk_sha256 FROM package_files)
        LEFT JOIN (SELECT DISTINCT ON (apk_sha256) * FROM identities WHERE problem IS NULL ORDER BY tree_root) AS valid
            USING (apk_sha256)
        LEFT JOIN (SELECT apk_sha256, count(*) AS trees FROM identities GROUP BY ALL) USING (apk_sha256)
        LEFT JOIN all_releases USING (app_id, apk_sha256)"""
    assert_same_rows(
        receipts_df.select(receipts_df.columns[:7]),
        query_rows(data_dir, expected_receipts_sql),
    )
    assert_same_rows(receipts_df, read_json_lines(tmp_path / "receipts"))

    content_by_path = {
        row["file_path"]: row["content"] for row in table(data_dir, "package_files")
    }
    for receipt in receipts_df.collect():
        assert (
            receipt.digests_ok
            == models.reference_digest_audit(content_by_path[receipt.file_path])[-1]
        )
        assert receipt.signature_verified == (
            models.reference_signature_verdict(
                content_by_path[receipt.file_path], tmp_path
            )
            == "verified"
        )
        assert receipt.signed_by_certificate or not receipt.signature_verified
    stored_receipts = receipts_df.where("status = 'stored'").collect()
    archived_files = {
        path.name: path.read_bytes() for path in (tmp_path / "archive").iterdir()
    }
    assert archived_files == {
        receipt.archive_name: content_by_path[receipt.file_path]
        for receipt in stored_receipts
    }
    assert (
        not spark.read.parquet(stored_receipts[0].dataset_path)
        .where(f"apk_sha256 = '{stored_receipts[0].apk_sha256}'")
        .isEmpty()
    )

    tables = TableReader(spark, data_dir)
    store = CorpusStore(spark, str(tmp_path / "corpus"))
    stored_hashes = [receipt.apk_sha256 for receipt in stored_receipts]
    rerun_df = convert_packages(
        tables.package_files,
        DecodedTrees(tables.decoded_files),
        store,
        str(tmp_path / "archive"),
    )
    assert "stored" not in count_statuses(rerun_df)
    expected_corpus_sql = (
        f"FROM corpus_files UNION ALL FROM ingested WHERE apk_sha256 IN {stored_hashes}"
    )
    assert_same_rows(store.read(), query_rows(data_dir, expected_corpus_sql))


def test_unpacked_archive_members_match_reference(spark, data_dir, tmp_path):
    expected = []
    for origin, table_name in {
        "package": "package_files",
        "tree": "tree_archives",
    }.items():
        for archive in table(data_dir, table_name):
            members = models.members(archive["content"])
            member_rows = [
                (member_no, True, name, len(content), sha256(content))
                for member_no, name, content in members or []
            ]
            unreadable_rows = [(0, False, None, None, None)] if members is None else []
            expected += [
                (origin, archive["file_path"], *row)
                for row in member_rows + unreadable_rows
            ]
    assert_same_rows(plans.unpack_archives(spark, data_dir, str(tmp_path)), expected)
    assert "content" in spark.read.parquet(str(tmp_path / "members")).columns


def test_archive_exceeding_buffer_is_validated_before_emitting_members(
    spark, monkeypatch
):
    monkeypatch.setattr(archives, "BUFFER_BYTES", 10)
    valid_zip = make_zip({"zeros": bytes(40_000_000), "last": b"end"})
    # Corrupt the archive by zeroing the last member's CRC-32.
    corrupt_zip = (
        valid_zip[: valid_zip.rindex(b"PK\1\2") + 16]
        + bytes(4)
        + valid_zip[valid_zip.rindex(b"PK\1\2") + 20 :]
    )
    members_df = archives.build_member_table(
        make_dataframe(
            spark,
            "package_files",
            [
                make_archive_row("sound", valid_zip),
                make_archive_row("damaged", corrupt_zip),
            ],
        )
    )
    expected = [("sound", 40_000_000), ("sound", 3), ("damaged", None)]
    assert_same_rows(members_df.select("file_path", "size_bytes"), expected)


def test_oversized_member_is_stored_in_chunks(spark, store, monkeypatch):
    monkeypatch.setattr(archives, "WHOLE_BYTES", 500)
    monkeypatch.setattr(archives, "PART_BYTES", 300)
    payload = bytes(range(256)) * 3
    archives_df = make_dataframe(
        spark,
        "tree_archives",
        [
            make_archive_row(
                "/landing/hash.zip", make_zip({**TREE, "/huge.txt": payload})
            )
        ],
    )
    member_rows = (
        archives.build_member_table(archives_df)
        .where("member_name = 'huge.txt'")
        .orderBy("part_no")
        .collect()
    )
    assert {
        (row.readable, row.size_bytes, row.member_sha256) for row in member_rows
    } == {(True, 768, sha256(payload))}
    assert [row.content for row in member_rows] == [
        None,
        payload[:300],
        payload[300:600],
        payload[600:],
    ]
    assert (
        audit_digests(archives_df).first().undeclared
        == archives.build_member_table(archives_df).where("part_no = 0").count()
        == 4
    )

    assert count_statuses(loading.append_trees(ZippedTrees(archives_df), store)) == {
        "new": 1
    }
    (file_row,) = make_release_rows("com.one", 1, {"/huge.txt": payload}, sha="hash")
    assert_same_rows(store.read(), [*TREE_ROWS, file_row | {"content_blob": None}])
    assert (
        b"".join(
            row.content_blob
            for row in store.read(modes=["part"]).orderBy("filename").collect()
        )
        == payload
    )


def test_job_fails_if_archive_becomes_unreadable_after_validation(spark):
    archive_dfs = (
        make_dataframe(
            spark, "tree_archives", [make_archive_row("h.zip", make_zip(TREE)[:end])]
        )
        for end in (None, -9)
    )
    valid_trees, truncated_trees = map(ZippedTrees, archive_dfs)
    with pytest.raises(Exception, match="changed while it was ingested"):
        truncated_trees.corpus_rows(valid_trees.identities()).collect()


def test_zip_files_are_not_shuffled(spark, store):
    with executed(spark) as queries:
        loading.append_trees(
            ZippedTrees(
                make_dataframe(
                    spark,
                    "tree_archives",
                    [make_archive_row("hash.zip", make_zip(TREE))],
                )
            ),
            store,
        )
    assert (queries.shuffles_of("content"), queries.shuffles_of("content_blob")) == (
        0,
        1,
    )


def test_remaining_files_of_rejected_tree_are_not_read(spark, store, tmp_path):
    rows = make_decoded_file_rows("/hash", TREE) + make_decoded_file_rows(
        "/bad", {"/gone.txt": "x"}
    )
    write_files(
        make_dataframe(spark, "decoded_files", rows).select("file_path", "content"),
        str(tmp_path),
    )
    files_df = list_decoded_trees(
        spark, [str(tmp_path / "hash"), str(tmp_path / "bad")]
    )
    (tmp_path / "bad/gone.txt").unlink()
    assert count_statuses(loading.append_trees(DecodedTrees(files_df), store)) == {
        "new": 1,
        "invalid": 1,
    }
    assert_same_rows(store.read(), TREE_ROWS)


def test_compaction_reports_reclaimed_space_and_preserves_source_store(
    spark, trees, store, tmp_path
):
    other_app_rows = make_release_rows("org.two", 1, {"/a.txt": "é"}) * 2
    for rows in (
        make_release_rows("com.one", 5, {"/a.txt": "old", "/b.png": b"blob"}),
        other_app_rows[:1],
        other_app_rows[1:],
    ):
        store.append(make_dataframe(spark, "corpus_files", rows))
    loading.overwrite_apps(trees, store)
    paths_before = sorted((tmp_path / "store").rglob("*"))
    target_store = CorpusStore(spark, str(tmp_path / "new"))
    report_df = loading.compact(store, target_store, str(tmp_path / "usage"))
    assert_same_rows(
        report_df,
        [
            ("com.one", 1, 3, sum(map(len, TREE.values())), 2, 7),
            ("org.two", 1, 2, 4, 0, 0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(target_store.path).select(*TREE_ROWS[0]),
        TREE_ROWS + other_app_rows,
    )
    assert sorted((tmp_path / "store").rglob("*")) == paths_before
    (usage,) = read_json_lines(tmp_path / "usage")
    assert (usage["old"]["data_files"], usage["new"]["data_files"]) == (4, 3)
    assert usage["new"]["bytes"] < usage["old"]["bytes"]


def test_reconciliation_reports_furthest_pipeline_stage_per_package(spark, tmp_path):
    apk_bytes = make_zip({"classes.dex": b"dex"})
    stored_files_by_sha = {
        "whole": TREE,
        "half": {"/icon.png": b"png"},
        "alone": {"/a": "a"},
    }
    download_rows = [
        (1, "z.log", "lost"),
        *[(2, "a.log", "lost")] * 2,
        (3, "a.log", "whole"),
        (4, "a.log", None),
    ]
    data_dir = write_tables(
        tmp_path,
        corpus_files=[
            row
            for sha, files in stored_files_by_sha.items()
            for row in make_release_rows("com.stored", 1, files, sha=sha) * 2
        ],
        decoded_files=[
            *make_decoded_file_rows("/1/whole", TREE),
            *make_decoded_file_rows("/2/whole", {"/stray": "x"}),
            *make_decoded_file_rows("/1/waits", TREE),
        ],
        tree_archives=[
            make_archive_row("/l/half.zip", make_zip(TREE)),
            make_archive_row("/l/cut.zip", make_zip(TREE)[:-9]),
        ],
        package_files=[
            make_archive_row("/b/a", apk_bytes),
            make_archive_row("/b/copy", apk_bytes),
            make_archive_row("/b/empty", b""),
        ],
        download_records=[
            dict(zip(("record_id", "app_id", "apk_sha256"), row))
            for row in download_rows
        ],
    )
    assert_same_rows(
        plans.reconcile_packages(spark, data_dir),
        [
            ("whole", "com.stored", "stored", 1, 0, 2, 1, 3),
            ("half", "com.stored", "partly_stored", 0, 0, 1, 1, 1),
            ("alone", "com.stored", "stored", 0, 0, 0, 0, 1),
            ("waits", "com.one", "awaits_ingest", 0, 0, 1, 1, 0),
            ("cut", None, "bad_tree", 0, 0, 1, 0, 0),
            (sha256(apk_bytes), None, "awaits_decoding", 0, 2, 0, 0, 0),
            (sha256(b""), None, "bad_package", 0, 1, 0, 0, 0),
            ("lost", "a.log", "lost", 2, 0, 0, 0, 0),
        ],
    )
