"""Test batch tables, the corpus store, directory readers and writers, and lookup files."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, md5

from apklake.schemas import CORPUS_SCHEMA
from apklake.sources import lookups
from apklake.sources.app_folders import read_app_folders, write_app_folders
from apklake.sources.batch_tables import BatchTable, KeyedTable
from apklake.sources.corpus_store import (
    CorpusStore,
    InvalidCorpusError,
    validate_tables,
)
from apklake.sources.filesystem import Folder
from apklake.sources.folders import read_decoded_trees, read_landed_files, write_files
from tests.support.build import (
    make_decoded_file_rows,
    make_dataframe,
    make_release_rows,
    sha256,
)
from tests.support.results import assert_same_rows, collect_records
from tests.support.shuffles import executed

FILES = {"/a.txt": "text", "/b.png": b"blob"}
ROWS = (
    make_release_rows("com.one", 1, FILES)
    + make_release_rows("com.one", 2, FILES, name=None)
    + make_release_rows("org.two", 1, FILES) * 2
)


def list_paths(folder: Path) -> list[Path]:
    return sorted(folder.rglob("*"))


@pytest.fixture
def store(spark, tmp_path) -> CorpusStore:
    populated_store = CorpusStore(spark, str(tmp_path / "store"))
    populated_store.append(make_dataframe(spark, "corpus_files", ROWS))
    return populated_store


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    spark.range(9).write.parquet(table.draft_folder())
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(spark.range(2), batch_id)
    assert (table.read().count(), table.read(before=1).count()) == (4, 2)


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    staging_dir = table.draft_folder()
    spark.range(9).write.parquet(staging_dir)
    table.append(spark.range(2), 0)
    with pytest.raises(FileExistsError):
        table.publish(staging_dir, 0)
    assert table.read().count() == 2


def test_keyed_table_reads_from_compacted_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, written int", ["id"])
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("written", lit(batch_id))
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert_same_rows(table.read(before=2), [(0, 0), (1, 1), (2, 1)])
    assert {Path(uri).parent.name for uri in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }
    for batch_id in (9, 15):
        table.upsert(spark.range(1).withColumn("written", lit(batch_id)), batch_id)
        assert_same_rows(
            table.read(), [(0, batch_id), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
        )


def test_key_lookup_scans_bounded_rows_as_table_grows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "hash string", ["hash"])
    scanned_row_counts = []
    lookup_keys_df = spark.range(1).select(md5(lit("7")).alias("hash"))
    for batch_id in range(16):
        ids_df = spark.range(
            batch_id * 30_000, (batch_id + 1) * 30_000, numPartitions=1
        )
        table.upsert(ids_df.select(md5(col("id").cast("string")).alias("hash")))
        if batch_id in (3, 15):
            with executed(spark) as queries:
                assert table.read_near(lookup_keys_df).count() == 1
            scanned_row_counts.append(queries.scanned_rows)
    assert 0 < max(scanned_row_counts) <= 20_000


def test_store_round_trip_preserves_schema_and_rows(store):
    assert store.read().schema == CORPUS_SCHEMA
    assert_same_rows(store.read(), ROWS)
    assert store.releases().count() == 3


@pytest.mark.parametrize("pattern", ["org.two", "org.*", "*.tw?"])
def test_read_prunes_partitions_by_app_and_content_mode(store, pattern):
    files = Path(store.path).glob("*/content_mode=*/*/*.parquet")
    pruned_files = [
        path
        for path in files
        if f"=text/app_shard=h{sha256('org.two')[0]}/" not in str(path)
    ]
    assert len(pruned_files) == 3
    for path in pruned_files:
        # Corrupt the file so that the read fails unless its partition is pruned.
        path.write_bytes(b"not parquet")
    assert_same_rows(store.read([pattern], ["text"]), [ROWS[4]] * 2)


def test_batches_can_have_different_shard_counts(spark, store):
    for shard_digits in (0, 3):
        df = make_dataframe(
            spark, "corpus_files", make_release_rows("org.two", 5 + shard_digits, FILES)
        )
        CorpusStore(spark, store.path, shard_digits).append(df)
    assert store.read(["org.two"]).count() == store.read(["o*"]).count() == 8
    assert (
        store.read_releases(store.releases().where("app_id = 'org.two'")).count() == 8
    )


@pytest.mark.parametrize(
    "columns", [["content_mode"], [], ["version_name", "relative_path"]]
)
def test_replace_apps_removes_old_rows_for_all_readers(spark, tmp_path, columns):
    CorpusStore(spark, str(tmp_path / "a store"), 0, columns).append(
        make_dataframe(spark, "corpus_files", ROWS)
    )
    store = CorpusStore(spark, str(tmp_path / "a store"))
    text_only_rows = make_release_rows("com.one", 2, {"/new 100%.txt": "new"})
    for _ in range(3):
        store.replace_apps(make_dataframe(spark, "corpus_files", text_only_rows))
    location = spark.range(1).select(store.location_of(lit("com.one"))).first()[0]
    for df in (
        store.read(),
        store.read(["?*"]),
        spark.read.schema(CORPUS_SCHEMA).parquet(store.path),
    ):
        assert_same_rows(df.select(*CORPUS_SCHEMA.names), text_only_rows + ROWS[4:])
    assert_same_rows(
        spark.read.parquet(location).where("app_id = 'com.one'").select("content_text"),
        [("new",)],
    )
    assert_same_rows(
        store.retirements().select("rows", "bytes"), [(2, 8), (2, 8), (1, 3), (1, 3)]
    )


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_replace_apps_is_atomic_when_interrupted_between_renames(
    spark, store, monkeypatch, renames
):
    text_only_rows = make_release_rows("com.one", 2, {"/new.txt": "new"})
    original_rename = Folder.publish_as
    completed_renames = []

    def rename_or_interrupt(folder, target):
        if len(completed_renames) == renames:
            raise InterruptedError
        completed_renames.append(original_rename(folder, target))

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Folder, "publish_as", rename_or_interrupt)
        store.replace_apps(make_dataframe(spark, "corpus_files", text_only_rows))
    expected = text_only_rows + ROWS[4:] if renames else ROWS
    assert_same_rows(store.read(), expected)
    store.append(make_dataframe(spark, "corpus_files", []))
    assert_same_rows(
        spark.read.parquet(store.path).select(*CORPUS_SCHEMA.names), expected
    )


def test_append_rejects_empty_string_partition_value(spark, tmp_path):
    store = CorpusStore(
        spark, str(tmp_path / "store"), partition_columns=["version_name"]
    )
    with pytest.raises(Exception, match="empty string"):
        store.append(
            make_dataframe(
                spark, "corpus_files", make_release_rows("com.one", 1, FILES, name="")
            )
        )
    assert not store.exists()


def test_replace_releases_preserves_other_releases_of_same_app(spark, store):
    replacement_rows = make_release_rows("com.one", 2, {"/new.txt": "new"})
    store.replace_releases(make_dataframe(spark, "corpus_files", replacement_rows))
    assert_same_rows(store.read(), ROWS[:2] + replacement_rows + ROWS[4:])


@pytest.mark.parametrize("dropped", ["file_sha256", "no column at all"])
def test_append_to_invalid_store_raises_without_writing(spark, tmp_path, dropped):
    df = make_dataframe(spark, "corpus_files", ROWS)
    df.drop(dropped).write.parquet(str(tmp_path / "table"))
    paths_before = list_paths(tmp_path)
    with pytest.raises(InvalidCorpusError):
        CorpusStore(spark, str(tmp_path / "table")).append(df)
    assert list_paths(tmp_path) == paths_before


def test_reading_missing_or_invalid_store_raises(spark, tmp_path):
    invalid_store = CorpusStore(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        invalid_store.read()
    make_dataframe(spark, "corpus_files", ROWS).write.parquet(invalid_store.path)
    with pytest.raises(InvalidCorpusError):
        invalid_store.read()


def test_column_name_validation_is_case_sensitive(spark, store, tmp_path):
    store.read().withColumnRenamed("app_id", "App_Id").write.parquet(
        str(tmp_path / "table")
    )
    report_df = validate_tables(
        spark, {"store": store.path, "table": str(tmp_path / "table")}
    )
    assert_same_rows(
        report_df,
        [("store", [], [], True, 8), ("table", ["app_id"], ["App_Id"], False, 8)],
    )


def test_app_folders_round_trip(spark, tmp_path):
    rows = (
        ROWS
        + make_release_rows("../outside", 1, FILES)
        + make_release_rows("_hidden", 1, FILES)
    )
    write_app_folders(
        make_dataframe(spark, "corpus_files", rows), str(tmp_path / "base")
    )
    assert [path.name for path in tmp_path.iterdir()] == ["base"]
    assert (tmp_path / "base/com.one/content_mode=blob").is_dir()
    assert_same_rows(read_app_folders(spark, str(tmp_path / "base")), rows)
    assert_same_rows(
        read_app_folders(spark, str(tmp_path / "base"), ["org.*"], ["blob"]),
        [ROWS[5]] * 2,
    )


def test_app_folders_with_inferred_types_are_read_with_declared_schema(spark, tmp_path):
    rows = make_release_rows(
        "com.one", 1, {"/a.txt": "a"}, name="1.5"
    ) + make_release_rows("com.one", 2, {"/b.png": b"b"}, name=None)
    for row in (rows[0] | {"version_name": 1.5}, rows[1]):
        pq.write_to_dataset(
            pa.Table.from_pylist([row]),
            tmp_path / "com.one",
            partition_cols=["content_mode"],
        )
    assert_same_rows(read_app_folders(spark, str(tmp_path)), rows)


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out of"):
        write_files(
            spark.createDataFrame([("../outside", b"")]), str(tmp_path / "inside")
        )
    assert not list_paths(tmp_path)


def test_folder_readers_include_hidden_empty_and_special_character_files(
    spark, tmp_path
):
    files = {
        "/.keep": b"x",
        "/_dir/empty.txt": b"",
        "/a b/100%20é.gz": b"not gzip",
        "/deep/er/x=1": b"\xff",
    }
    for name, content in files.items():
        path = Path(f"{tmp_path}{name}")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    assert_same_rows(
        read_decoded_trees(spark, [str(tmp_path), f"{tmp_path}/"]),
        make_decoded_file_rows(str(tmp_path), files),
    )
    landed_files = collect_records(read_landed_files(spark, f"file:{tmp_path}"))
    assert {
        row["file_path"].removeprefix(f"file:{tmp_path}"): row["content"]
        for row in landed_files
    } == files
    assert all(row["landed_at"] for row in landed_files)
    for root in (tmp_path / ".keep", tmp_path / "absent"):
        with pytest.raises(NotADirectoryError):
            read_decoded_trees(spark, [str(tmp_path), str(root)])


def test_reads_lookup_files(spark, tmp_path):
    entries = [
        {"name": name, "domain_names": ["a.b"], "source": "main"} for name in ("Z", "A")
    ]
    (tmp_path / "trackers.json").write_text(json.dumps(entries, indent=2))
    (tmp_path / "levels.json").write_text('{\n"a.B": "normal", "a.b": null}')
    trackers_df = lookups.read_tracker_lists(spark, str(tmp_path / "trackers.json"))
    assert_same_rows(
        trackers_df, [(0, "Z", ["a.b"], None, "main"), (1, "A", ["a.b"], None, "main")]
    )
    levels_df = lookups.read_permission_levels(spark, str(tmp_path / "levels.json"))
    assert_same_rows(levels_df, [("a.B", "normal"), ("a.b", None)])


def test_malformed_lookup_file_raises(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"name": "cut on purpose')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        lookups.read_tracker_lists(spark, str(tmp_path / "cut.json")).collect()
