"""Plans that ingest packages and decoded trees, and read the stored corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length, lit

from apklake.functions.content import CONTENT_MODES, TEXT
from apklake.ingest import loading, packages, reconciliation
from apklake.ingest.trees import NEW, DecodedTrees, ZippedTrees
from apklake.operators.archives import build_member_table
from apklake.operators.projections import union_by_name
from apklake.operators.releases import aggregate_by_release
from apklake.plans.inputs import resolve_output_folder, copy_corpus_to_store
from apklake.schemas import RELEASE_ID, RELEASE_KEY
from apklake.sources.corpus_store import CorpusStore
from apklake.sources.tables import TableReader, write_table


def release_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded tree's app and version, or the validation error that blocks its ingestion."""
    return DecodedTrees(TableReader(spark, data_dir).decoded_files).identities()


def ingest_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a corpus from the decoded trees and read it back."""
    folder = resolve_output_folder(spark, out_dir)
    store = CorpusStore(spark, f"{folder}/corpus")
    _set_aside(
        loading.append_trees(
            DecodedTrees(TableReader(spark, data_dir).decoded_files), store
        ),
        folder,
    )
    return store.read()


def append_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new trees to a copy of the corpus and return row counts per release."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    store = copy_corpus_to_store(tables, folder)
    report = loading.append_trees(DecodedTrees(tables.decoded_files), store)
    _set_aside(report, folder)
    return _count_rows_by_release(
        store, report, if_written="appended", otherwise="stored"
    )


def overwrite_apps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the decoded trees' apps in a copy of the corpus and return row counts per release."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    store = copy_corpus_to_store(tables, folder)
    report = loading.overwrite_apps(DecodedTrees(tables.decoded_files), store)
    _set_aside(report, folder)
    return _count_rows_by_release(store, report, if_written="written", otherwise="kept")


def resume_interrupted_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair partially written releases and add missing ones in a copy of the corpus."""
    tables = TableReader(spark, data_dir)
    store = copy_corpus_to_store(tables, resolve_output_folder(spark, out_dir))
    return loading.resume_ingest(DecodedTrees(tables.decoded_files), store)


def convert_packages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the buffered packages into a copy of the corpus, archive them and return a receipt for each."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    trees = DecodedTrees(tables.decoded_files)
    store = copy_corpus_to_store(tables, folder)
    receipts = packages.convert_packages(
        tables.package_files, trees, store, f"{folder}/archive"
    )
    receipts.write.json(f"{folder}/receipts", ignoreNullFields=False)
    return receipts


def reconcile_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which packages are stored, pending, stuck or lost."""
    tables = TableReader(spark, data_dir)
    trees = DecodedTrees(tables.decoded_files), ZippedTrees(tables.tree_archives)
    return reconciliation.reconcile_packages(
        tables.download_records, tables.package_files, tables.corpus_files, *trees
    )


def package_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, size and hash of each file in the buffer."""
    return packages.build_package_catalog(TableReader(spark, data_dir).package_files)


def unpack_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the members of all packages and zipped trees to a table and return their metadata."""
    tables = TableReader(spark, data_dir)
    archives = union_by_name(
        tables.package_files.select(
            lit("package").alias("origin"), "file_path", "content"
        ),
        tables.tree_archives.select(
            lit("tree").alias("origin"), "file_path", "content"
        ),
    )
    members = write_table(
        build_member_table(archives), f"{resolve_output_folder(spark, out_dir)}/members"
    )
    return members.where("part_no = 0").drop("error", "part_no", "content")


def scan_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the corpus and read back the text files of apps selected by ID or glob pattern."""
    store = copy_corpus_to_store(
        TableReader(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    files = store.read(
        apps=["com.quorvana.hub", "org.*", "??.*", "com.absent.app"], modes=[TEXT]
    )
    text_length = length("content_text").cast("long").alias("text_length")
    return files.select(
        *RELEASE_KEY, "relative_path", "content_mode", "file_sha256", text_length
    )


def _set_aside(report: DataFrame, folder: str) -> None:
    report.where(col("status") != NEW).write.parquet(f"{folder}/refused_trees")


def _count_rows_by_release(
    store: CorpusStore, report: DataFrame, if_written: str, otherwise: str
) -> DataFrame:
    count_exprs = {
        f"{mode}_rows": count_if(col("content_mode") == mode) for mode in CONTENT_MODES
    }
    written_releases = report.where(col("status") == NEW).select(
        *RELEASE_ID, lit(if_written).alias("origin")
    )
    return (
        aggregate_by_release(
            store.read(), *(expr.alias(name) for name, expr in count_exprs.items())
        )
        .join(written_releases, RELEASE_ID, "left")
        .fillna({"origin": otherwise})
        .select(*RELEASE_KEY, "origin", *count_exprs)
    )
