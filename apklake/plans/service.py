"""Plans that process the service's request queue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from apklake.operators.filters import of_apps
from apklake.plans.analyses import permission_scan
from apklake.plans.inputs import resolve_output_folder, copy_corpus_to_store
from apklake.service import conversions, queue, requests
from apklake.session import materialize
from apklake.sources.envelopes import read_records, write_envelope
from apklake.sources.tables import TableReader

BUFFER_FOLDER = "/srv/buffer/"


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all requests, route the accepted ones by action and quarantine the rest."""
    folder = resolve_output_folder(spark, out_dir)
    validated = materialize(
        requests.validate_requests(TableReader(spark, data_dir).service_tasks)
    )
    requests.route_requests(validated, f"{folder}/accepted", f"{folder}/quarantine")
    return validated.select(
        "task_id", "action_name", "status", "missing_keys", "passed_keys"
    )


def resolve_conversion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the packages to convert, flagging missing files and duplicate requests."""
    tables = TableReader(spark, data_dir)
    return requests.resolve_conversions(
        tables.service_tasks, tables.package_files, BUFFER_FOLDER
    ).drop("priority")


def run_conversion_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the requested packages into a copy of the corpus, archive them and return a receipt per request."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    inputs = (
        tables.service_tasks,
        tables.package_files,
        tables.decoded_files,
        copy_corpus_to_store(tables, folder),
    )
    receipts = materialize(
        conversions.run_conversion_requests(*inputs, BUFFER_FOLDER, f"{folder}/archive")
    )
    receipts.write.json(f"{folder}/receipts", ignoreNullFields=False)
    return receipts


def run_analysis_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every queued analysis and write its result envelope."""
    tables = TableReader(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/envelopes"
    return queue.run_analysis_requests(
        tables.service_tasks,
        partial(of_apps, tables.corpus_files),
        tables.trackers,
        tables.permission_levels,
        path,
    )


def batch_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queued text searches in a single pass over the corpus and return their records."""
    tables = TableReader(spark, data_dir)
    return queue.batch_text_search(
        tables.service_tasks, partial(of_apps, tables.corpus_files)
    )


def batch_code_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queued code searches in a single pass over the corpus and return their records."""
    tables = TableReader(spark, data_dir)
    return queue.batch_code_scan(
        tables.service_tasks, partial(of_apps, tables.corpus_files)
    )


def export_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the permission scan as a result envelope with the default limit and read its records back."""
    results = permission_scan(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/envelope"
    write_envelope(results, path)
    return read_records(spark, path, results.schema)
