"""Processing of queued conversion requests. Only requested packages are hashed, unpacked and stored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from apklake.functions.json_values import nested_literal
from apklake.functions.paths import last_segment
from apklake.ingest.packages import STORED, convert_packages
from apklake.ingest.trees import DecodedTrees
from apklake.operators.joins import materialize_with_size, apply_bloom_filter
from apklake.schemas import RELEASE_ID
from apklake.service.requests import resolve_conversions
from apklake.session import materialize
from apklake.sources.corpus_store import CorpusStore

ERROR_MESSAGES = {
    "bad_request": "the arguments are no JSON object with a string under apk_filename",
    "missing_file": "there is no such file in the buffer",
    "repeat": "a more urgent request names the same file",
    "not_decoded": "the package has not been decoded yet",
    "invalid": "no decoded tree of the package has a valid app id and version",
    "duplicate": "the release is stored already",
}


def run_conversion_requests(
    tasks: DataFrame,
    packages: DataFrame,
    decoded_files: DataFrame,
    store: CorpusStore,
    buffer_folder: str,
    archive_folder: str,
) -> DataFrame:
    """Store and archive the requested packages, and return a receipt or an ``error_text`` for every ``task_id``.

    Requests for identical content are deduplicated by lowest ``priority`` value, then smallest ``task_id``.
    ``stored_rows`` is read back from the store. Storing is idempotent: a rerun adds no rows.
    """
    requests = materialize(resolve_conversions(tasks, packages, buffer_folder))
    is_ready = col("status") == "ready"
    ready_requests = materialize_with_size(requests.where(is_ready).drop("status"))
    requested_packages = apply_bloom_filter(
        packages, ready_requests, ["file_path"]
    ).join(ready_requests.join_side.drop("apk_sha256"), "file_path")
    files_with_hash = decoded_files.withColumn(
        "apk_sha256", last_segment(col("tree_root"))
    )
    trees = DecodedTrees(
        apply_bloom_filter(files_with_hash, ready_requests, ["apk_sha256"]).drop(
            "apk_sha256"
        )
    )
    receipts = materialize(
        convert_packages(
            requested_packages,
            trees,
            store,
            archive_folder,
            precedence=["priority", "task_id"],
        )
    )

    stored_releases = receipts.where(col("status") == STORED)
    row_counts = (
        store.read_releases(stored_releases)
        .groupBy(*RELEASE_ID)
        .agg(count("*").alias("stored_rows"))
    )
    return (
        receipts.join(
            stored_releases.join(row_counts, RELEASE_ID).select(
                "file_path", "stored_rows"
            ),
            "file_path",
            "left",
        )
        .join(ready_requests.join_side.select("file_path", "task_id"), "file_path")
        .unionByName(requests.where(~is_ready), allowMissingColumns=True)
        .select(
            *(
                "task_id",
                "status",
                "file_path",
                "apk_sha256",
                "app_id",
                "version_code",
                "version_name",
            ),
            *(
                "archive_name",
                "dataset_path",
                "signature_verified",
                "signed_by_certificate",
            ),
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
            nested_literal(ERROR_MESSAGES, "map<string, string>")[col("status")].alias(
                "error_text"
            ),
        )
    )
