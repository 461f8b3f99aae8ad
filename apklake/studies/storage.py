"""Corpus integrity checks and storage metrics. File contents are reduced to sizes and flags before any shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    lower,
    percentile_approx,
    size,
    struct,
    trunc,
    when,
)

from apklake.functions import paths
from apklake.functions.aggregates import most_frequent_value, collect_sorted_set
from apklake.functions.content import BLOB, is_text, sha256_hex, content_size_bytes
from apklake.functions.dates import utc_date
from apklake.functions.manifest import is_manifest
from apklake.operators.joins import materialize_with_size
from apklake.operators.projections import union_by_name
from apklake.operators.releases import get_distinct_releases
from apklake.schemas import FILE_ID, RELEASE_ID
from apklake.studies.listings import get_first_seen_times

# 2**14 HyperLogLog registers give a standard error of 0.8%; the quantile rank error is at most 1 in 10,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def audit_integrity(corpus: DataFrame) -> DataFrame:
    """Return one row per release and failed check (``problem``), with the number of rows or files ``affected``."""
    path = col("relative_path")
    text = col("content_text")
    blob = col("content_blob")
    is_blob = col("content_mode") == BLOB
    file_checks = {
        # Text is not rehashed because its line endings were changed after the hash was computed.
        "hash_mismatch": sha256_hex(blob) != col("file_sha256"),
        "wrong_content": ~(
            is_text() & text.isNotNull() & blob.isNull()
            | is_blob & blob.isNotNull() & text.isNull()
        ),
        "wrong_name": (col("filename") != paths.last_segment(path))
        | (col("extension") != paths.extension(path)),
    }
    flags = {"is_manifest": is_manifest(), "is_blob": is_blob, **file_checks}
    problem_counts = {
        "repeated_rows": F.sum("count") - count("*"),
        "no_manifest": (~bool_or("is_manifest")).cast("long"),
        "no_blobs": (~bool_or("is_blob")).cast("long"),
        **{name: count_if(name) for name in file_checks},
    }
    return (
        corpus.select(*FILE_ID, *(flag.alias(name) for name, flag in flags.items()))
        .groupBy(*FILE_ID, *flags)
        .count()
        .groupBy(*RELEASE_ID)
        .agg(*(count_expr.alias(name) for name, count_expr in problem_counts.items()))
        .unpivot(RELEASE_ID, list(problem_counts), "problem", "affected")
        .where(col("affected") > 0)
    )


def compute_storage_footprint(corpus: DataFrame) -> DataFrame:
    """Roll up file counts, bytes and exact distinct counts by content mode and extension, by mode, and overall."""
    group_cols = ["content_mode", "extension"]
    by_release = (
        _get_file_sizes(corpus, *group_cols)
        .groupBy(*group_cols, *RELEASE_ID)
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("total"),
            F.max("size").alias("largest"),
        )
    )
    totals = by_release.rollup(*group_cols).agg(
        F.sum("files").alias("files"),
        count_distinct("apk_sha256").alias("releases"),
        count_distinct("app_id").alias("apps"),
        F.sum("total").alias("total_bytes"),
        F.max("largest").alias("max_bytes"),
    )
    # File hashes span releases, so count them separately. Deduplicate first, as a rollup replicates each input row.
    content_counts = (
        corpus.select(
            "content_mode", lower("extension").alias("extension"), "file_sha256"
        )
        .distinct()
        .rollup(*group_cols)
        .agg(count_distinct("file_sha256").alias("distinct_contents"))
        .select(struct(*group_cols).alias("group"), "distinct_contents")
    )
    grain = (
        when(isnull("content_mode"), "all")
        .when(isnull("extension"), "mode")
        .otherwise("extension")
    )
    metric_cols = ["files", "releases", "apps", "distinct_contents", "total_bytes"]
    # A rollup of empty input returns no rows, so add a row of zeros to guarantee a grand total.
    zero_row = corpus.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in metric_cols)
    )
    return (
        union_by_name(
            totals.join(content_counts, struct(*group_cols) == col("group")), zero_row
        )
        .groupBy(grain.alias("grain"), *group_cols)
        .agg(*(F.max(name).alias(name) for name in (*metric_cols, "max_bytes")))
    )


def find_shared_files(corpus: DataFrame) -> DataFrame:
    """Find file contents shared by multiple apps, with their most common path and the bytes used by duplicates."""
    shared_hashes = (
        corpus.select(*RELEASE_ID, "file_sha256")
        .distinct()
        .groupBy("file_sha256", "app_id")
        .agg(count("*").alias("releases"))
        .groupBy("file_sha256")
        .agg(count("*").alias("apps"), F.sum("releases").alias("releases"))
        .where(col("apps") > 1)
    )
    copy_stats = (
        _get_file_sizes(corpus, "file_sha256")
        .groupBy("file_sha256", "relative_path")
        .agg(
            count("*").alias("copies"),
            F.sum("size").alias("total"),
            F.max("size").alias("largest"),
        )
        .groupBy("file_sha256")
        .agg(
            F.sum("copies").alias("copies"),
            most_frequent_value("relative_path", "copies").alias("usual_path"),
            (F.sum("total") - F.max("largest")).alias("redundant_bytes"),
        )
    )
    return shared_hashes.join(copy_stats, "file_sha256")


def version_conflicts(corpus: DataFrame) -> DataFrame:
    """Find app version codes that map to multiple APKs, and the paths at which those APKs differ."""
    version_key = ["app_id", "version_code"]
    apks_by_version = (
        get_distinct_releases(corpus)
        .groupBy(*version_key)
        .agg(collect_sorted_set("apk_sha256").alias("hashes"))
    )
    conflicts = materialize_with_size(
        apks_by_version.where(size("hashes") > 1)
    ).join_side
    is_same = (count_distinct("apk_sha256") == F.max("packages")) & (
        F.min("file_sha256") == F.max("file_sha256")
    )
    return (
        corpus.join(
            conflicts.select(*version_key, size("hashes").alias("packages")),
            version_key,
        )
        .groupBy(*version_key, "relative_path")
        .agg(is_same.alias("is_same"))
        .groupBy(*version_key)
        .agg(
            collect_sorted_set(when(~col("is_same"), col("relative_path"))).alias(
                "differing_paths"
            ),
            count_if("is_same").alias("same_files"),
        )
        .join(conflicts, version_key)
        .select(*version_key, "hashes", "differing_paths", "same_files")
    )


def estimate_content_growth(
    corpus: DataFrame, download_records: DataFrame
) -> DataFrame:
    """Estimate monthly and cumulative distinct file contents, by the month each release was first seen.

    Each month is a fixed-size, mergeable HyperLogLog sketch, so the cumulative window reads one row per month.
    """
    month = trunc(utc_date(col("first_seen")), "month").alias("month_start")
    release_months = materialize_with_size(
        get_first_seen_times(download_records).select("apk_sha256", month)
    ).join_side
    by_month = corpus.join(release_months, "apk_sha256").groupBy("month_start")
    release_counts = by_month.agg(count_distinct("apk_sha256").alias("releases"))
    sketches = by_month.agg(hll_sketch_agg("file_sha256", _SKETCH_BITS).alias("sketch"))
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return release_counts.join(sketches, "month_start").select(
        "month_start",
        "releases",
        hll_sketch_estimate("sketch").alias("distinct_files"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_files_to_date"),
    )


def estimate_file_size_quantiles(corpus: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 file sizes per lower-cased extension."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "size", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        _get_file_sizes(corpus, "extension")
        .groupBy("extension")
        .agg(
            count("*").alias("files"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
            F.max("size").alias("max_bytes"),
        )
    )


def _get_file_sizes(corpus: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated files with their ``size`` and the given columns. The extension is lower-cased."""
    files_with_size = corpus.withColumns(
        {"size": content_size_bytes(), "extension": lower("extension")}
    )
    return files_with_size.select(*FILE_ID, "size", *columns).distinct()
