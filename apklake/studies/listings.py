"""Join the corpus with app store listings and the download log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from apklake.operators.asof import asof_join
from apklake.schemas import RELEASE_ID, RELEASE_KEY, RELEASE_ORDER
from apklake.session import materialize

UNKNOWN_GENRE = "unknown"
# Placeholder that the store shows when the version depends on the device.
VARYING_VERSION = "varies"


def is_valid_snapshot() -> Column:
    return (
        col("app_id").isNotNull()
        & col("retrieved_at").isNotNull()
        & col("listing").isNotNull()
    )


def latest_snapshot_agg() -> Column:
    """Return an aggregate that selects the latest snapshot by ``retrieved_at``, breaking ties by ``record_id``."""
    return F.max(struct("retrieved_at", "record_id", "listing"))


def get_latest_listings(store_records: DataFrame) -> DataFrame:
    """Return the latest listing for each app. Null fields are not filled in from older listings."""
    latest_snapshots = (
        store_records.where(is_valid_snapshot())
        .groupBy("app_id")
        .agg(latest_snapshot_agg().alias("newest"))
    )
    return latest_snapshots.select("app_id", "newest.listing.*")


def with_genre(apps: DataFrame, store_records: DataFrame) -> DataFrame:
    """Add ``genre`` and ``installs`` from each app's latest listing, defaulting to ``unknown`` and 0."""
    listings = get_latest_listings(store_records).select("app_id", "genre", "installs")
    return apps.join(listings, "app_id", "left").fillna(
        {"genre": UNKNOWN_GENRE, "installs": 0}
    )


def get_first_seen_times(download_records: DataFrame) -> DataFrame:
    """Return each APK's earliest download time as ``first_seen``, regardless of the app it was logged under."""
    downloads = download_records.dropna(subset=["apk_sha256", "created_at"])
    return downloads.groupBy("apk_sha256").agg(F.min("created_at").alias("first_seen"))


def join_listing_at_download(
    corpus: DataFrame, download_records: DataFrame, store_records: DataFrame
) -> DataFrame:
    """Join each release to its store listing as of the release's first download."""
    releases = (
        corpus.select(*RELEASE_ID)
        .distinct()
        .join(get_first_seen_times(download_records), "apk_sha256", "left")
    )
    snapshots = store_records.where(is_valid_snapshot()).select(
        "app_id",
        "record_id",
        "retrieved_at",
        "listing.title",
        "listing.developer",
        "listing.installs",
        "listing.score",
    )
    return asof_join(
        releases.select(*RELEASE_ID, "first_seen"),
        snapshots,
        key="app_id",
        event_time="first_seen",
        record_time="retrieved_at",
        tie_break="record_id",
    )


def find_outdated_apps(store_records: DataFrame, corpus: DataFrame) -> DataFrame:
    """Find listed apps that need downloading because they are ``absent`` from the corpus or ``outdated`` in it."""
    listings = get_latest_listings(store_records).select(
        "app_id", col("version").alias("store_version"), "installs"
    )
    versions = materialize(
        corpus.select(*RELEASE_KEY)
        .distinct()
        .groupBy("app_id", "version_name")
        .agg(F.max(struct(*RELEASE_ORDER, "version_name")).alias("latest"))
    )
    latest_versions = versions.groupBy("app_id").agg(F.max("latest").alias("latest"))
    corpus_versions = versions.withColumnRenamed("version_name", "store_version")
    reason = when(isnull("latest"), "absent").when(
        col("store_version") != VARYING_VERSION, "outdated"
    )
    return (
        listings.join(latest_versions, "app_id", "left")
        .join(corpus_versions, ["app_id", "store_version"], "left_anti")
        .withColumns({"reason": reason, "stored_version": col("latest.version_name")})
        .where(col("reason").isNotNull())
        .select("app_id", "reason", "store_version", "stored_version", "installs")
    )
