"""Extraction of signer certificates from raw packages and of their fingerprints from the stored corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, explode_outer, inline_outer

from apklake.functions.aggregates import collect_sorted_set
from apklake.operators.archives import is_header, unpack_archives
from apklake.schemas import RELEASE_ORDER
from apklake.signing.blocks import BLOCK_NAME, certificates
from apklake.signing.digests import member_name_matches

# The decoder preserves a package's original signing files under this directory.
_ORIGINAL_FILES_DIR = "/original/"


def extract_signer_certificates(packages: DataFrame) -> DataFrame:
    """Return one row per package and distinct certificate, or one row with null certificate fields if it has none."""
    package_certificates = collect_certificates_by_package(
        unpack_archives(
            packages.select("file_path", "content"), keep_content=BLOCK_NAME
        )
    )
    return package_certificates.select("file_path", inline_outer("certificates"))


def collect_certificates_by_package(members: DataFrame) -> DataFrame:
    """Collect the distinct certificates in each package's signature blocks into a ``certificates`` array."""
    return (
        members.where(is_header() | member_name_matches(BLOCK_NAME))
        .select(
            "file_path",
            explode_outer(certificates(col("content"))).alias("certificate"),
        )
        .groupBy("file_path")
        .agg(collect_sorted_set("certificate").alias("certificates"))
    )


def release_fingerprints(corpus: DataFrame) -> DataFrame:
    """Return one ``fingerprint`` row per certificate of each stored release, without deduplicating."""
    path = col("relative_path")
    signature_blocks = corpus.where(
        path.startswith(_ORIGINAL_FILES_DIR)
        & path.rlike(rf"^{_ORIGINAL_FILES_DIR}{BLOCK_NAME}\z")
    )
    fingerprints = certificates(col("content_blob"))["fingerprint"]
    return signature_blocks.select(
        "app_id", *RELEASE_ORDER, explode(fingerprints).alias("fingerprint")
    )
