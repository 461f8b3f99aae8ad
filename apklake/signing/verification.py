"""Verify each step of a JAR signature.

The key signs the signature file, the signature file contains the manifest's digest, and the manifest contains
each member's digest. Issuer trust and certificate expiry are not checked, which matches the behavior on the
device.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_and,
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    when,
)

from apklake.functions.text import any_of
from apklake.signing.blocks import BLOCK_NAME, BLOCK_SUFFIX, signs
from apklake.signing.certificates import collect_certificates_by_package
from apklake.signing.digests import (
    DIGEST_HEADERS,
    audit_members,
    hash_members,
    extract_header_values,
    is_jar_manifest,
    member_name_matches,
    unfold_manifest_lines,
)


def verify_signatures(packages: DataFrame) -> DataFrame:
    """Return each package's ``verdict``: ``verified``, or the first verification step that failed."""
    return _compute_verdicts(hash_members(packages)).drop("digests_ok")


def summarize_signing(packages: DataFrame) -> DataFrame:
    """Return the signing columns of a receipt: ``digests_ok``, ``signature_verified`` and the certificates."""
    members = hash_members(packages)
    description = nullif(array_join("certificates.certificate_text", "\n\n"), lit(""))
    signers = collect_certificates_by_package(members).select(
        "file_path", description.alias("signed_by_certificate")
    )
    return _compute_verdicts(members).drop("verdict").join(signers, "file_path")


def _compute_verdicts(members: DataFrame) -> DataFrame:
    verdict = (
        when(col("status") != "checked", col("status"))
        .when(col("blocks_sign").isNull(), "unsigned")
        .when(~col("blocks_sign"), "bad_signature")
        .when(~col("manifest_intact"), "manifest_changed")
        .when(~col("digests_ok"), "content_changed")
        .otherwise("verified")
    )
    return (
        audit_members(members)
        .join(_verify_signature_blocks(members), "file_path", "left")
        .select("file_path", verdict.alias("verdict"), "digests_ok")
        .withColumn("signature_verified", col("verdict") == "verified")
    )


def _verify_signature_blocks(members: DataFrame) -> DataFrame:
    """Check, per package with signature blocks, that each block signs its .SF file and that file matches the manifest."""
    blocks = members.where(member_name_matches(BLOCK_NAME)).select(
        "file_path",
        regexp_replace("member_name", rf"{BLOCK_SUFFIX}\z", ".SF").alias("member_name"),
        col("content").alias("block"),
    )
    signature_files = members.where(
        col("member_name").endswith(".SF") & col("is_last_of_name")
    )
    manifests = members.where(is_jar_manifest()).select("file_path", *DIGEST_HEADERS)
    headers = unfold_manifest_lines(col("content"))
    matches_manifest = any_of(
        array_contains(extract_header_values(headers, f"{header}-Manifest"), col(name))
        for name, header in DIGEST_HEADERS.items()
    )
    return (
        blocks.join(
            signature_files.select("file_path", "member_name", "content"),
            ["file_path", "member_name"],
            "left",
        )
        .join(manifests, "file_path", "left")
        .select(
            "file_path",
            signs(col("block"), col("content")).alias("signs"),
            coalesce(matches_manifest, lit(False)).alias("fits"),
        )
        .groupBy("file_path")
        .agg(
            bool_and("signs").alias("blocks_sign"),
            bool_and("fits").alias("manifest_intact"),
        )
    )
