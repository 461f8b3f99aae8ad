"""Plans that inspect the signatures of buffered packages."""

from pyspark.sql import DataFrame, SparkSession

from apklake.signing import certificates, digests, verification
from apklake.sources.tables import TableReader


def digest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each package's members against the digests in its JAR manifest."""
    return digests.audit_digests(TableReader(spark, data_dir).package_files)


def signer_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the signer certificates from each package."""
    return certificates.extract_signer_certificates(
        TableReader(spark, data_dir).package_files
    )


def signature_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each package's signature chain, from the signer's key to every member digest."""
    return verification.verify_signatures(TableReader(spark, data_dir).package_files)
