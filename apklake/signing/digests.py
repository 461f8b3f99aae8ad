"""Validate a package's members against the digests declared in its JAR manifest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    base64,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from apklake.operators.archives import is_header, unpack_archives
from apklake.session import materialize
from apklake.signing.blocks import BLOCK_NAME

JAR_MANIFEST = "META-INF/MANIFEST.MF"
SIGNING_FILE_PATTERN = rf"META-INF/MANIFEST\.MF|META-INF/[^/]*\.SF|{BLOCK_NAME}"

# Manifest header name for each digest algorithm.
DIGEST_HEADERS = {"sha256": "SHA-256-Digest", "sha1": "SHA1-Digest"}

_AUDIT_COUNT_COLUMNS = ("matched", "altered", "undeclared", "missing")


def hash_members(packages: DataFrame) -> DataFrame:
    """Unpack each package once and return base64 digests for all members, plus the content of signing files."""
    members = unpack_archives(
        packages.select("file_path", "content"),
        SIGNING_FILE_PATTERN,
        list(DIGEST_HEADERS),
    )
    return materialize(
        members.withColumns({name: base64(name) for name in DIGEST_HEADERS})
    )


def member_name_matches(pattern: str) -> Column:
    return col("member_name").rlike(rf"^(?:{pattern})\z")


def is_jar_manifest() -> Column:
    return (col("member_name") == JAR_MANIFEST) & col("is_last_of_name")


def unfold_manifest_lines(content: Column) -> Column:
    """Decode a manifest or signature file, joining continuation lines and normalizing CRLF to LF.

    A line wrap can split a multi-byte character. ``replace`` operates on bytes, so it is rejoined before decoding.
    """
    text = replace(content.cast("string"), lit("\r\n"), lit("\n"))
    return replace(text, lit("\n "), lit(""))


def extract_header_values(text: Column, header: str) -> Column:
    return regexp_extract_all(text, lit(rf"(?dm)^{header}: (.*)"))


def audit_digests(packages: DataFrame) -> DataFrame:
    """Count the ``matched``, ``altered``, ``undeclared`` and ``missing`` members of each package.

    ``digests_ok`` only means that the members match the manifest; it does not authenticate the manifest.
    """
    return audit_members(hash_members(packages))


def audit_members(members: DataFrame) -> DataFrame:
    """Compute the ``audit_digests`` result from the output of ``hash_members``."""
    is_declared = col("is_declared").isNotNull()
    mismatched_digests = concat(
        *(array_remove(f"declared_{name}", col(name)) for name in DIGEST_HEADERS)
    )
    outcome = (
        when(col("member_no").isNull(), "missing")
        .when(is_header() | member_name_matches(SIGNING_FILE_PATTERN), None)
        .when(~is_declared, "undeclared")
        .when(size(mismatched_digests) == 0, "matched")
        .otherwise("altered")
    )
    is_readable = count("error") == 0
    status = (
        when(~is_readable, "unreadable")
        .when(bool_or(is_jar_manifest()), "checked")
        .otherwise("unsigned")
    )
    failure_count = col("altered") + col("undeclared") + col("missing")
    return (
        members.join(
            _parse_declared_digests(members), ["file_path", "member_name"], "full"
        )
        .withColumn("outcome", outcome)
        .groupBy("file_path")
        .agg(
            status.alias("status"),
            *(
                when(is_readable, count_if(col("outcome") == name)).alias(name)
                for name in _AUDIT_COUNT_COLUMNS
            ),
        )
        .withColumn("digests_ok", (col("status") == "checked") & (failure_count == 0))
    )


def _parse_declared_digests(members: DataFrame) -> DataFrame:
    """Collect all digests declared in the manifest, grouped by package and member name."""
    section = col("section")
    declared_digests = (
        members.where(is_jar_manifest())
        .select(
            "file_path",
            explode(split(unfold_manifest_lines(col("content")), "\n\n")).alias(
                "section"
            ),
        )
        .select(
            "file_path",
            get(extract_header_values(section, "Name"), 0).alias("member_name"),
            *(
                extract_header_values(section, header).alias(name)
                for name, header in DIGEST_HEADERS.items()
            ),
        )
        .where(col("member_name").isNotNull() & (size(concat(*DIGEST_HEADERS)) > 0))
    )
    return declared_digests.groupBy("file_path", "member_name").agg(
        lit(True).alias("is_declared"),
        *(
            flatten(collect_list(name)).alias(f"declared_{name}")
            for name in DIGEST_HEADERS
        ),
    )
