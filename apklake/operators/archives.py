"""Unpack a table of ZIP archives into a table of their members.

Archives are untrusted input. Members are decompressed in memory, never to disk, and a corrupt archive
produces an error row instead of failing the job.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from apklake.operators.row_expansion import flat_map_rows

MATCH_ALL_MEMBERS = r"(?s).*"
MATCH_NO_MEMBERS = r"(?!)"

# Rows must stay well below Spark's 2 GiB limit, so larger members are split into parts.
WHOLE_BYTES = 2**30
PART_BYTES = 64 * 2**20
# If the selected members decompress to more than this, the archive is read twice instead of buffered in memory.
BUFFER_BYTES = 128 * 2**20
_CHUNK_BYTES = 2**20
# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(
    archives: DataFrame,
    keep_content: str = MATCH_ALL_MEMBERS,
    digests: Sequence[str] = (),
    with_parts: bool = False,
) -> DataFrame:
    """Replace each archive's ``content`` with a header row and one row per member.

    The header row has ``member_no`` 0. If the archive is truncated, or any member fails decompression or
    its checksum, the header's ``error`` is set and no member rows are emitted. Members are numbered by their
    position in the central directory; directory entries consume a number but produce no row. Among members
    with duplicate names, ``is_last_of_name`` marks the last one, which takes precedence.

    ``content`` is populated only for members whose name fully matches the regular expression
    ``keep_content``. Each algorithm in ``digests``, such as ``sha256``, adds a binary column that is
    computed while streaming the member, so content that is not needed never reaches Spark.

    A member's row has ``part_no`` 0. For members larger than ``WHOLE_BYTES`` that row has null content, and
    ``with_parts`` adds rows, numbered from 1, that hold the content in parts.
    """
    columns = [
        "member_no bigint",
        "error string",
        "member_name string",
        "is_last_of_name boolean",
        "size_bytes bigint",
        *(f"{algorithm} binary" for algorithm in digests),
        "part_no bigint",
        "content binary",
    ]
    keep_pattern = re.compile(keep_content)
    header_defaults = (*[None] * (len(columns) - 4), 0, None)

    def unpack_archive(content: bytes) -> Iterator[tuple]:
        try:
            members = _read_validated_members(
                content, keep_pattern, digests, with_parts
            )
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield 0, str(error) or type(error).__name__, *header_defaults
        else:
            yield 0, None, *header_defaults
            yield from members

    return flat_map_rows(archives, "content", unpack_archive, ", ".join(columns))


def is_header() -> Column:
    return col("member_no") == 0


def build_member_table(archives: DataFrame) -> DataFrame:
    """Return all member rows with their content and SHA-256, plus one row per archive that is not ``readable``."""
    is_readable = col("error").isNull()
    return (
        unpack_archives(archives, digests=["sha256"], with_parts=True)
        .where(~is_header() | ~is_readable)
        .select(
            *archives.drop("content").columns,
            "member_no",
            is_readable.alias("readable"),
            "member_name",
            "size_bytes",
            lower(F.hex("sha256")).alias("member_sha256"),
            "error",
            "part_no",
            "content",
        )
    )


def _read_validated_members(
    content: bytes, keep_pattern: re.Pattern, digests: Sequence[str], with_parts: bool
) -> Iterator[tuple]:
    """Read the whole archive up front, so corruption errors are raised before any member row is yielded."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8")
    except UnicodeDecodeError:
        archive = zipfile.ZipFile(io.BytesIO(content))
    selected_sizes = [
        entry.file_size
        for entry in archive.infolist()
        if keep_pattern.fullmatch(entry.orig_filename)
    ]
    if sum(selected_sizes) <= BUFFER_BYTES:
        return iter(list(_members(archive, keep_pattern, digests, with_parts)))
    for entry in archive.infolist():
        _extract_member(archive, entry, keep=False, digests=())
    return _members(archive, keep_pattern, digests, with_parts)


def _members(
    archive: zipfile.ZipFile,
    keep_pattern: re.Pattern,
    digests: Sequence[str],
    with_parts: bool,
) -> Iterator[tuple]:
    last_entry_by_name = {entry.orig_filename: entry for entry in archive.infolist()}
    for member_no, entry in enumerate(archive.infolist(), start=1):
        name = entry.orig_filename
        is_selected = bool(keep_pattern.fullmatch(name))
        fits_in_row = entry.file_size <= WHOLE_BYTES
        *size_and_digests, content = _extract_member(
            archive, entry, is_selected and fits_in_row, digests
        )
        if name.endswith("/"):
            continue
        metadata = (
            member_no,
            None,
            name,
            last_entry_by_name[name] is entry,
            *size_and_digests,
        )
        yield *metadata, 0, content
        if is_selected and with_parts and not fits_in_row:
            with archive.open(entry) as member:
                yield from (
                    (*metadata, *part)
                    for part in enumerate(
                        iter(partial(member.read, PART_BYTES), b""), 1
                    )
                )


def _extract_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, keep: bool, digests: Sequence[str]
) -> tuple:
    hashers = [hashlib.new(algorithm) for algorithm in digests]
    chunks = []
    size = 0
    with archive.open(entry) as member:
        while chunk := member.read(_CHUNK_BYTES):
            size += len(chunk)
            for hasher in hashers:
                hasher.update(chunk)
            if keep:
                chunks.append(chunk)
    return (
        size,
        *(hasher.digest() for hasher in hashers),
        b"".join(chunks) if keep else None,
    )
