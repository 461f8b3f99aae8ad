"""Storage modes for file content, and predicates on corpus rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    octet_length,
    replace,
    sha2,
    try_validate_utf8,
    when,
)

from apklake.functions.json_values import to_json_object
from apklake.functions.text import get_case_variants
from apklake.schemas import CORPUS_SCHEMA

TEXT = "text"
BLOB = "blob"
CONTENT_MODES = (TEXT, BLOB)
# Oversized files are stored as a blob row without content, plus chunk rows of this mode numbered in ``filename``.
PART = "part"

# Files with these extensions are stored as text if they are valid UTF-8.
TEXT_EXTENSIONS = (
    "css",
    "csv",
    "htm",
    "html",
    "js",
    "json",
    "log",
    "smali",
    "txt",
    "xml",
    "yaml",
    "yml",
)


def sha256_hex(content: Column) -> Column:
    return sha2(content, 256)


def decoded_text(content: Column) -> Column:
    """Decode bytes as UTF-8 and normalize line endings to LF. Return null for invalid UTF-8."""
    text = try_validate_utf8(content.cast("string"))
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def stored_text(content: Column, extension: Column) -> Column:
    """Return the text to store for a file, or null if it should be stored as a blob."""
    return when(lower(extension).isin(*TEXT_EXTENSIONS), decoded_text(content))


def is_text() -> Column:
    return col("content_mode") == TEXT


def is_smali() -> Column:
    """Check whether a corpus row is a smali file (one disassembled class) stored as text."""
    return expr(
        f"content_mode = '{TEXT}' AND extension IN {get_case_variants('smali')}"
    )


def content_size_bytes() -> Column:
    """Return the size of a corpus row's content in bytes, measuring text as UTF-8."""
    blob_size, text_size = (
        coalesce(octet_length(name), lit(0))
        for name in ("content_blob", "content_text")
    )
    return blob_size.cast("long") + text_size


def row_digest() -> Column:
    """Hash all columns of a corpus row so that rows can be compared without their full contents."""
    content_cols = ("content_text", "content_blob")
    columns = [
        sha256_hex(col(name)).alias(name) if name in content_cols else name
        for name in CORPUS_SCHEMA.names
    ]
    return sha256_hex(to_json_object(*columns))
