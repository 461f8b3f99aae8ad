"""Parse the version info that the decoder writes to ``apktool.yml``."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_extract

from apklake.functions.yaml_reader import parse_yaml

VERSION_FILE_PATH = "/apktool.yml"


def version_scalars(yaml_text: Column) -> Column:
    """Return ``[versionCode, versionName]`` as unquoted strings. Line endings must be LF.

    Both are null if the file is malformed. Lines that start with one of the decoder's ``!!`` tags are ignored.
    """
    return arrow_udf(_parse_versions_batch, "array<string>")(yaml_text)


def version_code(scalars: Column) -> Column:
    """Return the build number, or null if it is not a decimal 64-bit integer."""
    return regexp_extract(scalars[0], r"^[-+]?[0-9]+\z", 0).try_cast("long")


def version_name(scalars: Column) -> Column:
    return scalars[1]


def _parse_versions_batch(texts: pa.Array) -> pa.Array:
    pairs = (
        [block.get("versionCode"), block.get("versionName")]
        for block in map(_parse_version_block, texts.to_pylist())
    )
    scalars = [
        [value if isinstance(value, str) else None for value in pair] for pair in pairs
    ]
    return pa.array(scalars, pa.list_(pa.string()))


def _parse_version_block(text: str | None) -> dict:
    try:
        document = parse_yaml(re.sub(r"(?m)^\ufeff?!!.*\n?", "", text or ""))
    except ValueError:
        return {}
    block = document.get("versionInfo") if isinstance(document, dict) else None
    return block if isinstance(block, dict) else {}
