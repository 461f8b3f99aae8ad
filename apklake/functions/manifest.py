"""Reading a decoded ``AndroidManifest.xml``."""

from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from apklake.functions.content import is_text

MANIFEST_PATH = "/AndroidManifest.xml"

# A line declares or requests a permission if it contains both markers. The spaces are significant.
PERMISSION_LINE_MARKERS = ("permission ", ' android:name="')
PERMISSION_PATTERN = r'android:name="([a-zA-Z0-9_.]+)"'
# Matches elements that declare an entry point class, which Android instantiates directly.
ENTRY_CLASS_PATTERN = (
    r'<(?:application|activity|service|receiver|provider)\s[^>]*android:name="([^"]*)"'
)
COMPONENT_KINDS = ("activity", "activity-alias", "service", "receiver", "provider")

_COMPONENT_TYPE = pa.struct(
    {
        "component_no": pa.int64(),
        **dict.fromkeys(
            ("kind", "name", "exported", "permission", "application_permission"),
            pa.string(),
        ),
        "has_filter": pa.bool_(),
        "actions": pa.list_(pa.string()),
    }
)


def is_manifest() -> Column:
    """Check whether a corpus row is the decoded root manifest of its release."""
    return is_text() & (col("relative_path") == MANIFEST_PATH)


def extract_permission_name(line: Column) -> Column:
    """Extract the permission name from a manifest line, or an empty string if it has unsupported characters."""
    return regexp_extract(line, PERMISSION_PATTERN, 1)


def extract_entry_classes(manifest_text: Column, app_id: Column) -> Column:
    """Extract fully qualified entry point class names. Names with a leading dot are relative to the app ID."""
    names = regexp_extract_all(manifest_text, lit(ENTRY_CLASS_PATTERN))
    return transform(
        names,
        lambda name: when(name.startswith("."), concat(app_id, name)).otherwise(name),
    )


def manifest_root(content: Column) -> Column:
    """Parse raw manifest bytes into a ``(well_formed, package)`` struct.

    This requires a Python UDF because Spark's XML functions either accept text after the root element
    or fail the whole job on a single malformed document.
    """
    return arrow_udf(_parse_roots_batch, "well_formed boolean, package string")(content)


def extract_components(manifest_text: Column) -> Column:
    """Extract components and their raw attributes in document order. Malformed XML yields an empty array."""
    return arrow_udf(
        _parse_components_batch, from_arrow_type(pa.list_(_COMPONENT_TYPE))
    )(manifest_text)


def _parse_components_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_parse_manifest_components, texts.to_pylist()), pa.list_(_COMPONENT_TYPE)
    )


def _parse_manifest_components(text: str | None) -> list[tuple]:
    # Use Expat directly to preserve namespace prefixes, which ElementTree would resolve.
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return []
    applications = builder.close().findall("application")
    components = [
        (parent, child)
        for parent in applications
        for child in parent
        if child.tag in COMPONENT_KINDS
    ]
    return [
        (
            component_no,
            component.tag,
            *(
                component.get(f"android:{name}")
                for name in ("name", "exported", "permission")
            ),
            application.get("android:permission"),
            component.find("intent-filter") is not None,
            [
                action.get("android:name")
                for action in component.findall("intent-filter/action")
            ],
        )
        for component_no, (application, component) in enumerate(components, 1)
    ]


def _parse_roots_batch(contents: pa.Array) -> pa.Array:
    roots = map(_parse_root, contents.to_pylist())
    return pa.array(
        [
            (False, None) if root is None else (True, root.get("package"))
            for root in roots
        ],
        pa.struct([("well_formed", pa.bool_()), ("package", pa.string())]),
    )


def _parse_root(content: bytes | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(content or b"")
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
