"""Column expressions for parsing file paths and class names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

# The original top-level domains, used as the first segment of reverse-domain package names.
TOP_LEVEL_DOMAINS = ("com", "edu", "gov", "int", "mil", "net", "org")


def last_segment(path: Column) -> Column:
    return substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Return the file extension with its case preserved, or the whole file name if it has no dot."""
    return substring_index(last_segment(path), ".", -1)


def has_path_traversal(path: Column) -> Column:
    """Check whether the path contains a ``..`` segment."""
    return concat(lit("/"), path, lit("/")).contains("/../")


def class_name(path: Column) -> Column:
    """``/smali_classes2/org/x/A$1.smali`` gives ``org.x.A$1``; a file outside any folder gives null."""
    class_path = regexp_extract(path, r"(?s)^/*+[^/]++/++(.*[^/])", 1)
    without_suffix = regexp_replace(
        nullif(class_path, lit("")), r"\.smali(?=[^/]*\z)", ""
    )
    return regexp_replace(without_suffix, "/+", ".")


def inferred_developer(path: Column) -> Column:
    """The segment after the first top-level domain (``acme`` in ``/smali/com/acme/A.smali``), or null."""
    pattern = rf"(?:^|/)(?:{'|'.join(TOP_LEVEL_DOMAINS)})/([^/]*)"
    return when(path.rlike(pattern), regexp_extract(path, pattern, 1))


def extract_package_name(qualified_name: Column) -> Column:
    """Return the package of a fully qualified class name, or null if it has no package."""
    simple_name = substring_index(qualified_name, ".", -1)
    package_length = length(qualified_name) - length(simple_name) - 1
    return when(qualified_name.contains("."), left(qualified_name, package_length))


def package_root(qualified_name: Column) -> Column:
    """Return a class's package truncated to two segments, such as ``com.acme``, or null if it has no package."""
    first_segment, first_two_segments = (
        substring_index(qualified_name, ".", depth) for depth in (1, 2)
    )
    return coalesce(
        nullif(first_two_segments, qualified_name),
        nullif(first_segment, qualified_name),
    )


def extract_vendor_prefix(app_id: Column) -> Column:
    """Return the first two dot-separated segments of an app ID."""
    return substring_index(app_id, ".", 2)
