"""Column expressions for parsing smali, the text form of Android bytecode with one file per class."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
    xxhash64,
)

STRING_OPCODE = "const-string"

# Packages provided by the device, whose classes and methods an obfuscator cannot rename. The support library
# is excluded: it is under ``android`` but is bundled with the app like any other library.
PLATFORM_PACKAGES = ("android", "dalvik", "java", "javax")
_PLATFORM_PACKAGE_PATTERN = rf"(?:{'|'.join(PLATFORM_PACKAGES)})/(?!support/)"

_INSTRUCTION_PREFIX = r"\n    "
_STRING_LITERAL_PATTERN = r'[^"\n]*+"(.*)"'


def parent_class(text: Column) -> Column:
    """Return the fully qualified superclass name from the first ``.super`` line, or null."""
    superclass = regexp_extract(text, r"(?dm)^\.super L([^;\n]+);$", 1)
    return nullif(replace(superclass, lit("/"), lit(".")), lit(""))


def extract_referenced_classes(text: Column) -> Column:
    """Extract the distinct fully qualified names of all types referenced by a class."""
    # The second alternative consumes tokens with no closing semicolon, so they are not rescanned from every L.
    matches = regexp_extract_all(text, lit(r"L(?:([\w$/]++);|[\w$/]++)"))
    names = array_remove(array_distinct(matches), "")
    return transform(names, lambda name: replace(name, lit("/"), lit(".")))


def string_constants(text: Column) -> Column:
    """Extract the text between the first and last double quote of each line containing the string opcode."""
    # Fast path: a regex with a literal prefix scans several times faster. It gives the same result unless
    # the opcode name also appears somewhere other than the start of an instruction.
    non_instruction_pattern = (
        rf"{STRING_OPCODE}(?<!{_INSTRUCTION_PREFIX}{STRING_OPCODE})"
    )
    fallback_matches = regexp_extract_all(
        text, lit(rf"(?dm)^(?=.*?{STRING_OPCODE}){_STRING_LITERAL_PATTERN}")
    )
    fast_path_matches = regexp_extract_all(
        text, lit(rf"(?d){STRING_OPCODE}{_STRING_LITERAL_PATTERN}")
    )
    return when(text.rlike(non_instruction_pattern), fallback_matches).otherwise(
        fast_path_matches
    )


def extract_platform_calls(text: Column) -> Column:
    """Extract the platform methods called by a class, such as ``java/net/URL;->openConnection``."""
    return regexp_extract_all(
        text, lit(rf"\}}, L({_PLATFORM_PACKAGE_PATTERN}[\w$/]++;->[\w$<>]++)\(")
    )


def class_fingerprint(text: Column) -> Column:
    """Compute a rename-invariant hash of a class from its opcodes, string constants and platform calls, in order.

    Class, method, field and register names are ignored, as are debug lines and comments.
    """
    opcodes = regexp_extract_all(text, lit(rf"{_INSTRUCTION_PREFIX}([a-z]\S*+)"))
    return xxhash64(opcodes, string_constants(text), extract_platform_calls(text))
