"""JSON column helpers. Parsing is strict about syntax and types, and never raises on malformed input."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    left,
    length,
    lit,
    map_contains_key,
    map_keys,
    schema_of_variant,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_keys(text: Column) -> Column:
    """Return the sorted distinct top-level keys, or null unless ``text`` is exactly one well-formed JSON object."""
    # Spark stops parsing after the first value, so detect trailing text by appending a sentinel object.
    # The sentinel key is a hash of the input, so the input cannot spoof it.
    sentinel_key = sha2(text, 256)
    wrapped_json = concat(lit("["), text, lit(',{"'), sentinel_key, lit('":0}]'))
    objects = from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    is_single_object = (array_size(objects) == 2) & map_contains_key(
        get(objects, 1), sentinel_key
    )
    return when(is_single_object, sort_array(array_distinct(json_object_keys(text))))


def get_nested_keys(text: Column, name: str) -> Column:
    """Return the keys of the object under a top-level key, or null if the value is not an object."""
    return map_keys(
        from_json(text, f"struct<{name}: map<string,string>>", _STRICT_JSON_OPTIONS)[
            name
        ]
    )


def extract_fields(
    text: Column, names: Iterable[str], parent_key: str | None = None
) -> Column:
    """Extract the named fields as a struct of variants, preserving their JSON types. Missing keys are null.

    If ``parent_key`` is set, read the fields from the object under that top-level key.
    """
    schema = f"struct<{', '.join(f'{name}: variant' for name in names)}>"
    if parent_key is None:
        return from_json(text, schema, _STRICT_JSON_OPTIONS)
    return from_json(text, f"struct<{parent_key}: {schema}>", _STRICT_JSON_OPTIONS)[
        parent_key
    ]


def is_null(value: Column) -> Column:
    return is_variant_null(value)


def as_string(value: Column) -> Column:
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    return _cast_if_type(value, "BOOLEAN")


def as_string_array(value: Column) -> Column:
    """Return the value if it is an array containing only strings, otherwise null."""
    strings = value.try_cast("array<string>")
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(
        is_string_array & forall(strings, lambda item: item.isNotNull()), strings
    )


def extract_field(text: Column, name: str) -> Column:
    return extract_fields(text, [name])[name]


def extract_string_field(text: Column, name: str) -> Column:
    """Return the string under a top-level key, or null if there is none or ``text`` is not a single JSON object."""
    return when(object_keys(text).isNotNull(), as_string(extract_field(text, name)))


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def merge_json_objects(first: Column, second: Column) -> Column:
    """Concatenate the fields of two JSON objects into one object. Both must be non-empty."""
    return concat(left(first, length(first) - 1), lit(","), substr(second, lit(2)))


def nested_literal(value: object, sql_type: str) -> Column:
    """Build a literal from nested dicts, lists and dataclasses. Spark parses it once, during query planning."""
    return from_json(lit(json.dumps(value, default=vars)), sql_type)


def _cast_if_type(value: Column, sql_type: str) -> Column:
    """Cast a variant that has exactly this type, otherwise return null. 1 is not coerced to a string or boolean."""
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))
