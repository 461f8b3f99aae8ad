"""Strict JSON parsing, canonical serialization, and validation for the JSON Schema subset used by tool definitions."""

import json
import math
import operator
import re
from collections.abc import Callable, Iterator, Mapping

_JSON_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# Maps each keyword to the JSON type it applies to and a predicate that checks a value against the keyword's value.
_KEYWORD_VALIDATORS: dict[
    str, tuple[str | None, Callable[[object, object], object]]
] = {
    "type": (
        None,
        lambda value, names: _JSON_TYPE_NAMES[type(value)]
        & ({names} if isinstance(names, str) else set(names)),
    ),
    "enum": (
        None,
        lambda value, choices: any(_json_equals(value, choice) for choice in choices),
    ),
    "const": (None, lambda value, expected: _json_equals(value, expected)),
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: set(names) <= value.keys()),
}
_SUBSCHEMA_KEYWORDS = {"properties", "additionalProperties", "items", "anyOf"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

JsonSchema = Mapping | bool


def parse_json(text: str) -> object:
    """Parse like ``json.loads``, but convert whole numbers to int and raise ValueError if there is no canonical form."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        if not math.isfinite(value):
            raise ValueError(f"{literal} is no finite number")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return obj

    try:
        value = json.loads(
            text,
            parse_float=parse_number,
            parse_constant=parse_number,
            object_pairs_hook=reject_duplicate_keys,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("the nesting is too deep") from error
    return value


def to_canonical_json(value: object) -> str:
    """Serialize with keys sorted by code point, no whitespace, and only the escapes that JSON requires."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: JsonSchema) -> None:
    """Raise ValueError if the schema uses keywords that ``iter_schema_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _SUBSCHEMA_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    direct_subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in (
        *direct_subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def iter_schema_violations(
    value: object,
    schema: JsonSchema,
    is_exempt: Callable[[object], bool],
    path: str = "$",
) -> Iterator[str]:
    """Yield the path and keyword of every schema constraint that a parsed value violates."""
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or is_exempt(value):
        return
    for keyword in sorted(schema.keys() & _KEYWORD_VALIDATORS.keys()):
        applies_to, is_valid = _KEYWORD_VALIDATORS[keyword]
        if (
            applies_to is None or applies_to in _JSON_TYPE_NAMES[type(value)]
        ) and not is_valid(value, schema[keyword]):
            yield f"{path} {keyword}"
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, choice, is_exempt))
        for choice in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    if isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_schema_violations(
                element, schema.get("items", True), is_exempt, f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for key, member in value.items():
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(
                member, subschema, is_exempt, f"{path}.{key}"
            )


def _json_equals(value: object, expected: object) -> bool:
    return to_canonical_json(value) == to_canonical_json(
        parse_json(to_canonical_json(expected))
    )
