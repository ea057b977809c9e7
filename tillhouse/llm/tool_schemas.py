"""Compiles the JSON Schema for a tool's arguments into a Spark expression that lists schema violations."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.columns import nested_literal

Schema = Mapping[str, Any]

# Matches a reference to another tool call's result in canonical JSON. The group captures that call's ID.
REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'

# Regexes that identify each JSON type, matched from the start of a value's canonical JSON.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": r"-?\d",
    "integer": r"-?\d+(\.0)?$",
    "boolean": "true|false",
    "null": "null",
}

_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
}
_NESTED_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Validate a VARIANT column against a JSON Schema and return an array of violations.

    The array has one string per failing keyword and path, such as ``maximum:$.limit``. Null values
    produce no violations, nor do references to another call's result, whose type is unknown.
    Unsupported keywords raise ``ValueError`` rather than being silently ignored.
    """
    if (
        unsupported := set(schema)
        - _VALIDATION_KEYWORDS
        - _NESTED_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"The schema at {path} uses unsupported keywords: {', '.join(sorted(unsupported))}"
        )
    empty_array = nested_literal([], "ARRAY<STRING>")
    keyword_violations = (
        when(failed, f"{keyword}:{path}")
        for keyword, failed in _build_keyword_checks(value, schema)
    )
    nested_violations = (
        coalesce(nested, empty_array)
        for nested in _find_nested_violations(value, schema, path)
    )
    violations = concat(
        empty_array, array_compact(array(*keyword_violations)), *nested_violations
    )
    return when(
        ~to_json(value).rlike(f"^{REFERENCE_PATTERN}$"), array_distinct(violations)
    ).otherwise(empty_array)


def _build_keyword_checks(
    value: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, failure condition) pairs. The condition is null if the keyword applies to a different type."""
    numeric_value = _cast_if_type(value, "number", "DOUBLE")
    string_value = _cast_if_type(value, "string", "STRING")
    for keyword, constraint in schema.items():
        match keyword:
            case "type":
                yield keyword, ~_is_json_type(
                    value,
                    *([constraint] if isinstance(constraint, str) else constraint),
                )
            case "enum":
                allowed_values = (
                    to_json(parse_json(lit(json.dumps(option))))
                    for option in constraint
                )
                yield keyword, ~to_json(value).isin(*allowed_values)
            case "minimum":
                yield keyword, numeric_value < constraint
            case "maximum":
                yield keyword, numeric_value > constraint
            case "minLength":
                yield keyword, length(string_value) < constraint
            case "maxLength":
                yield keyword, length(string_value) > constraint
            case "pattern":
                yield keyword, ~string_value.rlike(constraint)


def _find_nested_violations(
    value: Column, schema: Schema, path: str
) -> Iterator[Column]:
    """Yield arrays of violations for an object's fields or an array's items; null for values of other types."""
    fields = _cast_if_type(value, "object", "MAP<STRING, VARIANT>")
    properties = schema.get("properties", {})

    def format_violations(keyword: str, field_names: Column) -> Column:
        return transform(
            field_names, lambda name: concat(lit(f"{keyword}:{path}."), name)
        )

    if required := schema.get("required"):
        yield format_violations(
            "required",
            array_except(
                nested_literal(list(required), "ARRAY<STRING>"), map_keys(fields)
            ),
        )
    for name, field_schema in properties.items():
        yield find_violations(
            try_element_at(fields, lit(name)), field_schema, f"{path}.{name}"
        )
    undeclared = array_except(
        map_keys(fields), nested_literal(list(properties), "ARRAY<STRING>")
    )
    match schema.get("additionalProperties"):
        case False:
            yield format_violations("additionalProperties", undeclared)
        case {**of_others}:
            yield flatten(
                transform(
                    undeclared,
                    lambda name: find_violations(fields[name], of_others, f"{path}.*"),
                )
            )
    if "items" in schema:
        items = _cast_if_type(value, "array", "ARRAY<VARIANT>")
        yield flatten(
            transform(
                items, lambda item: find_violations(item, schema["items"], f"{path}[]")
            )
        )


def _is_json_type(value: Column, *json_types: str) -> Column:
    return to_json(value).rlike(
        f"^({'|'.join(_TYPE_PATTERNS[json_type] for json_type in json_types)})"
    )


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    return when(_is_json_type(value, json_type), value.try_cast(spark_type))
