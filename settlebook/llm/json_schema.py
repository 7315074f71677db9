"""JSON Schema validation using built-in Spark expressions on the variant type."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from settlebook.llm.columns import let

Schema = Mapping[str, Any]

_VALIDATION_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Patterns matching the Spark types that ``schema_of_variant`` returns for each JSON type.
_TYPE_PATTERNS = {
    "null": r"^VOID",
    "boolean": r"^BOOLEAN",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))",
    "number": r"^(BIGINT|DECIMAL|DOUBLE)",
    "string": r"^STRING",
    "array": r"^ARRAY",
    "object": r"^OBJECT",
}


def schema_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return an array with a ``keyword:path`` entry for each ``schema`` keyword the variant violates.

    A missing value has no violations. Unsupported keywords raise ``ValueError`` rather than being ignored.
    """
    unsupported = set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"Cannot check {sorted(unsupported) or 'additionalProperties'} at {path}"
        )

    def find_violations(variant: Column, spark_type: Column) -> Column:
        def cast_if_type(json_type: str, target_type: str) -> Column:
            return when(
                spark_type.rlike(_TYPE_PATTERNS[json_type]),
                try_variant_get(variant, "$", target_type),
            )

        items = cast_if_type("array", "array<variant>")
        fields = cast_if_type("object", "map<string,variant>")
        number = cast_if_type("number", "double")
        text = cast_if_type("string", "string")
        violation_checks = {
            "type": lambda names: ~spark_type.rlike(
                "|".join(_TYPE_PATTERNS[name] for name in _as_list(names))
            ),
            "enum": lambda options: ~to_json(variant).isin(
                *map(_canonical_json, options)
            ),
            "minimum": lambda minimum: number < minimum,
            "maximum": lambda maximum: number > maximum,
            "minLength": lambda min_length: length(text) < min_length,
            "maxLength": lambda max_length: length(text) > max_length,
            "pattern": lambda pattern: ~text.rlike(pattern),
            "minItems": lambda min_items: array_size(items) < min_items,
            "maxItems": lambda max_items: array_size(items) > max_items,
        }
        violations = [
            array(when(check(schema[keyword]), f"{keyword}:{path}"))
            for keyword, check in violation_checks.items()
            if keyword in schema
        ]
        if "items" in schema:
            item_violations = transform(
                items,
                lambda item: schema_violations(item, schema["items"], f"{path}[]"),
            )
            violations.append(flatten(item_violations))
        if schema.keys() & {"properties", "required", "additionalProperties"}:
            violations.append(
                let(
                    fields,
                    lambda obj: _union_arrays(
                        list(_field_violations(obj, schema, path))
                    ),
                )
            )
        return _union_arrays(violations)

    return let(
        value,
        lambda variant: let(
            schema_of_variant(variant),
            lambda spark_type: find_violations(variant, spark_type),
        ),
    )


def _field_violations(fields: Column, schema: Schema, path: str) -> Iterator[Column]:
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield array(when(~map_contains_key(fields, name), f"required:{path}.{name}"))
    for name, subschema in properties.items():
        yield schema_violations(fields[name], subschema, f"{path}.{name}")
    if not schema.get("additionalProperties", True):
        extra_keys = array_except(
            map_keys(fields), lit(list(properties)).cast("array<string>")
        )
        yield transform(
            extra_keys, lambda name: concat(lit(f"additionalProperties:{path}."), name)
        )


def _union_arrays(arrays: list[Column]) -> Column:
    """Return the distinct elements of the arrays, ignoring null arrays and null elements."""
    nested = array(*arrays).cast("array<array<string>>")
    return array_distinct(array_compact(flatten(array_compact(nested))))


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names


def _canonical_json(value: Any) -> Column:
    return to_json(parse_json(lit(json.dumps(value))))
