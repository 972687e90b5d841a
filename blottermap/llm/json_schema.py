"""Column expressions that validate ``variant`` values against the JSON Schema subset used by tool definitions."""

import json
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from blottermap.llm.corpus import evaluate_once

# Spark type names for each JSON type.
SPARK_TYPES = {
    "null": ["VOID"],
    "boolean": ["BOOLEAN"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "string": ["STRING"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# Predicate per keyword, applied to a ``_to_typed_struct`` result. Null means the keyword does not apply to the type.
ASSERTIONS: dict[str, Callable[[Column, Any], Column]] = {
    "type": lambda value, types: _has_type(
        value, [types] if isinstance(types, str) else types
    ),
    "enum": lambda value, options: value["json"].isin(
        [_to_canonical_json(option) for option in options]
    ),
    "const": lambda value, expected: value["json"] == _to_canonical_json(expected),
    "minimum": lambda value, limit: value["number"] >= limit,
    "maximum": lambda value, limit: value["number"] <= limit,
    "exclusiveMinimum": lambda value, limit: value["number"] > limit,
    "exclusiveMaximum": lambda value, limit: value["number"] < limit,
    "minLength": lambda value, limit: F.length(value["string"]) >= limit,
    "maxLength": lambda value, limit: F.length(value["string"]) <= limit,
    "pattern": lambda value, pattern: value["string"].rlike(pattern),
    "minItems": lambda value, limit: F.array_size(value["array"]) >= limit,
    "maxItems": lambda value, limit: F.array_size(value["array"]) <= limit,
}
STRUCTURAL_KEYWORDS = {"properties", "required", "additionalProperties", "items"}


def find_schema_violations(
    value: Column,
    schema: Mapping[str, Any],
    wildcard: str | None = None,
    path: str = "$",
) -> Column:
    """Return an array with a ``"<path>: <keyword>"`` entry for each constraint in ``schema`` that ``value`` violates.

    A value whose JSON matches the ``wildcard`` regex satisfies any schema. Unsupported keywords raise ``ValueError``,
    so no constraint is silently ignored.
    """
    unsupported = (
        set(schema) - set(ASSERTIONS) - STRUCTURAL_KEYWORDS - ANNOTATION_KEYWORDS
    )
    if unsupported:
        raise ValueError(
            f"Unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )

    def check(is_valid: Column, keyword: str) -> Column:
        return F.when(~is_valid, F.array(F.lit(f"{path}: {keyword}")))

    def validate_items(
        values: Column, subschema: Mapping[str, Any], suffix: str
    ) -> Column:
        return F.flatten(
            F.transform(
                values,
                lambda item: find_schema_violations(
                    item, subschema, wildcard, path + suffix
                ),
            )
        )

    def validate(typed_value: Column) -> Column:
        members = typed_value["object"]
        properties = schema.get("properties", {})
        violations = [
            check(predicate(typed_value, schema[keyword]), keyword)
            for keyword, predicate in ASSERTIONS.items()
            if keyword in schema
        ]
        violations += [
            check(F.map_contains_key(members, name), f"required {name}")
            for name in schema.get("required", ())
        ]
        violations += [
            F.when(
                F.map_contains_key(members, name),
                find_schema_violations(
                    members[name], subschema, wildcard, f"{path}.{name}"
                ),
            )
            for name, subschema in properties.items()
        ]
        additional_schema = schema.get("additionalProperties", True)
        additional_values = F.map_values(
            F.map_filter(members, lambda name, _: ~name.isin(list(properties)))
        )
        if additional_schema is False:
            violations.append(
                check(F.array_size(additional_values) == 0, "additionalProperties")
            )
        elif additional_schema is not True:
            violations.append(
                validate_items(additional_values, additional_schema, ".*")
            )
        if "items" in schema:
            violations.append(
                validate_items(typed_value["array"], schema["items"], "[]")
            )
        empty = F.array().cast("array<string>")
        result = F.array_distinct(
            F.flatten(F.array_compact(F.array(empty, *violations)))
        )
        return (
            F.when(typed_value["json"].rlike(rf"\A(?:{wildcard})\z"), empty).otherwise(
                result
            )
            if wildcard
            else result
        )

    return evaluate_once(evaluate_once(value, _to_typed_struct), validate)


def _to_typed_struct(value: Column) -> Column:
    """Convert a variant to a struct of its ``kind``, its ``json`` and its content in a field named after its type."""
    type_name = F.coalesce(
        F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit("VOID")
    )
    field_types = {
        "number": "double",
        "string": "string",
        "array": "array<variant>",
        "object": "map<string, variant>",
    }

    def build_struct(type_name: Column) -> Column:
        fields = (
            F.when(
                type_name.isin(SPARK_TYPES[name]),
                F.try_variant_get(value, "$", data_type),
            ).alias(name)
            for name, data_type in field_types.items()
        )
        return F.struct(
            type_name.alias("kind"),
            F.coalesce(F.to_json(value), F.lit("null")).alias("json"),
            *fields,
        )

    return evaluate_once(type_name, build_struct)


def _has_type(value: Column, types: list[str]) -> Column:
    is_integer = (value["number"] % 1).eqNullSafe(0)
    return reduce(
        or_,
        (
            is_integer if name == "integer" else value["kind"].isin(SPARK_TYPES[name])
            for name in types
        ),
    )


def _to_canonical_json(literal: Any) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(literal))))
