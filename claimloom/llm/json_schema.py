"""Validate JSON values against JSON Schemas stored in a column, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    coalesce,
    concat,
    expr,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# Maps the first character of a JSON value to its type. Any other character indicates a number.
TYPES_BY_FIRST_CHAR = """
    map('{', 'object', '[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null')
"""


def get_variant_field(value: Column, name: str, spark_type: str = "string") -> Column:
    """Return a field of a variant object, or null if it is missing or cannot be cast to ``spark_type``."""
    return try_variant_get(value, f"$.{name}", spark_type)


def find_schema_violations(
    value: Column, schema: Column, path: Column, depth: int
) -> Column:
    """How the variant ``value`` breaks the variant ``schema``, as texts like ``$.city: wrong type``.

    The keywords checked are type, enum, minimum, maximum, minLength, maxLength, minItems, maxItems,
    required, properties, additionalProperties and items. A null schema allows anything. What a schema
    constrains more than ``depth`` levels down is reported as too deep, and never passed unchecked.
    """
    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    children = _get_children_with_schemas(fields, items, schema, path)
    checks = _build_violation_conditions(value, schema, array_size(items))
    if depth == 0:
        checks["too deep to check"] = size(children) > 0
    missing_fields = array_except(
        get_variant_field(schema, "required", "array<string>"), map_keys(fields)
    )
    violations = [
        F.array(
            *(
                when(failed, concat(path, lit(f": {message}")))
                for message, failed in checks.items()
            )
        ),
        transform(
            missing_fields, lambda name: concat(path, lit("."), name, lit(": missing"))
        ),
    ]
    if depth > 0:
        nested = transform(
            children,
            lambda child: find_schema_violations(
                child.value, child.schema, child.path, depth - 1
            ),
        )
        violations.append(flatten(nested))
    return concat_non_null(*violations)


def concat_non_null(*arrays: Column) -> Column:
    """Concatenate arrays, skipping null arrays and null elements."""
    non_null_arrays = F.filter(F.array(*arrays), lambda array: array.isNotNull())
    return F.filter(flatten(non_null_arrays), lambda item: item.isNotNull())


def _build_violation_conditions(
    value: Column, schema: Column, item_count: Column
) -> dict[str, Column]:
    json_text = to_json(value)
    json_type = coalesce(
        try_element_at(expr(TYPES_BY_FIRST_CHAR), substring(json_text, 1, 1)),
        lit("number"),
    )
    number = when(json_type == "number", value.try_cast("double"))
    length = when(json_type == "string", F.length(value.try_cast("string")))
    declared_type = get_variant_field(schema, "type")
    allowed_types = coalesce(
        get_variant_field(schema, "type", "array<string>"), F.array(declared_type)
    )
    is_allowed_integer = (
        array_contains(allowed_types, "integer")
        & (json_type == "number")
        & (number % 1 == 0)
    )
    enum_values = transform(
        get_variant_field(schema, "enum", "array<variant>"),
        lambda choice: to_json(choice),
    )

    def is_out_of_range(actual: Column, min_key: str, max_key: str) -> Column:
        return (get_variant_field(schema, min_key, "double") > actual) | (
            get_variant_field(schema, max_key, "double") < actual
        )

    return {
        "not allowed": ~schema.try_cast("boolean"),
        "wrong type": declared_type.isNotNull()
        & ~array_contains(allowed_types, json_type)
        & ~is_allowed_integer,
        "not one of the choices": ~array_contains(enum_values, json_text),
        "out of range": is_out_of_range(number, "minimum", "maximum"),
        "wrong length": is_out_of_range(length, "minLength", "maxLength"),
        "wrong number of items": is_out_of_range(item_count, "minItems", "maxItems"),
    }


def _get_children_with_schemas(
    fields: Column, items: Column, schema: Column, path: Column
) -> Column:
    """Return a (path, value, schema) struct for each object field or array item that has a subschema."""

    def make_child(path_segment: Column, value: Column, subschema: Column) -> Column:
        return struct(
            concat(path, path_segment).alias("path"),
            value.alias("value"),
            subschema.alias("schema"),
        )

    def field_to_child(entry: Column) -> Column:
        field_schema = try_element_at(
            get_variant_field(schema, "properties", "map<string, variant>"),
            entry["key"],
        )
        subschema = coalesce(
            field_schema, get_variant_field(schema, "additionalProperties", "variant")
        )
        return make_child(concat(lit("."), entry["key"]), entry["value"], subschema)

    def item_to_child(item: Column, index: Column) -> Column:
        return make_child(
            format_string("[%d]", index),
            item,
            get_variant_field(schema, "items", "variant"),
        )

    children = concat_non_null(
        transform(map_entries(fields), field_to_child), transform(items, item_to_child)
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())
