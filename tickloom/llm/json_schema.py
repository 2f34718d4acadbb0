"""Column expressions for JSON Schema validation and canonical JSON serialization."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.parsing import parse_json

ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    "minItems",
    "maxItems",
    "properties",
    "required",
    "additionalProperties",
}


def canonical_json(value: Column) -> Column:
    """Serialize a variant, or a struct of variants, as compact JSON with explicit nulls.

    Variant objects have sorted keys, strings are escaped consistently and numbers have no trailing
    zeros. Numbers in scientific notation keep it if they are below 0.001 or at least ten million.
    """
    text = F.to_json(value, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|\.0(?!\d)', "$1")


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array of schema violations for a parsed JSON value, e.g. ``$.limit: maximum``.

    A missing value has no violations. Raises ``ValueError`` if the schema has keys outside
    ``KEYWORDS`` and ``ANNOTATIONS``, since those constraints would otherwise be silently ignored.
    """
    if unsupported := set(schema) - KEYWORDS - ANNOTATIONS:
        raise ValueError(f"{path}: unsupported schema keywords {sorted(unsupported)}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{path}: additionalProperties must be true or false")
    messages = [
        F.when(is_violated, f"{path}{rule}")
        for rule, is_violated in _build_checks(value, schema)
    ]
    violations = [F.array_compact(F.array(*messages).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(_as_map(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        item_violations = F.transform(
            _as_array(value), lambda x: find_violations(x, schema["items"], f"{path}[]")
        )
        violations.append(F.array_distinct(F.flatten(item_violations)))
    return F.flatten(F.array_compact(F.array(*violations)))


def _as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (_as_number(value) % 1 == 0)
    # Map JSON Schema types to the Spark type names returned by schema_of_variant.
    type_patterns = {
        "null": "VOID",
        "boolean": "BOOLEAN",
        "number": "BIGINT|DECIMAL|DOUBLE",
        "string": "STRING",
        "array": "ARRAY",
        "object": "OBJECT",
    }
    return F.schema_of_variant(value).rlike(f"^({type_patterns[json_type]})")


def _as_number(value: Column) -> Column:
    return F.when(_has_type(value, "number"), F.try_variant_get(value, "$", "double"))


def _as_string(value: Column) -> Column:
    return F.when(_has_type(value, "string"), F.try_variant_get(value, "$", "string"))


def _build_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield each rule's label and violation condition, which is null if the rule does not apply."""
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~F.array_max(
            F.array(*[_has_type(value, name) for name in allowed_types])
        )
    if "enum" in schema:
        allowed_values = [
            canonical_json(parse_json(F.lit(json.dumps(x)))) for x in schema["enum"]
        ]
        yield ": enum", ~canonical_json(value).isin(*allowed_values)
    if "pattern" in schema:
        yield ": pattern", ~_as_string(value).rlike(schema["pattern"])
    range_checks = {
        ("minimum", "maximum"): _as_number(value),
        ("minLength", "maxLength"): F.length(_as_string(value)),
        ("minItems", "maxItems"): F.array_size(_as_array(value)),
    }
    for (min_key, max_key), actual in range_checks.items():
        if min_key in schema:
            yield f": {min_key}", actual < schema[min_key]
        if max_key in schema:
            yield f": {max_key}", actual > schema[max_key]
    for name in schema.get("required", []):
        yield f".{name}: required", ~F.map_contains_key(_as_map(value), name)
    if not schema.get("additionalProperties", True):
        allowed_keys = list(schema.get("properties", {}))
        actual_keys = F.map_keys(_as_map(value))
        yield ": additionalProperties", F.exists(
            actual_keys, lambda name: ~name.isin(allowed_keys)
        )
