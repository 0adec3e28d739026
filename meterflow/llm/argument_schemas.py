"""JSON Schema validation of tool arguments, implemented as Spark SQL expressions over variants."""

from __future__ import annotations

import json
from collections.abc import Mapping

from meterflow.functions.sql import any_of, literal

# Regexes that identify a value's type from its serialized JSON.
TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
    "integer": r"^-?\d+(\.0+)?$",
}
VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
ANNOTATION_KEYWORDS = {"title", "description", "default", "examples"}


def _violation_if(condition: str, error_code: str, path: str) -> str:
    return f"if({condition}, array({literal(f'{error_code} {path}')}), array())"


def _has_type(value: str, name: str) -> str:
    return f"to_json({value}) RLIKE {literal(TYPE_PATTERNS[name])}"


def _property_violations(value: str, schema: Mapping, path: str) -> list[str]:
    fields = f"try_cast({value} AS map<string, variant>)"
    properties = schema.get("properties", {})
    checks = [
        _violation_if(
            f"NOT map_contains_key({fields}, {literal(name)})",
            "missing",
            f"{path}.{name}",
        )
        for name in schema.get("required", ())
    ]
    checks += [
        find_schema_violations(
            f"{fields}[{literal(name)}]", subschema, f"{path}.{name}"
        )
        for name, subschema in properties.items()
    ]
    if schema.get("additionalProperties") is False:
        extra_keys = f"array_except(map_keys({fields}), {literal(list(properties))})"
        checks.append(
            f"coalesce(transform({extra_keys}, key -> {literal(f'unexpected {path}.')} || key), array())"
        )
    return checks


def find_schema_violations(value: str, schema: Mapping, path: str = "$") -> str:
    """The list of ways in which the variant `value` breaks a schema, such as "missing $.city". A null value has none.

    A schema with a keyword outside `CHECKED` and `DESCRIPTIVE` is refused, so that no rule goes unchecked unnoticed.
    """
    if unsupported := schema.keys() - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported keywords in the schema of {path}: {', '.join(sorted(unsupported))}"
        )
    checks = ["cast(array() AS array<string>)"]
    if types := schema.get("type"):
        type_matches = any_of(
            *(
                _has_type(value, name)
                for name in ([types] if isinstance(types, str) else types)
            )
        )
        checks.append(_violation_if(f"NOT {type_matches}", "wrong_type", path))
    if "enum" in schema:
        allowed = ", ".join(
            f"to_json(parse_json({literal(json.dumps(option))}))"
            for option in schema["enum"]
        )
        checks.append(
            _violation_if(f"to_json({value}) NOT IN ({allowed})", "not_allowed", path)
        )
    for keyword, op in (("minimum", "<"), ("maximum", ">")):
        if keyword in schema:
            number = (
                f"if({_has_type(value, 'number')}, try_cast({value} AS double), NULL)"
            )
            checks.append(
                _violation_if(
                    f"{number} {op} {literal(float(schema[keyword]))}",
                    "out_of_range",
                    path,
                )
            )
    if "items" in schema:
        item = f"item_{path.count('[]')}"
        item_check = find_schema_violations(item, schema["items"], f"{path}[]")
        checks.append(
            f"coalesce(flatten(transform(try_cast({value} AS array<variant>), {item} -> {item_check})), array())"
        )
    return f"concat({', '.join(checks + _property_violations(value, schema, path))})"
