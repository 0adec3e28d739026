"""Helpers for building literals, conditions and aliased columns with Spark SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The dollar sign is escaped because Spark substitutes ${...} in SQL text before parsing it.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are rejected, as they depend on the host time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return (dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def literal(value: object) -> str:
    """Render a Python value as a safely escaped SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value).lower()
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"timestamp_micros({to_micros(value)})"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(expression: str, values: Iterable[object]) -> str:
    """Check whether `expression` equals one of `values`; false if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def all_of(*conditions: str | None) -> str:
    """Combine the non-empty conditions with AND; true if there are none."""
    return (
        "("
        + (
            " AND ".join(f"({condition})" for condition in conditions if condition)
            or "true"
        )
        + ")"
    )


def any_of(*conditions: str | None) -> str:
    """Combine the non-empty conditions with OR; false if there are none."""
    return (
        "("
        + (
            " OR ".join(f"({condition})" for condition in conditions if condition)
            or "false"
        )
        + ")"
    )


def holds(condition: str) -> str:
    """Coalesce a null condition to false, making it safe to negate or return."""
    return f"coalesce({condition}, false)"


def columns_equal(**wanted: object) -> str:
    """Check whether every named column equals its given value. Columns given None are not filtered."""
    return all_of(
        *(
            f"{column} = {literal(value)}"
            for column, value in wanted.items()
            if value is not None
        )
    )


def first_label(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true, else `otherwise`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_lookup(
    expression: str, mapping: Mapping[object, object], otherwise: object = None
) -> str:
    """Build a CASE expression that looks up `expression` in `mapping`, defaulting to `otherwise`."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(otherwise)} END"


def compare_by_operator(left: str, operator: str, right: str) -> str:
    """Compare two expressions using an operator read from the data, one of > >= < <= == !=."""
    branches = " ".join(
        f"WHEN '{op}' THEN {left} {op} {right}"
        for op in (">", ">=", "<", "<=", "==", "!=")
    )
    return holds(f"CASE {operator} {branches} END")


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def explode_structs(*structs: str) -> str:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return f"inline(array({', '.join(structs)}))"


def find_first(array: str, predicate: str) -> str:
    """Return the first element of `array` that satisfies the lambda `predicate`, or null."""
    return f"get(filter({array}, {predicate}), 0)"


def array_length(array: str) -> str:
    """Return the number of elements in `array`; 0 if it is null."""
    return f"coalesce(array_size({array}), 0)"


def named(**expressions: str) -> list[Column]:
    """Build columns for `select`, `groupBy` or `agg`, aliased to the keyword names."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def to_columns(**expressions: str) -> dict[str, Column]:
    """Build columns for `withColumns`. An expression may reference a new column defined earlier in the same call."""
    return {name: expr(expression) for name, expression in expressions.items()}
