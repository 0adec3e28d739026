"""Lenient access to JSON documents through Spark's variant type. Type mismatches return null."""

from __future__ import annotations

from meterflow.functions.sql import any_of, literal

_END_MARKER = "meterflow:end-of-document"


def parsed(text: str) -> str:
    """Parse the whole text as one JSON value; null if Spark rejects it, in which case `with_document` retries.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is wrapped in an
    array with an end marker, which must then be parsed as the second element.
    """
    wrapped = f"""try_parse_json(concat('[', {text}, ',"{_END_MARKER}"]'))"""
    unwrapped = f"if(try_variant_get(_pair, '$[1]', 'string') = '{_END_MARKER}', try_variant_get(_pair, '$[0]'), NULL)"
    return f"transform(array({wrapped}), _pair -> {unwrapped})[0]"


def may_contain(text: str, *keywords: str) -> str:
    """Check whether JSON text may contain a keyword made of ASCII letters, digits, quotes and underscores.

    This prefilter is far cheaper than parsing and has no false negatives: the only other way to encode such a keyword
    is with a Unicode escape.
    """
    return any_of(
        *(
            f"contains({text}, {literal(substring)})"
            for substring in (*keywords, r"\u00")
        )
    )


def field(variant: str, path: str, data_type: str = "variant") -> str:
    """Extract the value at a dotted path, cast to `data_type` where possible. An empty path selects the root."""
    return f"try_variant_get({variant}, {literal('$.' + path if path else '$')}, '{data_type}')"


def items(variant: str, path: str = "") -> str:
    """Extract the array at a path; an empty array for any other type."""
    return f"coalesce({field(variant, path, 'array<variant>')}, array())"


def is_object(variant: str, path: str = "") -> str:
    """Check whether the value at a path is an object."""
    return f"({field(variant, path, 'struct<_any:variant>')} IS NOT NULL)"


def kind(variant: str, path: str = "") -> str:
    """Return the SQL type name of the value at a path, e.g. STRING, BIGINT, or VOID for a JSON null."""
    return f"schema_of_variant({field(variant, path)})"


def is_number(variant: str, path: str = "") -> str:
    """Check whether the value at a path is a number. Numeric strings do not count."""
    return f"coalesce(left({kind(variant, path)}, 7) IN ('BIGINT', 'DECIMAL', 'DOUBLE'), false)"


def is_absent(variant: str, path: str = "") -> str:
    """Check whether a path is missing or holds a JSON null."""
    return (
        f"({field(variant, path)} IS NULL OR is_variant_null({field(variant, path)}))"
    )


def string(variant: str, path: str = "") -> str:
    """Extract the string at a path; null for any other type."""
    return (
        f"if({kind(variant, path)} = 'STRING', {field(variant, path, 'string')}, NULL)"
    )


def integer(variant: str, path: str = "") -> str:
    """Extract the integer at a path; null for any other type."""
    return (
        f"if({kind(variant, path)} = 'BIGINT', {field(variant, path, 'bigint')}, NULL)"
    )


def number(variant: str, path: str = "", data_type: str = "bigint") -> str:
    """Extract the number at a path as `data_type`; null for non-numeric values."""
    return f"if({is_number(variant, path)}, {field(variant, path, data_type)}, NULL)"


def get_string(variant: str, path: str = "type") -> str:
    """Cast the value at a path to a string, for comparison with a known constant."""
    return field(variant, path, "string")


def canonical_json(variant: str, path: str = "") -> str:
    """Serialize a value as JSON with normalized key order, whitespace and escapes. Missing values become JSON null."""
    return f"coalesce(to_json({field(variant, path)}), 'null')"
