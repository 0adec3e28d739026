"""Expensive column expressions that must be evaluated only once per row.

JSON is parsed in the JVM. Only strings that fail there are sent to a Python fallback parser, which determines whether
they are malformed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, VariantType

from meterflow.functions import documents
from meterflow.functions.outsized_json import as_variant
from meterflow.functions.sql import explode_structs, literal, named_struct


def with_computed_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns through a single-row generator, so downstream filters do not re-evaluate the expressions."""
    return rows.selectExpr("*", explode_structs(named_struct(**expressions)))


def _parse_in_python(texts: str) -> Column:
    return_type = ArrayType(VariantType())

    @arrow_udf(return_type)
    def parse_json_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [[*map(as_variant, row or ())] for row in batch.to_pylist()],
            to_arrow_type(return_type),
        )

    return parse_json_batch(expr(texts))


def _with_parsed_json(rows: DataFrame, texts: str, **results: str) -> DataFrame:
    """Parse an array of JSON strings and add the `results` expressions as columns.

    The `{values}` placeholder in each expression refers to the parsed array, with null for malformed strings.
    """
    jvm_parsed = with_computed_once(
        rows, _parsed=f"transform({texts}, _text -> {documents.parsed('_text')})"
    )
    unparsed = f"zip_with({texts}, _parsed, (_text, _value) -> if(_value IS NULL, _text, NULL))"
    retried = jvm_parsed.withColumn(
        "_retried",
        _parse_in_python(f"if(exists(_parsed, v -> v IS NULL), {unparsed}, NULL)"),
    )
    values = (
        "zip_with(_parsed, _retried, (_first, _second) -> coalesce(_first, _second))"
    )
    output_exprs = {
        name: template.replace("{values}", values) for name, template in results.items()
    }
    return with_computed_once(retried, **output_exprs).drop("_parsed", "_retried")


def with_document(rows: DataFrame, text: str, name: str = "document") -> DataFrame:
    """Parse `text` as JSON into a variant column, which is null for malformed input."""
    return _with_parsed_json(rows, f"array({text})", **{name: "{values}[0]"})


def with_sent_events(
    rows: DataFrame, text: str, *words: str, whole_body_counts: bool = False
) -> DataFrame:
    """Add `events`: the JSON objects on the `data:` lines of a server-sent event (SSE) stream, in order.

    Non-data and malformed lines are ignored, and events containing none of `words` may be skipped without parsing.
    With `whole_body_counts`, a body consisting of one JSON object is treated as a single event.
    """
    data_line_pattern = literal(r"(?md)^data:([^\n]*)")
    payloads = f"regexp_extract_all(coalesce({text}, ''), {data_line_pattern})"
    if whole_body_counts:
        object_start_pattern = literal(r"\A[ \t\r\n]*\{")
        payloads = f"array_append({payloads}, if({text} RLIKE {object_start_pattern}, {text}, NULL))"
    candidates = (
        f"filter({payloads}, _payload -> {documents.may_contain('_payload', *words)})"
    )
    return _with_parsed_json(
        rows,
        candidates,
        events=f"filter({{values}}, _value -> {documents.is_object('_value')})",
    )
