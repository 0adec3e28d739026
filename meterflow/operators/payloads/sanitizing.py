"""Sanitize request bodies for storage. Masking values at any nesting depth requires a small pandas UDF."""

from __future__ import annotations

import json
import re
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, octet_length, pandas_udf

from meterflow.functions.outsized_json import limit_json_depth, refuse_constant

MASK = "[REDACTED]"

# A key is sensitive if it is one of these names, ends in _key, or contains one of these words.
SENSITIVE_NAMES = ("authorization", "proxy-authorization", "x-api-key")
SENSITIVE_WORDS = (
    "secret token password passwd passphrase privatekey private_key apikey api_key accesskeyid bearer cookie "
    "credential session jwt signature"
).split()

# Array fields that hold the conversation history, oldest item first.
_HISTORY_FIELDS = ("messages", "contents")
_SENSITIVE_WORD_PATTERN = re.compile("|".join(SENSITIVE_WORDS))

# Numbers are kept as strings wrapped in this sentinel to avoid floating-point precision loss.
_NUMBER_SENTINEL = uuid4().hex
# Placeholders for masked values and deeply nested fragments, replaced during final serialization.
_HIDDEN, _PART_MARK = uuid4().hex, uuid4().hex
_PART_PLACEHOLDER_PATTERN = re.compile(rf'\["{_PART_MARK}(\d+)"\]')

# Python's JSON parser is recursive, so limit the nesting depth parsed in a single call.
_LEVELS_PER_PART = 200


def is_sensitive(key: str) -> bool:
    """Return whether a key's value must be masked. Token count fields are exempt."""
    name = key.strip(" ").lower()
    if name == "token_count" or name.endswith("_tokens"):
        return False
    return (
        name in SENSITIVE_NAMES
        or name.endswith("_key")
        or bool(_SENSITIVE_WORD_PATTERN.search(name))
    )


def _mask_sensitive_values(members: dict) -> dict:
    return {
        key: _HIDDEN if is_sensitive(key) else value for key, value in members.items()
    }


def _wrap_number(number: str) -> str:
    return f"{_NUMBER_SENTINEL}{number}{_NUMBER_SENTINEL}"


def _parsed(text: str) -> object:
    return json.loads(
        text,
        object_hook=_mask_sensitive_values,
        parse_int=_wrap_number,
        parse_float=_wrap_number,
        parse_constant=refuse_constant,
    )


def _to_compact_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _serialize_masked_json(value: object, fragments: list[str]) -> tuple[bytes, int]:
    """Return a parsed value as compact UTF-8 JSON with nested fragments restored, and the count of masked values."""
    chunks, stack = [], [_to_compact_json(value)]
    while stack:
        prefix, *rest = _PART_PLACEHOLDER_PATTERN.split(stack.pop())
        chunks.append(prefix)
        stack += reversed(
            [
                text if index % 2 else fragments[int(text)]
                for index, text in enumerate(rest)
            ]
        )
    text = (
        "".join(chunks)
        .replace(f'"{_NUMBER_SENTINEL}', "")
        .replace(f'{_NUMBER_SENTINEL}"', "")
    )
    return text.replace(_HIDDEN, MASK).encode("utf-8", "backslashreplace"), text.count(
        _HIDDEN
    )


def _truncate_document(
    document: object, fragments: list[str], excess_bytes: int, max_bytes: int
) -> bytes:
    """Drop just enough of the oldest history items to save `excess_bytes`; else keep only the model, if it fits."""
    members = document if isinstance(document, dict) else {}
    for name in _HISTORY_FIELDS:
        history = members.get(name)
        saved_bytes = 0
        for drop_count, item in enumerate(
            history[:-1] if isinstance(history, list) else (), 1
        ):
            saved_bytes += len(_serialize_masked_json(item, fragments)[0]) + len(",")
            if saved_bytes >= excess_bytes:
                return _serialize_masked_json(
                    {**members, name: history[drop_count:]}, fragments
                )[0]
    fallback_body = _serialize_masked_json(
        {name: value for name, value in members.items() if name == "model"}, fragments
    )[0]
    return fallback_body if len(fallback_body) <= max_bytes else b"{}"


def sanitize(text: str, max_bytes: int) -> tuple[int | None, bool | None, str | None]:
    """Mask and truncate a JSON body. Return (masked key count, truncated flag, body), all None if it is malformed."""
    fragments: list[str] = []

    def store_fragment(fragment: str) -> str:
        fragments.append(_to_compact_json(_parsed(fragment)))
        return f"{_PART_MARK}{len(fragments) - 1}"

    try:
        document = _parsed(limit_json_depth(text, _LEVELS_PER_PART, store_fragment))
    except ValueError:
        return None, None, None
    body, masked_count = _serialize_masked_json(document, fragments)
    excess_bytes = len(body) - max_bytes
    return (
        masked_count,
        excess_bytes > 0,
        (
            _truncate_document(document, fragments, excess_bytes, max_bytes)
            if excess_bytes > 0
            else body
        ).decode(),
    )


def sanitized_bodies(exchanges_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the masked, size-limited `body` of every exchange whose request is valid JSON."""

    def sanitize_batch(texts):
        return pd.DataFrame(
            [sanitize(text, max_bytes) for text in texts],
            columns=["redacted_keys", "truncated", "body"],
        )

    sanitize_udf = pandas_udf(
        sanitize_batch, "redacted_keys int, truncated boolean, body string"
    )
    bodies_df = exchanges_df.where("request_body IS NOT NULL")
    # The inline generator prevents the filter below from evaluating the UDF a second time.
    sanitized_df = bodies_df.select(
        "id",
        octet_length("request_body").alias("original_bytes"),
        inline(array(sanitize_udf("request_body"))),
    )
    return sanitized_df.where("body IS NOT NULL")
