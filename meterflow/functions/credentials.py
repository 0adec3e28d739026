"""Credential masking for log lines and error bodies: plain text, JSON, double-encoded JSON and truncated input."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, when

REDACTION_MASK = "***"

# Substrings of the field names that hold credentials in logs. Token count fields are excluded.
CREDENTIAL_PATTERN = (
    r"password|passwd|passphrase|pwd|secret|token(?!(?<=_token)s\b|_count\b)|(?:api|private|access)[_-]?key"
    r"|authorization|cookie|credential"
)

_CREDENTIAL_NAME = re.compile(CREDENTIAL_PATTERN, re.IGNORECASE)
_ASSIGNMENT = re.compile(
    rf"""(?:{CREDENTIAL_PATTERN})[\w-]{{0,64}}+(?:\\*["'])?\s*(?:=>|[:=])\s*|\bbearer\s+""",
    re.IGNORECASE,
)
_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_MEMBER = re.compile(rf"({_STRING})(\s*:\s*)?", re.DOTALL)
_NESTING = re.compile(
    rf"""{_STRING}|'(?:[^'\\]++|\\.)*+'|\\.|([\[{{])|([\]}}])""", re.DOTALL
)
_VALUE = re.compile(
    r"""(?is)(\\*["'])(?:(?!\1)\\?.)*+\1?|(?:(?:bearer|basic)\s+)?[^\s,;&"'\]}]*"""
)


def _scan_value(text: str, start: int) -> tuple[int, str]:
    """Return the end offset and enclosing quote of the value at `start`. Unterminated values extend to the end."""
    if not text.startswith(("[", "{"), start):
        match = _VALUE.match(text, start)
        return match.end(), match[1] or ""
    depth = 0
    for token in _NESTING.finditer(text, start):
        depth += bool(token[1]) - bool(token[2])
        if not depth:
            return token.end(), ""
    return len(text), ""


def _mask_plain_text(text: str) -> str:
    parts, pos = [], 0
    while match := _ASSIGNMENT.search(text, pos):
        end, quote = _scan_value(text, match.end())
        parts += [
            text[pos : match.end()],
            f"{quote}{REDACTION_MASK}{quote}" if end > match.end() else "",
        ]
        pos = end
    return "".join([*parts, text[pos:]])


def _mask_json(text: str) -> str:
    parts, pos = [], 0
    while match := _MEMBER.search(text, pos):
        try:
            decoded = json.loads(match[1], strict=False)
        except ValueError:
            parts += [_mask_plain_text(text[pos : match.end()])]
            pos = match.end()
            continue
        masked = mask_text(decoded)
        encoded = match[1] if masked == decoded else json.dumps(masked)
        parts += [text[pos : match.start()], encoded, match[2] or ""]
        pos = match.end()
        if match[2] and _CREDENTIAL_NAME.search(decoded):
            parts.append(f'"{REDACTION_MASK}"')
            pos = _scan_value(text, pos)[0]
    return "".join([*parts, text[pos:]])


def _looks_like_json(text: str) -> bool:
    """Check whether the text has double-quoted strings with only JSON tokens outside them."""
    remainder = re.sub(_STRING, "", text, flags=re.DOTALL)
    return len(remainder) < len(text) and bool(
        re.fullmatch(r"(?:[\s\[\]{},:\d.eE+-]++|true|false|null)*+", remainder)
    )


def mask_text(text: str) -> str:
    """Mask the entire value of every credential, at any nesting depth. JSON stays well-formed."""
    return _mask_json(text) if _looks_like_json(text) else _mask_plain_text(text)


def without_credentials(column: str) -> Column:
    """Apply `mask_text` to a column. Only values that may contain a credential are sent to the Python UDF."""

    @arrow_udf("string")
    def mask_credentials(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and mask_text(text) for text in texts.to_pylist()], pa.string()
        )

    text = col(column)
    return coalesce(
        mask_credentials(
            when(text.rlike(rf"(?i){CREDENTIAL_PATTERN}|bearer|\\u00"), text)
        ),
        text,
    )
