"""Expressions that redact URLs, credentials and secret-like strings from text."""

from __future__ import annotations

import re

from meterflow.functions.sql import literal

PROMPT_MARKER = "[已脱敏]"

# Prompt redaction patterns, applied in order: URLs, credential assignments, bearer tokens, JWTs, prefixed keys,
# long hex strings, two base64 alphabets and UUIDs. A capture group is preserved before the marker.
PROMPT_PATTERNS = (
    r"""(?i)\bhttps?://[^\s"'<>，。；、]+""",
    r"(?i)\b((?:api[_-]?key|(?:access|refresh|id|session)[_-]?token|token|session|cookie|set[_-]?cookie|authorization"
    r"""|bearer|password|passwd|pwd|secret|client[_-]?secret|private[_-]?key)\s*[:=]\s*["']?)[^"'\s,;，。；、]{6,}""",
    r"(?i)\b(Bearer\s+)[A-Za-z0-9._~+/=-]{12,}",
    r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\b",
    r"(?i)\b(?:sk|sess|rk|pk|ak|api|key|token|secret)[_-][A-Za-z0-9._~+/=-]{12,}\b",
    r"\b[0-9a-fA-F]{32,}\b",
    r"\b[A-Za-z0-9_-]{48,}\b",
    r"\b[A-Za-z0-9+/]{48,}={0,2}\b",
    r"\b[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b",
)

# Java's \b treats Chinese characters as letters and would miss a secret that follows one; its \w is ASCII-only.
_ASCII_BOUNDARY = r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))"


def redact_prompt(text: str, marker: str = PROMPT_MARKER) -> str:
    """Replace every match of `PROMPT_PATTERNS` in the text with the marker."""
    replacement = marker.replace("\\", "\\\\").replace("$", "\\$")
    for pattern in PROMPT_PATTERNS:
        backreference = "$1" if re.compile(pattern).groups else ""
        ascii_pattern = pattern.replace(r"\b", _ASCII_BOUNDARY)
        text = f"regexp_replace({text}, {literal(ascii_pattern)}, {literal(backreference + replacement)})"
    return text
