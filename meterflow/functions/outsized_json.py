"""Python fallback for well-formed JSON that Spark's parser rejects.

Spark fails on strings of 20 million characters, numbers of 1,000 digits, 1,000 nesting levels and duplicate keys. All
four are client-controlled, so none of them may let a request bypass billing or moderation.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable

from pyspark.sql.variant_utils import VariantBuilder

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)

# Spark parses no container at this depth, so a placeholder here cannot disagree with a natively parsed value.
_DEPTH_LIMIT = 1000
_MAX_VARIANT_BYTES = 128 * 1024 * 1024


def refuse_constant(constant: str) -> None:
    """Reject NaN and Infinity, which `json.loads` accepts by default. Pass this as `parse_constant`."""
    raise ValueError(f"{constant} is not JSON")


def limit_json_depth(
    text: str, depth_limit: int, make_placeholder: Callable[[str], str]
) -> str:
    """Limit the nesting of arbitrarily deep JSON text to `depth_limit`.

    Each container at a multiple of that depth is replaced, innermost first, by an array holding the string that
    `make_placeholder` returns for its text. The callback must parse its input so that malformed JSON is still detected.
    """
    if text.count("[") + text.count("{") < depth_limit:
        return text
    stack, depth, pos = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[1] and (depth := depth + 1) % depth_limit == 0:
            stack[-1].append(text[pos : token.start()])
            stack.append([])
            pos = token.start()
        elif token[2] and (depth := depth - 1) % depth_limit == depth_limit - 1:
            if depth < 0:
                raise ValueError("a bracket closes nothing")
            container = "".join([*stack.pop(), text[pos : token.end()]])
            # Wrap the placeholder in brackets so that a container in key position does not become a valid key.
            stack[-1].append(f"[{json.dumps(make_placeholder(container))}]")
            pos = token.end()
    if depth:
        raise ValueError("a bracket is left open")
    return "".join([*stack[0], text[pos:]])


class _LargeVariantBuilder(VariantBuilder):
    """PySpark's VariantBuilder, extended with the format's four-byte offsets for values over 16 MiB."""

    def _get_integer_size(self, value: int) -> int:
        return max((value.bit_length() + 7) // 8, 1)


def _digest(container: str) -> str:
    value = json.loads(container, parse_constant=refuse_constant)
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


def _sanitize_token(token: re.Match) -> str:
    """Round long numbers to the nearest double and replace unpaired surrogates in strings with '?', as Spark does."""
    if token[1]:
        return repr(float(token[1])).replace("inf", "1e999")
    if "\\u" not in token[0]:
        return token[0]
    return json.dumps(json.loads(token[0]).encode(errors="replace").decode())


_STRING_OR_LONG_NUMBER = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?<![-+.\w])(?=-?[0-9]{99})(-?[1-9][0-9]*+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)',
    re.DOTALL,
)


def as_variant(text: str | None) -> dict[str, bytes] | None:
    """Encode JSON as a variant's `value` and `metadata`; None if it is malformed. Duplicate keys keep the last value.

    Containers nested 1,000 levels deep are replaced by a digest of their canonical form. A document over the 128 MiB
    variant limit raises an error instead of being silently dropped.
    """
    if not text:
        return None
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * _DEPTH_LIMIT))
    try:
        sanitized = limit_json_depth(
            _STRING_OR_LONG_NUMBER.sub(_sanitize_token, text), _DEPTH_LIMIT, _digest
        )
        json.loads(sanitized, parse_constant=refuse_constant)
    except ValueError:
        return None
    value, metadata = _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(sanitized)
    return {"value": value, "metadata": metadata}
