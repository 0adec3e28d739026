"""String expressions. Trimming removes spaces; blank means null or empty after trimming."""

from __future__ import annotations

from meterflow.functions.sql import any_of, literal


def trim_or_empty(text: str) -> str:
    """Trim the text, treating null as an empty string."""
    return f"coalesce(trim({text}), '')"


def trim_to_null(text: str) -> str:
    """Trim the text, returning null if it is blank."""
    return f"nullif(trim({text}), '')"


def first_non_empty(*texts: str) -> str:
    """Return the first string that is neither null nor empty, falling back to the last one unchanged."""
    return (
        "coalesce("
        + ", ".join([*(f"nullif({text}, '')" for text in texts[:-1]), texts[-1]])
        + ")"
    )


def contains_any(text: str, *phrases: str) -> str:
    """Check whether the text contains any of the literal phrases, ignoring case."""
    return any_of(
        *(f"contains(lower({text}), lower({literal(phrase)}))" for phrase in phrases)
    )


def search_condition(search_term: str | None, *texts: str) -> str | None:
    """Build a filter for rows where any of `texts` contains the search term; None if the term is empty."""
    return (
        any_of(*(contains_any(text, search_term) for text in texts))
        if search_term
        else None
    )


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def extract_or_null(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first regex match; null if it is missing or empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def truncate_to_bytes(text: str, max_bytes: int) -> str:
    """Truncate the text to at most `max_bytes` UTF-8 bytes without splitting a character."""
    encoded = f"cast({text} AS binary)"
    branches = " ".join(
        f"WHEN substring({encoded}, {end + 1}, 1) NOT BETWEEN X'80' AND X'BF' THEN {end}"
        for end in range(max_bytes, max(max_bytes - 4, -1), -1)
    )
    return f"if(octet_length({text}) > {max_bytes}, cast(substring({encoded}, 1, CASE {branches} END) AS string), {text})"


def mask_email(email: str) -> str:
    """An address reduced to its initials and top-level domain: ana@mail.example gives a***@m***.example."""
    address = trim_or_empty(email)
    domain = f"substring({address}, instr({address}, '@') + 1)"
    tld = extract_or_null(domain, r"(?s).(\.[^.]+)\z")
    return f"""CASE
        WHEN {address} = '' THEN ''
        WHEN instr({address}, '@') <= 1 OR {domain} = '' THEN '***'
        ELSE concat(left({address}, 1), '***@', left({domain}, 1), '***', coalesce({tld}, ''))
    END"""
