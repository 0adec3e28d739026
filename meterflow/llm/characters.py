"""Character n-gram counting for texts of any length, using bounded-size windows."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np

Counts = tuple[np.ndarray, np.ndarray]

BLANK = ord(" ")
WINDOW = 1 << 18


def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to `BLANK`."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.char.isalpha(code_points.view("<U1")), code_points, np.uint32(BLANK)
    )


def added(left: Counts, right: Counts) -> Counts:
    """Merge two (sorted keys, counts) pairs, summing the counts by key."""
    keys, key_indices = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    return keys, np.bincount(key_indices, np.concatenate([left[1], right[1]])).astype(
        np.int64
    )


def count_ngrams(
    text: str,
    letter_table: np.ndarray,
    max_n: int,
    extract_ngrams: Callable[[np.ndarray], np.ndarray],
) -> Counts:
    """Return sorted n-gram keys and counts for the full text, lowercased and with non-letters replaced by spaces.

    `extract_ngrams` takes a window of code points and returns the keys of the n-grams that start before its last
    `max_n - 1` positions.
    """
    padded = f" {text.lower()}{' ' * (max_n - 1)}"
    total = None
    for start in range(0, len(padded) - max_n + 1, WINDOW):
        window = padded[start : start + WINDOW + max_n - 1].encode("utf-32-le")
        counts = np.unique(
            extract_ngrams(letter_table.take(np.frombuffer(window, "<u4"))),
            return_counts=True,
        )
        total = counts if total is None else added(total, counts)
    return total
