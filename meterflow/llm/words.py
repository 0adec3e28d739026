"""Dictionary-encode the words in a block of texts so a byte-level tokenizer processes each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.batches import (
    as_lists,
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
)

# Pre-tokenization pattern for byte-level BPE. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 32 << 20
_STEP_BYTES = 1 << 20
_STEP_WORDS = 1024


def _build_boundary_table() -> np.ndarray:
    """Build a byte-pair lookup table: 1 or 2 if a `SPLIT_PATTERN` match must start at the first or second byte.

    A match always starts at the last whitespace before non-whitespace, and at punctuation that follows a letter. The
    text on each side of such a boundary can be split independently with the same result.
    """
    byte = np.arange(256)
    is_space = np.isin(byte, list(b" \t\n\r"))
    may_start_space = (byte <= 0x20) | np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])
    is_letter = (byte | 0x20 >= ord("a")) & (byte | 0x20 <= ord("z"))
    is_punctuation = np.isin(byte, list(b".,;:!?"))
    return (
        (np.outer(is_space, ~may_start_space) + 2 * np.outer(is_letter, is_punctuation))
        .astype(np.uint8)
        .ravel()
    )


_BOUNDARY_TABLE = _build_boundary_table()


def blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch evenly into blocks with about `block_bytes` bytes in the `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        num_blocks = max(round(sizes.sum() / block_bytes), 1)
        yield from (
            batch[rows] for rows in slice_by_size(sizes, sizes.sum() // num_blocks + 1)
        )


def _split_words(
    texts: pa.Array, no_split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as zero-copy views into the text buffer, and the word count of each text."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    data = data[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    raw_bytes = np.frombuffer(data, np.uint8)
    boundary_types = _BOUNDARY_TABLE.take(
        raw_bytes[:-1].astype(np.uint16) << 8 | raw_bytes[1:]
    )
    # Ignore byte pairs that span two adjacent texts.
    boundary_types[
        text_offsets[(text_offsets > 0) & (text_offsets < len(raw_bytes))] - 1
    ] = 0
    is_word_start = np.zeros(len(raw_bytes) + 1, bool)
    is_word_start[:-2] = boundary_types == 1
    is_word_start[1:-1] |= boundary_types == 2
    for row in np.flatnonzero(no_split_mask):
        is_word_start[text_offsets[row] : text_offsets[row + 1]] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    ), np.diff(np.searchsorted(word_offsets, text_offsets))


def dictionary_encode_words(
    texts: pa.Array, no_split_mask: np.ndarray | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the dictionary of distinct words, and each text as a list of indexes into it.

    A word is one or more complete matches of `SPLIT_PATTERN`. Each text flagged in `no_split_mask` is a single word.
    """
    no_split_mask = (
        np.zeros(len(texts), bool) if no_split_mask is None else no_split_mask
    )
    slices = slice_by_size(pc.binary_length(texts).to_numpy(), _STEP_BYTES)
    words, counts = zip(
        *(_split_words(texts[rows], no_split_mask[rows]) for rows in slices)
    )
    chunks = pa.chunked_array(words).dictionary_encode().chunks or [
        words[0].dictionary_encode()
    ]
    word_indexes = pa.concat_arrays([chunk.indices for chunk in chunks])
    return chunks[-1].dictionary, as_lists(word_indexes, np.concatenate(counts))


def map_words(
    words: pa.Array, func: Callable[[str], list], item_type: pa.DataType
) -> pa.ListArray:
    """Map each word to a list with `func`, working in chunks to limit the number of Python objects in memory."""
    chunks = (
        words.slice(start, _STEP_WORDS)
        for start in range(0, len(words) or 1, _STEP_WORDS)
    )
    return pa.concat_arrays(
        [
            pa.array(map(func, chunk.to_numpy(False)), pa.list_(item_type))
            for chunk in chunks
        ]
    )


def gather_word_lists(
    word_indexes: pa.ListArray, items_by_word: pa.ListArray
) -> pa.ListArray:
    """For each list of word indexes, concatenate the corresponding lists in `items_by_word`."""
    gathered = items_by_word.take(word_indexes.flatten())
    return as_lists(
        gathered.flatten(),
        np.diff(
            gathered.offsets.to_numpy()[lengths_to_offsets(list_lengths(word_indexes))]
        ),
    )
