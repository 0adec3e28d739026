"""The binary format of token shards. Reading a shard requires only numpy.

A shard stores consecutive documents. All numbers are little-endian, and there is no padding between sections:

    header    `HEADER_DTYPE`
    index     one `ENTRY_DTYPE` record per document
    tokens    uint32 per rank: the token id that the rank maps to, most frequent first
    control   two bits per rank: its number of data bytes minus one; each document is byte-aligned
    data      the one to four low bytes of each rank

Storing the lengths separately from the data (Stream VByte; Lemire, Kurz and Rupp, 2018) lets one table lookup per
control byte decode four values at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

MAGIC = b"RANKVB01"
HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("start", "<i8"), ("documents", "<i8"), ("ranks", "<i8")]
)
ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i8"), ("data_bytes", "<i8"), ("has_id", "?")]
)


def _build_byte_masks() -> np.ndarray:
    """Build a mask per control byte that marks which of the 16 bytes of its four values are stored."""
    length_codes = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
    return (np.arange(4) <= length_codes[:, :, None]).reshape(256, 16)


_BYTE_MASKS = _build_byte_masks()


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit values as Stream VByte control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    byte_mask = _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * len(values)]
    return control.tobytes(), values.view(np.uint8).compress(byte_mask).tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` values from the output of `pack`."""
    byte_mask = _BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0).ravel()[
        : 4 * count
    ]
    values = np.zeros(4 * count, np.uint8)
    values[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return values.view("<u4")


def serialize_shard(documents: Sequence[dict], tokens: np.ndarray) -> bytes:
    """Serialize consecutive documents, each with doc_id, start, n_tokens, and its ranks' `control` and `data` bytes."""
    header = np.array(
        [(MAGIC, documents[0]["start"], len(documents), len(tokens))], HEADER_DTYPE
    )
    entries = [
        (
            row["doc_id"] or 0,
            row["n_tokens"],
            len(row["data"]),
            row["doc_id"] is not None,
        )
        for row in documents
    ]
    sections = [
        header.tobytes(),
        np.array(entries, ENTRY_DTYPE).tobytes(),
        tokens.astype("<u4").tobytes(),
    ]
    return b"".join(
        [
            *sections,
            *(row["control"] for row in documents),
            *(row["data"] for row in documents),
        ]
    )


def deserialize_shard(content: bytes) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Yield the id, corpus-wide token offset and token ids of each document in a shard."""
    content = memoryview(content).cast("B")
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token shard")
    _, start, num_documents, num_ranks = np.frombuffer(content, HEADER_DTYPE, 1).item()
    index = np.frombuffer(content, ENTRY_DTYPE, num_documents, HEADER_DTYPE.itemsize)
    tokens = np.frombuffer(
        content, "<u4", num_ranks, HEADER_DTYPE.itemsize + index.nbytes
    )
    control = content[HEADER_DTYPE.itemsize + index.nbytes + tokens.nbytes :]
    control_sizes = (index["n_tokens"] + 3) // 4
    data = control[control_sizes.sum() :]
    for (doc_id, count, data_size, has_id), control_size in zip(
        index.tolist(), control_sizes.tolist()
    ):
        yield doc_id if has_id else None, start, tokens.take(
            unpack(control[:control_size], data[:data_size], count)
        )
        control = control[control_size:]
        data = data[data_size:]
        start = start + count
