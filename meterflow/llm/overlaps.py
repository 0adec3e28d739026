"""An exact upper bound on the overlap between a shingle set and any set of another component in its group.

Documents that share only a passage collide in the same buckets without being similar. Counting how many of a set's
shingles occur anywhere else prunes them in linear time, whereas pairwise comparison would be quadratic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import lengths_to_offsets

# One posting per distinct shingle in a block. Node and component are both -1 if several members contain the shingle.
_POSTING_DTYPE = np.dtype(
    [("shingle", np.uint64), ("node", np.int64), ("component", np.int64)]
)
_COUNT_DTYPE = np.dtype([("node", np.int64), ("shared", np.int64)])


def decode_shingle_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode a binary column into one array of shingle hashes per row."""
    return [np.frombuffer(packed, np.uint64) for packed in column.to_pylist()]


def _count_per_node(nodes: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(np.unique(nodes, return_counts=True), dtype=_COUNT_DTYPE)


def _partition_shingles(block: pa.Table) -> pa.Table:
    """Count the shingles shared within a block, and hash-partition its distinct shingles into shards."""
    shingle_sets = decode_shingle_sets(block["shingles"])
    num_shards = block["blocks"][0].as_py()
    owners = [
        np.repeat(block[name].to_numpy(), [len(s) for s in shingle_sets])
        for name in ("node", "component")
    ]
    shingles, first_idx, inverse, counts = np.unique(
        np.concatenate(shingle_sets), True, True, True
    )
    postings = np.rec.fromarrays(
        [shingles, *(np.where(counts > 1, -1, ids[first_idx]) for ids in owners)],
        dtype=_POSTING_DTYPE,
    )
    shard_ids = (shingles % np.uint64(num_shards)).astype(np.int64)
    used_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
    partitions = np.split(
        postings[np.argsort(shard_ids)], lengths_to_offsets(shard_sizes)[1:-1]
    )
    block_counts = _count_per_node(owners[0][counts[inverse] > 1]).tobytes()
    return pa.table(
        {
            "anchor": pa.repeat(block["anchor"][0], len(used_shards)),
            "shard": used_shards,
            "held": [partition.tobytes() for partition in partitions],
            "counted": [block_counts] + [b""] * (len(used_shards) - 1),
        }
    )


def _count_shared(shard: pa.Table) -> pa.Table:
    """Count each node's shingles shared with another component in another block, and pass on the within-block counts."""
    postings = np.frombuffer(b"".join(shard["held"].to_pylist()), _POSTING_DTYPE)
    _, first_idx, inverse = np.unique(
        postings["shingle"], return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(
            inverse, postings["component"] != postings["component"][first_idx][inverse]
        )
        > 0
    )
    block_counts = np.frombuffer(b"".join(shard["counted"].to_pylist()), _COUNT_DTYPE)
    counts = np.concatenate(
        [
            block_counts,
            _count_per_node(
                postings["node"][is_shared[inverse] & (postings["node"] >= 0)]
            ),
        ]
    )
    return pa.table(
        {
            "anchor": pa.repeat(shard["anchor"][0], len(counts)),
            **{n: counts[n] for n in _COUNT_DTYPE.names},
        }
    )


def overlap_upper_bounds(members: DataFrame) -> DataFrame:
    """Return an upper bound per (anchor, node) on the shingles `shared` with other components. A missing row means 0.

    `members` has anchor, node, component, shingles, its `block` and the group's number of `blocks`. A common shingle
    is shuffled once per block, so no task receives more than about one block of data.
    """
    blocks = members.select(
        "anchor", "block", "blocks", "node", "component", "shingles"
    ).groupBy("anchor", "block")
    sharded = blocks.applyInArrow(
        _partition_shingles, "anchor bigint, shard bigint, held binary, counted binary"
    )
    counts = sharded.groupBy("anchor", "shard").applyInArrow(
        _count_shared, "anchor bigint, node bigint, shared bigint"
    )
    return counts.groupBy("anchor", "node").agg(F.sum("shared").alias("shared"))
