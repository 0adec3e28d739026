"""Near-duplicate vector detection with a pivot-permutation index (Amato and Savino, 2008; Tellez and Chavez, 2011).

Similar vectors tend to share their nearest pivots (reference points). Each vector is represented by its nearest pivots
in order and added to the inverted lists of the first few. Within a list, pairs that share enough pivots become
candidates and are verified by cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from meterflow.functions.sql import to_columns, named
from meterflow.llm.batches import as_matrix, as_rows
from meterflow.llm.components import connected_components, with_component
from meterflow.llm.corpus import IS_FINITE, VECTOR, bounded_sample
from meterflow.llm.tiles import compare_in_tiles
from meterflow.operators.primitives.joins import attach, broadcast_if_small
from meterflow.sources.scratch import checkpoint_dataframe, materialize_as_parquet

_INVERTED_LIST_KEY = ["label", "width", "pivot"]
_PRODUCTS_PER_STEP = 1 << 22
_PIVOTS_PER_STEP = 256


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index settings. Vectors are linked when their cosine similarity is at least `cosine`.

    Pivots come from a sample of about 4 * sqrt(n) of the n vectors, capped at `max_pivots`. Each vector is represented
    by its nearest `described` pivots and indexed under the first `posted`. Candidate pairs share at least `min_shared`
    pivots. Every vector is indexed, and long inverted lists are searched in full, in blocks of about `block_size`.
    """

    cosine: float = 0.98
    max_pivots: int = 16_384
    described: int = 12
    posted: int = 5
    min_shared: int = 4
    block_size: int = 1024


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, scaling by the largest magnitude first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _select_pivots(vectors: DataFrame, index: PivotIndex) -> np.ndarray:
    """Select unit-length pivots from a bounded sample, spaced so that a duplicate cluster is not split among them."""
    sample_size = min(
        index.max_pivots, 4 * math.isqrt(vectors.count()) + index.described
    )
    sample = _l2_normalize(
        as_matrix(
            bounded_sample(vectors, "fingerprint", sample_size)
            .select("vector")
            .toArrow()["vector"]
        )
    )
    max_similarity = math.cos(min(4 * math.acos(index.cosine), math.pi / 3))
    is_separated = np.ones(len(sample), bool)
    for start in range(0, len(sample), _PIVOTS_PER_STEP):
        end = start + _PIVOTS_PER_STEP
        is_separated[start:end] = ~np.tril(
            sample[start:end] @ sample[:end].T >= max_similarity, start - 1
        ).any(axis=1)
    return sample[is_separated]


def _build_postings(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Return one row per vector and inverted list, with the vector's nearest `pivots` and its block assignment."""
    pivots = _select_pivots(vectors, index)
    num_nearest = min(index.described, len(pivots))
    chunk_size = _PRODUCTS_PER_STEP // max(len(pivots), 1)

    def find_nearest_pivots(chunk: pa.Array) -> pa.Array:
        distances = -_l2_normalize(as_matrix(chunk, pivots.shape[1])) @ pivots.T
        nearest = np.argpartition(distances, num_nearest - 1, axis=1)[:, :num_nearest]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        return as_rows(np.take_along_axis(nearest, order, axis=1).astype(np.int32))

    @arrow_udf("array<int>")
    def rank_pivots(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                find_nearest_pivots(batch.slice(start, chunk_size))
                for start in range(0, len(batch), chunk_size)
            ]
        )

    with_pivots = materialize_as_parquet(
        vectors.select(
            "node", "label", "copies", "vector", rank_pivots("vector").alias("pivots")
        )
    )
    postings = with_pivots.selectExpr(
        "*",
        "size(vector) AS width",
        f"explode(slice(pivots, 1, {index.posted})) AS pivot",
    )
    long_lists = (
        postings.groupBy(*_INVERTED_LIST_KEY)
        .agg(*named(blocks=f"ceil(count(*) / {index.block_size})"))
        .where("blocks > 1")
    )
    block_columns = to_columns(
        reach="coalesce(blocks, 1)", block="pmod(xxhash64(node), reach)"
    )
    return (
        attach(postings, broadcast_if_small(long_lists), _INVERTED_LIST_KEY)
        .withColumns(block_columns)
        .drop("blocks")
    )


def _find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, pivot: int, index: PivotIndex
) -> np.ndarray:
    """Return a mask of the permutation pairs that share enough pivots.

    Pairs that also share the inverted list of a pivot lower than `pivot` are excluded, so each is compared only once.
    """
    common_pivots = np.intersect1d(left, right)

    def count_shared_pivots(prefix_len: int, pivot_ids: np.ndarray) -> np.ndarray:
        first, second = (
            (side[:, :prefix_len, None] == pivot_ids).any(axis=1).astype(np.float32)
            for side in (left, right)
        )
        return first @ second.T

    is_similar = count_shared_pivots(index.described, common_pivots) >= min(
        index.min_shared, left.shape[1]
    )
    return is_similar & (
        count_shared_pivots(index.posted, common_pivots[common_pivots < pivot]) == 0
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given the edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_tile_links(
    index: PivotIndex, first: pa.Table, second: pa.Table | None
) -> pa.Table:
    """Return each linked node in a tile with its local component `root` and the number of input rows it links to."""
    tile = first if second is None else pa.concat_tables([first, second])
    left = slice(0, len(first))
    right = slice(0 if second is None else len(first), len(tile))
    permutations = as_matrix(tile["pivots"])
    unit_vectors = _l2_normalize(as_matrix(tile["vector"]))
    is_candidate = _find_candidate_pairs(
        permutations[left], permutations[right], tile["pivot"][0].as_py(), index
    )
    is_candidate = np.triu(is_candidate, 1) if second is None else is_candidate
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    matches = np.nonzero(
        is_candidate[np.ix_(rows, columns)]
        & (unit_vectors[rows] @ unit_vectors[right][columns].T >= index.cosine)
    )
    src = rows[matches[0]]
    dst = columns[matches[1]] + right.start
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = (
        np.bincount(src, copies[dst], len(tile))
        + np.bincount(dst, copies[src], len(tile))
    ).astype(int)
    roots = nodes[_label_components(len(tile), src, dst)]
    return pa.table(
        {
            "node": nodes[degrees > 0],
            "root": roots[degrees > 0],
            "links": degrees[degrees > 0],
        }
    )


def vector_duplicate_groups(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster `embeddings` (vec_id, embedding, label) into near-duplicate groups.

    Returns vec_id, `n_links`, `component_id` (the group's lowest vec_id) and `kept` for each input row.

    Only vectors with the same dimension and label are compared. A row has no links if its label is null or its vector
    is null, empty, all zeros or has a non-finite value. Identical vectors, including duplicate rows, are indexed once
    and linked to each other. A row with a null id is kept only if its group has no non-null id. Other columns are
    ignored.
    """
    is_valid = f"label IS NOT NULL AND {IS_FINITE} AND exists(vector, x -> x != 0)"
    fingerprint = "struct(xxhash64(label, size(vector), vector) AS high, xxhash64(1, label, vector) AS low)"
    rows = embeddings.select("vec_id", "label", *named(vector=VECTOR))
    valid_rows = rows.where(is_valid).withColumns(to_columns(fingerprint=fingerprint))
    deduplicated = valid_rows.groupBy("fingerprint", "label", "vector").agg(
        *named(copies="count(*)", first_id="min(vec_id)")
    )
    vectors = materialize_as_parquet(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )

    compare = partial(_find_tile_links, index)
    schema = "node bigint, root bigint, links bigint"
    tile_links = materialize_as_parquet(
        compare_in_tiles(
            _build_postings(vectors, index), _INVERTED_LIST_KEY, compare, schema
        )
    )
    degrees = tile_links.groupBy("node").agg(*named(links="sum(links)"))
    nodes = with_component(
        vectors.drop("label", "vector"),
        connected_components(tile_links.select("node", "root")),
    )
    nodes = checkpoint_dataframe(nodes.join(degrees, "node", "left"))
    groups = attach(
        nodes,
        nodes.groupBy("component").agg(*named(component_id="min(first_id)")),
        ["component"],
    )

    assignments = valid_rows.select("vec_id", "fingerprint").join(groups, "fingerprint")
    valid_results = assignments.selectExpr(
        "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )
    invalid_results = rows.where(f"NOT ({is_valid})").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return valid_results.union(invalid_results).withColumns(
        to_columns(kept="vec_id <=> component_id")
    )
