"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and full shingle sets confirm them.

Buckets are never truncated or expanded into all pairs. Identical sets are deduplicated first. Each set is then compared
with the smallest and the most central member of its buckets (the pivots), which resolves most buckets in linear time.
Buckets that still span multiple components are compared in tiles, after an exact overlap count prunes the members that
only share a common passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
)

from meterflow.functions.sql import to_columns, named
from meterflow.llm.batches import as_matrix, as_rows, lengths_to_offsets, releasing
from meterflow.llm.components import connected_components, with_component
from meterflow.llm.corpus import TEXT_HASH, wrap_in_struct
from meterflow.llm.overlaps import overlap_upper_bounds, decode_shingle_sets
from meterflow.llm.sketches import SimilarityConfig
from meterflow.llm.tiles import compare_in_tiles
from meterflow.operators.primitives.joins import (
    attach,
    broadcast_if_small,
    first_per_key,
)
from meterflow.sources.scratch import checkpoint_dataframe, materialize_as_parquet

_ROW_KEY = ["doc_id", "text_hash"]
_SETS_PER_BATCH = 1024

# When sizing blocks, a set with up to this many shingles counts as one member, and a larger set counts as several.
_SHINGLES_PER_MEMBER = 1024

# Select the members most likely to match all the others. For texts that share a passage, this is the smallest one. For
# edited copies it is the original, which has the highest total bucket size (`crowding`).
_BEST_PIVOTS = """array_distinct(array(
    min_by(struct(pivot, n_shingles, crowding), struct(n_shingles, -crowding, pivot)),
    min_by(struct(pivot, n_shingles, crowding), struct(-crowding, n_shingles, pivot))
))"""


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *named(
            doc_id="bigint(doc_id)",
            text_hash=TEXT_HASH,
            text="binary(coalesce(text, ''))",
        )
    )


def _compute_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each row a `node` id and compute its shingle set's size, 128-bit fingerprint, LSH buckets and sketch."""

    @releasing
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        multipliers = likeness.multipliers()

        def compute_signature(text: pa.Scalar) -> tuple[int, bytes, np.ndarray]:
            shingles = likeness.shingles(text.as_py())
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()),
                likeness.minima(shingles, multipliers),
            )

        for chunk in (
            b.slice(i, _SETS_PER_BATCH)
            for b in batches
            for i in range(0, len(b), _SETS_PER_BATCH)
        ):
            sizes, fingerprints, minhashes = zip(*map(compute_signature, chunk["text"]))
            buckets, sketches = map(as_rows, likeness.fold(np.stack(minhashes)))
            columns = {
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "buckets": buckets,
                "sketch": sketches,
            }
            yield pa.record_batch({name: chunk[name] for name in _ROW_KEY} | columns)

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, buckets array<long>, sketch array<long>"
    return materialize_as_parquet(
        _select_texts(docs)
        .mapInArrow(compute_batch_signatures, schema)
        .withColumn("node", monotonically_increasing_id())
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate `node` to the `first` node with the same shingle set."""
    duplicate_groups = (
        signatures.groupBy("fingerprint")
        .agg(*named(first="min(node)", rows="count(*)"))
        .where("rows > 1")
    )
    return (
        attach(signatures, duplicate_groups, ["fingerprint"], "inner")
        .where("node != first")
        .select("node", "first")
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the nodes of every `bucket` containing more than one, with the bucket size as `members`."""
    postings = signatures.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
    shared_buckets = (
        postings.groupBy("bucket").agg(*named(members="count(*)")).where("members > 1")
    )
    return postings.join(broadcast_if_small(shared_buckets), "bucket")


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Pair each `node` with every `pivot` of its buckets, including the pivot's `n_shingles` and `crowding`."""
    centrality = members.groupBy("node").agg(*named(crowding="sum(members)"))
    pivot_candidates = members.join(centrality, "node").withColumnRenamed(
        "node", "pivot"
    )
    pivots = pivot_candidates.groupBy("bucket").agg(*named(pivots=_BEST_PIVOTS))
    pairs = attach(members, pivots, ["bucket"], "inner").selectExpr(
        "node", "inline(pivots)"
    )
    return pairs.where("node != pivot").distinct()


def _compute_shingle_sets(
    docs: DataFrame, wanted: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute `shingles` from the text of each node in `wanted`."""

    @arrow_udf("binary")
    @releasing
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [likeness.shingles(text.as_py()).tobytes() for text in texts],
                pa.binary(),
            )

    node_texts = attach(
        _select_texts(docs),
        broadcast_if_small(wanted.select(*_ROW_KEY, "node")),
        _ROW_KEY,
        "inner",
    )
    return node_texts.select(
        "node", compute_shingles("text").alias("shingles")
    ).distinct()


def _link_to_pivots(
    members: DataFrame,
    signatures: DataFrame,
    shingle_sets: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return confirmed edges from each node to its best pivots within the maximum sketch distance."""

    def join_both_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        lookup = table.select("node", column)
        return pairs.join(lookup.toDF("pivot", f"pivot_{column}"), "pivot").join(
            lookup, "node"
        )

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        return likeness.is_met(
            len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
        )

    @arrow_udf("boolean")
    @releasing
    def is_similar_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for left_sets, right_sets in batches:
            yield pa.array(
                map(
                    is_similar,
                    decode_shingle_sets(left_sets),
                    decode_shingle_sets(right_sets),
                ),
                pa.bool_(),
            )

    sketch_indices = range(likeness.sketch_bits // 64)
    candidate_pairs = (
        join_both_sides(_assign_pivots(members), signatures, "sketch")
        .withColumns(
            to_columns(
                distance=" + ".join(
                    f"bit_count(sketch[{i}] ^ pivot_sketch[{i}])"
                    for i in sketch_indices
                )
            )
        )
        .where(f"distance <= {likeness.max_distance()}")
        .groupBy("node")
        .agg(*named(pivots=_BEST_PIVOTS))
        .selectExpr("node", "explode(pivots.pivot) AS pivot")
    )
    return (
        join_both_sides(candidate_pairs, shingle_sets, "shingles")
        .where(is_similar_udf("shingles", "pivot_shingles"))
        .select("node", "pivot")
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, keyed by `anchor`, the bucket's largest component.

    Buckets with the same anchor form one group, so sets that collide in many bands are compared only once.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest = "max_by(component, struct(count, -component))"
    anchors = (
        component_sizes.groupBy("bucket")
        .agg(*named(anchor=largest, parts="count(*)"))
        .where("parts > 1")
    )
    return (
        attach(members, anchors, ["bucket"], "inner")
        .select("anchor", "node", "component")
        .distinct()
    )


def _assign_blocks(groups: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each group into blocks, with non-anchor members first.

    Members of the anchor component come last and do not need to be compared with each other.
    """
    weight = f"ceil(n_shingles / {_SHINGLES_PER_MEMBER})"
    sizes = groups.groupBy("anchor").agg(
        *named(
            outside=f"ceil(sum(if(component = anchor, 0, {weight})) / {block_size})",
            inside=f"ceil(sum(if(component = anchor, {weight}, 0)) / {block_size})",
            smallest="min(n_shingles)",
        )
    )
    block_columns = to_columns(
        blocks="outside + inside",
        block="if(component = anchor, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))",
        reach="if(component = anchor, outside, blocks)",
    )
    return attach(groups, sizes.where("outside > 0"), ["anchor"], "inner").withColumns(
        block_columns
    )


def _prune_candidates(
    groups: DataFrame,
    shingle_sets: DataFrame,
    likeness: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Drop non-anchor members of large groups whose overlap with other components is too small for a match."""
    large_groups = checkpoint_dataframe(
        _assign_blocks(groups, block_size).where("outside > 1")
    )
    overlap_bounds = large_groups.join(
        overlap_upper_bounds(large_groups.join(shingle_sets, "node")),
        ["anchor", "node"],
        "left",
    )
    can_match = likeness.is_met(
        coalesce("shared", lit(0)), col("n_shingles"), col("smallest")
    )
    return groups.join(
        overlap_bounds.where("component != anchor").where(~can_match),
        ["anchor", "node"],
        "left_anti",
    )


def _find_tile_links(
    likeness: SimilarityConfig, first: pa.Table, second: pa.Table | None
) -> pa.Table:
    """Return edges that connect all components with matching sets in the tile, at most one edge per member."""
    tile = first if second is None else pa.concat_tables([first, second])
    shingle_sets, sketches = decode_shingle_sets(tile["shingles"]), as_matrix(
        tile["sketch"]
    ).view(np.uint64)
    sizes = tile["n_shingles"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets, in_current_set = np.split(
        shingle_ids, lengths_to_offsets(sizes)[1:-1]
    ), np.zeros(len(unique_shingles), bool)
    edges, max_distance = [], likeness.max_distance()
    for i in range(len(first)):
        candidates = np.arange(i + 1 if second is None else len(first), len(tile))
        candidates = candidates[labels[candidates] != labels[i]]
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            <= max_distance
        ]
        if not len(candidates):
            continue
        in_current_set[shingle_sets[i]] = True
        hits = in_current_set.take(
            np.concatenate([shingle_sets[j] for j in candidates])
        )
        in_current_set[shingle_sets[i]] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[candidates[likeness.is_met(overlaps, sizes[i], sizes[candidates])]]
        )
        edges += [(labels[i], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return each row's doc_id, text_hash, n_shingles and `component`, an arbitrary id for its near-duplicate group."""
    signatures = _compute_signatures(docs, likeness)
    non_empty = signatures.where("n_shingles > 0")
    exact_duplicates = checkpoint_dataframe(_find_exact_duplicates(non_empty))
    members = materialize_as_parquet(
        _find_bucket_collisions(
            non_empty.join(
                broadcast_if_small(exact_duplicates.select("node")), "node", "left_anti"
            )
        )
    )
    candidates = broadcast_if_small(members.select("node").distinct())
    candidate_signatures = non_empty.join(candidates, "node", "left_semi")
    shingle_sets = materialize_as_parquet(
        _compute_shingle_sets(docs, candidate_signatures, likeness)
    )

    pivot_components = connected_components(
        _link_to_pivots(members, candidate_signatures, shingle_sets, likeness)
    )
    sizes = candidate_signatures.select("node", "n_shingles")
    sketches = candidate_signatures.select("node", "sketch")
    groups = checkpoint_dataframe(
        _find_unresolved_groups(with_component(members, pivot_components)).join(
            sizes, "node"
        )
    )
    block_assignments = _assign_blocks(
        checkpoint_dataframe(
            _prune_candidates(groups, shingle_sets, likeness, block_size)
        ),
        block_size,
    )
    tile_input = block_assignments.join(sketches, "node").join(shingle_sets, "node")
    tile_edges = compare_in_tiles(
        tile_input,
        ["anchor"],
        partial(_find_tile_links, likeness),
        "one bigint, other bigint",
    )
    components = connected_components(
        pivot_components.union(tile_edges).union(exact_duplicates)
    )
    return with_component(signatures, components).select(
        *_ROW_KEY, "n_shingles", "component"
    )


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Assign each document (doc_id, text) to a near-duplicate group.

    Returns doc_id, n_shingles, `component_id` (the group's smallest doc_id) and `kept`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text that is null or has no words has no shingles and
    matches nothing. Each row is compared on its own full text, so duplicate rows produce identical output rows. A row
    with a null id is kept only if its group has no non-null id. Other columns are ignored. A task holds at most two
    blocks of about `block_size` sets.
    """
    assignments = checkpoint_dataframe(_assign_components(docs, likeness, block_size))
    component_ids = assignments.groupBy("component").agg(
        *named(component_id="min(doc_id)")
    )
    grouped = attach(assignments, component_ids, ["component"])
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def remove_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `near_duplicate_groups` group, choosing the smallest doc_id."""
    by_row_key = _assign_components(docs, likeness, block_size).groupBy(*_ROW_KEY)
    assignments = checkpoint_dataframe(
        by_row_key.agg(*named(component="min(component)", count="count(*)"))
    )
    sort_key = "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash)"
    ranked = attach(
        assignments,
        assignments.groupBy("component").agg(*named(first=f"min({sort_key})")),
        ["component"],
    )
    duplicate_keys = ranked.where(f"count > 1 OR {sort_key} != first").select(
        *_ROW_KEY, *named(stays_once=f"{sort_key} = first")
    )
    flagged = attach(
        wrap_in_struct(docs, doc_id="bigint(doc_id)", text_hash=TEXT_HASH),
        broadcast_if_small(duplicate_keys),
        _ROW_KEY,
    )
    deduplicated = first_per_key(flagged.where("stays_once"), _ROW_KEY, "to_json(row)")
    return flagged.where("stays_once IS NULL").unionByName(deduplicated).select("row.*")
