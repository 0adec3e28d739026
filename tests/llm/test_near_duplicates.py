"""Test near-duplicate grouping against a brute-force pairwise Jaccard comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from meterflow.llm import near_duplicates
from meterflow.llm.components import connected_components
from meterflow.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates
from meterflow.llm.overlaps import overlap_upper_bounds
from meterflow.llm.sketches import SimilarityConfig
from meterflow.llm.tiles import compare_in_tiles
from meterflow.operators.primitives.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, reference_components
from tests.support.compare import assert_rows, input_rows, sorted_tuples


def _shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def _make_edge_case_texts():
    """Build pairs at and just below the threshold, a transitive chain, a sparse cluster, and texts sharing a passage."""
    rng = random.Random(3)
    words = random_text(1, 400).split()
    passage = random_text(2, 64)
    return [
        *(" ".join(random_text(3, 104).split()[:n_words]) for n_words in (104, 79)),
        *(" ".join(random_text(4, 104).split()[:n_words]) for n_words in (104, 78)),
        *(
            " ".join(words[start : start + 100])
            for start in rng.sample(range(0, 300, 10), 30)
        ),
        *(
            _apply_random_edits(random_text(5, 140), rng.randint(2, 4), rng)
            for _ in range(90)
        ),
        *(
            f"{passage} {random_text(seed, rng.randint(4, 40))}"
            for seed in range(10, 150)
        ),
        *(
            _apply_random_edits(f"{passage} {random_text(9, 40)}", 2, rng)
            for _ in range(6)
        ),
        *(_apply_random_edits(random_text(6, 30_000), 100, rng) for _ in range(2)),
        *("A b\tC", "a B  c", "É", "é", "a b c d e", "a b c d e a b c d e"),
    ]


@pytest.mark.parametrize(("block_size", "broadcast_bytes"), [(512, 1 << 26), (16, 0)])
def test_groups_match_brute_force_comparison(
    samples, rows, settings, block_size, broadcast_bytes
):
    settings({BROADCAST_BYTES_SETTING: str(broadcast_bytes)})
    sample = [row["text"] for row in input_rows(samples / "sf0.001", "documents")]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *_make_edge_case_texts(), *sample]
    shingle_sets = list(map(_shingles, texts))
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    expected = [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert (
        sorted_tuples(
            near_duplicate_groups(
                rows("documents", list(enumerate(texts))), block_size=block_size
            )
        )
        == expected
    )


def test_edited_copies_and_shared_passage_avoid_multi_block_comparisons(
    rows, monkeypatch
):
    def spy_compare_in_tiles(members_df, *args):
        multi_block_counts.append(members_df.where("outside > 1").count())
        return compare_in_tiles(members_df, *args)

    multi_block_counts = []
    rng = random.Random(5)
    original = random_text(1, 100)
    passage = random_text(2, 64)
    monkeypatch.setattr(near_duplicates, "compare_in_tiles", spy_compare_in_tiles)
    edited_copies = [_apply_random_edits(original, 2, rng) for _ in range(1000)]
    texts = [
        *edited_copies,
        original,
        *(f"{passage} {random_text(seed, 20)}" for seed in range(10, 1010)),
    ]
    groups_df = near_duplicate_groups(
        rows("documents", list(enumerate(texts))), block_size=64
    )
    assert groups_df.where("kept").count() == 1001 and multi_block_counts == [0]


DUPLICATE_ROWS = [
    (5, "same"),
    (5, "same"),
    (7, "SAME"),
    (7, "other"),
    (None, "same"),
    (None, "alone"),
    (8, None),
    (9, None),
]


def test_rows_with_duplicate_or_null_ids_are_grouped_by_text(rows):
    expected = [
        (5, 5, True),
        (5, 5, True),
        (7, 5, False),
        (7, 7, True),
        (None, 5, False),
        (None, None, True),
    ]
    groups_df = near_duplicate_groups(rows("documents", DUPLICATE_ROWS)).drop(
        "n_shingles"
    )
    assert_rows(groups_df, [*expected, (8, 8, True), (9, 9, True)])


def test_deduplication_keeps_one_row_per_group(rows):
    docs_df = rows("documents", [*DUPLICATE_ROWS, (8, None)])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "same"), (7, "other"), (None, "alone"), (8, None), (9, None)],
    )


def test_empty_input_returns_no_rows(rows):
    assert sorted_tuples(near_duplicate_groups(rows("documents", []))) == []


@pytest.mark.parametrize(("shared", "passes"), [(300, True), (200, False)])
def test_sketches_accept_pairs_at_threshold_and_reject_pairs_far_below(shared, passes):
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    for _ in range(100):
        shingles = rng.integers(0, 2**64, 400, np.uint64)
        minhashes = [
            config.minima(doc_shingles, config.multipliers())
            for doc_shingles in (shingles, shingles[:shared])
        ]
        left_sketch, right_sketch = config.fold(np.stack(minhashes))[1].view(np.uint64)
        assert (
            np.bitwise_count(left_sketch ^ right_sketch).sum() <= config.max_distance()
        ) == passes


def test_overlap_bound_counts_shingles_shared_with_other_components(spark):
    members = [
        (1, 1, 0, [1, 2, 3, 10]),
        (2, 2, 0, [1, 20]),
        (3, 3, 1, [1, 2, 30, 31]),
        (4, 3, 2, [30, 40]),
    ]
    members_df = spark.createDataFrame(
        [
            (0, node, component, block, 3, np.array(shingles, np.uint64).tobytes())
            for node, component, block, shingles in members
        ],
        "anchor long, node long, component long, block long, blocks long, shingles binary",
    )
    assert sorted_tuples(overlap_upper_bounds(members_df), "node", "shared") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
        (200, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 300), 500]),
    ]
    assert sorted_tuples(connected_components(spark.createDataFrame(edges))) == expected
