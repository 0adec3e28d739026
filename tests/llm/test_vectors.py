"""The pivot index and the approximation file match brute-force pairwise vector comparison."""

import math

import duckdb
import numpy as np
import pytest

from meterflow.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from meterflow.llm.vector_duplicates import PivotIndex, vector_duplicate_groups
from meterflow.llm.vector_search import (
    IndexLayout,
    build_approximation_file,
    quantize_vectors,
    search_top_k,
)
from meterflow.sources.scratch import materialize_as_parquet
from tests.llm.corpora import reference_components
from tests.support.compare import assert_rows, sorted_tuples

INVALID_VECTORS = [
    None,
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def _make_clustered_vectors(seed):
    """Generate a 300-vector cluster and 300 pairs, with cosine similarities around 0.98, plus 600 singletons."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(901, 64))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    repeated = np.repeat(centroids, [300] + [2] * 300 + [1] * 600, axis=0)
    return rng.permutation(repeated + rng.normal(scale=0.017, size=repeated.shape))


def test_pivot_index_recall_against_brute_force(rows):
    vectors = _make_clustered_vectors(0)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    embeddings = rows(
        "embeddings", zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    _, n_links, actual, _ = np.array(
        sorted_tuples(vector_duplicate_groups(embeddings, PivotIndex(block_size=64)))
    ).T
    expected = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() / adjacency.sum() >= 0.99
    assert np.mean(actual == list(expected.values())) >= 0.99


def test_isolates_invalid_vectors_and_groups_duplicates(rows):
    singletons = [(vector, 1) for vector in [*INVALID_VECTORS, [], [0.0, 0.0]] * 2] + [
        ([3.0, 4.0], None)
    ] * 2
    singletons += [([3.0, 4.0], 2), ([3.0, 4.0, 0.0], 1), ([-3.0, -4.0], 1)]
    duplicates = [
        (51, [3.0, 4.0], 1),
        (51, [3.0, 4.0], 1),
        (50, [3e200, 4e200], 1),
        (None, [3e-200, 4.1e-200], 1),
    ]
    groups = vector_duplicate_groups(
        rows("embeddings", [(i, *row) for i, row in enumerate(singletons)] + duplicates)
    )
    expected = [
        (51, 3, 50, False),
        (51, 3, 50, False),
        (50, 3, 50, True),
        (None, 3, 50, False),
    ]
    assert_rows(groups, [(i, 0, i, True) for i in range(len(singletons))] + expected)


def test_empty_input_returns_no_groups(rows):
    assert sorted_tuples(vector_duplicate_groups(rows("embeddings", []))) == []


def _search(embeddings, query_filter, k=10, layout=IndexLayout()):
    vectors = quantize_vectors(embeddings)
    return sorted_tuples(
        search_top_k(
            materialize_as_parquet(build_approximation_file(vectors, layout)),
            vectors.where(query_filter),
            k,
            layout,
        )
    )


@pytest.mark.parametrize(
    "layout",
    [IndexLayout(), IndexLayout(page_rows=40, section_pages=8, block_queries=8)],
)
def test_search_is_exact_with_clusters_and_ties(rows, layout):
    vectors = np.vstack(
        [
            _make_clustered_vectors(1),
            np.tile(_make_clustered_vectors(1)[:3], (15, 1)),
            np.zeros((6, 64)),
        ]
    )
    quantized = np.floor(1024 * vectors).astype(int)
    expected = [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id in range(0, len(quantized), 50)
        for scores in [
            [
                (-score, i)
                for i, score in enumerate(quantized @ quantized[query_id])
                if i != query_id
            ]
        ]
        for rank, (neg_score, neighbor_id) in enumerate(sorted(scores)[:10], 1)
    ]
    assert (
        _search(
            rows("embeddings", enumerate(vectors.tolist())),
            "vec_id % 50 = 0",
            10,
            layout,
        )
        == expected
    )


def test_search_skips_invalid_vectors_and_zero_pads_short_vectors(rows):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [-1.0, 1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = rows(
        "embeddings", [*valid_rows, *enumerate([*INVALID_VECTORS, [1e30, 0.0]], 100)]
    )
    assert _search(embeddings, "vec_id % 100 = 0") == [
        (0, 1, 1, 2 * 1024**2),
        (0, 2, 2, 0),
        (0, 3, 3, -1025 * 1024),
    ]


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(
    spark, corpus, embeddings
):
    assert sorted_tuples(nearest_vectors(spark, corpus(embeddings=embeddings))) == []


def test_search_matches_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(samples / "sf0.1" / "embeddings.parquet")
        ).create_view("embeddings")
        assert_rows(
            nearest_vectors(spark, str(samples / "sf0.1")),
            connection.sql(NEAREST_VECTORS_SQL).fetchall(),
        )
