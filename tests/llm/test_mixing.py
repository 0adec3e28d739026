"""Test source mixing: capped targets, independence from row order, and nested samples across budgets."""

import random
from collections import Counter

import pytest

from meterflow.llm.mixing import MixConfig, build_mix_plan, mix_documents
from meterflow.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.compare import input_rows, records, sorted_tuples


def _words(count):
    return "w " * count


def _reference_targets(sizes):
    """Compute per-source targets, redistributing excess budget until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining_budget = (
        dict(zip(sorted_sources, [3, 1, 2] * len(sizes))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in sources_over_cap:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def test_each_source_is_within_half_a_document_of_target(spark, samples, corpus):
    rng = random.Random(5)
    documents = [
        (row["text"], row["source"])
        for row in input_rows(samples / "sf0.01", "documents")
    ]
    documents += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (None, "Empty"),
        (_words(200_000), "😀"),
        ("a", "\uffff"),
    ]
    documents += [(_words(rng.randint(1, 60)), "hot") for _ in range(9000)]
    documents += [(_words(n_words), f"tail{n_words}") for n_words in range(80)]
    doc_sizes = [len((text or "").encode().split()) for text, _ in documents]
    corpus_dir = corpus(
        documents=[
            (doc_id, text, None, source)
            for doc_id, (text, source) in enumerate(documents)
        ]
    )
    plan = sorted(records(source_mix(spark, corpus_dir)), key=lambda row: row["doc_id"])
    assert [row["size"] for row in plan] == doc_sizes
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in plan)
    source_sizes = Counter()
    for size, (_, source) in zip(doc_sizes, documents):
        source_sizes[source] += size
    for source, target in _reference_targets(source_sizes).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == source_sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= (max(row["size"] for row in source_rows) + 1) / 2
        )


def test_samples_are_nested_across_budgets_and_exclude_unweighted_sources(rows):
    docs_df = rows(
        "documents",
        [
            (doc_id, "w", None, ["a", "b", None, "c"][doc_id % 4])
            for doc_id in range(400)
        ],
    )
    plan_df = build_mix_plan(
        docs_df, MixConfig({"a": 3, "b": 1, None: 1}), budgets=(0.125, 0.5, 1.25, 9)
    )
    sampled_sizes_df = (
        plan_df.groupBy("budget").pivot("source", ["a", "b", "c"]).sum("taken")
    )
    assert sorted_tuples(sampled_sizes_df) == [
        (0.125, 30, 10, 0),
        (0.5, 120, 40, 0),
        (1.25, 200, 150, 0),
        (9, 200, 200, 0),
    ]
    copies = sorted_tuples(plan_df, "doc_id", "budget", "copies")
    assert all(
        prev[2] <= curr[2]
        for prev, curr in zip(copies, copies[1:])
        if prev[0] == curr[0]
    )


def test_mix_matches_planned_copies_regardless_of_row_order(rows):
    documents = [
        (doc_id, _words(doc_id % 7), None, "ab"[doc_id % 9 > 0]) for doc_id in range(60)
    ]
    documents += [documents[1], (None, "no id", None, "b")]
    planned_copies = Counter()
    for doc_id, copies in sorted_tuples(
        build_mix_plan(rows("documents", documents)), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies
    docs_df = rows("documents", documents[::-1])
    mixed_df = mix_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(doc_id for (doc_id,) in sorted_tuples(mixed_df, "doc_id"))
        == planned_copies
    )


def test_empty_input_returns_no_rows(rows):
    assert sorted_tuples(build_mix_plan(rows("documents", []))) == []
