"""Test that every query handles rows that are null except for their IDs, which can fill a whole partition of real data."""

import pytest

from meterflow.jobs import get_module_jobs
from meterflow.llm import queries

QUERIES = get_module_jobs(queries)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_id_only_rows(spark, corpus, side_by_side, name):
    id_only_rows = [(0,), (1,), (2,)]
    corpus_dir = corpus(
        documents=id_only_rows, embeddings=id_only_rows, labels=[(1, None, 1), (2,)]
    )
    row_count = side_by_side(
        lambda query_name: QUERIES[query_name](spark, corpus_dir).toArrow().num_rows
    )
    assert row_count == (0 if name == "nearest_vectors" else len(id_only_rows))
