"""Fixtures that build small corpora for testing the training-data operators."""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import table


@pytest.fixture
def rows(spark):
    """Return a factory that builds a corpus DataFrame from partial rows, adding columns to expose name collisions."""
    return lambda name, partial_rows: spark.createDataFrame(
        table(name, partial_rows, clashing=True)
    )


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a factory that writes partial rows for each table to a new corpus directory."""
    counter = count()

    def write_corpus(**tables):
        corpus_dir = tmp_path / f"corpus-{next(counter)}"
        corpus_dir.mkdir()
        for name, partial_rows in tables.items():
            pq.write_table(table(name, partial_rows), corpus_dir / f"{name}.parquet")
        return str(corpus_dir)

    return write_corpus
