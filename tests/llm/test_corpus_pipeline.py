"""Test that each corpus pipeline stage passes its output to the next stage."""

import hashlib
from collections import Counter

import corpus_pipeline
from meterflow.sources.scratch import materialize_as_parquet
from tests.llm.corpora import random_text
from tests.support.compare import sorted_tuples

# This is a fake credential used only for testing.
TEXT_WITH_SECRET = f"{random_text(3, 100)} token = 'Zq7Lm2Xv9Rt4Kp8W'"


def test_each_stage_processes_previous_stage_output(spark, rows):
    texts = [
        random_text(1, 100),
        random_text(1, 101),
        random_text(1, 100),
        random_text(2, 20_000),
        TEXT_WITH_SECRET,
        None,
        "",
        "1 2 3",
    ]
    documents = [(doc_id, text, "xx", "a") for doc_id, text in enumerate(texts)]
    docs_df = rows(
        "documents",
        [*documents, documents[0], (8, "привет мир"), (9, random_text(4, 100))],
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, ""))
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        stage_outputs.append(sorted_tuples(docs_df, "doc_id", "text", "n_chars"))
    filtered, deduplicated, redacted, mixed = stage_outputs
    assert [row[0] for row in filtered] == [0, 0, 1, 2, 3, 4, 9] and [
        row[0] for row in deduplicated
    ] == [0, 3, 4, 9]
    redacted_text = f"{random_text(3, 100)} token = '[SECRET]'"
    expected = [
        (texts[0], None),
        (texts[3], None),
        (redacted_text, len(redacted_text)),
        (random_text(4, 100), None),
    ]
    assert [row[1:] for row in redacted] == expected
    assert set(mixed) == set(redacted) and Counter(row[0] for row in mixed)[9] == 2
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text, _ in mixed
    ]
    assert sorted_tuples(encoded_df, "doc_id", "decoded_sha256") == expected


def test_empty_input_returns_no_rows(spark, corpus):
    assert sorted_tuples(corpus_pipeline.run(spark, corpus(documents=[]))) == []
