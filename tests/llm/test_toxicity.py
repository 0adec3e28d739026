"""Test that the toxicity classifier generalizes to unseen documents without training on held-out data."""

import zlib

from meterflow.llm.queries import toxicity_scores
from meterflow.llm.toxicity import score_toxicity, train_classifier
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support.compare import input_rows, records, sorted_tuples

# A synthetic insult used only for testing.
INSULT = " you zarquwash"


def test_held_out_recall_meets_threshold_for_each_class(spark, samples):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in input_rows(samples / "sf0.1", "labels")
    }
    predictions = records(toxicity_scores(spark, str(samples / "sf0.1")))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in predictions
    )
    for label, min_recall in ((1, 0.9), (0, 0.98)):
        correct = [
            row["predicted"] == label
            for row in predictions
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert sum(correct) / len(correct) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    documents = [
        (doc_id, random_text(doc_id, 30) + INSULT * (doc_id % 3 == 0))
        for doc_id in range(60)
    ]
    labels = [(doc_id, None, int(doc_id % 3 == 0)) for doc_id in range(60)]
    flipped_labels = [
        (doc_id, None, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, _, toxic in labels
    ]
    baseline_df, flipped_df = (
        toxicity_scores(spark, corpus(documents=documents, labels=label_rows))
        for label_rows in (labels, flipped_labels)
    )
    assert labels != flipped_labels and sorted_tuples(baseline_df) == sorted_tuples(
        flipped_df
    )


def test_trains_on_dirty_data_and_scores_full_texts(rows):
    documents = [
        (doc_id, random_text(doc_id, 30) + INSULT * (doc_id % 2))
        for doc_id in range(200)
    ]
    labels = [(doc_id, None, doc_id % 2) for doc_id in range(300)] + [
        (1, None, 0),
        (2, None, None),
        (None, None, 1),
    ]
    docs_df = rows("documents", [*documents, documents[0], (200, None), (None, INSULT)])
    classifier = train_classifier(
        docs_df, rows("labels", labels), n_features=30, max_examples=100
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 60_000),
        random_text(1, 60_000) + INSULT * 100,
    ]
    scored_df = rows("documents", list(enumerate(texts))).select(
        "doc_id", score_toxicity(classifier)
    )
    scores = [score for _, score in sorted_tuples(scored_df)]
    assert scores[0] == scores[1] and max(scores[:-1]) < 0.5 < scores[-1]


def test_scores_are_neutral_without_training_examples(spark, corpus):
    assert sorted_tuples(
        toxicity_scores(spark, corpus(documents=[(1, "text")], labels=[])), "score"
    ) == [(0.5,)]
    assert (
        sorted_tuples(toxicity_scores(spark, corpus(documents=[], labels=[(1, 0, 1)])))
        == []
    )
