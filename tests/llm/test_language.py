"""Test language identification with rank-order n-gram profiles against a Python reference and on held-out data."""

import random
import re
import string
import zlib
from collections import Counter

import pytest

from meterflow.llm.language import (
    predict_language,
    filter_known_languages,
    train_profiles,
)
from meterflow.llm.queries import language_predictions
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support.compare import assert_rows, input_rows, records, sorted_tuples

LABELLED = [
    (1, "The cat and the other cats", "en"),
    (2, "Über die Katze und den Käse", "de"),
    (3, "zzz", None),
]


def _top_ngrams(text, limit):
    words = re.findall(
        r"\S+", "".join(char if char.isalpha() else " " for char in text.lower())
    )
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def _nearest_language(text, profiles, profile_size, max_ngrams):
    ngrams = _top_ngrams(text or "", max_ngrams)
    if not ngrams:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else profile_size
                for rank, ngram in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (len(ngrams) * profile_size)


def test_predictions_match_reference_out_of_place_distance(rows):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3",
        "the cats",
        "KÄSE",
        random_text(1, 70_000) + " die Katze" * 70_000,
    ]
    trained_profiles = train_profiles(
        rows("documents", [*LABELLED, (4, None, "xx")]), size=40
    )
    predictions_df = rows("documents", list(enumerate(texts))).select(
        "doc_id", predict_language(trained_profiles, 25).alias("guess")
    )
    reference_profiles = {lang: _top_ngrams(text, 40) for _, text, lang in LABELLED[:2]}
    expected = [
        (doc_id, *_nearest_language(text, reference_profiles, 40, 25))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(predictions_df.select("doc_id", "guess.*"), expected)


def test_held_out_accuracy_meets_threshold(spark, samples):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in input_rows(samples / "sf0.01", "documents")
    }
    predictions = records(language_predictions(spark, str(samples / "sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    correct = [
        row["lang_pred"] == true_langs[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_langs) and sum(correct) / len(correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    held_out_id = next(
        doc_id for doc_id in range(10, 99) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    corpus_dir = corpus(documents=[*LABELLED, (held_out_id, "zzz zzz", "zz")])
    assert {
        lang
        for (lang,) in sorted_tuples(
            language_predictions(spark, corpus_dir), "lang_pred"
        )
    } == {"de", "en"}


@pytest.mark.parametrize(("labelled", "kept"), [(LABELLED, [1, 1]), ([], [1, 1, 4])])
def test_filters_out_unknown_languages(rows, labelled, kept):
    docs_df = rows(
        "documents",
        [(1, "the cat"), (1, "the cat"), (2, None), (3, "12 34"), (4, "привет мир")],
    )
    filtered_df = filter_known_languages(
        docs_df, train_profiles(rows("documents", labelled))
    )
    assert filtered_df.columns == docs_df.columns and sorted_tuples(
        filtered_df, "doc_id"
    ) == [(doc_id,) for doc_id in kept]


def test_empty_input_returns_no_rows(spark, corpus):
    assert sorted_tuples(language_predictions(spark, corpus(documents=[]))) == []


def test_filter_drops_random_letters_and_keeps_all_sample_documents(samples, rows):
    sample = [
        (row["doc_id"], row["text"], row["lang"])
        for row in input_rows(samples / "sf0.01", "documents")
    ]
    noise = "".join(random.Random(0).choices(f"{string.ascii_lowercase}    ", k=2000))
    docs_df = rows("documents", [*sample, (-1, noise)])
    assert sorted_tuples(
        filter_known_languages(docs_df, train_profiles(docs_df)).select("doc_id")
    ) == sorted(row[:1] for row in sample)
