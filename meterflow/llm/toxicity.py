"""A linear classifier on character n-grams that are scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from meterflow.functions.sql import named
from meterflow.llm.batches import list_lengths
from meterflow.llm.characters import count_ngrams, build_letter_table
from meterflow.llm.corpus import TEXT, TEXT_HASH, bounded_sample
from meterflow.operators.primitives.joins import broadcast_if_small

_SHORTEST, _LONGEST = 4, 6
_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Length normalization: log counts are roughly unscaled for a text of typical length. Longer texts are scaled down
# because they match more n-grams by chance.
_USUAL_GRAMS, _LEAST_GRAMS = 3000, 300

_MAX_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Classifier:
    """A trained model: the selected n-gram hashes, their log-count `ratios`, and the linear weights and bias."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_ngrams(codes: np.ndarray) -> np.ndarray:
    num_windows = len(codes) - _LONGEST + 1
    hashes = np.zeros(num_windows, np.uint32)
    hashes_by_length = []
    for offset in range(_LONGEST):
        hashes = (
            hashes ^ hashes >> 15 ^ codes[offset : offset + num_windows]
        ) * _HASH_MULTIPLIER
        hashes_by_length.append(hashes)
    return np.concatenate(hashes_by_length[_SHORTEST - 1 :]) >> 32 - _HASH_BITS


def _make_featurizer(
    ngrams: np.ndarray, ratios: np.ndarray
) -> Callable[[pa.Scalar], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a text to a sparse feature vector: indexes into `ngrams` and scaled values."""
    letter_table = build_letter_table()
    feature_lookup = np.full(1 << _HASH_BITS, -1, np.min_scalar_type(-len(ngrams) - 1))
    feature_lookup[ngrams] = np.arange(len(ngrams))

    def featurize(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = count_ngrams(
            text.as_py(), letter_table, _LONGEST, _hash_ngrams
        )
        indexes = feature_lookup.take(hashes)
        length_norm = (_USUAL_GRAMS / (counts.sum() + _LEAST_GRAMS)) ** 0.25
        indexes, counts = indexes[indexes >= 0], counts[indexes >= 0]
        return indexes.astype(np.int32), (
            np.log1p(counts) * length_norm * ratios[indexes]
        ).astype(np.float32)

    return featurize


def _select_ngram_features(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by a G-test on per-class document frequency, and their log-count ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = build_letter_table()
        doc_freqs = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                doc_freqs[label][
                    count_ngrams(text.as_py(), letter_table, _LONGEST, _hash_ngrams)[0]
                ] += 1
        seen = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"gram": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
        )

    partial_counts = examples.select("text", "label").mapInArrow(
        count_doc_freqs, "gram int, clean int, toxic int"
    )
    # This collects at most 2 ** _HASH_BITS rows, regardless of corpus size.
    totals = (
        partial_counts.groupBy("gram")
        .agg(*named(clean="sum(clean)", toxic="sum(toxic)"))
        .toArrow()
        .sort_by("gram")
    )
    counts = np.stack([totals["clean"].to_numpy(), totals["toxic"].to_numpy()])
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_scores = (
        counts * np.log(np.maximum(counts, 1) / (class_shares * counts.sum(axis=0)))
    ).sum(axis=0)
    selected = np.argsort(-g_scores, kind="stable")[:n_features]
    log_clean, log_toxic = np.log(counts[:, selected] / class_shares + 2)
    return totals["gram"].to_numpy()[selected], log_toxic - log_clean


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression with balanced class weights using Newton's method."""
    sample_weights = len(labels) / 2 / np.bincount(labels, minlength=2)[labels]
    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid((features @ weights).astype(float))
        gradient = (
            features.T @ (sample_weights * (probs - labels)).astype(np.float32)
            + penalties * weights
        )
        scaled = (
            features
            * np.sqrt(sample_weights * probs * (1 - probs)).astype(np.float32)[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        weights -= step
        if step @ gradient < 1e-3:
            break
    return weights.astype(float)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 1024,
    max_examples: int = 16_384,
    penalty: float = 30.0,
) -> Classifier:
    """Train a toxicity classifier on `docs` (doc_id, text) and `labels` (doc_id, toxic).

    Log-count ratios use every labelled document. The linear model is fitted on at most `max_examples` of them, sampled
    by id hash, so at most `n_features * max_examples` feature values are collected to the driver. Null ids and labels
    other than 0 and 1 are skipped, an id with conflicting labels is treated as toxic, and null text is treated as
    empty. Other columns are ignored. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(label="int(max(toxic))"))
    )
    valid_labels = broadcast_if_small(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    texts = docs.select("doc_id", "text")
    ngrams, ratios = _select_ngram_features(
        texts.join(valid_labels, "doc_id").withColumn("text", expr(TEXT)), n_features
    )

    @arrow_udf("indexes array<int>, values array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurize = _make_featurizer(ngrams, ratios)
        row_type = pa.struct(
            {"indexes": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return (
            pa.array([featurize(text) for text in batch], row_type) for batch in batches
        )

    sampled_labels = broadcast(bounded_sample(valid_labels, "doc_id", max_examples))
    examples = texts.join(sampled_labels, "doc_id").withColumn(
        "features", extract_features(expr(TEXT))
    )
    sample = examples.groupBy("doc_id", "label").agg(
        *named(features=f"min_by(features, {TEXT_HASH})")
    )
    sample = sample.select("doc_id", "label", "features.*").toArrow().sort_by("doc_id")
    indexes, values = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("indexes", "values")
    )
    matrix = np.zeros((len(sample), len(ngrams) + 1), np.float32)
    matrix[
        np.repeat(np.arange(len(sample)), list_lengths(sample["indexes"])), indexes
    ] = values
    matrix[:, -1] = 1
    weights = _fit_logistic_regression(
        matrix,
        sample["label"].to_numpy(),
        np.append(np.full(len(ngrams), penalty), 1.0),
    )
    return Classifier(ngrams, ratios, weights[:-1], weights[-1])


def score_toxicity(classifier: Classifier) -> Column:
    """Score each row's full `text` from 0 to 1, where above 0.5 means toxic. Null text is treated as empty."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurize = _make_featurizer(classifier.grams, classifier.ratios)
        for batch in batches:
            margins = [
                classifier.weights[indexes] @ values
                for indexes, values in map(featurize, batch)
            ]
            yield pa.array(_sigmoid(np.array(margins) + classifier.bias))

    return score(expr(TEXT))
