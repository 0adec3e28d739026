"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from meterflow.functions.sql import named
from meterflow.llm.batches import releasing
from meterflow.llm.characters import BLANK, count_ngrams, build_letter_table
from meterflow.llm.corpus import TEXT
from meterflow.operators.primitives.joins import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """The `size` most frequent n-grams of each language.

    `ranks[g, l]` is the zero-based rank of `grams[g]` in the profile of `languages[l]`, or -1 if it is absent.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _extract_ngrams(codes: np.ndarray) -> np.ndarray:
    """Extract the 1- to 3-grams of space-padded words, packing each n-gram's code points into one integer."""
    codes, is_letter = codes.astype(np.int64), codes != BLANK
    bigrams = codes[:-2] << _CODE_POINT_BITS | codes[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | codes[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    return np.concatenate(
        [
            codes[:-2].compress(first_is_letter),
            bigrams.compress(first_is_letter | second_is_letter),
            trigrams.compress(second_is_letter),
        ]
    )


def train_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count the n-grams of all documents (text, lang) and keep the `size` most frequent per language.

    Ties are broken by shortest n-gram, then by code point. Rows with a null `lang` or no letters are ignored, and
    duplicate rows are all counted. To bound the profile size, more than `MAX_LANGUAGES` languages raises ValueError.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = build_letter_table()
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                ngrams, counts = count_ngrams(
                    " ".join(texts), letter_table, _MAX_NGRAM_LENGTH, _extract_ngrams
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )

    labelled = docs.where("lang IS NOT NULL").select("lang", *named(text=TEXT))
    partial_counts = labelled.mapInArrow(
        releasing(count_by_language), "lang string, gram bigint, uses bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    top_ngrams = (
        top_per_key(totals, ["lang"], "uses DESC, gram", size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    languages, lang_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, lang_indices] = top_ngrams["position"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def _nearest_language(
    ngrams: np.ndarray, counts: np.ndarray, profiles: LanguageProfiles, top_k: int
) -> tuple[str, float]:
    """Return the language with the smallest out-of-place distance to a text's `top_k` n-grams, and its score."""
    if not len(ngrams) or not profiles.languages:
        return UNDETERMINED, 0.0
    # Pack count and index into one key so a single sort orders by descending count, then by n-gram.
    top_ngrams = ngrams[
        np.sort(np.arange(len(ngrams)) - (counts << 32))[:top_k] & 0xFFFFFFFF
    ]
    indices = np.searchsorted(profiles.grams, top_ngrams) % len(profiles.grams)
    ranks = profiles.ranks[indices]
    is_known = (ranks >= 0) & (profiles.grams[indices] == top_ngrams)[:, None]
    distances = np.where(
        is_known, np.abs(ranks - np.arange(len(top_ngrams))[:, None]), profiles.size
    ).sum(axis=0)
    best = distances.argmin()
    return profiles.languages[best], 1 - distances[best] / (
        len(top_ngrams) * profiles.size
    )


def predict_language(profiles: LanguageProfiles, top_k: int = 300) -> Column:
    """Predict a (`lang`, `score`) struct for the `text` column from its `top_k` most frequent n-grams.

    The score is 1 if their ranks match the language's profile exactly, and 0 if none is in the profile. Texts are never
    truncated, and ties are broken by language name. Returns "und" with score 0 if the text is null or has no letters,
    or if the profiles contain no languages.
    """

    @arrow_udf("lang string, score double")
    @releasing
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = build_letter_table()
        for texts in batches:
            counts_per_text = (
                count_ngrams(
                    text.as_py(), letter_table, _MAX_NGRAM_LENGTH, _extract_ngrams
                )
                for text in texts
            )
            yield pa.array(
                [
                    _nearest_language(*counts, profiles, min(top_k, profiles.size))
                    for counts in counts_per_text
                ],
                _PREDICTION_TYPE,
            )

    return predict(expr(TEXT))


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.35
) -> DataFrame:
    """Keep rows whose text scores at least `min_score` in a trained language, preserving all columns and duplicates.

    The default rejects texts without letters, random letters and unrelated languages, which score about 0.3 or less,
    while even a few words of a trained language reach 0.5. If the profiles are empty, languages cannot be
    distinguished, so every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(predict_language(profiles)["score"] >= min_score)
