"""Five-stage pipeline from raw documents to a tokenized training mix. Each stage reads the previous stage's output.

Every stage handles nulls, empty and very long texts, duplicate rows and empty tables as defined by its operator, and
drops columns outside the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from meterflow.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from meterflow.llm.language import filter_known_languages, train_profiles
from meterflow.llm.mixing import mix_documents
from meterflow.llm.near_duplicates import remove_near_duplicates
from meterflow.llm.queries import round_trip
from meterflow.llm.secret_scan import redacted
from meterflow.sources.scratch import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_known_languages(docs.select(*DOCUMENT_COLUMNS), train_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near-duplicates."""
    return remove_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute `n_chars` for the texts that changed."""
    redacted_df = redacted(
        docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("before"))
    )
    n_chars = expr("if(xxhash64(text) = before, n_chars, length(text))")
    return redacted_df.withColumn("n_chars", n_chars).drop("before")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Upsampled copies keep their `doc_id`."""
    return mix_documents(docs.select(*DOCUMENT_COLUMNS))


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the BPE token ids for each row of the mix, with digests of the ids and of the decoded text."""
    return round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_byte_pairs),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each result as Parquet in shared scratch space."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
