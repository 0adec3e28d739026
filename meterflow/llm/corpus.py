"""Corpus table schemas and the column expressions shared by all operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from meterflow.functions.sql import named
from meterflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Treat null text as empty and replace invalid UTF-8 bytes with U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Distinguishes rows with the same doc_id but different text.
TEXT_HASH = "xxhash64(coalesce(text, ''))"

# The embedding in double precision, and a check that this `vector` is non-null with only finite components.
VECTOR = "cast(embedding AS array<double>)"
IS_FINITE = "coalesce(forall(vector, x -> abs(x) < double('inf')), false)"

# The 20% holdout split, used for evaluation and never for training.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in `directory` (default: $TOKENIZER_DIR). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def wrap_in_struct(df: DataFrame, **expressions: str) -> DataFrame:
    """Nest all columns in a `row` struct alongside `expressions`, avoiding name collisions with temporary columns."""
    return df.select(struct("*").alias("row"), *named(**expressions))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by hashing a unique key. Only about twice that many rows are sorted."""
    hash_bucket = pmod(xxhash64(key), lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < 2 * max_rows).orderBy(hash_bucket, key).limit(max_rows)
    )
