"""Queries that run each operator on a corpus directory with production settings and return a compact result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from meterflow.functions.sql import to_columns, named, is_in
from meterflow.llm import byte_pairs
from meterflow.llm.corpus import IS_HELD_OUT, read_corpus, resolve_tokenizer_file
from meterflow.llm.language import predict_language, train_profiles
from meterflow.llm.mixing import build_mix_plan
from meterflow.llm.near_duplicates import near_duplicate_groups
from meterflow.llm.secret_scan import BASE_SECRET_TYPES, secret_spans
from meterflow.llm.token_files import read_token_files, write_token_files
from meterflow.llm.toxicity import score_toxicity, train_classifier
from meterflow.llm.vector_duplicates import vector_duplicate_groups
from meterflow.llm.vector_search import (
    build_approximation_file,
    quantize_vectors,
    search_top_k,
)
from meterflow.sources.scratch import new_scratch_path, materialize_as_parquet

SHARD_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM whole AS query JOIN whole AS other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0
)
QUALIFY rank <= 10
"""


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    shard_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, length and checksum."""
    output_dir = shard_dir or new_scratch_path(spark, "shards")
    write_token_files(
        read_corpus(spark, data_dir, "documents"),
        resolve_tokenizer_file(SHARD_TOKENIZER, tokenizer_dir),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count each document's secrets, including how many are live or widely copied examples.

    A base span covers the full regex match, so an assignment starts at its keyword. A live span covers only the value.
    """

    def count_spans(condition: str) -> str:
        return f"bigint(size(filter(found, span -> {condition})))"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans = f"filter(found, span -> {is_in('span.kind', BASE_SECRET_TYPES)})"
    digests = named(
        **{
            f"n_{kind}": count_spans(f"span.kind = '{kind}'")
            for kind in BASE_SECRET_TYPES
        },
        base_sha256=f"sha2({format_spans(base_spans)}, 256)",
        spans=format_spans("found"),
        n_live=count_spans("span.kind = 'live'"),
        n_example=count_spans("span.verdict = 'example'"),
    )
    match_struct = "struct(span.match_start AS start, span.order, span.kind, span.end, span.verdict)"
    matches = named(found=f"sort_array(transform(spans, span -> {match_struct}))")
    return (
        secret_spans(read_corpus(spark, data_dir, "documents"))
        .select("doc_id", *matches)
        .select("doc_id", *digests)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the 80% training split."""
    docs = read_corpus(spark, data_dir, "documents").withColumns(
        to_columns(held_out=IS_HELD_OUT)
    )
    predictions = docs.withColumn(
        "guess", predict_language(train_profiles(docs.where("NOT held_out")))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98."""
    return vector_duplicate_groups(read_corpus(spark, data_dir, "embeddings"))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's multilingual token `ids`, with digests of the 32-bit ids and of the decoded bytes."""
    ranks = byte_pairs.read_ranks(
        resolve_tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    id_bytes = [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]
    decoded = byte_pairs.with_decoded_bytes(
        byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks), "packed", id_bytes
    )
    digests = named(
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(packed, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return decoded.select("doc_id", *digests, "ids")


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded bytes."""
    return round_trip(read_corpus(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, queries: str = "vec_id % 100 = 0", k: int = 10
) -> DataFrame:
    """Find the top-k neighbors by integer inner product for each embedding that matches the `queries` predicate."""
    vectors = materialize_as_parquet(
        quantize_vectors(read_corpus(spark, data_dir, "embeddings"))
    )
    return search_top_k(
        materialize_as_parquet(build_approximation_file(vectors)),
        vectors.where(queries),
        k,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, with source weights cycling through 3, 1 and 2."""
    plan = build_mix_plan(read_corpus(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    classifier = train_classifier(
        docs, read_corpus(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    )
    scored = docs.select(
        "doc_id",
        *named(held_out=IS_HELD_OUT),
        score_toxicity(classifier).alias("score"),
    )
    return scored.withColumns(to_columns(predicted="int(score >= 0.5)"))
