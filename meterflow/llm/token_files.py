"""Read and write a corpus as binary token shards, in which frequent tokens take one byte and rare ones more."""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterator
from itertools import batched, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from meterflow.functions.sql import named
from meterflow.llm.batches import list_lengths, lengths_to_offsets, slice_by_size
from meterflow.llm.corpus import TEXT, TEXT_HASH
from meterflow.llm.shards import pack, serialize_shard, deserialize_shard
from meterflow.llm.words import (
    blocks,
    dictionary_encode_words,
    map_words,
    gather_word_lists,
)
from meterflow.operators.primitives.ordered import Slicing
from meterflow.sources.scratch import materialize_as_parquet

_WORDS_PER_BATCH = 1 << 18
_DOCUMENTS_PER_BATCH = 512
_SORT_KEY = ["doc_id", "text_hash"]


def _splits_by_word(config: dict) -> bool:
    """Check whether a tokenizer starts with byte-level pre-tokenization, so words can be encoded independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    has_added_words = any(
        token["content"].strip().isalpha() for token in config["added_tokens"]
    )
    return is_byte_level and not config.get("normalizer") and not has_added_words


def _byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: printable Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _make_word_encoder(
    tokenizer: Tokenizer, by_word: bool
) -> Callable[[str], list[int]]:
    """Return a function that encodes a word as token ids. Alphabetic words need no pre-tokenization, so they skip it."""
    alphabet = _byte_alphabet()
    model_tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if by_word and word.removeprefix(" ").isalpha():
            return [
                token.id
                for token in model_tokenize(
                    codecs.charmap_decode(word.encode(), "strict", alphabet)[0]
                )
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode_word


def _tokenize_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_dtype: np.dtype,
    special_as_text: bool,
) -> DataFrame:
    """Encode each document as `ids`, the bytes of an `id_dtype` array. Each distinct word is tokenized once per block."""
    config = json.loads(tokenizer_json)
    by_word = _splits_by_word(config)
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = special_as_text
        encode_word = _make_word_encoder(tokenizer, by_word)
        for block in blocks(batches):
            skip_split = np.full(len(block), not by_word)
            for token in added_tokens:
                skip_split |= pc.match_substring(block["text"], token).to_numpy(
                    zero_copy_only=False
                )
            words, word_indices = dictionary_encode_words(block["text"], skip_split)
            ids_per_word = map_words(words, encode_word, pa.from_numpy_dtype(id_dtype))
            for rows in slice_by_size(list_lengths(word_indices), _WORDS_PER_BATCH):
                ids = gather_word_lists(word_indices[rows], ids_per_word)
                counts = list_lengths(ids).astype(np.int64)
                terminated_ids = np.insert(
                    ids.flatten().to_numpy(), np.cumsum(counts), end_id
                )
                id_bytes = [
                    part.tobytes()
                    for part in np.split(
                        terminated_ids, lengths_to_offsets(counts + 1)[1:-1]
                    )
                ]
                yield pa.record_batch(
                    {
                        **{name: block[name][rows] for name in _SORT_KEY},
                        "n_tokens": counts + 1,
                        "ids": id_bytes,
                    }
                )

    texts = docs.select(*named(doc_id="bigint(doc_id)", text_hash=TEXT_HASH, text=TEXT))
    return texts.mapInArrow(
        tokenize, "doc_id bigint, text_hash bigint, n_tokens bigint, ids binary"
    )


def _rank_tokens_by_frequency(
    encoded: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Collect the observed token ids by descending frequency, then ascending id. Returns at most `vocab_size` ids."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in batched(batch["ids"].to_pylist(), _DOCUMENTS_PER_BATCH):
                counts += np.bincount(
                    np.frombuffer(b"".join(chunk), id_dtype), minlength=vocab_size
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_tokens, "token bigint, uses bigint"
    )
    totals = partial_counts.groupBy("token").agg(F.sum("uses").alias("uses")).toArrow()
    return totals.sort_by([("uses", "descending"), ("token", "ascending")])[
        "token"
    ].to_numpy()


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str | Path,
    shard_dir: str,
    *,
    end_id: int = 0,
    shard_size: int = 16 << 20,
    special_as_text: bool = False,
) -> None:
    """Tokenize documents (doc_id, text) and write their token ids, ordered by doc_id, as shards in a new directory.

    Every document ends with `end_id`; a null or empty text produces only that token. Duplicate rows are all written.
    Null ids sort first, and rows with the same id are ordered by text hash. A shard has about `shard_size` bytes, or
    more if a long document requires it. Other columns are ignored, and empty input produces no shards. A special token
    in the text is encoded as that token's id, unless `special_as_text` is set.

    See `shards` for the format. Spark's text sink writes the bytes unchanged, adding a trailing newline and a ".txt"
    extension, so shards are committed like any other output and executor loss leaves no orphaned or duplicate files.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    encoded = materialize_as_parquet(
        _tokenize_documents(docs, tokenizer_json, end_id, id_dtype, special_as_text)
    )
    tokens = _rank_tokens_by_frequency(encoded, id_dtype, vocab_size)
    ranks = np.zeros(vocab_size, "<u4")
    ranks[tokens] = np.arange(len(tokens))

    @arrow_udf("control binary, data binary")
    def pack_ids(ids: pa.Array) -> pa.Array:
        pairs = [
            pack(ranks.take(np.frombuffer(id_bytes, id_dtype)))
            for id_bytes in ids.to_pylist()
        ]
        return pa.array(pairs, pa.struct({"control": pa.binary(), "data": pa.binary()}))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if buffer and (
                buffered_bytes >= shard_size
                or row["start"] != buffer[-1]["start"] + buffer[-1]["n_tokens"]
            ):
                yield pa.record_batch({"shard": [serialize_shard(buffer, tokens)]})
                buffer, buffered_bytes = [], 0
            buffer.append(row)
            buffered_bytes += len(row["control"]) + len(row["data"])
        if buffer:
            yield pa.record_batch({"shard": [serialize_shard(buffer, tokens)]})

    packed = encoded.select(*_SORT_KEY, "n_tokens", pack_ids("ids").alias("coded"))
    with_offsets = Slicing.of(encoded, [], _SORT_KEY).running(
        packed, sums={"end": "n_tokens"}
    )
    ordered = with_offsets.selectExpr(
        "doc_id", "end - n_tokens AS start", "n_tokens", "coded.*"
    ).sortWithinPartitions("start")
    shards = ordered.mapInArrow(build_shards, "shard binary").select(
        col("shard").cast("string")
    )
    shards.write.option("maxRecordsPerFile", 1).text(shard_dir, compression="none")


def read_token_files(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read a directory of shards as one row per document: doc_id, `start` (its token offset), n_tokens and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            for documents in batched(
                deserialize_shard(content.as_buffer()), _DOCUMENTS_PER_BATCH
            ):
                doc_ids, starts, ids = zip(*documents)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": starts,
                        "n_tokens": [len(tokens) for tokens in ids],
                        "ids": [tokens.tobytes() for tokens in ids],
                    }
                )

    files = (
        spark.read.format("binaryFile")
        .load(shard_dir)
        .where("length > 0")
        .select("content")
    )
    return files.mapInArrow(
        decode_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
