"""Byte-level BPE implemented with Spark higher-order functions that apply ranked merges to distinct words.

Texts are never shuffled. The most frequent words in the corpus are encoded once and cached, so each text becomes runs
of cached token ids separated by gaps (cache misses). Each intermediate row holds a batch of texts and their distinct
uncached words. Spark encodes those words and concatenates the token ids of each text.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    crc32,
    desc,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from meterflow.functions.sql import named
from meterflow.llm.batches import (
    as_lists,
    list_lengths,
    lengths_to_offsets,
    releasing,
    slice_by_size,
)
from meterflow.llm.corpus import TEXT
from meterflow.llm.words import (
    SPLIT_PATTERN,
    blocks,
    dictionary_encode_words,
    map_words,
)
from meterflow.operators.primitives.parsing import with_computed_once
from meterflow.sources.scratch import materialize_as_parquet

Ranks = Mapping[bytes, int]

_TOKENS_PER_BUCKET = 2

# Merging in Spark is quadratic in word length, so words over _MAX_FOLD_BYTES are tokenized in Python first.
_CUT_BITS = 8
_MAX_FOLD_BYTES = (1 << _CUT_BITS) - 1
_NO_RANK = (1 << 31 - _CUT_BITS) - 1

_SAMPLE_SIZE = 1 << 16
_MAX_COMMON_WORD_LENGTH = 24
_BLOCK_BYTES = 8 << 20
_WORDS_PER_ROW = 1 << 15
_WORD_CACHE_SCHEMA = pa.schema({"key": pa.string(), "ids": pa.list_(pa.int32())})


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank (also its id) per line. Every single byte must have a token."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes")
    if max(ranks.values()) >= _NO_RANK:
        raise ValueError(f"{path} has ranks of {_NO_RANK} or more")
    return ranks


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _with_literal(
    df: DataFrame,
    name: str,
    items: pa.Array,
    data_type: str,
    func: Callable[[Column], Column],
) -> DataFrame:
    """Add a column computed by applying `func` to a large constant array.

    Inlining the array would add megabytes to every query plan description. A scalar subquery over one literal row is
    also constant, but must stay in its own column until Spark has collapsed the two projections.
    """
    literal_df = df.sparkSession.createDataFrame(
        pa.table({"items": as_lists(items, np.array([len(items)]))})
    )
    extended = df.withColumn(
        "_literal", literal_df.select(col("items").cast(data_type)).scalar()
    )
    return extended.withColumn(name, _evaluate_once(col("_literal"), func)).drop(
        "_literal"
    )


def _build_rank_maps(ranks: Ranks, num_buckets: int) -> pa.Array:
    """Bucket the ranks into small maps by token CRC32, because Spark map lookups are linear scans."""
    rank_maps = [[] for _ in range(num_buckets)]
    for token, rank in ranks.items():
        rank_maps[zlib.crc32(token) % num_buckets].append((token, rank))
    return pa.array(rank_maps, pa.map_(pa.binary(), pa.int32()))


def _bpe_merge(word: Column, rank_maps: Column, num_buckets: int) -> Column:
    """Encode a word by merging its lowest-ranked adjacent pair, leftmost first, until no pair has a rank.

    The aggregation state holds `cuts`, the token boundaries including both ends of the word, and `offers`, one merge
    candidate per cut. A candidate packs the merged token's rank into the high bits and the cut into the low bits, so
    the minimum identifies the next merge.
    """
    size = octet_length(word)
    no_candidate = _NO_RANK << _CUT_BITS

    def lookup_rank(start: Column, end: Column) -> Column:
        token = substring(word, start + 1, end - start)
        bucket = crc32(token).bitwiseAND(num_buckets - 1).cast("int")
        return coalesce(rank_maps[bucket][token], lit(_NO_RANK))

    def pack_candidate(start: Column, cut: Column, end: Column) -> Column:
        return shiftleft(lookup_rank(start, end), _CUT_BITS).bitwiseOR(cut)

    def merge_at(cuts: Column, candidates: Column, i: Column) -> Column:
        left, right = cuts[i - 1], cuts[i + 1]
        updated = array(
            pack_candidate(get(cuts, i - 2), left, right),
            pack_candidate(left, right, get(cuts, i + 2)),
        )
        return struct(
            array_remove(cuts, cuts[i]).alias("cuts"),
            flatten(
                array(
                    F.slice(candidates, 1, i - 1),
                    updated,
                    F.slice(candidates, i + 3, size),
                )
            ).alias("offers"),
        )

    def merge_best_pair(state: Column, _: Column) -> Column:
        cuts, candidates = state["cuts"], state["offers"]
        best_cut = array_min(candidates).bitwiseAND(_MAX_FOLD_BYTES)
        # Counting is many times faster here than array_position, which exits its search by throwing an exception.
        best_index = _evaluate_once(
            best_cut, lambda cut: F.size(F.filter(cuts, lambda x: x < cut))
        )
        merged = _evaluate_once(
            best_index, lambda index: merge_at(cuts, candidates, index)
        )
        return when(array_min(candidates) < no_candidate, merged).otherwise(state)

    def to_token_ids(state: Column) -> Column:
        cuts = state["cuts"]
        return transform(
            array_remove(cuts, 0), lambda end, index: lookup_rank(cuts[index], end)
        )

    def apply_merges(cuts: Column) -> Column:
        candidates = transform(
            cuts,
            lambda i: when(i % size > 0, pack_candidate(i - 1, i, i + 1)).otherwise(
                no_candidate
            ),
        )
        return aggregate(
            cuts,
            struct(cuts.alias("cuts"), candidates.alias("offers")),
            merge_best_pair,
            to_token_ids,
        )

    initial_cuts = sequence(lit(0), size).cast("array<int>")
    return _evaluate_once(
        lookup_rank(lit(0), size),
        lambda rank: when(rank < _NO_RANK, array(rank)).otherwise(
            _evaluate_once(initial_cuts, apply_merges)
        ),
    )


def _tokenize_long_word(word: bytes, ranks: Ranks) -> list[bytes]:
    """Split a word into the same tokens as `_bpe_merge`, using a heap of merge candidates."""
    if word in ranks:
        return [word]
    ends = {i: i + 1 for i in range(len(word))}
    starts = {i + 1: i for i in range(len(word))}
    candidates: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if (
            start is not None
            and end is not None
            and (rank := ranks.get(word[start:end])) is not None
        ):
            heapq.heappush(candidates, (rank, start, end))

    for i in range(len(word) - 1):
        push_candidate(i, i + 2)
    while candidates:
        _, start, end = heapq.heappop(candidates)
        if start in ends and ends.get(ends[start]) == end:
            del ends[ends[start]]
            ends[start], starts[end] = end, start
            push_candidate(starts.get(start), end)
            push_candidate(start, ends.get(end))
    return [word[start:end] for start, end in ends.items()]


def _make_pretokenizer(ranks: Ranks) -> Callable[[str], list[bytes]]:
    """Return a function that splits a word into pre-tokens with `SPLIT_PATTERN`. BPE runs on each independently."""
    find_matches = regex.compile(SPLIT_PATTERN).findall

    def pretokenize(word: str) -> list[bytes]:
        matches = map(str.encode, find_matches(word))
        pieces = (
            (
                _tokenize_long_word(match, ranks)
                if len(match) > _MAX_FOLD_BYTES
                else [match]
            )
            for match in matches
        )
        return list(chain.from_iterable(pieces))

    return pretokenize


def _serialize_word_cache(words: DataFrame) -> list[bytes]:
    """Serialize encoded words to compressed Parquet bytes, a quarter of their in-memory size.

    Spark writes the files because a second Python step in the encoding tasks would double the workers per executor.
    """
    files = words.sparkSession.read.format("binaryFile").load(
        materialize_as_parquet(words).inputFiles()
    )
    return [bytes(content) for (content,) in files.select("content").collect()]


def _deserialize_word_cache(parts: Sequence[bytes]) -> dict[str, pa.Array]:
    tables = (
        pq.ParquetFile(pa.BufferReader(part))
        .read(use_threads=False)
        .cast(_WORD_CACHE_SCHEMA)
        for part in parts
    )
    table = pa.concat_tables([_WORD_CACHE_SCHEMA.empty_table(), *tables])
    return {name: table[name].combine_chunks() for name in _WORD_CACHE_SCHEMA.names}


def _lookup_cached_ids(words: pa.Array, cache: Mapping[str, pa.Array]) -> pa.ListArray:
    """Return the cached token ids of each word, or null on a cache miss."""
    word_indices = pc.index_in(cache["key"], words)
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
        word_indices.is_valid()
    )
    return cache["ids"].take(pa.array(cache_indices, mask=cache_indices < 0))


def _split_cache_hits_and_misses(
    word_indices: pa.ListArray, cached_ids: pa.ListArray
) -> tuple[pa.ListArray, pa.ListArray, pa.Array]:
    """Return each text's runs of cached ids, the gaps between them, and the distinct uncached words the gaps index."""
    token_ids = cached_ids.take(word_indices.flatten())
    text_offsets = lengths_to_offsets(list_lengths(word_indices))
    gaps = np.flatnonzero(token_ids.is_null())
    runs = as_lists(
        token_ids.flatten(),
        np.diff(
            token_ids.offsets.to_numpy()[np.sort(np.concatenate([text_offsets, gaps]))]
        ),
    )
    misses = word_indices.flatten().take(gaps).dictionary_encode()
    miss_counts = np.diff(np.searchsorted(gaps, text_offsets))
    return (
        as_lists(runs, miss_counts + 1),
        as_lists(misses.indices, miss_counts),
        misses.dictionary,
    )


def _encode_texts(
    texts: DataFrame, ranks: Ranks, serialized_cache: Sequence[bytes], block_bytes: int
) -> DataFrame:
    """Encode (key, text) rows as (key, ids), reusing the words already encoded in `serialized_cache`."""
    broadcast_cache = texts.sparkSession.sparkContext.broadcast(serialized_cache)

    def lookup_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenize = _make_pretokenizer(ranks)
        cache = _deserialize_word_cache(broadcast_cache.value)
        for block in blocks(batches, block_bytes):
            words, word_indices = dictionary_encode_words(block["text"])
            cached_ids = _lookup_cached_ids(words, cache)
            for row_slice in slice_by_size(list_lengths(word_indices), _WORDS_PER_ROW):
                runs, gaps, misses = _split_cache_hits_and_misses(
                    word_indices[row_slice], cached_ids
                )
                row = {
                    "words": map_words(words.take(misses), pretokenize, pa.binary()),
                    "texts": pa.StructArray.from_arrays(
                        [block["key"][row_slice], runs, gaps], ["key", "runs", "gaps"]
                    ),
                }
                yield pa.record_batch(
                    {
                        name: as_lists(items, np.array([len(items)]))
                        for name, items in row.items()
                    }
                )

    def encode_words(rank_maps: Column) -> Column:
        return transform(
            "words",
            lambda word: flatten(
                transform(word, lambda x: _bpe_merge(x, rank_maps, num_buckets))
            ),
        )

    def fill_gaps(text: Column) -> Column:
        gap_ids = transform(text["gaps"], lambda gap: col("words")[gap])
        pairs = zip_with(
            text["runs"], gap_ids, lambda run, ids: array(run, coalesce(ids, array()))
        )
        return struct(text["key"].alias("key"), flatten(pairs).alias("parts"))

    num_buckets = 1 << (len(ranks) // _TOKENS_PER_BUCKET).bit_length()
    text_type = f"struct<key {dict(texts.dtypes)['key']}, runs array<array<int>>, gaps array<int>>"
    partially_encoded = texts.mapInArrow(
        releasing(lookup_words), f"words array<array<binary>>, texts array<{text_type}>"
    )
    encoded = _with_literal(
        partially_encoded,
        "words",
        _build_rank_maps(ranks, num_buckets),
        "array<map<binary, int>>",
        encode_words,
    )
    text_parts = encoded.select(inline(transform("texts", fill_gaps)))
    return with_computed_once(text_parts, ids="flatten(parts)").drop("parts")


def _most_frequent_words(texts: DataFrame, max_words: int) -> DataFrame:
    """Return the most frequent short words in a bounded sample, with each word as both `key` and `text`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            words, word_indices = dictionary_encode_words(block["text"])
            yield pa.record_batch(
                {"key": words, "uses": np.bincount(word_indices.flatten())}
            )

    sample = texts.select("text").sample(
        min(1.0, _SAMPLE_SIZE / max(texts.count(), 1)), seed=0
    )
    word_counts = sample.mapInArrow(releasing(count_words), "key string, uses bigint")
    words = word_counts.where(octet_length("key") <= _MAX_COMMON_WORD_LENGTH)
    top_words = (
        words.groupBy("key")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"))
        .limit(max_words)
    )
    return (
        top_words.repartition("key")
        .sortWithinPartitions("key")
        .selectExpr("key", "key AS text")
    )


def encode(
    docs: DataFrame,
    ranks: Ranks,
    block_bytes: int = _BLOCK_BYTES,
    common_words: int = 1 << 20,
) -> DataFrame:
    """Encode each document (doc_id, text) as token `ids`, without special tokens.

    Null or empty text produces no ids. Duplicate rows and rows with a null id are preserved, texts and words can be any
    length, and other columns are ignored. `block_bytes` limits how much text a task processes at once, and
    `common_words` limits the size of the broadcast word cache. Neither affects the resulting ids.
    """
    texts = docs.select(*named(key="doc_id", text=TEXT))
    word_cache = _encode_texts(
        _most_frequent_words(texts, common_words), ranks, [], block_bytes
    )
    return _encode_texts(
        texts, ranks, _serialize_word_cache(word_cache), block_bytes
    ).withColumnRenamed("key", "doc_id")


def with_decoded_bytes(df: DataFrame, name: str, vocab: Sequence[bytes]) -> DataFrame:
    """Add a column with the concatenated bytes of the tokens in `ids`. Null and unknown ids are skipped."""

    def concat_tokens(tokens: Column) -> Column:
        return array_join(
            transform("ids", lambda token_id: get(tokens, token_id)), ""
        ).cast("binary")

    # Only strings can be concatenated in linear time. The casts preserve the bytes even if they are not valid UTF-8.
    return _with_literal(
        df, name, pa.array(vocab, pa.binary()), "array<string>", concat_tokens
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode the token `ids` into a binary `decoded` column, which is null when `ids` is null."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return with_decoded_bytes(
        df,
        "decoded",
        [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)],
    )
