"""Test that token shards contain exactly the token IDs produced by tokenizing each full text."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from meterflow.llm import shards
from meterflow.llm.corpus import resolve_tokenizer_file
from meterflow.llm.queries import token_file_digests
from meterflow.llm.token_files import read_token_files, write_token_files
from meterflow.llm.words import SPLIT_PATTERN, dictionary_encode_words
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support.compare import records, sorted_tuples


def _encode_token_ids(texts, name="byte_bpe_50k.json"):
    encodings = Tokenizer.from_file(str(resolve_tokenizer_file(name))).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def _read_back(spark, shard_dir):
    sorted_rows = sorted(
        records(read_token_files(spark, str(shard_dir))), key=lambda row: row["start"]
    )
    return [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in sorted_rows
    ]


def test_pack_uses_minimum_bytes_per_value():
    control, data = shards.pack(np.array([255, 256, 65536, 2**32 - 1, 0]))
    assert control == bytes([0b11_10_01_00, 0])
    assert (
        data == b"\xff" + b"\x00\x01" + b"\x00\x00\x01" + b"\xff\xff\xff\xff" + b"\x00"
    )


@settings(deadline=None)
@given(strategies.lists(strategies.integers(0, 2**32 - 1)))
def test_pack_unpack_round_trip(values):
    assert shards.unpack(*shards.pack(np.array(values)), len(values)).tolist() == values


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.text("ast'Z1 \t\n\r\x0b\x1c.,!é\u00a0\u0085\u2003\u3000€"),
        min_size=1,
    )
)
def test_word_boundaries_preserve_split_pattern_matches(texts):
    words, word_indices = dictionary_encode_words(pa.array(["skipped", *texts])[1:])
    for text, indices in zip(texts, word_indices.to_pylist(), strict=True):
        matches = [
            match
            for index in indices
            for match in regex.findall(SPLIT_PATTERN, words[index].as_py())
        ]
        assert matches == regex.findall(SPLIT_PATTERN, text)


def test_digests_match_tokenizer_output_in_doc_id_order(spark, corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 300_000),
        *(random_text(seed, seed) for seed in range(100)),
    ]
    encoded_docs = _encode_token_ids(texts)
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (7 * index - 20, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for index, (token_ids, offset) in enumerate(zip(encoded_docs, offsets))
    ]
    documents = [(7 * index - 20, text) for index, text in enumerate(texts)][::-1]
    assert (
        sorted_tuples(token_file_digests(spark, corpus(documents=documents)))
        == expected
    )


def test_shards_are_bounded_and_ordered_with_tokens_ranked_by_frequency(
    spark, rows, tmp_path
):
    texts = [random_text(seed, 40) for seed in range(90)]
    docs_df = rows("documents", list(enumerate(texts))[::-1])
    write_token_files(
        docs_df,
        resolve_tokenizer_file("byte_bpe_50k.json"),
        str(tmp_path / "shards"),
        shard_size=1000,
    )
    shard_contents = [
        path.read_bytes() for path in sorted(Path(tmp_path, "shards").glob("part-*"))
    ]
    assert len(shard_contents) > 8
    assert [
        doc_id
        for content in shard_contents
        for doc_id, _, _ in shards.deserialize_shard(content)
    ] == list(range(90))
    token_counts = Counter(
        token for token_ids in _encode_token_ids(texts) for token in token_ids
    )
    _, _, n_documents, n_ranks = np.frombuffer(
        shard_contents[0], shards.HEADER_DTYPE, 1
    ).item()
    rank_table = np.frombuffer(shard_contents[0], "<u4", n_ranks, 32 + 25 * n_documents)
    assert rank_table.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_write_preserves_duplicate_rows_and_null_ids(spark, rows, tmp_path, name):
    documents = [(None, "No  id."), (1, None), (2, "Twice, too"), (2, "Twice, too")]
    write_token_files(
        rows("documents", documents[::-1]),
        resolve_tokenizer_file(name),
        str(tmp_path / "shards"),
    )
    doc_ids, texts = zip(*documents)
    assert _read_back(spark, tmp_path / "shards") == list(
        zip(doc_ids, _encode_token_ids(texts, name))
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert sorted_tuples(token_file_digests(spark, corpus(documents=[]))) == []


def test_deserialize_rejects_non_shard_file():
    with pytest.raises(ValueError, match="not a token shard"):
        next(shards.deserialize_shard(b"PAR1" * 20))
