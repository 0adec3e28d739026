"""Test that byte-pair encoding (BPE) matches tiktoken and that decoding restores the original text."""

import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken

from meterflow.llm.byte_pairs import decode, encode, read_ranks
from meterflow.llm.corpus import resolve_tokenizer_file
from meterflow.llm.queries import byte_pair_digests
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support.compare import assert_rows, input_rows, sorted_tuples

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def _reference_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_digests_match_tiktoken_on_sample_and_edge_case_texts(spark, samples, corpus):
    sample = [row["text"] for row in input_rows(samples / "sf0.001", "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample,
        random_text(0, 300_000),
        "".join(sample[:20]).replace(" ", ""),
        "th" * 40_000,
    ]
    reference_encode = _reference_encoder(
        read_ranks(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    )
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(text or "" for text in texts)
        for ids in [reference_encode(text)]
    ]
    assert (
        sorted_tuples(
            byte_pair_digests(spark, corpus(documents=list(enumerate(texts))))
        )
        == expected
    )


def test_shuffled_ranks_merge_lowest_then_leftmost_in_short_and_long_words(rows):
    rng = random.Random(1)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(tokens, len(tokens)), 256)
    }
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 60), 255, 256, 257, 2000]
    ]
    encoded_df = encode(
        rows("documents", list(enumerate(texts))),
        ranks,
        block_bytes=100,
        common_words=10,
    )
    assert sorted_tuples(encoded_df) == list(
        enumerate(map(_reference_encoder(ranks), texts))
    )


def test_rows_are_encoded_and_decoded_independently(rows):
    ranks = BYTE_RANKS | {b"aa": 256}
    encoded_df = encode(
        rows("documents", [(1, "aaa"), (1, "aaa"), (None, "é"), (2, None)]), ranks
    )
    expected = [
        (1, [256, 97], b"aaa"),
        (1, [256, 97], b"aaa"),
        (None, [195, 169], "é".encode()),
        (2, [], b""),
    ]
    decoded_df = decode(encoded_df, ranks)
    assert_rows(decoded_df, expected)
    # A vocabulary lookup table left as a column in the plan would be copied into every row.
    assert not re.search(
        "Exchange|_literal", decoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(rows):
    assert sorted_tuples(encode(rows("documents", []), BYTE_RANKS)) == []


def test_rejects_rank_file_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(tmp_path / "ranks")
