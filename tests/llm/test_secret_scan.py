"""Test secret spans against reference regexes, and ownership-based classification of example and live credentials.

All credentials here are fake and used only for testing.
"""

import hashlib
import random
import re

from meterflow.llm.queries import secret_span_digests
from meterflow.llm.secret_scan import findings, redacted, secret_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support.compare import assert_rows, input_rows, records, sorted_tuples

HEX_SECRET = "3f9a1c7e5b2d8046af13"
OPAQUE_SECRET = "Zq7Lm2Xv9Rt4Kp8Wn3Js"
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def _base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, samples, corpus):
    rng = random.Random(2)
    fragments = ["token", "Api_Key", "toKen", "secret"]
    fragments += [
        "=",
        ": ",
        '"',
        "'",
        " ",
        "😀",
        "\n",
        "AKIA",
        "Q7ZX41B",
        "0a1b2c3d",
        ".",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in input_rows(samples / "sf0.001", "documents")),
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
        f"token=secret: '{OPAQUE_SECRET}' AKIA{'B' * 13} AKIA{'B' * 14} {'a' * 15} {'a' * 16}",
        f"passwd={'x' * 11} passwd={'x' * 12}",
        f" é {random_text(0, 20)} {HEX_SECRET}" * 5000,
    ]
    actual = records(
        secret_span_digests(spark, corpus(documents=list(enumerate(texts)))).orderBy(
            "doc_id"
        )
    )
    for text, row in zip(texts, actual, strict=True):
        expected_spans = _base_spans(text)
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("live")
        ] == expected_spans
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in RULES
        )


def test_assignment_span_starts_at_keyword_and_is_classified_by_value(spark, corpus):
    texts = [
        f'😀 Token = "{HEX_SECRET}"',
        f"password = {'x' * 11}",
        f"AKIA{'B' * 9}TOKEN={'x' * 12}",
    ]
    actual_df = secret_span_digests(spark, corpus(documents=list(enumerate(texts))))
    base_spans = ["assign:2:31,hex:11:31", "", "access:0:18,assign:13:31"]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans]
    assert sorted_tuples(
        actual_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    ) == [
        (0, 1, 0, 1, digests[0], f"{base_spans[0]},live:11:31"),
        (1, 0, 0, 0, digests[1], base_spans[1]),
        (2, 1, 1, 0, digests[2], base_spans[2]),
    ]


def test_ownership_distinguishes_examples_from_live_and_weak_secrets(rows):
    documents = [
        *(
            (doc_id, HEX_SECRET, None, owner)
            for doc_id, owner in enumerate(["ann", "bob", None])
        ),
        *((doc_id, HEX_SECRET[::-1], None, "ann") for doc_id in range(10, 30)),
        *(
            (doc_id, f"0{HEX_SECRET}", None, ["ann", "bob"][doc_id % 2])
            for doc_id in range(30, 40)
        ),
        *(
            (doc_id, f"1{HEX_SECRET}", None, ["ann", "bob"][doc_id % 2])
            for doc_id in range(40, 49)
        ),
        (50, "password = your-password-1x2", None, "ann"),
        (50, "password = your-password-1x2", None, "ann"),
    ]
    findings_df = findings(rows("documents", documents)).where(
        "doc_id IN (0, 10, 30, 40, 50)"
    )
    assert sorted_tuples(
        findings_df, "doc_id", "n_repositories", "n_owners", "verdict"
    ) == [
        (0, 3, 3, "example"),
        (10, 20, 1, "live"),
        (30, 10, 2, "example"),
        (40, 9, 2, "live"),
        (50, 1, 1, "weak"),
    ]


def test_opaque_token_is_flagged_only_when_it_has_few_owners(rows):
    shared_token_rows = [
        (doc_id, OPAQUE_SECRET[::-1], None, f"owner{doc_id}") for doc_id in range(3)
    ]
    docs_df = rows(
        "documents",
        [
            *shared_token_rows,
            (None, f"é {OPAQUE_SECRET}"),
            (4, "clean"),
            (4, HEX_SECRET),
            (4, HEX_SECRET),
        ],
    )
    spans_df = secret_spans(docs_df).selectExpr("doc_id", "spans.kind", "spans.start")
    expected_duplicates = [(4, ["hex", "live"], [0, 0])] * 2
    assert_rows(
        spans_df,
        [
            (0, [], []),
            (1, [], []),
            (2, [], []),
            (None, ["live"], [2]),
            (4, [], []),
            *expected_duplicates,
        ],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(rows):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        HEX_SECRET: "[SECRET]",
        f'😀 token = "x.{HEX_SECRET}.y" é {OPAQUE_SECRET} ß': '😀 token = "[SECRET]" é [SECRET] ß',
        f"AKIA{'7' * 14}{HEX_SECRET} and {HEX_SECRET}": "[SECRET] and [SECRET]",
    }
    docs_df = rows("documents", [(1, text) for text in cases] * 2)
    redacted_df = redacted(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("text", "spans"),
        [(text, "spans") for text in cases.values()] * 2,
    )


def test_keep_examples_leaves_example_secrets_unredacted(rows):
    docs_df = rows(
        "documents",
        [
            (doc_id, f"{HEX_SECRET} {doc_id}{HEX_SECRET}", None, str(doc_id))
            for doc_id in range(3)
        ],
    )
    assert (
        sorted_tuples(redacted(docs_df, marker="*", keep_examples=True), "text")
        == [(f"{HEX_SECRET} *",)] * 3
    )


def test_empty_input_returns_no_rows(rows):
    assert sorted_tuples(secret_spans(rows("documents", []))) == []
