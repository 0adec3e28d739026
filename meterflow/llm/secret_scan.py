"""Secret detection that classifies each value by how many repositories and owners in the corpus contain it.

A value shared by many owners is a widely copied example. A random-looking value with a single owner is probably a
live credential. The scan uses only built-in Spark SQL and outputs hashes, never the values themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterflow.functions.sql import (
    all_of,
    to_columns,
    first_label,
    literal,
    named,
    is_in,
    named_struct,
)
from meterflow.llm.corpus import TEXT, TEXT_HASH, wrap_in_struct
from meterflow.operators.primitives.joins import attach, broadcast_if_small
from meterflow.sources.scratch import materialize_as_parquet

# Candidate kind -> (regex, capture group of the value, minimum value length). The group must end the match.
CANDIDATES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
    "opaque": (
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?\d)(?=[\w-]*?[A-Z])(?=[\w-]*?[a-z])[\w-]+",
        0,
        20,
    ),
}

# Base types count as secrets by pattern alone. An opaque token counts only if classified as live, under kind "live".
BASE_SECRET_TYPES = ("assign", "access", "hex")
SECRET_TYPES = (*BASE_SECRET_TYPES, "live")

# Common placeholders used in place of real credentials.
PLACEHOLDERS = (
    "(?i)example|sample|dummy|changeme|placeholder|your|xxxx|0000000|1234567|abcdefg"
)

_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Ownership:
    """SQL expressions for a document's owner and repository, and thresholds for treating a value as widely copied.

    A value is widely copied if it has at least `copied_owners` owners, or has multiple owners and occurs in at least
    `copied_repositories` repositories. Null counts as a single unknown owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    copied_owners: int = 3
    copied_repositories: int = 10


def _looks_live(value: str) -> str:
    """Build a SQL predicate: the value mixes letters and digits, has 8+ distinct characters and is not a placeholder."""
    mixes_letters_and_digits = (
        f"regexp_count({value}, '[A-Za-z][0-9]|[0-9][A-Za-z]') >= 2"
    )
    has_enough_distinct_chars = f"size(array_distinct(split({value}, ''))) >= 8"
    return all_of(
        mixes_letters_and_digits,
        has_enough_distinct_chars,
        f"NOT {value} RLIKE {literal(PLACEHOLDERS)}",
    )


def _find_matches(kind: str) -> str:
    """Build SQL for the matches of `kind` in `text`, each with its end offset relative to the previous match's end."""
    pattern, group, min_length = CANDIDATES[kind]
    values = f"regexp_extract_all(text, {literal(pattern)}, {group})" if group else kind
    gaps = f"slice(split(text, {literal(pattern)}), 1, size({kind}))"
    match_struct = named_struct(
        kind=literal(kind),
        number="number",
        characters=f"length(hit.gap) + length({kind}[number])",
        bytes=f"octet_length(hit.gap) + length({kind}[number])",
        size="length(hit.value)",
        match_size=f"length({kind}[number])",
        is_long_enough=f"length(hit.value) >= {min_length}",
        value_hash="unhex(sha2(hit.value, 256))",
        looks_live=_looks_live("hit.value"),
    )
    hits = f"zip_with({gaps}, {values}, (gap, value) -> {named_struct(gap='gap', value='value')})"
    return f"if(size({kind}) = 0, array(), transform({hits}, (hit, number) -> {match_struct}))"


def _find_candidates(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Return each candidate with its code point and byte offsets, deduplicated per text, repository and owner."""
    ownership_exprs = {
        "owner": f"string({ownership.owner})",
        "repository": f"string({ownership.repository})",
    }
    key_cols = [*_TEXT_KEY, *ownership_exprs]
    full_matches = {
        kind: f"regexp_extract_all(text, {literal(pattern)}, 0)"
        for kind, (pattern, _, _) in CANDIDATES.items()
    }
    running_window = f"OVER (PARTITION BY {', '.join(key_cols)}, kind ORDER BY number ROWS UNBOUNDED PRECEDING)"
    return (
        docs.select("doc_id", *named(text_hash=TEXT_HASH, **ownership_exprs, text=TEXT))
        .withColumns(to_columns(**full_matches))
        .selectExpr(
            *key_cols, f"inline(concat({', '.join(map(_find_matches, CANDIDATES))}))"
        )
        .distinct()
        .withColumns(
            to_columns(
                end=f"sum(characters) {running_window}",
                byte_end=f"sum(bytes) {running_window}",
            )
        )
        .where("is_long_enough")
        .withColumns(
            to_columns(
                start="end - size",
                byte_start="byte_end - size",
                match_start="end - match_size",
            )
        )
        .select(
            *key_cols,
            "kind",
            "start",
            "end",
            "byte_start",
            "byte_end",
            "match_start",
            "value_hash",
            "looks_live",
        )
    )


def findings(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return one classified row per candidate secret in `docs` (doc_id, text and the columns `ownership` references).

    The columns are doc_id, text_hash, kind, the value's start and end (code points, end exclusive), byte_start,
    byte_end, `match_start` (the code point offset of an assignment's keyword, else start), value_hash, n_repositories,
    n_owners and `verdict`: "example" if widely copied, else "live" if it looks random, else "weak". Null and empty
    texts produce no findings, and duplicate rows count once.
    """
    candidates = materialize_as_parquet(_find_candidates(docs, ownership))
    is_widely_copied = f"n_owners >= {ownership.copied_owners} OR n_owners > 1 AND n_repositories >= {ownership.copied_repositories}"
    ownership_counts = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(*named(n_repositories="sum(count)", n_owners="count(*)"))
    )
    with_counts = attach(
        candidates.drop("owner", "repository").distinct(),
        ownership_counts,
        ["value_hash"],
        "inner",
    )
    verdict = first_label({"example": is_widely_copied, "live": "looks_live"}, "weak")
    return with_counts.withColumns(to_columns(verdict=verdict)).drop("looks_live")


def _with_spans(df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Add each text's `spans`, sorted by start and kind: the base spans, plus a "live" span for each live value."""
    kinds = f"array(if({is_in('kind', BASE_SECRET_TYPES)}, kind, NULL), if(verdict = 'live', 'live', NULL))"
    span = named_struct(
        start="start",
        order=f"array_position({literal(SECRET_TYPES)}, reported)",
        kind="reported",
        **{
            name: name
            for name in (
                "end",
                "byte_start",
                "byte_end",
                "verdict",
                "n_repositories",
                "n_owners",
            )
        },
        match_start="if(reported = 'live', start, match_start)",
    )
    spans = (
        findings_df.selectExpr("*", f"explode(array_compact({kinds})) AS reported")
        .groupBy(*_TEXT_KEY)
        .agg(*named(spans=f"sort_array(collect_set({span}))"))
    )
    return attach(df, broadcast_if_small(spans), _TEXT_KEY).withColumns(
        to_columns(spans="coalesce(spans, array())")
    )


def secret_spans(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return each row's doc_id and `spans`, with the kind, offsets, counts and verdict from `findings`.

    A null or empty text gets an empty list. Duplicate rows and rows with a null id are all preserved, each with the
    spans of its own text, regardless of length. Other columns are ignored.
    """
    return _with_spans(
        docs.select("doc_id", *named(text_hash=TEXT_HASH)), findings(docs, ownership)
    ).drop("text_hash")


def redacted(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    marker: str = "[SECRET]",
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each run of overlapping secret spans with `marker`, preserving all rows and columns.

    Texts without spans, including null texts, are unchanged. With `keep_examples`, widely copied values are kept too.
    """
    findings_df = findings(docs, ownership)
    wrapped = wrap_in_struct(docs, doc_id="doc_id", text_hash=TEXT_HASH)
    # With starts and ends sorted independently, text is kept wherever the n-th end precedes the (n+1)-th start.
    boundary_cols = to_columns(
        raw="if(size(spans) > 0, binary(make_valid_utf8(row.text)), NULL)",
        resumes="array_prepend(sort_array(spans.byte_end), 0L)",
        stops="array_append(spans.byte_start, bigint(octet_length(raw)))",
    )
    unredacted_segments = (
        "transform(stops, (stop, index) -> if(index IN (0, size(spans)) OR resumes[index] < stop,"
        " string(substring(raw, resumes[index] + 1, stop - resumes[index])), NULL))"
    )
    redacted_text = expr(
        f"if(size(spans) = 0, row.text, array_join({unredacted_segments}, {literal(marker)}))"
    )
    annotated = _with_spans(
        wrapped,
        findings_df.where("verdict != 'example'") if keep_examples else findings_df,
    ).withColumns(boundary_cols)
    return annotated.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
