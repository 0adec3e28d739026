"""Moderate prompts using an external model's category scores and block repeats of previously blocked prompts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from meterflow.functions.clock import in_time_range
from meterflow.functions.sql import (
    all_of,
    to_columns,
    columns_equal,
    first_label,
    holds,
    named,
    named_struct,
    map_lookup,
)
from meterflow.functions.text import search_condition
from meterflow.operators.primitives.joins import attach

# Minimum score at which each category flags a prompt. Unlisted categories never trigger a flag.
THRESHOLDS = {
    "harassment": 0.98,
    "harassment/threatening": 0.9,
    "hate": 0.65,
    "hate/threatening": 0.65,
    "illicit": 0.95,
    "illicit/violent": 0.95,
    "self-harm": 0.65,
    "self-harm/intent": 0.85,
    "self-harm/instructions": 0.65,
    "sexual": 0.65,
    "sexual/minors": 0.65,
    "violence": 0.95,
    "violence/graphic": 0.95,
}

FLAGGED = holds(
    f"exists(moderation_scores, scored -> scored.score >= {map_lookup('scored.category', THRESHOLDS)})"
)
HIT = "action IN ('block', 'hash_block', 'flag')"

_RESULT_CONDITIONS = {
    "hit": HIT,
    "blocked": "action IN ('block', 'hash_block')",
    "pass": "action IN ('allow', 'skipped')",
    "error": "action = 'error'",
}

_INPUT_HASH = r"sha2(concat('text:', prompt, array_join(transform(images, image -> '\nimage:' || sha2(image, 256)), '')), 256)"
_ORDER_KEY = named_struct(at="created_at", id="id")


def with_own_verdict(
    prompts: DataFrame, sample_percent: int, blocking: bool
) -> DataFrame:
    """Add `input_hash`, `action`, `top_category` and `top_score`, evaluating each prompt independently.

    Sampling is hash-based, so identical prompts always get the same sampling decision. Missing scores count as 0.
    """
    action_conditions = {
        "skipped": f"int(conv(left(input_hash, 4), 16, 10)) % 100 >= {int(sample_percent)}",
        "error": "moderation_scores IS NULL",
        "block" if blocking else "flag": FLAGGED,
    }
    valid_scores = "filter(moderation_scores, scored -> scored.category IS NOT NULL AND scored.score IS NOT NULL)"
    sortable_scores = f"transform({valid_scores}, scored -> {named_struct(score='scored.score', given='true', category='scored.category')})"
    default_entry = named_struct(
        score="0D", given="false", category=f"'{next(iter(THRESHOLDS))}'"
    )
    top_entry = f"array_max(array_append(coalesce({sortable_scores}, array()), {default_entry}))"
    return prompts.withColumns(
        to_columns(
            input_hash=_INPUT_HASH,
            action=first_label(action_conditions, "allow"),
            top_category=f"{top_entry}.category",
            top_score=f"{top_entry}.score",
        )
    )


def find_first_blocks(
    verdicts_df: DataFrame, previous_blocks_df: DataFrame | None = None
) -> DataFrame:
    """Return the earliest block per `input_hash` as `first_blocked`, merging in a previous result if provided."""
    blocks_df = verdicts_df.where("action = 'block'").select(
        "input_hash", *named(first_blocked=_ORDER_KEY)
    )
    all_blocks_df = (
        blocks_df
        if previous_blocks_df is None
        else blocks_df.unionByName(previous_blocks_df)
    )
    return all_blocks_df.groupBy("input_hash").agg(
        *named(first_blocked="min(first_blocked)")
    )


def with_hash_blocks(verdicts_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Block every prompt that follows the first block of its hash, regardless of its scores."""
    updated_df = attach(verdicts_df, blocks_df, ["input_hash"]).withColumns(
        to_columns(action=f"if({_ORDER_KEY} > first_blocked, 'hash_block', action)")
    )
    score_columns = to_columns(
        **{
            name: f"if(action IN ('block', 'flag', 'allow'), {name}, NULL)"
            for name in ("top_category", "top_score")
        }
    )
    return updated_df.withColumns(score_columns).drop("first_blocked")


@dataclass(frozen=True)
class ModerationFilter:
    """Filter criteria for the moderation log. `result` is 'hit', 'blocked', 'pass' or 'error'; `end` is inclusive."""

    result: str | None = None
    group_id: int | None = None
    request_path: str | None = None
    text: str | None = None
    start: datetime | None = None
    end: datetime | None = None

    def condition(self) -> str:
        """Return the filter as a SQL predicate."""
        return all_of(
            self.result and _RESULT_CONDITIONS[self.result],
            columns_equal(group_id=self.group_id, request_path=self.request_path),
            search_condition(self.text, "excerpt", "request_id"),
            in_time_range("created_at", self.start, self.end, end_included=True),
        )
