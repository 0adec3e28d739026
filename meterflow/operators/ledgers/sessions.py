"""Sessionization of supplier account events, and live request rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.clock import MINUTE, SECOND, bucket_start, add_micros
from meterflow.functions.measures import UNCACHED_TOKENS, sum_measures
from meterflow.functions.numbers import total
from meterflow.functions.sql import to_columns, explode_structs, named, named_struct
from meterflow.operators.primitives.joins import attach
from meterflow.operators.primitives.ordered import Slicing
from meterflow.operators.reliability.traffic import per_second
from meterflow.operators.usage.activity import RATE_MINUTES
from meterflow.sources.scratch import checkpoint_dataframe

SESSION_KEYS = ["account_id", "session_id"]
EVENT_COLUMNS = (
    "event_id",
    "created_at",
    *SESSION_KEYS,
    "input_tokens",
    "output_tokens",
)

SLOT_DURATION = 5 * SECOND
RATE_WINDOW = RATE_MINUTES * MINUTE


def build_partial_sessions(events: DataFrame, idle: int) -> DataFrame:
    """Pre-aggregate deduplicated events into partial sessions.

    Time buckets are as long as the idle timeout, so a session id's events in one bucket always belong to the same
    session. Each session id therefore yields at most one row per bucket, regardless of request volume.
    """
    agg_exprs = named(
        started_at="min(created_at)",
        last_at="max(created_at)",
        requests="count(*)",
        tokens=total(UNCACHED_TOKENS),
    )
    bucket = named(bucket=bucket_start("created_at", idle))
    return (
        events.where("session_id <> ''")
        .groupBy(*SESSION_KEYS, *bucket)
        .agg(*agg_exprs)
        .drop("bucket")
    )


def _merge_sessions(partial_sessions: DataFrame, idle: int) -> DataFrame:
    """Merge partial or complete sessions that overlap or are less than `idle` microseconds apart."""
    window_prefix = f"PARTITION BY {', '.join(SESSION_KEYS)} ORDER BY started_at, last_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_continuation = f"started_at < {add_micros(f'max(last_at) OVER ({window_prefix} 1 PRECEDING)', idle)}"
    return (
        partial_sessions.withColumns(
            to_columns(opened_at=f"if({is_continuation}, NULL, started_at)")
        )
        .withColumns(
            to_columns(
                started_at=f"max(opened_at) OVER (PARTITION BY {', '.join(SESSION_KEYS)} ORDER BY started_at)"
            )
        )
        .groupBy(*SESSION_KEYS, "started_at")
        .agg(
            *named(
                last_at="max(last_at)", requests="sum(requests)", tokens="sum(tokens)"
            )
        )
    )


def build_sessions_with_active_counts(
    partial_sessions: DataFrame, idle: int
) -> DataFrame:
    """Merge partial sessions and add the account's `active_sessions` at each session's start, including itself."""
    sessions = checkpoint_dataframe(_merge_sessions(partial_sessions, idle))
    start_and_end = explode_structs(
        named_struct(at="started_at", step="1"),
        named_struct(at=add_micros("last_at", idle), step="-1"),
    )
    boundaries = sessions.selectExpr("account_id", start_and_end)
    deltas = boundaries.groupBy("account_id", "at").agg(*named(step="sum(step)"))
    active_counts = Slicing.of(boundaries, ["account_id"], ["at"]).running(
        deltas, sums={"active_sessions": "step"}
    )
    counts_at_start = active_counts.selectExpr(
        "account_id", "at AS started_at", "active_sessions"
    )
    return attach(sessions, counts_at_start, ["account_id", "started_at"])


def aggregate_by_slot(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into five-second slots keyed by `slot_start`."""
    slot = named(slot_start=bucket_start("created_at", SLOT_DURATION))
    return events.groupBy(*slot).agg(
        *named(**sum_measures("requests", "tokens", "uncached_tokens"))
    )


def compute_sliding_rates(slots: DataFrame) -> DataFrame:
    """Compute trailing one-minute traffic and five-minute rates for each tick with requests in the preceding minute.

    Slots are summed into sliding one-minute windows, and five of those are summed into each five-minute window.
    """
    slot_offsets = (
        f"explode(sequence({SLOT_DURATION}, {MINUTE}, {SLOT_DURATION})) AS later"
    )
    minute_windows = (
        slots.selectExpr("*", slot_offsets)
        .groupBy(*named(minute_end=add_micros("slot_start", "later")))
        .agg(
            *named(
                requests="sum(requests)",
                tokens="sum(tokens)",
                uncached_tokens="sum(uncached_tokens)",
            )
        )
    )
    requests = total("requests", where="later = 0")
    rates = named(
        requests=requests,
        tokens=total("tokens", where="later = 0"),
        qps=per_second(requests, 60),
        rpm=f"sum(requests) div {RATE_MINUTES}",
        tpm=f"floor(sum(uncached_tokens) / {RATE_MINUTES})",
    )
    exploded_windows = minute_windows.selectExpr(
        "*", f"explode(sequence(0, {RATE_WINDOW - MINUTE}, {MINUTE})) AS later"
    )
    return (
        exploded_windows.groupBy(*named(tick=add_micros("minute_end", "later")))
        .agg(*rates)
        .where("requests > 0")
    )
