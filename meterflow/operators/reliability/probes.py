"""Uptime checks for monitored models."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from meterflow.functions.clock import to_local_date, in_time_range
from meterflow.functions.numbers import ratio, total
from meterflow.functions.sql import to_columns, first_label, holds, named
from meterflow.operators.primitives.joins import top_per_key

DEGRADED_FROM_MS = 6000
AVAILABILITY_DAYS = (7, 15, 30)
TIMELINE_LENGTH = 60

_MONITOR_KEYS = ["monitor_id", "model"]
_HAS_EXPECTED_ANSWER = (
    "array_contains(regexp_extract_all(response_text, '-?[0-9]+', 0), expected_answer)"
)


def with_status(checks: DataFrame) -> DataFrame:
    """Add each check's `status`: error (no 2xx response), failed (wrong answer), degraded (slow) or operational."""
    status_conditions = {
        "error": f"NOT {holds('http_status BETWEEN 200 AND 299')}",
        "failed": f"NOT {holds(_HAS_EXPECTED_ANSWER)}",
        "degraded": f"latency_ms >= {DEGRADED_FROM_MS}",
    }
    return checks.withColumns(
        to_columns(status=first_label(status_conditions, "operational"))
    )


def daily(history: DataFrame) -> DataFrame:
    """Aggregate classified checks per monitor, model and UTC day.

    Latencies are stored as sums and counts so they can be re-aggregated across days.
    """
    status_by_column = {
        "operational": "operational",
        "degraded": "degraded",
        "failed": "failed",
        "errors": "error",
    }
    return history.groupBy(*_MONITOR_KEYS, *named(day=to_local_date("checked_at"))).agg(
        *named(
            checks="count(*)",
            **{
                name: f"count_if(status = '{status}')"
                for name, status in status_by_column.items()
            },
            latency_sum=total("latency_ms"),
            latency_count="count(latency_ms)",
            ping_sum=total("ping_latency_ms"),
            ping_count="count(ping_latency_ms)",
        )
    )


def build_status_board(history: DataFrame, now: datetime) -> DataFrame:
    """Return each monitored model's latest status, availability, mean latency and recent timeline as of `now`."""

    def in_lookback(days: int) -> str:
        return in_time_range("checked_at", now - timedelta(days=days), None)

    past_checks = history.where(in_time_range("checked_at", None, now))
    is_up = "status IN ('operational', 'degraded')"
    latency_7d = f"if({in_lookback(7)}, latency_ms, NULL)"
    aggregations = named(
        latest_status="max_by(status, struct(checked_at, id))",
        latest_at="max(checked_at)",
        **{
            f"availability_{days}d": ratio(
                f"100 * count_if({in_lookback(days)} AND {is_up})",
                f"count_if({in_lookback(days)})",
            )
            for days in AVAILABILITY_DAYS
        },
        avg_latency_7d=f"int(sum({latency_7d}) div nullif(count({latency_7d}), 0))",
    )
    latest_checks = top_per_key(
        past_checks.where("is_primary"),
        _MONITOR_KEYS,
        "checked_at DESC, id DESC",
        TIMELINE_LENGTH,
    )
    timelines = latest_checks.groupBy(*_MONITOR_KEYS).agg(
        *named(timeline="sort_array(collect_list(struct(position, status))).status")
    )
    status_board = (
        past_checks.groupBy(*_MONITOR_KEYS)
        .agg(*aggregations)
        .join(timelines, _MONITOR_KEYS, "left")
    )
    return status_board.withColumns(to_columns(timeline="coalesce(timeline, array())"))


def filter_checks_to_retain(
    checks: DataFrame, min_checks: int, now: datetime
) -> DataFrame:
    """Keep the checks that `build_status_board` needs at `now` or later.

    At least the latest `min_checks` checks before `now` are retained for each model.
    """
    is_recent = in_time_range(
        "checked_at", now - timedelta(days=max(AVAILABILITY_DAYS)), None
    )
    past_checks = checks.where(in_time_range("checked_at", None, now))
    partition_keys = [*_MONITOR_KEYS, "is_primary"]
    latest_checks = top_per_key(
        past_checks,
        partition_keys,
        "checked_at DESC, id DESC",
        max(min_checks, TIMELINE_LENGTH),
    )
    older_checks = latest_checks.where(
        f"NOT {is_recent} AND (is_primary OR position <= {max(int(min_checks), 1)})"
    )
    return checks.where(is_recent).unionByName(older_checks.drop("position"))
