"""Supplier account usage against session window limits, rate limits and model quotas."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from meterflow.functions.clock import (
    HOUR,
    MINUTE,
    bucket_start,
    to_local_date,
    start_of_day,
    floor_datetime,
    in_time_range,
)
from meterflow.functions.measures import (
    COSTS,
    merge_partial_sums,
    sum_measures,
    zero_fill_measures,
)
from meterflow.functions.sql import (
    any_of,
    first_label,
    from_micros,
    literal,
    named,
    map_lookup,
)
from meterflow.functions.text import contains_any
from meterflow.operators.ledgers.quotas import account_settings
from meterflow.operators.reliability.accounts import with_states
from meterflow.sources.tables import live

# An account keeps serving existing sessions until it exceeds its window cost limit by this many USD.
STICKY_RESERVE = 10

LIGHT_MODEL_WORDS = ("flash", "lite")


def window_stats(
    accounts: DataFrame, usage: DataFrame, now: datetime, zone: str
) -> DataFrame:
    """Compute each live account's usage for its session window and for today, plus its cost limit `state`."""
    active_window_start = (
        f"if(session_window_end > {literal(now)}, session_window_start, NULL)"
    )
    windows = live(accounts).selectExpr(
        "id AS account_id",
        f"coalesce({active_window_start}, {literal(floor_datetime(now, HOUR))}) AS window_start",
        "window_cost_limit",
    )
    today = start_of_day(now, zone)
    # Collect the earliest start first so the filter can be pushed down to skip older usage.
    (earliest_start,) = windows.selectExpr(
        f"unix_micros(least(min(window_start), {literal(today)}))"
    ).first()
    window_measures = ("requests", "tokens", *COSTS)
    today_measures = ("requests", "account_cost")
    agg_exprs = named(
        **sum_measures(*window_measures, where="created_at >= window_start"),
        **sum_measures(
            *today_measures,
            where=in_time_range("created_at", today, None),
            prefix="today_",
        ),
    )
    recent_usage = usage.where(
        in_time_range("created_at", from_micros(earliest_start), now, end_included=True)
    )
    usage_totals = (
        recent_usage.join(windows, "account_id").groupBy("account_id").agg(*agg_exprs)
    )
    state_conditions = {
        "closed": f"window_cost_limit > 0 AND total_cost >= window_cost_limit + {STICKY_RESERVE}",
        "sticky_only": "window_cost_limit > 0 AND total_cost >= window_cost_limit",
    }
    output_cols = named(
        **zero_fill_measures(*window_measures),
        **zero_fill_measures(*today_measures, prefix="today_"),
        state=first_label(state_conditions, "open"),
    )
    return windows.join(usage_totals, "account_id", "left").select(
        "account_id", "window_start", *output_cols
    )


def admission(
    accounts: DataFrame,
    usage: DataFrame,
    settings: DataFrame,
    now: datetime,
    zone: str,
    base_rpm: int,
) -> DataFrame:
    """Classify each live account as 'open', 'sticky_only' or 'closed', with the first matching `reason`.

    An account that reaches its base RPM in the current clock minute serves only existing sessions, and closes once
    an additional buffer is exhausted; 'sticky_exempt' accounts never close because of RPM. Unless configured in the
    account's settings, the base defaults to `base_rpm`, and the buffer to the greatest of the account's concurrency,
    a fifth of the base, and 1. A base of 0 means unlimited.
    """
    current_minute_usage = usage.where(
        in_time_range("created_at", floor_datetime(now, MINUTE), now, end_included=True)
    )
    request_counts = current_minute_usage.groupBy("account_id").agg(
        *named(sent="count(*)")
    )
    base_limit = f"nullif(greatest(coalesce(base_rpm, {int(base_rpm)}), 0), 0)"
    buffer = f"if(rpm_sticky_buffer > 0, rpm_sticky_buffer, greatest(concurrency, {base_limit} div 5, 1))"
    limits = account_settings(settings).select(
        "account_id", "base_rpm", "rpm_sticky_buffer", "rpm_strategy"
    )
    closed_conditions = {
        "unavailable": "NOT is_available",
        "expired": f"auto_pause_on_expired AND expires_at <= {literal(now)}",
        "window_cost": "state = 'closed'",
        "rpm": f"sent >= {base_limit} + {buffer} AND NOT rpm_strategy <=> 'sticky_exempt'",
    }
    sticky_conditions = {
        "window_cost": "state = 'sticky_only'",
        "rpm": f"sent >= {base_limit}",
    }
    admission_cols = named(
        rpm="coalesce(sent, 0)",
        window_cost="total_cost",
        admission=first_label(
            {
                "closed": any_of(*closed_conditions.values()),
                "sticky_only": any_of(*sticky_conditions.values()),
            },
            "open",
        ),
        reason=f"coalesce({first_label(closed_conditions)}, {first_label(sticky_conditions)})",
    )
    return (
        with_states(accounts, literal(now))
        .withColumnRenamed("id", "account_id")
        .join(window_stats(accounts, usage, now, zone), "account_id")
        .join(request_counts, "account_id", "left")
        .join(limits, "account_id", "left")
        .select("account_id", *admission_cols)
    )


def model_class_usage(
    usage: DataFrame, accounts: DataFrame, daily_quotas: Mapping[str, int], zone: str
) -> DataFrame:
    """Compute daily account usage of light ('flash') and heavy ('pro') models against supplier request quotas."""
    measures = ("requests", "tokens", "actual_cost")
    group_cols = named(
        model_class=f"if({contains_any('model', *LIGHT_MODEL_WORDS)}, 'flash', 'pro')",
        minute=bucket_start("created_at", MINUTE),
    )
    load_metrics = named(
        utilization=f"100D * sum(requests) / {map_lookup('model_class', daily_quotas)}",
        peak_rpm="max(requests)",
    )
    return (
        usage.join(accounts.selectExpr("id AS account_id"), "account_id", "left_semi")
        .groupBy("account_id", *group_cols)
        .agg(*named(**sum_measures(*measures)))
        .groupBy("account_id", *named(day=to_local_date("minute", zone)), "model_class")
        .agg(*named(**merge_partial_sums(*measures)), *load_metrics)
    )
