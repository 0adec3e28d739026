"""Current activity: summary metrics, throughput and recent spend. Only usage before `now` is included."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from meterflow.functions.clock import HOUR, start_of_day, floor_datetime, in_time_range
from meterflow.functions.measures import (
    UNCACHED_TOKENS,
    sum_measures,
    zero_fill_measures,
)
from meterflow.functions.numbers import COST_TOTAL, total
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    literal,
    named,
    named_struct,
)
from meterflow.operators.primitives.ordered import descending, with_row_number
from meterflow.operators.usage.reports import ENTITY_COLUMNS
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.tables import live

RATE_MINUTES = 5
_MEASURES = ("requests", "tokens", "actual_cost")


def _since(start: datetime) -> str:
    return in_time_range("created_at", start, None)


def compute_summary_metrics(
    usage: DataFrame,
    users: DataFrame,
    api_keys: DataFrame,
    accounts: DataFrame,
    now: datetime,
    zone: str,
) -> DataFrame:
    """Return one row of lifetime and today's usage, active users, current rates, and user, key and account counts."""
    today_start = start_of_day(now, zone)
    hour_start = floor_datetime(now, HOUR)
    in_rate_window = _since(now - timedelta(minutes=RATE_MINUTES))
    past_usage = usage.where(in_time_range("created_at", None, now))
    usage_aggs = named(
        **sum_measures(*_MEASURES),
        **sum_measures(*_MEASURES, where=_since(today_start), prefix="today_"),
    )
    last_seen = (
        past_usage.where(_since(min(today_start, hour_start)))
        .groupBy("user_id")
        .agg(*named(created_at="max(created_at)"))
    )
    rate_aggs = named(
        rpm=f"count(*) div {RATE_MINUTES}",
        tpm=f"floor({total(UNCACHED_TOKENS)} / {RATE_MINUTES})",
    )
    account_state_aggs = named(
        normal_accounts="count_if(status = 'active' AND schedulable)",
        error_accounts="count_if(status = 'error')",
        limited_accounts=f"count_if(rate_limit_reset_at > {literal(now)})",
        overloaded_accounts=f"count_if(overload_until > {literal(now)})",
    )
    summaries = [
        past_usage.agg(*usage_aggs),
        last_seen.agg(
            *named(
                today_users=f"count_if({_since(today_start)})",
                hour_users=f"count_if({_since(hour_start)})",
            )
        ),
        past_usage.where(in_rate_window).agg(*rate_aggs),
        live(users).agg(
            *named(total_users="count(*)", new_users=f"count_if({_since(today_start)})")
        ),
        live(api_keys).agg(
            *named(total_keys="count(*)", active_keys="count_if(status = 'active')")
        ),
        live(accounts).agg(*account_state_aggs),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return combined.selectExpr(*(f"max({name}) AS {name}" for name in combined.columns))


def summarize_user_activity(
    users: DataFrame, usage: DataFrame, now: datetime, zone: str
) -> DataFrame:
    """Return each non-deleted user's last request time and recent spend, ranked by most recent activity."""
    period_starts = {
        "cost_30d": now - timedelta(days=30),
        "cost_today": start_of_day(now, zone),
    }
    cost_aggs = {
        name: total("actual_cost", COST_TOTAL, _since(start))
        for name, start in period_starts.items()
    }
    past_usage = usage.where(in_time_range("created_at", None, now))
    per_user = past_usage.groupBy("user_id").agg(
        *named(last_used_at="max(created_at)", **cost_aggs)
    )
    all_users = (
        live(users).selectExpr("id AS user_id").join(per_user, "user_id", "left")
    )
    zero_filled = checkpoint_dataframe(
        all_users.withColumns(
            to_columns(**{name: f"coalesce({name}, 0)" for name in cost_aggs})
        )
    )
    return with_row_number(
        zero_filled,
        [],
        [descending("unix_micros(last_used_at)"), descending("user_id")],
    )


def build_entity_dashboards(
    usage: DataFrame,
    entities: Mapping[str, DataFrame],
    now: datetime,
    zone: str,
    lookback_days: int,
) -> DataFrame:
    """Return lifetime, recent and today's usage and current rates per non-deleted entity, zero-filled if idle.

    `entities` maps 'user', 'key', 'account' or 'group' to its table. An API key's token rate includes cached tokens.
    """
    period_filters = {
        "": None,
        "recent_": _since(now - timedelta(days=lookback_days)),
        "today_": _since(start_of_day(now, zone)),
    }
    in_rate_window = _since(now - timedelta(minutes=RATE_MINUTES))
    aggs = sum_measures(
        "requests", "tokens", "uncached_tokens", where=in_rate_window, prefix="current_"
    )
    zero_fill_exprs = {}
    for prefix, condition in period_filters.items():
        aggs |= sum_measures(*_MEASURES, where=condition, prefix=prefix)
        zero_fill_exprs |= zero_fill_measures(*_MEASURES, prefix=prefix)
    explode_expr = explode_structs(
        *(
            named_struct(entity=literal(name), entity_id=ENTITY_COLUMNS[name])
            for name in entities
        )
    )
    past_usage = usage.where(in_time_range("created_at", None, now))
    per_entity = (
        past_usage.selectExpr("*", explode_expr)
        .groupBy("entity", "entity_id")
        .agg(*named(**aggs))
    )
    entity_ids = [
        live(table).select(*named(entity=literal(name), entity_id="id"))
        for name, table in entities.items()
    ]
    rate_exprs = {
        "rpm": f"coalesce(current_requests, 0) div {RATE_MINUTES}",
        "tpm": f"coalesce(if(entity = 'key', current_tokens, current_uncached_tokens), 0) div {RATE_MINUTES}",
    }
    all_entities = reduce(DataFrame.union, entity_ids).join(
        per_entity, ["entity", "entity_id"], "left"
    )
    return all_entities.select(
        "entity", "entity_id", *named(**zero_fill_exprs, **rate_exprs)
    )
