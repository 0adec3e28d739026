"""Usage totals, trends and breakdowns.

Each report pre-aggregates the log at the finest grain it needs before exploding to coarser levels and joining names,
so the log is scanned once and raw rows are never exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterflow.functions.clock import to_local_date, to_local_hour
from meterflow.functions.measures import (
    COSTS,
    REQUESTED_MODEL,
    TOKEN_COUNTS,
    UPSTREAM_MODEL,
    merge_partial_sums,
    sum_measures,
)
from meterflow.functions.numbers import ratio, rounded_quotient, rounded_ratio
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    literal,
    named,
    named_struct,
)
from meterflow.functions.text import trim_to_null
from meterflow.operators.primitives.joins import look_up

ENTITY_COLUMNS = {
    "user": "user_id",
    "key": "api_key_id",
    "account": "account_id",
    "group": "group_id",
}

# Bucket label expression per granularity, derived from the local `day` and `hour`. Weeks are ISO weeks.
BUCKET_LABELS = {
    "hour": "concat(string(day), ' ', lpad(string(hour), 2, '0'), ':00')",
    "day": "string(day)",
    "week": "concat(extract(YEAROFWEEK FROM day), '-', lpad(string(weekofyear(day)), 2, '0'))",
    "month": "left(string(day), 7)",
}

# Dimension expressions for grouping requests by model.
MODEL_DIMENSIONS = {
    "requested_model": REQUESTED_MODEL,
    "upstream_model": UPSTREAM_MODEL,
    "model_path": f"concat({REQUESTED_MODEL}, ' -> ', {UPSTREAM_MODEL})",
}


def aggregate_by_entity(usage: DataFrame) -> DataFrame:
    """Aggregate usage per user, API key and account, plus a grand total row 'all'.

    Null durations count as 0 in per-entity averages and are excluded from the overall average.
    """
    measures = ("requests", *TOKEN_COUNTS, "tokens", *COSTS)
    id_columns = ["user_id", "api_key_id", "account_id"]
    partial_sums = usage.groupingSets(
        [id_columns[:2], id_columns[2:]], *id_columns
    ).agg(*named(**sum_measures(*measures, "total_duration_ms", "timed_requests")))
    entities = explode_structs(
        *(
            named_struct(entity=literal(entity), entity_id=ENTITY_COLUMNS[entity])
            for entity in ("user", "key", "account")
        ),
        named_struct(entity="'all'", entity_id="if(account_id IS NOT NULL, 0L, NULL)"),
    )
    default_total_row = usage.sparkSession.range(0, 1, 1, 1).selectExpr(
        "'all' AS entity", "id AS entity_id"
    )
    avg_duration = ratio(
        "sum(total_duration_ms)", "sum(if(entity = 'all', timed_requests, requests))"
    )
    return (
        partial_sums.selectExpr("*", entities)
        .where("entity_id IS NOT NULL")
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("entity", "entity_id")
        .agg(*named(**merge_partial_sums(*measures), avg_duration_ms=avg_duration))
    )


def compute_trend(
    usage: DataFrame, zone: str, granularities: Sequence[str] = tuple(BUCKET_LABELS)
) -> DataFrame:
    """Compute usage, cost and cache hit rate per local time bucket. Empty buckets are omitted."""
    hourly = usage.groupBy(
        *named(
            day=to_local_date("created_at", zone),
            hour=to_local_hour("created_at", zone),
        )
    ).agg(
        *named(**sum_measures("requests", *TOKEN_COUNTS, "total_cost", "actual_cost"))
    )
    return compute_trend_from_hourly(hourly, granularities)


def compute_trend_from_hourly(
    hourly: DataFrame, granularities: Sequence[str]
) -> DataFrame:
    """Compute the trend from partial sums by local `day` and `hour`. The input may have multiple rows per hour."""
    buckets = explode_structs(
        *(
            named_struct(granularity=literal(name), bucket=BUCKET_LABELS[name])
            for name in granularities
        )
    )
    hit_rate = ratio(
        "100D * cache_read_tokens", "cache_read_tokens + cache_creation_tokens"
    )
    return (
        hourly.selectExpr("*", f"{' + '.join(TOKEN_COUNTS)} AS tokens", buckets)
        .groupBy("granularity", "bucket")
        .agg(
            *named(
                **merge_partial_sums(
                    "requests", *TOKEN_COUNTS, "tokens", "total_cost", "actual_cost"
                )
            )
        )
        .withColumns(to_columns(cache_hit_rate=hit_rate))
    )


def aggregate_by_dimension(usage: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate requests, tokens and `COSTS` by each of the seven model, endpoint and group dimensions."""
    measures = ("requests", "tokens", *COSTS)
    route_columns = (
        "model",
        "requested_model",
        "upstream_model",
        "inbound_endpoint",
        "upstream_endpoint",
        "group_id",
    )
    per_route = usage.groupBy(*route_columns).agg(*named(**sum_measures(*measures)))
    inbound, upstream = (
        f"coalesce({trim_to_null(f'{side}_endpoint')}, 'unknown')"
        for side in ("inbound", "upstream")
    )
    dimension_exprs = {
        **MODEL_DIMENSIONS,
        "inbound_endpoint": inbound,
        "upstream_endpoint": upstream,
        "endpoint_path": f"concat({inbound}, ' -> ', {upstream})",
    }
    dimensions = explode_structs(
        *(
            named_struct(dimension=literal(name), value=expr, group_name="''")
            for name, expr in dimension_exprs.items()
        ),
        named_struct(
            dimension="'group'",
            value="string(coalesce(group_id, 0))",
            group_name="coalesce(name, '')",
        ),
    )
    return (
        look_up(per_route, groups, "group_id", name="name")
        .selectExpr(dimensions, *measures)
        .groupBy("dimension", "value")
        .agg(*named(group_name="max(group_name)", **merge_partial_sums(*measures)))
    )


def aggregate_by_model(usage: DataFrame) -> DataFrame:
    """Aggregate requests, token counts, `COSTS` and average non-null duration by each of the `MODEL_DIMENSIONS`."""
    measures = ("requests", *TOKEN_COUNTS, "tokens", *COSTS)
    dimensions = explode_structs(
        *(
            named_struct(dimension=literal(name), value=expr)
            for name, expr in MODEL_DIMENSIONS.items()
        )
    )
    return (
        usage.groupBy("model", "requested_model", "upstream_model")
        .agg(*named(**sum_measures(*measures, "total_duration_ms", "timed_requests")))
        .selectExpr("*", dimensions)
        .groupBy("dimension", "value")
        .agg(
            *named(
                **merge_partial_sums(*measures),
                avg_duration_ms=ratio("sum(total_duration_ms)", "sum(timed_requests)"),
            )
        )
    )


def build_account_profiles(usage: DataFrame, zone: str) -> DataFrame:
    """Compute each account's totals, averages per active day and peak days, breaking ties by earliest day."""
    measures = (
        "requests",
        "tokens",
        "account_cost",
        "actual_cost",
        "total_duration_ms",
        "timed_requests",
    )
    per_model = usage.groupBy(
        "account_id", "model", *named(day=to_local_date("created_at", zone))
    ).agg(*named(**sum_measures(*measures)))
    daily = (
        per_model.repartition("account_id")
        .selectExpr(
            "*", "day = min(day) OVER (PARTITION BY account_id, model) AS is_new_model"
        )
        .groupBy("account_id", "day")
        .agg(
            *named(**merge_partial_sums(*measures), new_models="count_if(is_new_model)")
        )
    )
    return daily.groupBy("account_id").agg(
        *named(
            active_days="int(count(*))",
            **merge_partial_sums("requests", "account_cost", "actual_cost"),
            models="sum(new_models)",
            avg_daily_requests=ratio("sum(requests)", "count(*)"),
            avg_daily_tokens=ratio("sum(tokens)", "count(*)"),
            avg_daily_cost=ratio("sum(account_cost)", "count(*)"),
            avg_duration_ms=ratio("sum(total_duration_ms)", "sum(timed_requests)"),
            peak_cost_day="min_by(day, struct(-account_cost, day))",
            peak_request_day="min_by(day, struct(-requests, day))",
        )
    )


def compute_model_speeds(usage: DataFrame) -> DataFrame:
    """Compute output throughput and latency per model. Throughput is the unweighted mean of per-request rates."""
    avg_throughput = "avg(if(output_tokens > 0 AND duration_ms > 0, output_tokens * 1000D / duration_ms, NULL))"
    avg_first_token = rounded_ratio(
        "sum(first_token_ms)", "count(first_token_ms)", 20, 2
    )
    return usage.groupBy("model").agg(
        *named(
            **sum_measures("requests", "output_tokens"),
            # The inner cast removes floating-point error so that exact halves round correctly.
            tokens_per_second=f"cast(cast({avg_throughput} AS decimal(27,9)) AS decimal(20,2))",
            avg_first_token_ms=f"if(count(first_token_ms) > 0, {avg_first_token}, NULL)",
            with_first_token="count(first_token_ms)",
            avg_duration_ms=f"coalesce({rounded_quotient('sum(duration_ms)', 'count(duration_ms)')}, 0)",
        )
    )
