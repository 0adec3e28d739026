"""Reliability rollups per minute, hour and day. Hourly and daily rollups have overall, platform and group scopes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from meterflow.functions.clock import HOUR, MINUTE, bucket_start, to_local_date
from meterflow.functions.numbers import exact_quotient, half_even, half_up
from meterflow.functions.sql import explode_structs, named, named_struct
from meterflow.operators.primitives.joins import look_up
from meterflow.operators.primitives.percentiles import (
    build_histogram,
    compute_percentiles,
)
from meterflow.operators.reliability.latency import METRICS, PERCENTS
from meterflow.operators.reliability.traffic import (
    COUNTERS,
    ERROR_COUNTERS,
    summed,
    build_traffic_facts,
)

SCOPE_KEYS = ("level", "platform", "group_id")
MINUTE_COUNTERS = (*COUNTERS, "failovers")

Rounding = Callable[[str], str]


def build_rollup_traffic(
    usage: DataFrame, errors: DataFrame, groups: DataFrame
) -> DataFrame:
    """Build the traffic facts for the hourly rollup from all failures and the usage of existing groups."""
    return build_traffic_facts(
        look_up(usage, groups, "group_id", "inner", platform="platform"), errors
    )


def build_group_histograms(
    facts: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Build counters and latency histograms grouped by `period_columns`, platform and group."""
    return build_histogram(
        facts, [*period_columns, "platform", "group_id"], METRICS, COUNTERS
    )


def compute_scope_metrics(
    facts: DataFrame, period_columns: Sequence[str], round_fn: Rounding
) -> DataFrame:
    """Compute counters and exact latency statistics grouped by `period_columns` and scope."""
    return _roll_up_scopes(
        build_group_histograms(facts, period_columns), period_columns, round_fn
    )


def _roll_up_scopes(
    histograms: DataFrame, period_columns: Sequence[str], round_fn: Rounding
) -> DataFrame:
    """Compute metrics for every scope from the per-group histograms, so raw rows are aggregated only once."""
    scopes = explode_structs(
        named_struct(level="'overall'", platform="''", group_id="0L"),
        named_struct(level="'platform'", platform="platform", group_id="0L"),
        named_struct(level="'group'", platform="platform", group_id="group_id"),
    )
    scope_histograms = histograms.selectExpr(
        "* EXCEPT (platform, group_id)", scopes
    ).where("group_id IS NOT NULL")
    latency_columns = named(
        **{
            f"duration_p{percent}": round_fn(f"duration_p{percent}")
            for percent in PERCENTS
        },
        duration_avg="try_divide(duration_sum, duration_count)",
        duration_max="duration_max",
        first_token_p50=round_fn("first_token_p50"),
        first_token_p99=round_fn("first_token_p99"),
    )
    metrics = compute_percentiles(
        scope_histograms,
        [*period_columns, *SCOPE_KEYS],
        {"duration": PERCENTS, "first_token": (50, 99)},
        COUNTERS,
    )
    return metrics.select(*period_columns, *SCOPE_KEYS, *COUNTERS, *latency_columns)


def merge_scope_metrics(
    metrics: DataFrame, period_columns: Sequence[str], round_fn: Rounding
) -> DataFrame:
    """Re-aggregate the output of `compute_scope_metrics` without reading the raw data.

    Counters are summed. The mean, p50 and p90 are averaged, weighted by successes. Tail latencies take the maximum.
    """

    def total_weight(column: str) -> str:
        return f"sum(if({column} IS NULL, NULL, successes))"

    def weighted_mean(column: str) -> str:
        return round_fn(
            exact_quotient(f"sum({column} * successes)", total_weight(column))
        )

    aggregations = named(
        **summed(*COUNTERS),
        duration_p50=weighted_mean("duration_p50"),
        duration_p90=weighted_mean("duration_p90"),
        duration_p95="max(duration_p95)",
        duration_p99="max(duration_p99)",
        duration_avg=f"try_divide(sum(duration_avg * successes), {total_weight('duration_avg')})",
        duration_max="max(duration_max)",
        first_token_p50=weighted_mean("first_token_p50"),
        first_token_p99="max(first_token_p99)",
    )
    return metrics.groupBy(*period_columns, *SCOPE_KEYS).agg(*aggregations)


def hour_histograms(facts: DataFrame) -> DataFrame:
    """Build per-group histograms for each UTC `hour_start`. Results from multiple batches can be unioned."""
    return build_group_histograms(
        facts.selectExpr("*", f"{bucket_start('created_at', HOUR)} AS hour_start"),
        ["hour_start"],
    )


def hourly(histograms: DataFrame) -> DataFrame:
    """Compute the rollup per hour and scope from hourly histograms."""
    return _roll_up_scopes(histograms, ["hour_start"], half_even)


def daily(hourly_metrics: DataFrame) -> DataFrame:
    """Aggregate the hourly rollup per UTC `day` and scope."""
    return merge_scope_metrics(
        hourly_metrics.selectExpr("*", f"{to_local_date('hour_start')} AS day"),
        ["day"],
        half_even,
    )


def minute_histograms(facts: DataFrame) -> DataFrame:
    """Build counters and latency histograms per `minute_start`. Results from multiple batches can be unioned."""
    facts_with_minute = facts.selectExpr(
        "*", f"{bucket_start('created_at', MINUTE)} AS minute_start"
    )
    return build_histogram(
        facts_with_minute, ["minute_start"], METRICS, MINUTE_COUNTERS
    )


def minute_metrics(histograms: DataFrame) -> DataFrame:
    """Compute one row of counters and latency percentiles per minute from the minute histograms."""
    metrics = compute_percentiles(
        histograms,
        ["minute_start"],
        {"duration": (50, 99), "first_token": (99,)},
        MINUTE_COUNTERS,
    )
    latency_columns = named(
        **{
            name: half_up(name)
            for name in ("duration_p50", "duration_p99", "first_token_p99")
        }
    )
    return metrics.select(
        "minute_start",
        "successes",
        "tokens",
        *latency_columns,
        *ERROR_COUNTERS,
        "failovers",
    )
