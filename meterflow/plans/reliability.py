"""Reliability reports. Most accept a `Scope` to filter by time range, platform or group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF, utc
from meterflow.functions.sql import to_columns
from meterflow.operators.reliability import dashboards, health, latency
from meterflow.operators.reliability.dashboards import RequestFilter
from meterflow.operators.reliability.traffic import (
    Scope,
    build_traffic_facts,
    with_platform,
)
from meterflow.sources.tables import read_table, read_tables

ALL_TRAFFIC = Scope()
DEFAULT_TREND_END = utc(2025, 1, 10, 13)
DEFAULT_TREND_LENGTHS = (
    timedelta(hours=2),
    timedelta(hours=24),
    DEFAULT_TREND_END - utc(2024, 10, 1),
)


def _read_usage(
    spark: SparkSession, data_dir: str, scope: Scope, *, by_platform: bool = False
) -> DataFrame:
    """Read usage logs filtered by `scope`, joining groups and accounts only when the platform is needed."""
    usage = read_table(spark, data_dir, "usage_logs")
    if by_platform or scope.platform is not None:
        usage = with_platform(
            usage, *read_tables(spark, data_dir, "service_groups", "accounts")
        )
    return usage.where(scope.condition())


def _read_errors(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    return read_table(spark, data_dir, "error_logs").where(scope.condition())


def _read_traffic(
    spark: SparkSession, data_dir: str, scope: Scope, *, by_platform: bool = False
) -> DataFrame:
    return build_traffic_facts(
        _read_usage(spark, data_dir, scope, by_platform=by_platform),
        _read_errors(spark, data_dir, scope),
    )


def ops_overview(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_TRAFFIC
) -> DataFrame:
    """Report traffic, error counts, service level and peak rates per day and platform."""
    return dashboards.build_daily_overview(
        _read_traffic(spark, data_dir, scope, by_platform=True)
    )


def traffic_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_TRAFFIC,
    end: datetime = DEFAULT_TREND_END,
    lookbacks: Sequence[timedelta] = DEFAULT_TREND_LENGTHS,
) -> DataFrame:
    """Build gap-filled time series of throughput, errors and failovers, choosing a bucket size per lookback period."""
    start_by_bucket_size = {
        dashboards.bucket_seconds_for(lookback): end - lookback
        for lookback in sorted(lookbacks)
    }
    return dashboards.build_gap_filled_trend(
        _read_traffic(spark, data_dir, scope), start_by_bucket_size, end
    )


def platform_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = utc(2024, 10, 1),
    now: datetime = AS_OF,
) -> DataFrame:
    """Report requests and tokens per platform since `start`, with current, peak and mean rates."""
    return dashboards.compute_platform_rates(
        _read_traffic(spark, data_dir, ALL_TRAFFIC, by_platform=True), start, now
    )


def top_groups(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_TRAFFIC, top_n: int = 10
) -> DataFrame:
    """Return the top groups per platform by request count, including both successes and errors."""
    usage = _read_usage(spark, data_dir, scope).drop("platform")
    groups = read_table(spark, data_dir, "service_groups")
    return dashboards.rank_groups_by_traffic(
        usage, _read_errors(spark, data_dir, scope), groups, top_n
    )


def error_distribution(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_TRAFFIC, top_n: int = 20
) -> DataFrame:
    """Return the most frequent error statuses with their class and share."""
    return dashboards.rank_error_statuses(_read_errors(spark, data_dir, scope), top_n)


def request_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_TRAFFIC,
    where: RequestFilter = RequestFilter(),
    slowest_first: bool = True,
) -> DataFrame:
    """Union successful and failed requests and assign row numbers, slowest or newest first."""
    requests = dashboards.union_requests(
        _read_usage(spark, data_dir, scope), _read_errors(spark, data_dir, scope)
    )
    numbered = dashboards.build_request_timeline(
        requests.where(where.condition()), slowest_first=slowest_first
    )
    # Row numbering scans its input more than once, so defer the platform lookup for successful requests until after it.
    enriched = with_platform(
        numbered, *read_tables(spark, data_dir, "service_groups", "accounts")
    )
    timeline = enriched.withColumns(
        to_columns(platform="coalesce(error_platform, platform)")
    )
    detail_columns = (
        "request_id",
        "user_id",
        "platform",
        "model",
        "duration_ms",
        "status_code",
        "error_phase",
    )
    return timeline.select("kind", "id", "position", "created_at", *detail_columns)


def latency_percentiles(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_TRAFFIC
) -> DataFrame:
    """Compute exact percentiles of total duration and time to first token, overall and per platform."""
    return latency.compute_exact_percentiles(
        _read_usage(spark, data_dir, scope, by_platform=True)
    )


def latency_percentiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_TRAFFIC,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate duration percentiles per model and month, with rank error bounded by `rank_error`."""
    return latency.compute_approx_percentiles(
        _read_usage(spark, data_dir, scope), rank_error
    )


def latency_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_TRAFFIC,
    edges: Sequence[int] = latency.HISTOGRAM_EDGES_MS,
) -> DataFrame:
    """Count requests per group in fixed duration buckets."""
    return latency.build_duration_histogram(_read_usage(spark, data_dir, scope), edges)


def health_diagnosis(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_TRAFFIC,
    with_hosts: bool = False,
) -> DataFrame:
    """Compute hourly service health scores and list the detected issues.

    With `with_hosts`, each hour's latest host reading is included. Otherwise, hosts are assumed healthy.
    """
    host_readings = (
        health.get_hourly_host_readings(read_table(spark, data_dir, "gauge_samples"))
        if with_hosts
        else None
    )
    return health.compute_hourly_health(
        _read_traffic(spark, data_dir, scope), host_readings
    )


def infrastructure_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score storage, compute and background job health for each host reading, and list the detected issues."""
    return health.compute_host_scores(read_table(spark, data_dir, "gauge_samples"))
